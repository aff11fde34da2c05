"""Products that are picked for the same packages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of one package that are paired in one place; larger packages are dealt to pairs of blocks.
BLOCK = 256


def product_affinity(tasks: DataFrame, package: str = "collli_id", product: str = "product_id", min_packages: int = 2,
                     block: int = BLOCK) -> DataFrame:
    """Pairs of products that at least ``min_packages`` packages both hold, with counts and ``lift``.

    A package holds a product once, however often it was picked; rows without
    a package or product are left out. ``lift`` compares the packages with both
    to what independent products would share. Products of too few packages
    can't form a pair and are dropped before pairing. A package with thousands
    of products is paired block by block, so no task gets all of its pairs.
    """
    held = (tasks.where(F.col(package).isNotNull() & F.col(product).isNotNull())
            .select(F.col(package).alias("package"), F.col(product).alias("product")).distinct())
    packages = tasks.where(F.col(package).isNotNull() & F.col(product).isNotNull()).agg(
        F.countDistinct(package).alias("all_packages"))
    counts = held.groupBy("product").agg(F.count(F.lit(1)).alias("packages")).where(F.col("packages") >= min_packages)
    rows = held.join(counts.select("product"), "product", "left_semi")
    sizes = (rows.groupBy("package").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("package", F.ceil(F.col("n") / block).alias("blocks")))
    dealt = rows.join(sizes, "package").withColumn("own", F.pmod(F.xxhash64("product"), "blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("package", F.col("own").alias("i"), every.alias("j"), F.col("product").alias("product_a"))
    right = dealt.select("package", every.alias("i"), F.col("own").alias("j"), F.col("product").alias("product_b"))
    pairs = (left.join(right, ["package", "i", "j"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("packages_together"))
             .where(F.col("packages_together") >= min_packages))
    named = (pairs.join(counts.toDF("product_a", "packages_a"), "product_a").join(counts.toDF("product_b", "packages_b"), "product_b")
             .withColumn("_one", F.lit(1)).join(packages.withColumn("_one", F.lit(1)), "_one"))
    lift = (F.col("packages_together") * F.col("all_packages")).cast("double") / (F.col("packages_a") * F.col("packages_b"))
    return named.select("product_a", "product_b", "packages_together", "packages_a", "packages_b", lift.alias("lift"))
