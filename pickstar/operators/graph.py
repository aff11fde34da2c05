"""Connected components by star contraction.

Each pass rewires every vertex to the smallest vertex in its neighbourhood,
first among larger neighbours, then among smaller ones. The longest path
shrinks by a constant factor with every pass, so long chains need few passes
and no pass limit. Passes are joins and map-side-combined minimums; a vertex
with very many edges is one skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickstar.session import materialize


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """``edges`` with ``low``, the smallest of ``u`` and its neighbours."""
    low = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return edges.join(low, "u")


def connected_components(edges: DataFrame, left: str = "u", right: str = "v") -> DataFrame:
    """Columns ``id`` and ``component``, the smallest vertex that ``id`` is connected with.

    ``edges`` holds undirected links between vertices of one ordered type.
    Loops and repeated links do no harm; links with a NULL end are ignored.
    Vertices without a link to another vertex are not returned.
    """
    pairs = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"),
                         (F.col(left).isNull() | F.col(right).isNull()).alias("_open"))
    stars = materialize(pairs.where(~F.col("_open") & (F.col("u") != F.col("v"))).select("u", "v").distinct(),
                        "components")
    while True:
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_smallest_neighbour(both).where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        small = _smallest_neighbour(large)
        small = small.select(F.col("v").alias("u"), F.col("low").alias("v")).unionAll(small.select("u", F.col("low").alias("v")))
        after = materialize(small.where(F.col("u") != F.col("v")).distinct(), "components")
        # Once every vertex points at one smaller vertex that points nowhere, the stars are final.
        if after.join(after.select(F.col("u").alias("v")), "v", "left_semi").isEmpty() and \
                after.groupBy("u").count().where("count > 1").isEmpty():
            return after.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(
                after.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        stars = after


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label each left vertex with the smallest left vertex of its component.

    ``edges`` holds (left, right) pairs; NULLs are ignored. Returns ``left``,
    ``group_id`` and ``group_size``. A left vertex whose items no other vertex
    shares is a component of its own. An item links its left vertices through
    the smallest of them, so it costs one edge per left vertex, never a pair
    of each.
    """
    pairs = edges.where(F.col(left).isNotNull()).select(F.col(left).alias("u"), F.col(right).alias("item")).distinct()
    hubs = pairs.where(F.col("item").isNotNull()).groupBy("item").agg(F.min("u").alias("v"))
    found = connected_components(pairs.join(hubs, "item"))
    labels = (pairs.select("u").distinct().join(found.withColumnRenamed("id", "u"), "u", "left")
              .select(F.col("u").alias(left), F.coalesce("component", "u").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select(left, "group_id", "group_size")
