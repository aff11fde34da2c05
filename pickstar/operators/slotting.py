"""Which product should lie in which slot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickstar.functions.stats import mean_from_parts
from pickstar.operators.keys import dense_index


def plan_slots(tasks: DataFrame, min_tasks: int = 50) -> DataFrame:
    """The most picked product for the fastest slot, the next one for the next, until either runs out.

    A slot needs ``min_tasks`` tasks to be ranked by its exact mean duration.
    Tasks without a duration are left out. Equal slots are taken by row and
    slot number, equal products by id. All products are ranked in parallel;
    no task receives all of them.
    """
    timed = tasks.where(F.col("duration_sec").isNotNull())
    slots = (timed.groupBy("location_row", "location_id").agg(F.sum("duration_sec").alias("total"), F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_tasks)
             .withColumns({"exact": F.col("total").cast("decimal(20,0)") / F.col("n"), "avg_duration_sec": mean_from_parts("total", "n")}))
    products = timed.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("product_tasks"))
    fastest = dense_index(slots, "slot_rank", [F.col("exact"), F.col("location_row"), F.col("location_id")])
    most_picked = dense_index(products, "slot_rank", [F.col("product_tasks").desc(), F.col("product_id")])
    return (fastest.join(most_picked, "slot_rank")
            .select("slot_rank", "location_row", "location_id", "avg_duration_sec", "product_id", "product_tasks").orderBy("slot_rank"))
