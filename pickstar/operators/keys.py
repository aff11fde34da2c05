"""Dense surrogate keys.

A global ``row_number`` pulls every row into one partition. Dense keys are
built instead from a range-partitioned, sorted copy of the rows: each row's
key is its partition's offset plus its position inside the partition. The
copy is written to the shared work folder first, because range bounds are
sampled and positions must not change when a lost partition is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickstar.session import materialize

_POSITION_BITS = 33


def dense_index(df: DataFrame, key: str, order_by: list[str | Column] | None = None,
                start: int = 1, cast: str = "bigint") -> DataFrame:
    """Append ``key`` = start, start+1, ... to every row of ``df``, with no gaps.

    With ``order_by`` keys follow that order (rows that tie may take either
    key); without it the assignment follows the existing partitions. Work is
    spread over all partitions; only one count per partition reaches a single
    task.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    pid = F.spark_partition_id()
    tagged = (df.withColumn("_pk_part", pid)
              .withColumn("_pk_pos", F.monotonically_increasing_id()
                          - F.shiftleft(pid.cast("bigint"), _POSITION_BITS)))
    tagged = materialize(tagged, "dense_index")
    counts = tagged.groupBy("_pk_part").agg(F.count(F.lit(1)).alias("_pk_n"))
    running = Window.orderBy("_pk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pk_part", F.coalesce(F.sum("_pk_n").over(running), F.lit(0))
                            .alias("_pk_offset"))
    # One row per partition: a bounded table, safe to broadcast.
    out = tagged.join(F.broadcast(offsets), "_pk_part")
    out = out.withColumn(key, (F.col("_pk_offset") + F.col("_pk_pos") + F.lit(start)).cast(cast))
    return out.drop("_pk_part", "_pk_pos", "_pk_offset")
