"""Small helpers that the corpus operators share: table access and batch handling."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows that become Python objects at one time; texts may be long.
ROWS_AT_ONCE = 256
#: Bits for each wanted key in the filter before a join, and most bits in all: 8 MB.
FILTER_SPREAD, FILTER_BITS = 64, 1 << 26


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_rows(df: DataFrame, make: Callable[[list, list], list[list]], schema: str) -> DataFrame:
    """Apply ``make`` to a few hundred rows at a time.

    ``df`` has two columns; ``make`` gets both as lists and returns one list
    for each column of ``schema``. Memory is bounded by a few hundred texts.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                columns = make(part.column(0).to_pylist(), part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, target, strict=True)], schema=target)

    return df.mapInArrow(run, schema)


def likely_matches(df: DataFrame, key: str, wanted: DataFrame, count: int) -> DataFrame:
    """The rows of ``df`` whose ``key`` is among the ``count`` keys of ``wanted``, and a few others.

    A join that follows then shuffles only these rows of a large table, even
    if the list of keys is too long to be broadcast. What is broadcast is a
    bitmap of hashed keys, whose size is bounded.
    """
    bits = min(1 << max(count * FILTER_SPREAD - 1, 1).bit_length(), FILTER_BITS)
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    marks = (wanted.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_marks")))
    at = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("_marks", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (df.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_bucket")
            .where(F.getbit(byte, at % 8) == 1).select(df.columns))
