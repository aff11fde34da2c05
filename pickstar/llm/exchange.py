"""Exchange of packed arrays between tasks.

Millions of small keys travel as a few byte strings instead of as rows: each
task sorts its keys, cuts them into ranges and sends one run for each range;
all runs of a range meet in one group. What is equal inside a run can be
combined before it is sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

RUN = "bucket int, run binary"


def bucket_count(spark: SparkSession) -> int:
    """Ranges that keys are cut into: a few for each shuffle partition, which users set by the size of their data."""
    return 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_borders(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` equal ranges of 64-bit values starts in the sorted ``keys``, and their end."""
    limits = np.array([(k << 64) // buckets for k in range(buckets)], np.uint64)
    return np.append(np.searchsorted(keys, limits), len(keys))


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one byte string."""
    head = np.array([len(arrays), *(x for a in arrays for x in (ord(a.dtype.char), len(a)))], np.int64)
    return b"".join([head.tobytes(), *(np.ascontiguousarray(a).tobytes() for a in arrays)])


def unpack(run: bytes) -> list[np.ndarray]:
    """The arrays that :func:`pack` was given."""
    n = int(np.frombuffer(run, np.int64, 1)[0])
    head = np.frombuffer(run, np.int64, 2 * n, 8).reshape(n, 2)
    arrays, at = [], 8 + 16 * n
    for kind, length in head.tolist():
        arrays.append(np.frombuffer(run, chr(kind), length, at))
        at += arrays[-1].nbytes
    return arrays


def exchange(runs: DataFrame, merge: Callable[[list[bytes]], pa.Table | pa.RecordBatch], schema: str) -> DataFrame:
    """Bring the runs of each bucket together and apply ``merge`` to them."""
    def together(table: pa.Table) -> pa.Table:
        found = merge(table["run"].to_pylist())
        return found if isinstance(found, pa.Table) else pa.Table.from_batches([found])

    return runs.groupBy("bucket").applyInArrow(together, schema)


def run_batch(runs: list[tuple[int, bytes]]) -> pa.RecordBatch:
    """Rows of (bucket, run)."""
    return pa.RecordBatch.from_arrays([pa.array([b for b, _ in runs], pa.int32()),
                                       pa.array([r for _, r in runs], pa.binary())], names=["bucket", "run"])


def merged_batches(batches: Iterator[pa.RecordBatch], limit: int = 64 << 20) -> Iterator[pa.Table]:
    """Consecutive batches as tables of about ``limit`` bytes, so that runs are few and long."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= limit:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)
