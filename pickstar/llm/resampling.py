"""Draw the documents that look most like a target collection, by importance weights.

Words and word runs of both collections are hashed into a fixed number of
buckets. A bucket's gain tells how much more often the target uses it, and a
document's weight is the mean gain of its features. Adding seeded Gumbel noise
to the weights and taking the highest sums draws without replacement, in
proportion to the weights.

Each task splits its texts with Arrow's string kernels and numbers the distinct
words, so every distinct word is hashed once for some megabytes of text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickstar.llm.tables import read_table
from pickstar.operators.keys import dense_index
from pickstar.session import materialize

#: What lies between two words, once A-Z are lower case: all ASCII characters but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS, LONGEST_RUN = 10_000, 1
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Bytes of text that are split at one time.
SLICE_BYTES = 4 << 20


def row_runs(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """First row and texts of runs of about ``limit`` bytes; a longer text is a run of its own, NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + limit, side="right")), first + 1)
        yield first, texts.slice(first, last - first)
        first = last


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Number of words of each text, and for runs of 1, 2, ... ``longest`` words the row and bucket of each."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=BETWEEN_WORDS)
    coded = pc.list_flatten(pieces).dictionary_encode()
    names = coded.dictionary.cast(pa.large_binary()).to_pylist()
    row, word = pc.list_parent_indices(pieces).to_numpy(), coded.indices.to_numpy().astype(np.int64)
    filled = np.array([len(name) > 0 for name in names], bool)[word]  # splitting leaves empty pieces at both ends
    row, word = row[filled], word[filled]
    run, crc = word, np.array([zlib.crc32(name) for name in names], np.int64)
    found = [(row, crc[run] % buckets)]
    for n in range(2, longest + 1):
        # A run of n words is one of n - 1 words and the word n - 1 places further on.
        pairs, run = np.unique(run[:-1] * len(names) + word[n - 1:], return_inverse=True)
        crc = np.array([zlib.crc32(b" " + names[w], c) for c, w in zip(
            crc[pairs // len(names)].tolist(), (pairs % len(names)).tolist(), strict=True)], np.int64)
        inside = row[:len(run)] == row[n - 1:]
        found.append((row[:len(run)][inside], crc[run[inside]] % buckets))
    return np.bincount(row, minlength=len(texts)), found


def count_buckets(docs: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How often the texts of ``docs`` use each bucket; only one number for each bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in row_runs(batch.column(0)):
                for _, bucket in feature_buckets(texts, longest, buckets)[1]:
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "uses"])

    sums = (docs.select("text").mapInArrow(count, "bucket long, uses long")
            .groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow())
    total = np.zeros(buckets, np.int64)
    total[sums["bucket"].to_numpy()] = sums["uses"].to_numpy()
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of each bucket's share in the target to its share in the source, smoothed by one."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of all features (0 without any)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in row_runs(batch.column(1)):
                words, features = feature_buckets(texts, longest, len(gains))
                number, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
                for row, bucket in features:
                    sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(gains[bucket])])
                    borders = np.searchsorted(row, np.arange(len(texts) + 1))
                    number += np.diff(borders)
                    total += np.diff(sums[borders])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(words), pa.array(number),
                     pa.array(total // np.maximum(number, 1))], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, longest: int = LONGEST_RUN,
                     buckets: int = BUCKETS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, likelier ones first.

    ``docs`` has an integer ``doc_id`` and ``text``, ``target`` has ``text``;
    other columns are left alone. Returns for every row ``doc_id``,
    ``n_features``, ``weight``, ``score`` (weight plus seeded noise) and
    ``rank``, which counts the drawn rows from 1, ties to the smaller id, and
    is NULL for all others. NULL and empty texts have no features and weight
    0. Rows without an id have no score and aren't drawn; repeated rows have
    equal scores and ranks of their own.
    """
    gains = bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000.0 * F.log(-F.log(chance)))
    scored = materialize(weigh(docs, gains, longest).withColumn("score", F.col("weight") + noise), "weights")
    may_win = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = dense_index(scored.where(may_win).select(columns), "rank", [F.desc("score"), F.asc("doc_id")])
    drawn = percent * scored.where(F.col("n_words") >= least_words).count() // 100
    return (ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
            .unionAll(scored.where(~may_win).select(*columns, F.lit(None).cast("long"))))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and the rank of the tenth that is drawn."""
    return draw_like_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
