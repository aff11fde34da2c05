"""Quality classifier: regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics. Each class is a
Gaussian over them whose covariance is shrunk towards a diagonal; the score
follows from the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickstar.llm.tables import read_table
from pickstar.llm.words import find_words, hash_words, per_row, prefix_sums, span_hash, text_slices
from pickstar.session import materialize

STATISTICS = ("words", "word_length", "word_spread", "upper", "digits", "marks", "symbols", "breaks", "foreign",
              "distinct_words", "repeated_lines", "bare_words", "line_words")

_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57), np.isin(_BYTES, list(b".,;:!?'\"()-")),
    np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")), _BYTES == 10, _BYTES >= 128]).astype(np.uint8)
_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])


def document_statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text of an Arrow column; NULL counts as empty."""
    parts = [np.zeros((0, len(STATISTICS)))]
    for _, data, offsets in text_slices(column):
        n = len(offsets) - 1
        size = np.diff(offsets).astype(float)
        shares = [np.diff(np.concatenate([[0], np.cumsum(c[data], dtype=np.int64)])[offsets]) / np.maximum(size, 1)
                  for c in _CLASSES]
        start, end, row = find_words(data, offsets)
        length = (end - start).astype(float)
        words = np.bincount(row, minlength=n).astype(float)
        some = np.maximum(words, 1)
        mean = per_row(length, row, n) / some
        spread = np.sqrt(np.maximum(per_row(length ** 2, row, n) / some - mean ** 2, 0))
        distinct = _distinct(hash_words(data, start, end), row, n) / some
        bare = per_row(_LETTER[data[np.maximum(end - 1, 0)]].astype(float), row, n) / some
        first, last, line_row = find_words(data, offsets, _BYTES != 10)
        lines = np.maximum(np.bincount(line_row, minlength=n), 1)
        repeated = 1 - _distinct(span_hash(prefix_sums(data.astype(np.uint64) + np.uint64(1)), first, last),
                                 line_row, n) / lines
        parts.append(np.column_stack([
            np.log1p(words), np.log1p(mean), np.log1p(spread), *(np.sqrt(s) for s in shares),
            distinct, np.where(size > 0, repeated, 0), bare, np.log1p(words / lines)]))
    return np.concatenate(parts)


def _distinct(values: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct values in each row."""
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return np.bincount(row[new], minlength=n).astype(float)


def describe_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the array ``statistics`` of each document."""
    from pyspark.sql.pandas.types import to_arrow_schema

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {dict(source.dtypes)['id']}, statistics array<double>"
    id_type = to_arrow_schema(source.schema)[0].type

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = document_statistics(batch.column(1))
            offsets = pa.array(np.arange(0, found.size + 1, len(STATISTICS)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(id_type), pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))],
                names=["id", "statistics"])

    return source.mapInArrow(describe, schema)


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussians as centres, inverse Cholesky factors and constants; ``blank`` scores if a class is missing."""

    centres: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1, higher where the second class is likelier; strictly rising in the log-density difference."""
        density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(1)
                   for m, f, c in zip(self.centres, self.factors, self.constants, strict=True)]
        gap = density[1] - density[0]
        return 0.5 + np.arctan(gap) / np.pi


def class_moments(described: DataFrame, label: str = "label") -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, sums and sums of products of the statistics for each class, over all labelled rows.

    The sums are taken in Spark; the result is a few hundred numbers.
    """
    d = len(STATISTICS)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False)
            x = batch.column(1).flatten().to_numpy().reshape(-1, d)
            x = np.column_stack([np.ones(len(x)), x])
            for k in (0, 1):
                total[k] = total.get(k, 0) + x[labels == k].T @ x[labels == k]
        for k, sums in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([k] * sums.size), pa.array(range(sums.size)),
                                              pa.array(sums.ravel())], names=["label", "cell", "value"])

    rows = (described.select(F.col(label).cast("long"), "statistics")
            .where(F.col(label).isin(0, 1) & F.col("statistics").isNotNull())
            .mapInArrow(moments, "label long, cell long, value double")
            .groupBy("label", "cell").agg(F.sum("value")).collect())
    found = {}
    for k in (0, 1):
        sums = np.zeros((d + 1) ** 2)
        for row in rows:
            if row[0] == k:
                sums[row[1]] = row[2]
        sums = sums.reshape(d + 1, d + 1)
        found[k] = (sums[0, 0], sums[0, 1:], sums[1:, 1:])
    return found


def fit_discriminant(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float = 0.1) -> Discriminant:
    """Shrink each class covariance towards the pooled variances and cache its factor.

    A class without rows takes the other one's place, so that every score is
    one half plus what the class sizes say.
    """
    d = len(STATISTICS)
    total = moments[0][0] + moments[1][0]
    centres, spreads = [], []
    for k in (0, 1):
        count, sums, products = moments[k] if moments[k][0] else moments[1 - k]
        centre = sums / max(count, 1)
        centres.append(centre)
        spreads.append(products / max(count, 1) - np.outer(centre, centre))
    pooled = np.maximum(np.diag(spreads[0] + spreads[1]) / 2, 1e-4)
    factors, constants = [], []
    for k in (0, 1):
        covariance = (1 - shrinkage) * spreads[k] + shrinkage * np.diag(pooled)
        lower = np.linalg.cholesky(covariance + 1e-6 * np.eye(d))
        factors.append(np.linalg.inv(lower))
        constants.append(np.log((moments[k][0] + 1) / (total + 2)) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(centres), np.array(factors), np.array(constants))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, shrinkage: float = 0.1) -> DataFrame:
    """Each document's ``doc_id`` and quality ``score``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); it is used only where
    ``learn`` holds, an expression of ``doc_id``. Documents without a label,
    with a NULL id or with an empty text get a score as well, repeated rows
    one each. Without any label, every score is one half.
    """
    described = materialize(describe_documents(docs), "document-statistics").withColumnRenamed("id", "doc_id")
    known = labels.select("doc_id", F.col("quality").alias("label")).where(learn & F.col("label").isNotNull())
    model = fit_discriminant(class_moments(described.join(known, "doc_id")), shrinkage)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], names=["doc_id", "score"])

    return described.select("doc_id", "statistics").mapInArrow(
        score, f"doc_id {dict(described.dtypes)['doc_id']}, score double")


def fold(parts: int) -> Column:
    """The checksum of a document's id, written as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that learned from two thirds of the labels."""
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), fold(3) != 1)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
