"""Mine hard negatives: rows of another label whose inner product comes close to that of a positive.

Vectors become whole numbers, so every inner product is exact. Anchors and
candidates are multiplied in tiles by Strassen's recursion. A first pass finds
each anchor's best rows of its own label; their scores set the windows in which
a second pass looks for the best rows of other labels. Every task keeps short
sorted lists only, and the lists of all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickstar.session import materialize

#: A component x becomes floor(SCALE * x).
SCALE = 256
#: Least and greatest score of a negative, in percent of the positive's.
WINDOW = (30, 90)
#: Anchors that are compared with all rows in one pass; more take more passes.
ANCHORS_AT_ONCE = 16_384
#: Rows and columns of a tile of scores.
TILE = (512, 4096)
#: Matrices with a side up to this are multiplied directly.
LEAF = 32
NOTHING = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, with seven products of half the size instead of eight.

    Odd sides are padded with zeros. Sums may wrap around on the way; the
    result is exact wherever it fits into 64 bits.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return np.einsum("ik,kj->ij", a, b)
    if m % 2 or k % 2 or n % 2:
        return strassen(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    diagonal = strassen(a11 + a22, b11 + b22)
    left, right = strassen(a21 + a22, b11), strassen(a11 + a12, b22)
    upper, lower = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    return np.block([[diagonal + lower - right + strassen(a12 - a22, b21 + b22), upper + right],
                     [left + lower, diagonal - left + upper + strassen(a21 - a11, b11 + b12)]])


class BestLists:
    """For each of ``slots`` lists, the ``most`` entries with the highest scores, ties to the smaller id."""

    def __init__(self, slots: int, most: int):
        self.most = most
        self.slot, self.score, self.owner = (np.zeros(0, np.int64) for _ in range(3))
        #: Entries below this score can't enter a list any more.
        self.least = np.full(slots, NOTHING)

    def add(self, slot: np.ndarray, score: np.ndarray, owner: np.ndarray) -> None:
        """Merge further entries into the lists."""
        slot, score, owner = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.owner, owner)))
        order = np.lexsort((owner, -score, slot))
        place = np.arange(len(slot)) - np.searchsorted(slot[order], slot[order])
        order, place = order[place < self.most], place[place < self.most]
        self.slot, self.score, self.owner = slot[order], score[order], owner[order]
        full = place == self.most - 1
        self.least[self.slot[full]] = self.score[full]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.slot, self.owner, self.score)],
                                          names=["slot", "owner", "score"])


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of a batch, for each length of vectors."""
    ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
    vectors = batch.column("vector")
    sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield ids[rows], labels[rows], values[starts[rows][:, None] + np.arange(size)]


def _tiles(anchors: list[tuple], batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Scores of anchors against candidates, tile by tile, with the anchors' places and all ids and labels."""
    by_size = {vectors.shape[1]: (place, ids, labels, vectors) for place, ids, labels, vectors in anchors}
    for batch in batches:
        for ids, labels, vectors in _matrices(batch):
            if vectors.shape[1] not in by_size:
                continue
            place, anchor_ids, anchor_labels, queries = by_size[vectors.shape[1]]
            for at in range(0, len(ids), TILE[1]):
                part = slice(at, at + TILE[1])
                across = np.ascontiguousarray(vectors[part].T)
                for top in range(0, len(place), TILE[0]):
                    rows = slice(top, top + TILE[0])
                    yield (strassen(queries[rows], across), place[rows], anchor_ids[rows], anchor_labels[rows],
                           ids[part], labels[part])


def _merge(lists: DataFrame, most: int) -> DataFrame:
    """The best entries of each slot over the lists of all tasks, with their rank."""
    best = Window.partitionBy("slot").orderBy(F.desc("score"), "owner")
    return lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def whole_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """``vec_id``, ``label``, ``is_anchor`` and the whole-numbered ``vector`` of all rows that take part."""
    # Products of a score and 100 must fit into 64 bits.
    limit = F.sqrt(F.lit(2.0 ** 63 / 100) / F.greatest(F.size("embedding"), F.lit(1))) - 1
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * SCALE <= F.least(limit, F.lit(2.0 ** 31 - 2))))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & fits)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), whole.cast("array<int>").alias("vector")))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = WINDOW, anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """The best ``negatives`` within the window of each of the best ``positives`` of each row where ``is_anchor`` holds.

    ``vectors`` has an integer ``vec_id``, a whole-numbered ``label`` and an
    array ``embedding``; other columns are left alone. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; higher scores come first, ties go to the smaller id.
    Rows with a NULL id, label or vector or a NULL or non-finite component take
    no part, nor do components so large (beyond 100,000 in 64 dimensions) that
    scores might exceed 64 bits. Vectors are compared with those of their own
    length. Repeated rows count each, but never as positives of their own id.
    Positives without a negative in their window aren't returned.

    Every anchor is compared with every row, in blocks: anchors pass through
    the driver ``anchors_at_once`` at a time, all other rows stay where they are.
    """
    spark = vectors.sparkSession
    rows = materialize(whole_vectors(vectors, is_anchor), "whole-vectors")
    passes = -(-rows.where("is_anchor").count() // anchors_at_once)
    lists = "slot long, owner long, score long"
    found = [spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                       "positive_score long, negative_score long")]
    for k in range(passes):
        block = (rows.where(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == k))
                 .select("vec_id", "label", "vector").toArrow().combine_chunks().to_batches())
        anchors, count = [], 0
        for ids, labels, matrix in (m for batch in block for m in _matrices(batch)):
            anchors.append((np.arange(count, count + len(ids)), ids, labels, matrix))
            count += len(ids)
        names = np.concatenate([a[1] for a in anchors]) if anchors else np.zeros(0, np.int64)
        sent = spark.sparkContext.broadcast(anchors)

        def find_positives(batches: Iterator[pa.RecordBatch], sent=sent, count=count) -> Iterator[pa.RecordBatch]:
            best = BestLists(count, positives)
            for scores, place, anchor_ids, anchor_labels, ids, labels in _tiles(sent.value, batches):
                row, column = np.nonzero((scores >= best.least[place][:, None]) & (anchor_labels[:, None] == labels)
                                         & (anchor_ids[:, None] != ids))
                best.add(place[row], scores[row, column], ids[column])
            yield best.batch()

        partners = _merge(rows.select("vec_id", "label", "vector").mapInArrow(find_positives, lists), positives).toArrow()
        slot, owner, score, rank = (partners[c].to_numpy().astype(np.int64) for c in ("slot", "owner", "score", "rank"))
        low, high = np.full((count, positives), np.iinfo(np.int64).max), np.full((count, positives), NOTHING)
        low[slot, rank - 1], high[slot, rank - 1] = -(-window[0] * score // 100), window[1] * score // 100
        borders = spark.sparkContext.broadcast((low, high))

        def find_negatives(batches: Iterator[pa.RecordBatch], sent=sent, borders=borders) -> Iterator[pa.RecordBatch]:
            low, high = borders.value
            best = BestLists(low.size, negatives)
            for scores, place, _, anchor_labels, ids, labels in _tiles(sent.value, batches):
                other = anchor_labels[:, None] != labels
                for p in range(positives):
                    lists_of = place * positives + p
                    least = np.maximum(low[place, p], best.least[lists_of])
                    row, column = np.nonzero((scores >= least[:, None]) & (scores <= high[place, p][:, None]) & other)
                    best.add(lists_of[row], scores[row, column], ids[column])
            yield best.batch()

        pairs = spark.createDataFrame(pa.table({"slot": slot * positives + rank - 1, "anchor_id": names[slot],
                                                "positive_id": owner, "positive_score": score}),
                                      "slot long, anchor_id long, positive_id long, positive_score long")
        mined = _merge(rows.select("vec_id", "label", "vector").mapInArrow(find_negatives, lists), negatives)
        found.append(materialize(mined.join(pairs, "slot").select(
            "anchor_id", "positive_id", "rank", F.col("owner").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives"))
    result = found[0]
    for part in found[1:]:
        result = result.unionAll(part)
    return result
