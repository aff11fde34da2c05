"""Toxicity classifier: a small convolutional network over hashed words, trained in Spark tasks with numpy.

Words and their beginnings are hashed into embedding rows, which add up to the
word's embedding, so that inflected and compound forms of a word count as well.
Filters of several widths slide over the words, and each filter keeps its
strongest response in the whole text. All labelled documents train the network:
each task goes on from the common weights over its share of them, and the means
of what the tasks changed are the next common weights. Every document is scored
over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickstar.llm.exchange import RUN, exchange, pack, run_batch, unpack
from pickstar.llm.quality import fold
from pickstar.llm.tables import likely_matches, read_table
from pickstar.llm.words import ALPHANUMERIC, find_words, hash_beginnings, text_slices
from pickstar.session import materialize

#: Hash values of words; they bound the network's size, however many documents are labelled.
BUCKETS = 1 << 21
WIDTHS = (1, 2, 3)
#: Numbers in an embedding, and filters of each width.
SIZE, FILTERS = 8, 6
#: Bytes of a word's beginning that have an embedding; the last stands for whole words.
BEGINNINGS = (4, 5, 6, 7, 1 << 20)
#: A beginning gets an embedding if so many training texts have it.
LEAST_TEXTS = 4
PAD = max(WIDTHS) - 1
#: Documents in a share, from which one copy of the network learns before the copies are averaged.
SHARE = 4096
#: Steps between 0 and 1 at which thresholds are tried.
STEPS = 4096
#: Lengths of the filters, their offsets, the output and its bias, as they follow the embeddings.
_LENGTHS = [w * SIZE * FILTERS for w in WIDTHS] + [FILTERS] * len(WIDTHS) + [FILTERS * len(WIDTHS), 1]
#: Rows of weights that are averaged together.
BLOCK = 1 << 12


@dataclass
class ConvolutionalNet:
    """Embeddings of the hashed words seen in training, filters by width, and a logistic output.

    ``known`` holds the hash buckets with an embedding. ``weights`` has rows of
    ``SIZE`` numbers: row 0 stands for all other words and for padding and
    stays zero, the embeddings follow, then filters, offsets and output.
    ``squares`` has the sum of the mean squared gradients of each row.
    """

    known: np.ndarray
    weights: np.ndarray
    squares: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def start(cls, known: np.ndarray, share: float, seed: int = 7) -> ConvolutionalNet:
        """A network that has learned nothing but the share of toxic texts."""
        rng = np.random.default_rng(seed)
        weights = np.zeros((len(known) + 1 - -sum(_LENGTHS) // SIZE, SIZE), np.float32)
        weights[1:len(known) + 1] = rng.normal(0, 0.1, (len(known), SIZE))
        net = cls(known, weights, np.full(len(weights), 1e-6, np.float32))
        filters, _, output, bias = net.parts(weights[len(known) + 1:])
        for f in filters if len(known) else []:
            f[:] = rng.normal(0, (2 / len(f)) ** 0.5, f.shape)
        output[:] = rng.normal(0, 0.3, output.shape) if len(known) else 0
        bias[:] = np.log(share / (1 - share))
        return net

    @staticmethod
    def parts(rows: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray, np.ndarray]:
        """Filters, offsets, output and bias as views of the rows that follow the embeddings."""
        found = np.split(rows.reshape(-1), np.cumsum(_LENGTHS))
        n = len(WIDTHS)
        return [f.reshape(-1, FILTERS) for f in found[:n]], found[n:2 * n], found[2 * n], found[2 * n + 1]

    @cached_property
    def places(self) -> np.ndarray:
        """Embedding row of each hash bucket."""
        places = np.zeros(BUCKETS, np.int32)
        places[self.known] = np.arange(1, len(self.known) + 1)
        return places

    def respond(self, words: np.ndarray) -> list[np.ndarray]:
        """Response of every filter at every place of a padded run of embedding rows."""
        x = sum(self.weights[words[:, k]] for k in range(words.shape[1]))
        n = len(words) - PAD
        filters, offsets, *_ = self.parts(self.weights[len(self.known) + 1:])
        return [np.concatenate([x[k:k + n] for k in range(w)], axis=1) @ f + o
                for w, f, o in zip(WIDTHS, filters, offsets, strict=True)]

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of each text, given as hash buckets."""
        words, starts = pad_texts([self.places[t] for t in texts])
        pooled = np.concatenate([np.maximum.reduceat(r, starts, axis=0) for r in self.respond(words)], axis=1)
        *_, output, bias = self.parts(self.weights[len(self.known) + 1:])
        z = np.maximum(pooled, 0) @ output + bias
        return 1 / (1 + np.exp(-np.clip(z.astype(float), -700, 700)))

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, rate: float = 0.05) -> None:
        """One adaptive gradient step; a filter learns from the place of its maximum."""
        words, starts = pad_texts([self.places[t] for t in texts])
        ends = np.append(starts[1:], len(words) - PAD)
        tail = np.arange(len(self.known) + 1, len(self.weights))
        filters, _, output, bias = self.parts(self.weights[tail[0]:])
        responses = self.respond(words)
        best = np.stack([np.stack([r[s:e].argmax(0) + s for s, e in zip(starts, ends, strict=True)])
                         for r in responses], axis=1)  # text, width, filter
        top = np.stack([np.take_along_axis(r, best[:, k], 0) for k, r in enumerate(responses)], axis=1)
        hidden = np.maximum(top, 0).reshape(len(texts), -1)
        p = 1 / (1 + np.exp(-np.clip(hidden @ output + bias, -30, 30)))
        error = ((p - labels) / len(texts)).astype(np.float32)
        back = (error[:, None] * output).reshape(top.shape) * (top > 0)

        steps = np.zeros((len(tail), SIZE), np.float32)
        filter_steps, offset_steps, output_step, bias_step = self.parts(steps)
        output_step[:] = hidden.T @ error + 1e-4 * output
        bias_step[:] = error.sum()
        met, moves = [], []
        for k, w in enumerate(WIDTHS):
            rows = words[best[:, k, :, None] + np.arange(w)]  # text, filter, place in the filter, beginning
            seen = self.weights[rows].sum(3).reshape(*rows.shape[:2], -1)
            filter_steps[k][:] = np.einsum("tfx,tf->xf", seen, back[:, k])
            offset_steps[k][:] = back[:, k].sum(0)
            moved = (back[:, k, :, None] * filters[k].T).reshape(*rows.shape[:3], 1, SIZE)
            met.append(rows.reshape(-1))
            moves.append(np.broadcast_to(moved, (*rows.shape, SIZE)).reshape(-1, SIZE))
        rows = np.concatenate(met)
        order = np.argsort(rows, kind="stable")
        rows, first = np.unique(rows[order], return_index=True)
        moved = np.add.reduceat(np.concatenate(moves)[order], first)
        moved[rows == 0] = 0

        rows, steps = np.append(rows, tail), np.concatenate([moved, steps])
        self.squares[rows] += (steps * steps).mean(1)
        self.weights[rows] -= rate * steps / np.sqrt(self.squares[rows])[:, None]


def pad_texts(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as one run, each followed by padding so that no filter crosses into the next, and their starts."""
    gap = np.zeros((PAD + 1, len(BEGINNINGS)), np.int32)
    sizes = np.array([len(t) + PAD + 1 for t in texts])
    return np.concatenate([x for t in texts for x in (t, gap)] + [gap[:PAD]]), np.cumsum(sizes) - sizes


def hashed_texts(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """The hash buckets of every word's beginnings, as a list of texts for each slice of an Arrow column."""
    for _, data, offsets in text_slices(column):
        start, end, row = find_words(data, offsets, ALPHANUMERIC)
        buckets = (hash_beginnings(data, start, end, BEGINNINGS) % np.uint64(BUCKETS)).astype(np.int32)
        yield np.split(buckets, np.searchsorted(row, np.arange(1, len(offsets) - 1)))


def labelled_texts(docs: DataFrame, labels: DataFrame, count: int) -> DataFrame:
    """Text, language and label of all labelled documents, in shares; a fifth, kept for thresholds, has negative ones.

    Shares and the order in them follow from the ids, so that the same
    documents always give the same network. Labels travel to the shares as
    rows of their own, so that each text is moved once.
    """
    order = F.xxhash64("doc_id")
    share = F.pmod(order, F.lit(-(-count // SHARE)))
    kept = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 4
    place = [F.when(kept, -1 - share).otherwise(share).cast("int").alias("share"), order.alias("order"), "doc_id"]
    none = F.lit(None).cast("string")
    marks = labels.where(F.col("doc_id").isNotNull()).select(*place, "label", none.alias("text"), none.alias("lang"))
    texts = likely_matches(docs.select("doc_id", "text", "lang"), "doc_id", labels, count).select(
        *place, F.lit(None).cast("int").alias("label"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang")])
    same = (Window.partitionBy("share", "order", "doc_id").orderBy("text")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = (marks.unionByName(texts).repartition(2 * -(-count // SHARE), "share").withColumn("label", F.max("label").over(same))
             .where(F.col("text").isNotNull() & F.col("label").isNotNull()))
    return materialize(found.select("share", "label", "text", "lang"), "labelled-texts")


def common_words(texts: DataFrame) -> np.ndarray:
    """Hash buckets of the words and beginnings that at least ``LEAST_TEXTS`` of the texts have."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int32)
        for batch in batches:
            for part in hashed_texts(batch.column(0)):
                for text in part:
                    total[np.unique(text)] += 1
        seen = np.flatnonzero(total).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "texts"])

    counted = texts.select("text").mapInArrow(count, "bucket int, texts int").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    return np.sort(counted.where(F.col("texts") >= LEAST_TEXTS).select("bucket").toArrow()["bucket"].to_numpy())


def train_round(net: ConvolutionalNet, texts: DataFrame, turn: int, size: int = 32) -> None:
    """Let a copy of the network learn from each share, ``size`` texts at a time, then take over the means of what changed.

    A weight's mean is taken over the copies that changed it, as most words
    matter in few shares.
    """
    common = texts.sparkSession.sparkContext.broadcast(net)

    def step(copy: ConvolutionalNet, chosen: list[tuple[np.ndarray, int]]) -> None:
        copy.learn([t for t, _ in chosen], np.array([y for _, y in chosen], np.float32))

    def changes(copy: ConvolutionalNet, waiting: list[tuple[np.ndarray, int]]) -> pa.RecordBatch:
        if waiting:
            step(copy, waiting)
        rows = np.flatnonzero(copy.squares != common.value.squares).astype(np.int32)
        runs = np.split(rows, np.flatnonzero(np.diff(rows // BLOCK)) + 1)
        return run_batch([(int(r[0]) // BLOCK, pack(r, copy.weights[r].ravel(), copy.squares[r])) for r in runs if len(r)])

    def average(runs: list[bytes]) -> pa.RecordBatch:
        ordered = sorted(map(unpack, runs), key=lambda run: run[1].tobytes())  # sums must not depend on who came first
        rows, weights, squares = (np.concatenate(x) for x in zip(*ordered, strict=True))
        values = np.column_stack([weights.reshape(-1, SIZE), squares]).astype(float)
        order = np.argsort(rows, kind="stable")
        rows, first, copies = np.unique(rows[order], return_index=True, return_counts=True)
        means = (np.add.reduceat(values[order], first) / copies[:, None]).astype(np.float32)
        return run_batch([(int(rows[0]) // BLOCK, pack(rows, means[:, :SIZE].ravel(), means[:, SIZE]))])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, copy, waiting = None, None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            shares, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for at, end in pairwise([0, *np.flatnonzero(np.diff(shares)) + 1, len(shares)]):
                if shares[at] != share:
                    if copy:
                        yield changes(copy, waiting)
                    share, waiting, rng = shares[at], [], np.random.default_rng(turn)
                    copy = replace(common.value, weights=common.value.weights.copy(), squares=common.value.squares.copy())
                for part in hashed_texts(batch.column(2).slice(at, end - at)):
                    waiting += [(part[i], labels[at + i]) for i in rng.permutation(len(part))]
                    at += len(part)
                    while len(waiting) >= size:
                        step(copy, waiting[:size])
                        del waiting[:size]
        if copy:
            yield changes(copy, waiting)

    learned = texts.where("share >= 0").select("share", "label", "text").mapInArrow(learn, RUN)
    for run in materialize(exchange(learned, average, RUN), "toxicity-weights").toArrow()["run"].to_pylist():
        rows, weights, squares = unpack(run)
        net.weights[rows], net.squares[rows] = weights.reshape(-1, SIZE), squares
    common.destroy()


def best_thresholds(scored: DataFrame) -> dict[str, float]:
    """For each ``lang``, and under "" for all, the threshold with the highest F1; 0.5 without both labels.

    Scores are counted in ``STEPS`` steps; a threshold lies halfway between
    the scores of two steps.
    """
    counted = (scored.select(F.explode(F.array_distinct(F.array("lang", F.lit("")))).alias("lang"), "score", "label")
               .groupBy("lang", F.floor(F.col("score") * STEPS).alias("step"))
               .agg(F.count("label").alias("texts"), F.sum("label").alias("toxic"),
                    F.min("score").alias("low"), F.max("score").alias("high")))
    lang = Window.partitionBy("lang")
    down = lang.orderBy(F.desc("step"))
    toxic = F.sum("toxic").over(lang)
    tried = counted.select(
        "lang", (2 * F.sum("toxic").over(down) / (F.sum("texts").over(down) + toxic)).alias("f1"), "step",
        ((F.col("low") + F.lead("high", 1, 0.0).over(down)) / 2).alias("threshold"),
        ((toxic > 0) & (toxic < F.sum("texts").over(lang))).alias("both"))
    best = tried.groupBy("lang").agg(F.when(F.first("both"), F.max_by("threshold", F.struct("f1", "step"))).otherwise(0.5))
    return dict(best.collect())


def fit_net(docs: DataFrame, labels: DataFrame, epochs: int = 8, floor: float = 0.02) -> ConvolutionalNet:
    """Train on four fifths of all labelled documents and calibrate a threshold for each language on the rest."""
    count, share = labels.agg(F.count("label"), F.avg("label")).first()
    share = share or 0.0
    if share in (0, 1):
        return ConvolutionalNet.start(np.zeros(0, np.int32), min(max(share, floor), 1 - floor))
    texts = labelled_texts(docs, labels, count)
    net = ConvolutionalNet.start(common_words(texts), share)
    for turn in range(epochs):
        train_round(net, texts, turn)
    net.squares = net.squares[:0]
    kept = texts.where("share < 0")
    net.thresholds = best_thresholds(apply_net(net, kept.select("text", "lang", "label"), "lang string, label int"))
    return net


def apply_net(net: ConvolutionalNet, docs: DataFrame, others: str) -> DataFrame:
    """The ``score`` of each ``text``, the first column, behind the ``others``."""
    common = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([np.zeros(0)] + [common.value.score(part) for part in hashed_texts(batch.column(0))])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores)], names=[*batch.schema.names[1:], "score"])

    return docs.mapInArrow(score, f"{others}, score double")


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Each document's ``doc_id``, toxicity ``score`` and ``flagged``, by its language's threshold.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) and is used only where
    ``learn`` holds, an expression of ``doc_id``; all these labels train the
    network. NULL and empty texts get the score of a text without known words,
    repeated rows and NULL ids one row each. Languages without a threshold of
    their own use the common one.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where(learn & F.col("toxic").isin(0, 1))
    net = fit_net(docs, known)
    common = net.thresholds.get("", 0.5)
    limit = F.lit(common)
    if net.thresholds:
        limits = F.create_map(*[F.lit(x) for pair in net.thresholds.items() for x in pair])
        limit = F.coalesce(limits[F.coalesce("lang", F.lit(""))], limit)
    return (apply_net(net, docs.select("text", "doc_id", "lang"), f"doc_id {dict(docs.dtypes)['doc_id']}, lang string")
            .select("doc_id", "score", (F.col("score") >= limit).alias("flagged")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a network that learned from three quarters of the labels."""
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), fold(4) != 2)
    return scored.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "flagged")
