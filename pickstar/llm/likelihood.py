"""Score texts by a language model that sums over all subword segmentations.

A given subword vocabulary spans a lattice over every word. Its scores weight
the paths, and a forward recursion in log space adds all of them up. The
scores are fitted to the corpus once, by the expected number of times that
each subword is used in its words. Whole words of the training texts are
further arcs of the lattice, weighted by their counts.

Texts fall into groups by their most frequent word, which tells languages
apart without labels; every group has scores of its own, and the probability
of the group belongs to the text's. A text may also prefer its own words: its
word frequencies are a draw around the model's, which is integrated out.

Word counts cover the whole corpus and never meet in one place: packed word
lists with their documents go to ranges of word hashes, and the summed parts
of each document's score come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickstar.llm.exchange import RUN, exchange, merged_batches, pack, range_borders, run_batch, unpack
from pickstar.llm.quality import fold
from pickstar.llm.tables import read_table
from pickstar.llm.words import find_words, hash_words, text_slices
from pickstar.session import materialize

#: Share of tokens that are expected to be words of the training texts.
KNOWN_SHARE = 0.88
#: Groups of texts, and the weight of all groups' word counts beside the own ones.
GROUPS, ALL_GROUPS = 16, 0.05
#: How firmly a text keeps to its group's word frequencies, in tokens.
FIRMNESS = 1000.0
#: Probability of spelling out a byte that no subword covers.
BYTE_SHARE = 1e-6
WORD_START = "▁"
START = 256
#: Bytes of text whose words are listed at one time; a listed word takes about ten times its own size.
TEXT_AT_ONCE = 8 << 20
#: Words up to this length are scored together, longer ones one by one.
LONG_WORD, WORDS_AT_ONCE = 48, 20_000
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Lattice:
    """A trie of subwords over bytes and a word-start symbol, with a weight where a subword ends."""

    def __init__(self, pieces: list[tuple[str, float]]):
        steps: dict[tuple[int, int], int] = {}
        share = [0.0]

        def node_of(symbols: list[int]) -> int:
            node = 0
            for symbol in symbols:
                if (node, symbol) not in steps:
                    steps[node, symbol] = len(share)
                    share.append(0.0)
                node = steps[node, symbol]
            return node

        for symbol in range(257):
            share[node_of([symbol])] += BYTE_SHARE
        for piece, score in pieces:
            body = piece.removeprefix(WORD_START)
            if WORD_START not in body and not any("A" <= c <= "Z" or c in " \t\n\r\v\f" for c in body):
                # Scores of merge ranks fall by one with each rank; frequencies fall with the rank's inverse.
                share[node_of([START] * (body != piece) + list(body.encode()))] += 1 / (10 - score)
        used = sorted({s for _, s in steps})
        self.column = np.zeros(257, np.int32)
        self.column[used] = np.arange(len(used))
        self.next = np.zeros((len(share), len(used)), np.int32)
        for (node, symbol), target in steps.items():
            self.next[node, self.column[symbol]] = target
        self.nodes = len(share)
        self.prior = np.array(share) / sum(share)
        self.fit(np.zeros((GROUPS, self.nodes)))

    def fit(self, used: np.ndarray) -> None:
        """Set each group's subword probabilities from how often subwords were used, starting from the vocabulary's."""
        every = self.prior + used.sum(0)
        share = every / every.sum() * 100 + used
        with np.errstate(divide="ignore"):
            self.weight = np.log(share / share.sum(1, keepdims=True))

    def _together(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray,
                  times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        order = np.argsort(-length, kind="stable")
        start, size, group = start[order], length[order] + 1, group[order]
        count = times is not None
        longest = int(size[0])
        at = np.minimum(start[:, None] + np.arange(longest - 1), len(data) - 1)
        symbols = np.concatenate([np.full((len(start), 1), self.column[START]), self.column[data[at]]], axis=1)
        alive = [int(np.searchsorted(-size, -k)) for k in range(longest + 1)]
        forward = np.full((len(start), longest + 1), -np.inf)
        forward[:, 0] = 0
        arcs = []
        for first in range(longest):
            rows = np.arange(alive[first])
            node = self.next[0, symbols[rows, first]]
            for last in range(first, longest):
                weight = self.weight[group[rows], node]
                ends = np.flatnonzero(weight > -np.inf)
                if len(ends):
                    to, w = rows[ends], weight[ends]
                    forward[to, last + 1] = np.logaddexp(forward[to, last + 1], forward[to, first] + w)
                    if count:
                        arcs.append((first, last + 1, to, node[ends], w))
                going = int(np.searchsorted(rows, alive[last + 1]))
                node = self.next[node[:going], symbols[rows[:going], min(last + 1, longest - 1)]]
                keep = np.flatnonzero(node)
                rows, node = rows[keep], node[keep]
                if not len(rows):
                    break
        total = forward[np.arange(len(start)), size]
        used = None
        if count:
            backward = np.full_like(forward, -np.inf)
            backward[np.arange(len(start)), size] = 0
            used, times = np.zeros(self.weight.size), times[order]
            for first, end, rows, node, w in reversed(arcs):
                path = w + backward[rows, end]
                backward[rows, first] = np.logaddexp(backward[rows, first], path)
                used += np.bincount(group[rows] * self.nodes + node, times[rows] * np.exp(forward[rows, first] + path - total[rows]),
                                    minlength=len(used))
        found = np.empty(len(start))
        found[order] = total
        return found, used

    def _alone(self, word: bytes, group: int) -> float:
        weight = self.weight[group]
        symbols = [int(self.column[START]), *self.column[np.frombuffer(word, np.uint8)].tolist()]
        forward = [0.0] + [-np.inf] * len(symbols)
        for first in range(len(symbols)):
            node = 0
            for last in range(first, len(symbols)):
                node = int(self.next[node, symbols[last]])
                if not node:
                    break
                forward[last + 1] = float(np.logaddexp(forward[last + 1], forward[first] + weight[node]))
        return forward[-1]

    def score(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Log probability of each word in its group."""
        found = np.empty(len(start))
        for part in _alike(length):
            found[part] = self._together(data, start[part], length[part], group[part])[0]
        for k in np.flatnonzero(length > LONG_WORD).tolist():
            found[k] = self._alone(data[start[k]:start[k] + length[k]].tobytes(), int(group[k]))
        return found

    def count(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected number of times that each group's words use each subword, if each word occurs so many ``times``.

        Long words count in pieces of ``LONG_WORD`` bytes, which keeps the work in proportion to their length.
        """
        pieces = np.maximum(-(-length // LONG_WORD), 1)
        word = np.repeat(np.arange(len(length)), pieces)
        skipped = (np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * LONG_WORD
        start, length, group, times = start[word] + skipped, np.minimum(length[word] - skipped, LONG_WORD), group[word], times[word]
        return sum((self._together(data, start[part], length[part], group[part], times[part])[1] for part in _alike(length)),
                   np.zeros(self.weight.size))


def _alike(length: np.ndarray) -> Iterator[np.ndarray]:
    """Words of about the same length, some thousands at a time, without the very long ones."""
    order = np.argsort(length, kind="stable")[:int((length <= LONG_WORD).sum())]
    for at in range(0, len(order), WORDS_AT_ONCE):
        yield order[at:at + WORDS_AT_ONCE]


@lru_cache(maxsize=1)
def load_lattice(vocabulary: bytes) -> Lattice:
    """Build once in each Python process from the content of a sentencepiece model file."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return Lattice([(pieces.id_to_piece(i), pieces.get_score(i)) for i in range(pieces.get_piece_size())
                    if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.get_score(i) < -1e8)])


@dataclass
class Words:
    """Distinct (word, group) pairs of a table by word hash, their places in ``data``, and the rows that have them.

    ``first`` tells where the rows of each pair start in ``row`` and ``often``.
    """

    word: np.ndarray
    group: np.ndarray
    start: np.ndarray
    length: np.ndarray
    first: np.ndarray
    row: np.ndarray
    often: np.ndarray
    data: np.ndarray
    row_group: np.ndarray


def _words(table: pa.Table) -> Words:
    parts, texts, base, n = [], [], 0, table.num_rows
    for first, data, offsets in text_slices(table["text"]):
        start, end, row = find_words(data, offsets)
        small = np.int32 if base + len(data) < 1 << 31 else np.int64
        parts.append((hash_words(data, start, end), (row + first).astype(np.int32), (start + base).astype(small),
                      (end - start).astype(np.int32)))
        texts.append(_LOWER[data])
        base += len(data)
    word, row, start, length = (np.concatenate(x) for x in zip(*parts, strict=True))
    parts.clear()
    order = np.lexsort((row, word))
    word, row = word[order], row[order]
    at = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (row[1:] != row[:-1]))[:len(word)])
    often = np.diff(np.append(at, len(word)))
    word, row, start, length = word[at], row[at], start[order[at]], length[order[at]]
    most, top = np.zeros(n, np.int64), np.full(n, np.iinfo(np.uint64).max, np.uint64)
    np.maximum.at(most, row, often)
    leads = often == most[row]
    np.minimum.at(top, row[leads], word[leads])
    row_group = (top % np.uint64(GROUPS)).astype(np.int64)
    new_word = np.append(True, word[1:] != word[:-1])[:len(word)]
    pair = np.cumsum(new_word) * GROUPS + row_group[row]
    order = np.argsort(pair, kind="stable")
    pair, word, row, often, start, length = (x[order] for x in (pair, word, row, often, start, length))
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
    return Words(word[first], pair[first] % GROUPS, start[first], length[first], first, row, often,
                 np.concatenate(texts), row_group)


def _bounded_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of about ``TEXT_AT_ONCE`` bytes of text; one batch may hold several times as much."""
    for table in merged_batches(batches, TEXT_AT_ONCE):
        size = pc.fill_null(pc.binary_length(table["text"]), 0).to_numpy().astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(size) // TEXT_AT_ONCE)) + 1
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(size)]):
            if first < last:
                yield table.slice(first, last - first)


def fit_subwords(docs: DataFrame, vocabulary: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected use of each subword in all words, and numbers of words and texts, of each group of training texts.

    ``docs`` has ``text`` and ``learn``. The sums are taken in Spark; their
    number is bounded by the vocabulary.
    """
    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = load_lattice(vocabulary)
        lattice.fit(np.zeros((GROUPS, lattice.nodes)))  # an earlier task of this process may have fitted it
        total = np.zeros((lattice.nodes + 2) * GROUPS)
        for table in _bounded_tables(batches):
            w = _words(table)
            times = np.add.reduceat(w.often, w.first) if len(w.first) else w.first
            total += np.concatenate([lattice.count(w.data, w.start, w.length, w.group, times),
                                     np.bincount(w.row_group[w.row], w.often, GROUPS),
                                     np.bincount(w.row_group, minlength=GROUPS)])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["cell", "value"])

    sums = (docs.where("learn").select("text").mapInArrow(use, "cell long, value double")
            .groupBy("cell").agg(F.sum("value").alias("value")).toArrow())
    nodes = load_lattice(vocabulary).nodes
    total = np.zeros((nodes + 2) * GROUPS)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    used, words, texts = np.split(total, [nodes * GROUPS, (nodes + 1) * GROUPS])
    return used.reshape(GROUPS, nodes).astype(np.float32), words, texts


def rising_log(base: np.ndarray, times: np.ndarray) -> np.ndarray:
    """log(base * (base + 1) * ... * (base + times - 1))."""
    few = np.minimum(times, 16)
    found = np.log(base)
    for k in range(1, 16):
        more = few > k
        found[more] += np.log(base[more] + k)
    many = np.flatnonzero(times > 16)
    for x, shift in ((base[many] + times[many], 1), (base[many] + 16, -1)):  # Stirling's series, exact to 1e-9 here
        found[many] += shift * ((x - 0.5) * np.log(x) - x + 1 / (12 * x) - 1 / (360 * x ** 3))
    return found


def text_likelihood(docs: DataFrame, vocabulary: bytes, learn: Column) -> DataFrame:
    """Log10 probabilities of each whole text under a word-count model and under the subword lattice.

    ``vocabulary`` is the content of a sentencepiece model file; ``learn`` tells
    which rows the counts and subword scores come from. Returns ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (word counts plus one) and ``score``. NULL
    and empty texts are an end alone; repeated rows and NULL ids give rows of
    their own. Without training rows, no word is known.
    """
    spark = docs.sparkSession
    source = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    used, group_words, group_texts = fit_subwords(source, vocabulary)
    texts = int(group_texts.sum())
    tokens = int(group_words.sum()) + texts
    group_tokens = np.maximum(group_words + group_texts, 1)
    group_chance = np.log((group_texts + 1) / (texts + GROUPS))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fitted = spark.sparkContext.broadcast(used)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = load_lattice(vocabulary)
        lattice.fit(fitted.value)
        for k, table in enumerate(_bounded_tables(batches)):
            task = TaskContext.get().partitionId()
            number = np.array([task << 32 | k])
            w = _words(table)
            spelled = lattice.score(w.data, w.start, w.length, w.group).astype(np.float32)
            learns = table["learn"].to_numpy()
            seen = np.add.reduceat(w.often * learns[w.row], w.first) if len(w.first) else w.first
            cuts, pairs = range_borders(w.word, buckets), np.append(w.first, len(w.row))
            small = np.uint16 if table.num_rows < 1 << 16 else np.uint32
            runs = []
            for b in range(buckets):
                mine, rows = slice(cuts[b], cuts[b + 1]), slice(pairs[cuts[b]], pairs[cuts[b + 1]])
                if cuts[b] < cuts[b + 1]:
                    often = w.often[rows]
                    runs.append((b, pack(number, w.word[mine], w.group[mine].astype(np.uint8), seen[mine].astype(np.uint32),
                                         spelled[mine], np.diff(pairs[cuts[b]:cuts[b + 1] + 1]).astype(np.uint32),
                                         w.row[rows].astype(small),
                                         often.astype(np.uint8 if often.max() < 256 else np.uint32))))
            ids = table["doc_id"].combine_chunks()
            # Documents go to as many buckets as words do, below zero.
            documents = pack(number, ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False),
                             np.bincount(w.row, w.often, table.num_rows), group_chance[w.row_group])
            runs.append((-1 - (task + k) % buckets, documents))
            yield run_batch(runs)

    def count(runs: list[bytes]) -> pa.Table:
        parts = [unpack(r) for r in runs]
        if len(parts[0]) == 5:  # the documents themselves
            return pa.table({"home": [int(p[0][0]) for p in parts], "distinct": [0] * len(parts), "run": runs})
        known, at = np.unique(np.concatenate([p[1] for p in parts]), return_inverse=True)
        group = np.concatenate([p[2] for p in parts]).astype(np.int64)
        counts = np.bincount(at * GROUPS + group, np.concatenate([p[3] for p in parts]), len(known) * GROUPS)
        own, every = counts[at * GROUPS + group], counts.reshape(-1, GROUPS).sum(1)
        share = (1 - ALL_GROUPS) * own / group_tokens[group] + ALL_GROUPS * every[at] / max(tokens, 1)
        spelled = np.exp(np.concatenate([p[4] for p in parts]).astype(float))
        chance = np.maximum(FIRMNESS * (KNOWN_SHARE * share + (1 - KNOWN_SHARE) * spelled), 1e-290)
        out, begin = [], 0
        for number, word, _, _, _, spread, row, often in parts:
            mine = slice(begin, begin + len(word))
            begin += len(word)
            often, seen = often.astype(np.int64), np.repeat(every[at[mine]], spread)
            rows, at_row = np.unique(row, return_inverse=True)
            sums = [np.bincount(at_row, x, len(rows)) for x in (
                often * np.log10(seen + 1), often * (seen > 0), rising_log(np.repeat(chance[mine], spread), often))]
            out.append((int(number[0]), pack(rows, sums[0], sums[1].astype(np.uint32), sums[2].astype(np.float32))))
        return pa.table({"home": [n for n, _ in out], "distinct": [int((every > 0).sum())] + [0] * (len(out) - 1),
                         "run": [r for _, r in out]})

    def gather(runs: list[bytes]) -> pa.Table:
        parts = [unpack(r) for r in runs]
        _, ids, given, size, chance = next(p for p in parts if len(p) == 5)
        sums = np.stack([np.zeros(len(ids)), np.zeros(len(ids)), chance])
        for rows, *values in (p for p in parts if len(p) == 4):
            sums[:, rows] += values
        return pa.table([pa.array(ids, mask=~given), pa.array(size.astype(np.int64)), pa.array(sums[1].astype(np.int64)),
                         pa.array(sums[0]), pa.array(sums[2])], names=["doc_id", "words", "known", "counted", "own"])

    kind = dict(docs.dtypes)["doc_id"]
    sent = materialize(exchange(source.mapInArrow(send, RUN), count, "home long, distinct long, run binary"), "word-counts")
    distinct = (sent.agg(F.sum("distinct")).first()[0] or 0) + (texts > 0)
    parts = exchange(sent.select(F.col("home").alias("bucket"), "run"), gather,
                     f"doc_id {kind}, words long, known long, counted double, own double")
    end_chance = KNOWN_SHARE * texts / max(tokens, 1) + (1 - KNOWN_SHARE) * 1e-3
    n = F.col("words") + 1
    # log of FIRMNESS * (FIRMNESS + 1) * ... for all tokens, by Stirling's series.
    series = lambda x: (x - 0.5) * F.log(x) - x + 1 / (12 * x)
    drawn = series(n + FIRMNESS) - series(F.lit(FIRMNESS))
    return parts.select(
        "doc_id", n.alias("n_tokens"), (F.col("known") + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + float(np.log10(texts + 1)) - n * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        ((F.col("own") + float(np.log(FIRMNESS * end_chance)) - drawn) / float(np.log(10))).alias("score"))


def document_likelihood(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Likelihood of every document under models that learned from six sevenths of them."""
    import os

    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocabulary = file.read()
    scored = text_likelihood(read_table(spark, folder, "documents"), vocabulary, fold(7) != 2)
    return scored.select("doc_id", F.coalesce(fold(7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
