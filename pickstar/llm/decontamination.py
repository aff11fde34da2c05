"""Find copies of benchmark items in documents, also edited or paraphrased ones.

Word n-grams that a document shares with an item are seeds. Where a seed lies
in a document, the words around it are aligned with the item by the
Smith-Waterman recursion, and the score tells how much of the item is there in
order. Only passages whose words prove that the score stays too low are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickstar.llm.tables import read_table
from pickstar.llm.words import ALPHANUMERIC, find_words, hash_words, mix, prefix_sums, span_hash, text_slices
from pickstar.session import materialize

#: Words in a seed.
SEED = 3
#: Least part of an item that must be found for a document to count as contaminated.
LEAST_FOUND = 0.5
MATCH, MISMATCH, GAP = 1.0, 0.5, 0.5
#: Benchmark items that are looked for in one pass; more take more passes.
ITEMS_AT_ONCE = 50_000
#: Passages whose words are looked up together, and passages that are aligned together.
PASSAGES_AT_ONCE, ALIGNED_AT_ONCE = 4096, 128


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Best local alignment score of each item with its passage, one point for each matching word."""
    rows, columns = max(map(len, items)), max(map(len, passages))
    x = np.zeros((len(items), rows), np.uint64)
    y = np.ones((len(items), columns), np.uint64)  # padding never matches
    for k, (item, passage) in enumerate(zip(items, passages, strict=True)):
        x[k, :len(item)], y[k, :len(passage)] = item, passage
    drop = GAP * np.arange(columns)
    above, best = np.zeros((len(items), columns)), np.zeros(len(items))
    for i in range(rows):
        met = np.where(x[:, i, None] == y, MATCH, -MISMATCH)
        here = np.maximum(above - GAP, met)
        here[:, 1:] = np.maximum(here[:, 1:], above[:, :-1] + met[:, 1:])
        # A gap in the item costs the same for each word, so a running maximum finds the best one.
        above = np.maximum(np.maximum.accumulate(here + drop, axis=1) - drop, 0)
        best = np.maximum(best, above.max(1))
    return best


def _word_hashes(texts: list[str]) -> list[np.ndarray]:
    found = []
    for _, data, offsets in text_slices(pa.array(texts, pa.string())):
        start, end, row = find_words(data, offsets, ALPHANUMERIC)
        found += np.split(hash_words(data, start, end), np.searchsorted(row, np.arange(1, len(offsets) - 1)))
    return found


def _of_item(words: np.ndarray, item: np.ndarray) -> np.ndarray:
    """One number for each pair of a word and an item."""
    return mix(words + mix(item.astype(np.uint64) + np.uint64(1)))


def score_limits(words: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray, known: np.ndarray) -> np.ndarray:
    """A score that the alignment of each passage [low, high) with its item can't exceed.

    An aligned word of the passage gains a match at most if the item has the
    word, and costs a mismatch or a gap if not. The best run of words under
    these values bounds the score. ``known`` has the sorted words of all items.
    """
    size = high - low
    first = np.cumsum(size) - size
    passage = np.repeat(np.arange(len(size)), size)
    key = _of_item(words[np.arange(len(passage)) + (low - first)[passage]], item[passage])
    met = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key
    value = np.where(met, MATCH, -min(MISMATCH, GAP))
    # Every passage lies lower than all before it, so the running minimum starts anew with each.
    after = np.cumsum(value) - passage * (2.0 * MATCH * (len(value) + 1))
    return np.maximum.reduceat(after - np.minimum.accumulate(after - value), first)


def _aligned(docs: DataFrame, items: list[np.ndarray], grams: list[np.ndarray], least_found: float) -> DataFrame:
    """``doc_id``, ``item`` and ``found`` of the passages around seeds that hold at least ``least_found`` of an item."""
    seeds, seed_item = np.concatenate(grams), np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    hashes = np.unique(seeds)
    order = np.argsort(seeds, kind="stable")
    bounds = np.append(np.searchsorted(seeds[order], hashes), len(seeds))
    owner = seed_item[order]
    lengths = np.array([len(w) for w in items])
    known = np.unique(_of_item(np.concatenate(items), np.repeat(np.arange(len(items)), lengths)))
    # An alignment with more skipped words than this scores too low, so none that counts reaches further from its seed.
    reach = lengths + np.ceil(lengths * max(MATCH - least_found, 0) / GAP).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                start, end, row = find_words(data, offsets, ALPHANUMERIC)
                words = hash_words(data, start, end)
                at = np.arange(max(len(words) - SEED + 1, 0))
                grams = span_hash(prefix_sums(words), at, at + SEED)
                place = np.minimum(np.searchsorted(hashes, grams), len(hashes) - 1)
                hits = np.flatnonzero((hashes[place] == grams) & (row[at] == row[at + SEED - 1]))
                if not len(hits):
                    continue
                place = place[hits]
                times = bounds[place + 1] - bounds[place]
                hit = np.repeat(np.arange(len(hits)), times)
                item = owner[np.repeat(bounds[place] - (np.cumsum(times) - times), times) + np.arange(len(hit))]
                spot = hits[hit]
                order = np.lexsort((spot, item, row[spot]))
                item, spot = item[order], spot[order]
                new = np.append(True, (item[1:] != item[:-1]) | (row[spot[1:]] != row[spot[:-1]])
                                | (spot[1:] - spot[:-1] > lengths[item[1:]]))
                begin = np.flatnonzero(new)
                finish = np.append(begin[1:], len(item))
                text = row[spot[begin]]
                low = np.maximum(spot[begin] - reach[item[begin]], np.searchsorted(row, text))
                high = np.minimum(spot[finish - 1] + SEED + reach[item[begin]], np.searchsorted(row, text, side="right"))
                item = item[begin]
                limit = np.concatenate([score_limits(words, low[k:k + PASSAGES_AT_ONCE], high[k:k + PASSAGES_AT_ONCE],
                                                     item[k:k + PASSAGES_AT_ONCE], known)
                                        for k in range(0, len(item), PASSAGES_AT_ONCE)])
                keep = np.flatnonzero(limit / lengths[item] >= least_found)
                keep = keep[np.argsort((high - low)[keep], kind="stable")]
                found = np.zeros(len(keep))
                for k in range(0, len(keep), ALIGNED_AT_ONCE):
                    part = keep[k:k + ALIGNED_AT_ONCE]
                    found[k:k + ALIGNED_AT_ONCE] = align([items[i] for i in item[part]],
                                                         [words[a:b] for a, b in zip(low[part], high[part], strict=True)]
                                                         ) / lengths[item[part]]
                keep, found = keep[found >= least_found], found[found >= least_found]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + text[keep])), pa.array(item[keep]),
                                                  pa.array(found)], names=["doc_id", "item", "found"])

    return docs.mapInArrow(search, f"doc_id {dict(docs.dtypes)['doc_id']}, item long, found double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_found: float = LEAST_FOUND) -> DataFrame:
    """``doc_id``, ``item_id`` and ``found`` of every document that holds most of a benchmark item.

    ``found`` is the alignment score as a share of the item's words. ``docs``
    has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Case and punctuation don't matter. NULL and empty texts match nothing, nor
    do items of fewer than three words. Repeated rows are reported once. The
    benchmark passes through the driver in blocks of bounded size.
    """
    spark = docs.sparkSession
    source = docs.select("doc_id", F.lower("text").alias("text"))
    kind = dict(benchmark.dtypes)["item_id"]
    found = spark.createDataFrame([], f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {kind}, found double")
    items = benchmark.select("item_id", F.lower("text").alias("text")).where("text IS NOT NULL").distinct()
    passes = -(-items.count() // ITEMS_AT_ONCE)
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow()
        words = _word_hashes(block["text"].to_pylist())
        grams = [np.unique(span_hash(prefix_sums(w), np.arange(len(w) - SEED + 1), np.arange(SEED, len(w) + 1)))
                 if len(w) >= SEED else np.zeros(0, np.uint64) for w in words]
        if not sum(map(len, grams)):
            continue
        scored = _aligned(source, words, grams, least_found)
        names = spark.createDataFrame(pa.table({"item": pa.array(range(len(words))), "item_id": block["item_id"]}))
        found = found.unionAll(scored.join(names, "item").groupBy("doc_id", "item_id").agg(F.max("found").alias("found")))
    return found.groupBy("doc_id", "item_id").agg(F.max("found").alias("found"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without an id stay."""
    # Written first, so that Spark knows the size of the list and broadcasts it where it is small.
    leaking = materialize(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaking")
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
