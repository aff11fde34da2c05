"""Exact similarity join of documents on their word shingles, by partition and pigeonhole.

Documents of similar size cut the universe of shingles into the same segments.
Two documents that are similar enough differ in few shingles, so of enough
segments at least one must agree: entirely, or but for one shingle where small
documents index their segments with every one-shingle deletion. Documents that
meet in a segment are candidates, and their texts decide.

Documents with equal shingle sets count as one class throughout. Candidates
whose coarse histograms allow a link form clusters, and each set travels once,
to its cluster. There, sets are compared exactly until all that remain untested
are already connected, so a group of copies costs few comparisons and returns
one link for each member, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickstar.llm.exchange import RUN, bucket_count, exchange, merged_batches, pack, range_borders, run_batch, unpack
from pickstar.llm.tables import likely_matches, read_table
from pickstar.llm.words import mix, shingles, text_slices
from pickstar.operators.graph import connected_components
from pickstar.session import frees_intermediates, materialize

#: Least similarity in percent: 100 * intersection >= SIMILAR * union.
SIMILAR = 80
#: Each size band reaches this many times as far as it starts.
BAND = 1.5
#: Least cells of the histogram that bounds the difference of two sets from below, and most shingles for each cell.
CELLS, SHINGLES_IN_CELL = 128, 8
#: Classes that meet in a segment are paired directly up to this number; larger groups are crowds.
FEW = 8
#: Sets of a crowd whose histograms are compared at one time, and sets that one task receives, about.
BLOCK, SETS_IN_TASK = 4096, 1 << 16
#: Shingles of a cluster that are compared at one time, about; larger clusters are dealt to several blocks.
BLOCK_SHINGLES = 2_000_000
#: Sets of a divided cluster that each of its blocks receives, so that the blocks' groups of copies are joined.
PIVOTS = 4
#: Sets of up to this many shingles can only be similar to equal ones.
TINY = 3
#: Guess of the share of shingles that other documents have too, and the cost of a needless candidate.
COMMON, CANDIDATE_COST = 0.2, 1000


def most_difference(size: int | np.ndarray) -> int | np.ndarray:
    """Most shingles in which a document of ``size`` can differ from a similar one, at most 1/0.8 times as large."""
    return size * (10_000 - SIMILAR * SIMILAR) // (SIMILAR * (100 + SIMILAR))


@lru_cache(maxsize=1000)
def band_plan(band: int) -> tuple[int, bool]:
    """Number of segments of a size band, and whether they are indexed with one-shingle deletions.

    An exact segment is worth one difference and costs one key. A segment with
    deletions is worth two and costs a key for each shingle, but holds twice
    as many, so that unrelated documents seldom agree in it.
    """
    largest = int(BAND ** (band + 1)) + 1
    needed = most_difference(largest) + 1
    exact, double = largest / needed, 2 * largest / needed
    cost = needed * (1 + CANDIDATE_COST * COMMON ** exact)
    cost_deletions = needed / 2 * (double + 1) * (1 + CANDIDATE_COST * COMMON ** (double - 1))
    if cost_deletions < cost:
        return -(-needed // 2), True
    return needed + needed // 7 + 2, False


def segment_keys(row: np.ndarray, shingle: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and their rows for sets given by ``row`` and ``shingle``, sorted by both."""
    keys, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    own = np.floor(np.log(np.maximum(size, 1)) / np.log(BAND) + 1e-9).astype(int)
    values = mix(shingle)
    for up in (0, 1):
        # The larger document's band decides; the smaller one may lie in the band below.
        reaches = (size > TINY) & ((up == 0) | (size * 100 >= SIMILAR * np.floor(BAND ** (own + 1)).astype(int) - 100))
        bands = own + up
        for band in np.unique(bands[reaches]).tolist():
            mine = reaches & (bands == band)
            segments, deletions = band_plan(band)
            at = np.flatnonzero(mine[row])
            r, v = row[at], values[at]
            segment = ((shingle[at] >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.append(True, (r[1:] != r[:-1]) | (segment[1:] != segment[:-1])))
            total = np.add.reduceat(v, first)
            seg_row, seg = r[first], segment[first]
            salt = mix(np.uint64(band << 32) + seg.astype(np.uint64))
            need = most_difference(size) + 1
            if deletions:
                length = np.diff(np.append(first, len(r)))
                keys += [mix(total + salt), mix(np.repeat(total + salt, length) - v)]
                rows += [seg_row, r]
                scarce = np.flatnonzero(mine)
            else:
                # The first segments that hold anything are enough; it takes one more than can differ.
                start = np.flatnonzero(np.append(True, seg_row[1:] != seg_row[:-1]))
                count = np.diff(np.append(start, len(seg_row)))
                rank = np.arange(len(seg_row)) - np.repeat(start, count)
                used = rank < need[seg_row]
                keys.append(mix((total + salt)[used]))
                rows.append(seg_row[used])
                scarce = seg_row[start][count < need[seg_row[start]]]
            if len(scarce):  # too few segments with shingles: the empty ones have to count as well
                held = np.zeros((len(size), segments), bool)
                held[seg_row, seg] = True
                which, empty = np.nonzero(~held[scarce])
                keys.append(mix(mix(np.uint64(band << 32) + empty.astype(np.uint64))))
                rows.append(scarce[which])
    return np.concatenate(keys), np.concatenate(rows)


def set_numbers(shingle: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One number for each set, given by its shingles and their count; equal sets have equal numbers."""
    ends = np.concatenate([[0], np.cumsum(size)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingle + np.uint64(1)), dtype=np.uint64)])
    return mix(sums[ends[1:]] - sums[ends[:-1]] + size.astype(np.uint64))


def cell_counts(size: np.ndarray) -> np.ndarray:
    """Cells of each set's histogram, a power of two; with fewer, large sets would all look alike."""
    steps = np.ceil(np.log2(np.maximum(size / (CELLS * SHINGLES_IN_CELL), 1)))
    return CELLS << steps.astype(np.int64)


def _spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All places of the spans that begin at ``start``, one after the other."""
    return np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())


def _index(docs: DataFrame, buckets: int) -> DataFrame:
    """Runs of segment keys with the sets that have them, and of documents with their set's number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in merged_batches(batches):
            parts: list[list[np.ndarray]] = []
            for first, data, offsets in text_slices(table["text"]):
                n = len(offsets) - 1
                row, shingle = shingles(data, offsets)
                size = np.bincount(row, minlength=n)
                number = set_numbers(shingle, size)
                width = cell_counts(size)
                cell = (shingle & (width[row] - 1).astype(np.uint64)).astype(np.int64) + (np.cumsum(width) - width)[row]
                keys, rows = segment_keys(row, shingle, size)
                parts.append([keys, number[rows], number, size, np.bincount(cell, minlength=width.sum()).astype(np.uint8),
                              np.arange(first, first + n)])
            keys, owners, number, size, cells, at = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((owners, keys))
            keys, owners = keys[order], owners[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]))[:len(keys)]
            keys, owners = keys[new], owners[new]
            known, owner_at = np.unique(owners, return_inverse=True)
            width = cell_counts(size)
            cell_start = np.cumsum(width) - width
            ids, order = table["doc_id"].combine_chunks(), np.argsort(number)
            given = ids.is_valid().to_numpy(zero_copy_only=False)
            ids = ids.fill_null(0).to_numpy()
            cuts, doc_cuts = range_borders(keys, buckets), range_borders(number[order], buckets)
            runs = []
            for b in range(buckets):
                mine = slice(cuts[b], cuts[b + 1])
                local, index = np.unique(owner_at[mine], return_inverse=True)
                small = np.uint16 if len(local) < 1 << 16 else np.uint32
                d = order[doc_cuts[b]:doc_cuts[b + 1]]
                if len(local) or len(d):
                    runs.append((b, pack(keys[mine], index.astype(small), known[local],
                                         ids[at[d]], given[at[d]], number[d], size[d].astype(np.int32),
                                         cells[_spans(cell_start[d], width[d])])))
            yield run_batch(runs)

    return docs.mapInArrow(run, RUN)


def _meet(runs: list[bytes]) -> pa.Table:
    """The documents of a bucket, the distinct pairs of sets that share a key, and the members of its crowds."""
    parts = [unpack(r) for r in runs]
    keys = np.concatenate([p[0] for p in parts])
    sets = np.concatenate([p[2][p[1]] for p in parts])
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))[:len(keys)]
    keys, sets = keys[new], sets[new].view(np.int64)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    count = np.diff(np.append(first, len(keys)))
    pairs = [np.zeros((0, 2), np.int64)]
    for n in range(2, FEW + 1):
        at = first[count == n]
        pairs += [np.column_stack([sets[at + i], sets[at + j]]) for i in range(n) for j in range(i + 1, n)]
    pairs = np.unique(np.concatenate(pairs), axis=0)
    # Copies share many keys, so that the same members meet again and again; each crowd counts once.
    crowds = {}
    for at, n in zip(first[count > FEW].tolist(), count[count > FEW].tolist(), strict=True):
        members = sets[at:at + n]
        crowds.setdefault(int(mix(mix(members.view(np.uint64)).sum(keepdims=True)).view(np.int64)[0]), members)
    sizes = np.array([len(m) for m in crowds.values()], np.int64)
    ids, given, number, size, cells = (np.concatenate([p[k] for p in parts]) for k in range(3, 8))
    n, m, crowded = len(ids), len(pairs), int(sizes.sum())
    borders = np.concatenate([[0], np.cumsum(cell_counts(size))])
    cells = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(borders), pa.py_buffer(cells)]).cast(pa.binary())

    def column(kind: pa.DataType, documents=None, of_pairs=None, of_crowds=None) -> pa.ChunkedArray:
        values = zip((documents, of_pairs, of_crowds), (n, m, crowded), strict=True)
        return pa.chunked_array([pa.nulls(length, kind) if v is None else pa.array(v, kind) if isinstance(v, np.ndarray) else v
                                 for v, length in values], kind)

    return pa.table({
        "doc_id": column(pa.int64(), pa.array(ids, pa.int64(), mask=~given)),
        "set_id": column(pa.int64(), number.view(np.int64), pairs[:, 0], np.concatenate([sets[:0], *crowds.values()])),
        "n_shingles": column(pa.int32(), size), "cells": column(pa.binary(), cells),
        "partner": column(pa.int64(), None, pairs[:, 1]),
        "crowd": column(pa.int64(), None, None, np.repeat(np.array(list(crowds), np.int64), sizes)),
        "members": column(pa.int64(), None, None, np.repeat(sizes, sizes))})


def _histograms(column: pa.ChunkedArray | pa.Array, cells: int) -> np.ndarray:
    """One row of ``cells`` numbers for each histogram; those with more cells are folded."""
    length, found = pc.binary_length(column).to_numpy(), np.empty((len(column), cells), np.uint8)
    for size in np.unique(length).tolist():
        rows = np.flatnonzero(length == size)
        parts = np.frombuffer(b"".join(column.take(pa.array(rows)).to_pylist()), np.uint8)
        found[rows] = parts.reshape(len(rows), size // cells, cells).sum(1, dtype=np.uint8)
    return found


def _can_match(n: np.ndarray, x: np.ndarray, m: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether sets with ``n`` and ``m`` shingles and histograms ``x`` and ``y`` may be similar."""
    apart = np.abs((x - y).view(np.int8).astype(np.int16)).sum(1)
    return (apart * (100 + SIMILAR) <= (n + m) * (100 - SIMILAR)) & (np.minimum(n, m) * 100 >= np.maximum(n, m) * SIMILAR)


def _possible_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs of sets (u, v) whose sizes and histograms allow them to be similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = pc.min_element_wise(pc.binary_length(batch.column(4)), pc.binary_length(batch.column(5))).to_numpy()
            for count in np.unique(cells).tolist():
                part = batch.take(pa.array(np.flatnonzero(cells == count)))
                n, m = (part.column(k).to_numpy().astype(np.int64) for k in (2, 3))
                x, y = (_histograms(part.column(k), count) for k in (4, 5))
                yield part.select(["u", "v"]).filter(pa.array(_can_match(n, x, m, y)))

    ends = classes.select("set_id", "n_shingles", "cells")
    alike = F.least("n", "m") * 100 >= F.greatest("n", "m") * SIMILAR
    both = pairs.distinct().join(ends.toDF("u", "n", "x"), "u").join(ends.toDF("v", "m", "y"), "v").where(alike)
    return both.select("u", "v", "n", "m", "x", "y").mapInArrow(run, "u long, v long")


def _groups(table: pa.Table, by: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal values of ``by``."""
    table = table.sort_by([(name, "ascending") for name in by])
    keys = [table[name].to_numpy() for name in by]
    new = np.zeros(max(len(table) - 1, 0), bool)
    for key in keys:
        new |= key[1:] != key[:-1]
    borders = [0, *(np.flatnonzero(new) + 1).tolist(), len(table)]
    for first, last in zip(borders, borders[1:]):
        yield table.slice(first, last - first)


def _connect_crowds(table: pa.Table) -> pa.Table:
    """Pairs that connect all sets of a crowd, or of two blocks of one, that may be similar; fewer than there are sets."""
    u, v = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for crowd in _groups(table, ["crowd", "low", "high"]):
        sets, size = crowd["set_id"].to_numpy(), crowd["n_shingles"].to_numpy().astype(np.int64)
        # One key holds sets of similar size, so hardly any detail is lost.
        cells = _histograms(crowd["cells"], pc.min(pc.binary_length(crowd["cells"])).as_py())
        left, reached = np.arange(1, len(sets)), [0]
        while len(left):
            if not reached:
                reached, left = [int(left[0])], left[1:]
            i = reached.pop()
            near = _can_match(size[i], cells[i], size[left], cells[left])
            u.append(np.full(int(near.sum()), sets[i]))
            v.append(sets[left[near]])
            reached += left[near].tolist()
            left = left[~near]
    return pa.table({"u": np.concatenate(u), "v": np.concatenate(v)})


def connect_similar(shingle: np.ndarray, start: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The component of each set: equal numbers for all sets which similar pairs connect.

    Set i holds ``shingle[start[i]:start[i + 1]]`` and is already connected
    with those of the same ``label``. Each step compares one set with all
    others. Sets of the largest component need no step: whatever could link
    them to another component is itself outside and gets its own.
    """
    size = np.diff(start)
    known, at = np.unique(shingle, return_inverse=True)
    label = np.unique(label, return_inverse=True)[1]
    untested = np.ones(len(size), bool)
    while True:
        outside = np.flatnonzero(untested & (label != np.bincount(label).argmax()))
        if not len(outside):
            return label
        i = int(outside[0])
        untested[i] = False
        held = np.zeros(len(known), bool)
        held[at[start[i]:start[i + 1]]] = True
        shared = np.add.reduceat(held[at], start[:-1], dtype=np.int64)
        near = 100 * shared >= SIMILAR * (size + size[i] - shared)
        label[np.isin(label, label[near])] = label[i]


def _connect_clusters(table: pa.Table) -> pa.Table:
    """Each set (u) that is connected with others of its cluster and block, and one set (v) for its whole component."""
    u, v = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for cluster in _groups(table, ["cluster", "block", "part"]):
        sets, label = cluster["set_id"].to_numpy(), cluster["component"].to_numpy()
        values, sizes, numbers = [], [], []
        for _, data, offsets in text_slices(cluster["text"]):
            row, shingle = shingles(data, offsets)
            size = np.bincount(row, minlength=len(offsets) - 1)
            values.append(shingle)
            sizes.append(size)
            numbers.append(set_numbers(shingle, size))
        size = np.concatenate(sizes)
        # Another text under the same id isn't the set that was asked for.
        right = np.concatenate(numbers).view(np.int64) == sets
        shingle = np.concatenate(values)[np.repeat(right, size)]
        sets, label, size = sets[right], label[right], size[right]
        if len(sets) > 1:
            found = connect_similar(shingle, np.concatenate([[0], np.cumsum(size)]), label)
            _, first, component, count = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
            u.append(sets[count[component] > 1])
            v.append(sets[first[component]][count[component] > 1])
    return pa.table({"u": np.concatenate(u), "v": np.concatenate(v)})


def _bundles(spark: SparkSession, rows: int) -> int:
    """Groups that many small groups are bundled into, so that all tasks have work and none has too much."""
    return max(bucket_count(spark), -(-rows // SETS_IN_TASK))


def _possible_in_crowds(crowds: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of sets (u, v) that connect all sets of a crowd which may be similar. Large crowds are compared block by block."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (crowds.distinct().withColumn("blocks", F.ceil(F.col("members") / BLOCK))
             .withColumns({"block": F.pmod(F.xxhash64("set_id"), "blocks"), "other": other})
             .where("blocks = 1 OR block != other")
             .select("set_id", "crowd", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .withColumn("bundle", F.pmod(F.xxhash64("crowd", "low", "high"), F.lit(_bundles(crowds.sparkSession, crowds.count())))))
    return (dealt.join(classes.select("set_id", "n_shingles", "cells"), "set_id").groupBy("bundle")
            .applyInArrow(_connect_crowds, "u long, v long"))


def _compare(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Sets (u) of each (cluster, block, part) with the set (v) that stands for their component; ``owner`` has a set's text."""
    members = materialize(members.select("owner", "set_id", "cluster", "block", "part", "component"), "cluster-members")
    count = members.count()
    bundle = F.pmod(F.xxhash64("cluster", "block", "part"), F.lit(_bundles(docs.sparkSession, count)))
    texts = likely_matches(docs.withColumnRenamed("doc_id", "owner"), "owner", members, count)
    texts = members.join(texts, "owner").withColumn("bundle", bundle).drop("owner")
    return materialize(texts.groupBy("bundle").applyInArrow(_connect_clusters, "u long, v long"), "links")


def _similar_sets(possible: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``set_id`` and ``component`` of the sets that similar pairs connect with others."""
    clusters = connected_components(possible).select(F.col("id").alias("set_id"), F.col("component").alias("cluster"))
    sized = clusters.join(classes.select("set_id", F.col("u").alias("owner"), "n_shingles"), "set_id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    dealt = materialize(sized.join(blocks, "cluster").withColumns({
        "block": F.pmod(F.xxhash64("set_id"), "blocks"), "part": F.lit(0), "component": F.col("set_id")}), "clusters")
    divided, every_block = dealt.where("blocks > 1"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    if divided.isEmpty():
        return _compare(dealt, docs).select(F.col("u").alias("set_id"), F.col("v").alias("component"))
    # A few sets go to all blocks of their cluster and join the groups of copies there.
    first = Window.partitionBy("cluster").orderBy(F.xxhash64("set_id", F.lit(1)))
    pivots = (divided.withColumn("place", F.row_number().over(first)).where(F.col("place") <= PIVOTS).drop("place")
              .withColumn("other", every_block).where("other != block").withColumn("block", F.col("other")).drop("other"))
    links = _compare(dealt.unionAll(pivots.select(dealt.columns)), docs)
    # What stays outside its cluster's largest component is compared with the cluster's other blocks.
    known = connected_components(links).select(F.col("id").alias("set_id"), F.col("component").alias("found"))
    labelled = materialize(divided.join(known, "set_id", "left").withColumn("component", F.coalesce("found", "set_id")).drop("found"),
                           "divided-clusters")
    largest = (labelled.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("cluster").agg(F.max_by("component", "n").alias("largest")))
    outside = materialize(labelled.join(largest, "cluster").where("component != largest").drop("largest"), "outside")
    parts = outside.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    asking = (outside.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
              .withColumn("other", every_block).where("other != block").withColumn("block", F.col("other")))
    asked = labelled.join(parts, "cluster").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    links = links.unionAll(_compare(asked.select(dealt.columns).unionAll(asking.select(dealt.columns)), docs))
    return connected_components(links).select(F.col("id").alias("set_id"), "component")


@frees_intermediates
def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are left
    alone. A component holds all documents that similar pairs connect, and its
    id is its smallest ``doc_id``. NULL and empty texts have no shingles and
    are components of their own, as are rows with a NULL id, whose component
    is NULL. Repeated rows are returned each, in one component.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    stored = materialize(exchange(_index(source, bucket_count(docs.sparkSession)), _meet,
                                  "doc_id long, set_id long, n_shingles int, cells binary, partner long, crowd long, members long"),
                         "segments")
    every = stored.where("n_shingles IS NOT NULL").select("doc_id", "set_id", F.col("n_shingles").cast("long").alias("n_shingles"), "cells")
    some = every.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(some.groupBy("set_id").agg(F.min("doc_id").alias("u"), F.first("n_shingles").alias("n_shingles"),
                                                     F.first("cells").alias("cells")), "sets")
    pairs = stored.where("partner IS NOT NULL").select(F.col("set_id").alias("u"), F.col("partner").alias("v"))
    crowds = stored.where("crowd IS NOT NULL").select("set_id", "crowd", "members")
    possible = _possible_pairs(pairs, classes).unionAll(_possible_in_crowds(crowds, classes))
    linked = materialize(_similar_sets(possible, classes, source).join(classes.select("set_id", "u"), "set_id"), "linked-sets")
    smallest = linked.groupBy("component").agg(F.min("u").alias("component_id"))
    named = (classes.select("set_id", "u").join(linked.join(smallest, "component").select("set_id", "component_id"), "set_id", "left")
             .select("set_id", F.coalesce("component_id", "u").alias("component_id")))
    apart = every.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return some.join(named, "set_id").select("doc_id", "n_shingles", "component_id").unionAll(apart)


def keep_first_of_component(docs: DataFrame) -> DataFrame:
    """The documents without their near duplicates: the smallest id of each component stays.

    Documents without words and rows without an id stay, too; of repeated
    rows of a kept document, all stay.
    """
    # Written first, so that Spark knows the size of the list and broadcasts it where it is small.
    dropped = materialize(near_duplicates(docs).where("component_id < doc_id").select("doc_id").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
