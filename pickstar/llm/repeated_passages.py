"""Find every passage of 100 bytes or more that also starts earlier in the corpus.

Each 100-byte string contains a seed, its 32-byte string with the smallest
hash, so that equal strings have equal seeds in equal places. Neighbouring
strings with one seed form a block. Equal blocks are settled by their hashes:
all but the first are repeated. Blocks that share a seed but not all their
bytes lie at the edges of repeated passages. For those, the suffixes that
start at the seeds are sorted: each task sends front-coded sorted runs, and a
loser tree merges them without comparing a known common prefix again. The
common prefixes of neighbours then tell how far each pair agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickstar.llm.exchange import RUN, bucket_count, exchange, merged_batches, pack, range_borders, run_batch, unpack
from pickstar.llm.tables import read_table
from pickstar.llm.words import mix, prefix_sums, span_hash, text_slices
from pickstar.session import materialize

#: Bytes that a repeated passage has at least, and bytes of its seed.
LENGTH, SEED = 100, 32
REACH = LENGTH - SEED
_PLACE = np.uint64((1 << 28) - 1)
SPANS = "id long, version long, start int, end int"


def find_blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Seed hash, content hash, first and last start and seed place of every block."""
    n, width = len(data), REACH + 1
    sums = prefix_sums(data.astype(np.uint64) + np.uint64(1))
    at = np.arange(max(n - SEED + 1, 0))
    seeds = span_hash(sums, at, at + SEED)
    ranked = np.full((-(-(n + width) // width) + 1) * width, np.iinfo(np.uint64).max, np.uint64)
    ranked[:len(seeds)] = (seeds & ~_PLACE) | at.astype(np.uint64) & _PLACE
    grid = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    best = np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & _PLACE
    long = np.flatnonzero(np.diff(offsets) >= LENGTH)
    change = np.zeros(n + 1, np.int8)
    np.add.at(change, offsets[long], 1)
    np.add.at(change, offsets[long + 1] - LENGTH + 1, -1)
    start = np.flatnonzero(np.cumsum(change[:-1], dtype=np.int8) > 0)
    # Places are kept in 28 bits; a start and its seed are never further apart than that.
    seed = start + ((best[start] - start.astype(np.uint64)) & _PLACE).astype(np.int64)
    new = np.append(True, (seed[1:] != seed[:-1]) | (start[1:] != start[:-1] + 1))[:len(start)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[:len(first)] - 1
    low, high, seed = start[first], start[last], seed[first]
    return seeds[seed], span_hash(sums, low, high + LENGTH), low, high, seed


def _index(docs: DataFrame, buckets: int) -> DataFrame:
    """Runs of blocks by seed; of equal blocks in one run only the first is sent, the others are marked as repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in merged_batches(batches):
            ids, versions = (table[c].to_numpy() for c in ("id", "version"))
            parts = []
            for first, data, offsets in text_slices(table["text"]):
                seed_hash, content, low, high, seed = find_blocks(data, offsets)
                row = np.searchsorted(offsets, low, side="right") - 1
                parts.append((seed_hash, content, (row + first).astype(np.uint32), (low - offsets[row]).astype(np.uint32),
                              (high - low).astype(np.uint8), (seed - low).astype(np.uint8)))
            columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
            order = np.argsort(columns[0])
            columns = [c[order] for c in columns]
            cuts = range_borders(columns[0], buckets)
            runs = []
            for b in range(buckets):
                mine = [c[cuts[b]:cuts[b + 1]] for c in columns]
                if len(mine[0]):
                    rows, index = np.unique(mine[2], return_inverse=True)
                    small = np.uint16 if len(rows) < 1 << 16 else np.uint32
                    top = mine[0] >> np.uint64(16)
                    runs.append((b, pack((top >> np.uint64(16)).astype(np.uint32), top.astype(np.uint16), mine[1],
                                         index.astype(small), *mine[3:], ids[rows], versions[rows])))
            yield run_batch(runs)

    return docs.mapInArrow(run, RUN)


def _rank_documents(ids: np.ndarray, versions: np.ndarray) -> np.ndarray:
    """Equal numbers for equal documents, rising with the id."""
    order = np.lexsort((versions, ids))
    new = (np.diff(ids[order]) != 0) | (np.diff(versions[order]) != 0)
    rank = np.zeros(len(ids), np.int64)
    rank[order] = np.concatenate([np.zeros(min(len(ids), 1), np.int64), np.cumsum(new)])
    return rank


def _settle(runs: list[bytes]) -> pa.Table:
    """Repeated blocks, with ``seed`` NULL, and the first ones of blocks that share a seed with others."""
    parts = [unpack(r) for r in runs]
    seed_hash = np.concatenate([p[0].astype(np.uint64) << np.uint64(16) | p[1] for p in parts])
    content, low, width, seed = (np.concatenate([p[k] for p in parts]) for k in (2, 4, 5, 6))
    ids, versions = (np.concatenate([p[k][p[3]] for p in parts]) for k in (7, 8))
    rank = _rank_documents(ids, versions)
    order = np.lexsort((rank << 32 | low, content, seed_hash))
    seed_hash, content, low, width, seed, ids, versions, rank = (
        c[order] for c in (seed_hash, content, low, width, seed, ids, versions, rank))
    new_seed = np.append(True, seed_hash[1:] != seed_hash[:-1])
    new = new_seed | np.append(True, content[1:] != content[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    repeated = (rank != rank[first]) | (low != low[first])
    contents = np.bincount(np.cumsum(new_seed) - 1, new)
    open_ = new & (contents[np.cumsum(new_seed) - 1] > 1)
    keep = repeated | open_
    end = low.astype(np.int64) + width + LENGTH
    return pa.table([pa.array(x[keep]) for x in (ids, versions, low.astype(np.int32), end.astype(np.int32))]
                    + [pa.array((low + seed).astype(np.int32)[keep], mask=repeated[keep])],
                    names=["id", "version", "start", "end", "seed"])


def front_code(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common prefix with the row above, and the remaining bytes, of a sorted byte matrix."""
    differs = suffixes[1:] != suffixes[:-1]
    common = np.where(differs.any(1), differs.argmax(1), suffixes.shape[1]) if len(differs) else np.zeros(0)
    common = np.concatenate([np.zeros(min(len(suffixes), 1)), common]).astype(np.uint8)
    return common, suffixes[np.arange(suffixes.shape[1]) >= common[:, None]]


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs of suffixes of ``length`` bytes with a loser tree.

    Returns each suffix's place in the concatenated runs, in sorted order, and
    its common prefix with the suffix before it. Every player knows its common
    prefix with the last winner: the longer one wins unseen, and only players
    that tie there compare bytes, from that place on.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    commons = [c.tolist() for c, _ in runs]
    rests = [r.tobytes() for _, r in runs]
    counts = [len(c) for c in commons] + [0] * (size - len(runs))
    base = np.cumsum([0, *counts]).tolist()
    head: list[bytes | None] = [None] * size
    common, step, used = [0] * size, [0] * size, [0] * size

    def advance(player: int) -> None:
        k = step[player]
        if k == counts[player]:
            head[player] = None
            return
        known = common[player] = commons[player][k]
        at = used[player]
        used[player] = at + length - known
        rest = rests[player][at:at + length - known]
        head[player] = head[player][:known] + rest if known else rest
        step[player] = k + 1

    def beats(x: int, y: int) -> bool:
        """Whether x wins; the loser then knows its common prefix with the winner."""
        a, b = head[x], head[y]
        if a is None or b is None:
            return b is None
        known = common[x]
        if known != common[y]:
            return known > common[y]
        a, b = int.from_bytes(a[known:], "big"), int.from_bytes(b[known:], "big")
        shared = length - ((a ^ b).bit_length() + 7) // 8
        if a <= b:
            common[y] = shared
            return True
        common[x] = shared
        return False

    for player in range(size):
        advance(player)
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        x, y = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (x, y) if beats(x, y) else (y, x)
    best = winners[1]
    order, shared = [], []
    for _ in range(base[-1]):
        order.append(base[best] + step[best] - 1)
        shared.append(common[best])
        advance(best)
        node = (size + best) >> 1
        while node:
            other = losers[node]
            if beats(other, best):
                losers[node], best = best, other
            node >>= 1
    return np.array(order, np.int64), np.array(shared, np.int64)


def _suffixes(open_blocks: DataFrame, buckets: int) -> DataFrame:
    """Sorted front-coded runs of the suffixes at the seeds, with the bytes before each seed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in merged_batches(batches, 16 << 20):
            parts = []
            blocks = table["blocks"].combine_chunks()
            bounds = blocks.offsets.to_numpy()
            start, end, seed = (blocks.values.field(k).to_numpy() for k in range(3))
            ids, versions = (table[c].to_numpy() for c in ("id", "version"))
            for first, data, offsets in text_slices(table["text"]):
                n = len(offsets) - 1
                mine = slice(bounds[first], bounds[first + n])
                row = np.repeat(np.arange(n), np.diff(bounds[first:first + n + 1]))
                low, high, at = (offsets[row] + x[mine] for x in (start, end, seed))
                padded = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(LENGTH, np.uint8)])
                right = padded[REACH + at[:, None] + np.arange(LENGTH)]
                right[np.arange(LENGTH) >= (high - at)[:, None]] = 0
                left = padded[REACH + at[:, None] - 1 - np.arange(REACH)]
                left[np.arange(REACH) >= (at - low)[:, None]] = 0
                parts.append((right, left, (at - low).astype(np.uint8), (at - (high - LENGTH)).astype(np.uint8),
                              seed[mine], ids[first + row], versions[first + row]))
            columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
            seeds = columns[0][:, :SEED].copy().view(np.uint64)
            bucket = (mix(seeds[:, 0] ^ mix(seeds[:, 1] ^ mix(seeds[:, 2] ^ mix(seeds[:, 3])))) % np.uint64(buckets)).astype(int)
            order = np.lexsort((columns[0].view(f"S{LENGTH}").ravel(), bucket))
            columns, bucket = [c[order] for c in columns], bucket[order]
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            runs = []
            for b in np.unique(bucket).tolist():
                right, left, *rest = (c[cuts[b]:cuts[b + 1]] for c in columns)
                runs.append((b, pack(*front_code(right), left[np.arange(REACH) < rest[0][:, None]], *rest)))
            yield run_batch(runs)

    return open_blocks.mapInArrow(run, RUN)


def _compare(runs: list[bytes]) -> pa.Table:
    """Spans of open blocks whose 100-byte strings start earlier in another block of the same seed."""
    parts = [unpack(r) for r in runs]
    order, shared = merge_runs([(p[0], p[1]) for p in parts])
    most, least, seed, ids, versions = (np.concatenate([p[k] for p in parts]) for k in range(3, 8))
    left = np.zeros((len(most), REACH), np.uint8)
    left[np.arange(REACH) < most[:, None]] = np.concatenate([p[2] for p in parts])
    place = np.zeros(len(order), np.int64)
    prefix = np.zeros(len(order), np.int64)
    place[order], prefix[order] = np.arange(len(order)), shared
    rank = _rank_documents(ids, versions)
    by_rank = np.lexsort((seed, rank))
    most, least, seed, ids, versions, left, place, rank = (
        c[by_rank] for c in (most, least, seed, ids, versions, left, place, rank))
    repeated = np.zeros((len(order), REACH + 1), bool)
    before = np.zeros(len(order), np.uint64)
    for back in range(REACH + 1):  # strings that start so many bytes before their seed
        if back:
            before = mix(before + left[:, back - 1] + np.uint64(back << 8))
        mine = np.flatnonzero((least <= back) & (back <= most))
        same_right = np.cumsum(shared < LENGTH - back)[place[mine]].astype(np.uint64)
        key = mix(before[mine] + mix(same_right))
        _, first, group = np.unique(key, return_index=True, return_inverse=True)
        first = mine[first[group]]
        repeated[mine, back] = (rank[mine] != rank[first]) | (seed[mine] != seed[first])
    change = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, low = np.nonzero(change == 1)
    high = np.nonzero(change == -1)[1] - 1
    return pa.table([ids[row], versions[row], (seed[row] - high).astype(np.int32), (seed[row] - low + LENGTH).astype(np.int32)],
                    names=["id", "version", "start", "end"])


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with the key by which they are told apart and ordered: NULL ids come last."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                       F.xxhash64("text").alias("version"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans that repeat an earlier passage: ``id``, ``version``, ``start`` and ``end``; they may overlap.

    Together they cover a byte exactly if it lies in a string of 100 bytes
    that starts earlier too: in a document with a smaller id, or further up in
    the same one. Rows that repeat an id and its text count as one document.
    """
    source = _keyed(docs).drop("doc_id")
    buckets = bucket_count(docs.sparkSession)
    settled = materialize(exchange(_index(source, buckets), _settle, SPANS + ", seed int"), "blocks")
    blocks = settled.where("seed IS NOT NULL").groupBy("id", "version").agg(
        F.collect_list(F.struct("start", "end", "seed")).alias("blocks"))

    edges = exchange(_suffixes(source.join(blocks, ["id", "version"]).select("id", "version", "text", "blocks"), buckets),
                     _compare, SPANS)
    return settled.where("seed IS NULL").drop("seed").unionAll(materialize(edges, "edges"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document's ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes.

    ``removed`` holds the maximal byte spans (start, end) that repeat earlier
    passages. NULL and empty texts keep nothing and lose nothing. Repeated
    rows and NULL ids are returned each. What is kept may cut a character in
    two, so it is binary.
    """
    spans = repeated_spans(docs).groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            spans = batch.column(2)
            bounds, sizes = spans.offsets.to_numpy(), spans.value_lengths().fill_null(0).to_numpy()
            start, end = (spans.values.field(k).to_numpy() for k in (0, 1))
            for first, data, offsets in text_slices(batch.column(1)):
                for k in range(len(offsets) - 1):
                    text = data[offsets[k]:offsets[k + 1]]
                    if not sizes[first + k]:
                        removed.append([])
                        kept.append(text.tobytes())
                        continue
                    mine = slice(bounds[first + k], bounds[first + k] + sizes[first + k])
                    change = np.bincount(start[mine], minlength=len(text) + 1) - np.bincount(end[mine], minlength=len(text) + 1)
                    gone = np.cumsum(change)[:-1] > 0
                    edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                    removed.append([{"start": s, "end": e} for s, e in edge.reshape(-1, 2).tolist()])
                    kept.append(text[~gone].tobytes())
            n_bytes = [sum(s["end"] - s["start"] for s in r) + len(k) for r, k in zip(removed, kept, strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n_bytes, pa.int64()),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"])

    joined = _keyed(docs).join(spans, ["id", "version"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, "
                                  "removed array<struct<start: int, end: int>>, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages that appear earlier are removed, with a digest of the rest."""
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
