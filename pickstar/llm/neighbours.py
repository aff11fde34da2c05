"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

Several tables cut space into cells by random projections. A query visits, in
each table, its own cell and then the neighbouring ones in the order in which
they are likely to hold its neighbours. Within the visited cells all vectors
are ranked by exact distance, and the tables' best are merged. A query whose
cells hold too few vectors is compared with all vectors instead.

Equal vectors are indexed once, with the few smallest ids that any result can
hold. A crowded cell is split into blocks of vectors and of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickstar.llm.tables import read_table
from pickstar.llm.words import mix
from pickstar.session import materialize

TABLES, PROJECTIONS = 2, 4
#: Width of a cell in standard deviations of the projected vectors.
CELL_WIDTH = 2.0
#: Cells that a query visits in each table.
PROBES = 60
#: Vectors of each length, at most, from which the spread of the projections is taken.
SPREAD_SAMPLE = 2000
BLOCK = 4096
_STEPS = np.array(list(product((-1, 0, 1), repeat=PROJECTIONS)))


def projections(size: int, table: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions and offsets of one table for vectors with ``size`` components."""
    rng = np.random.default_rng([size, table])
    return rng.normal(size=(size, PROJECTIONS)), rng.random(PROJECTIONS)


def cell_names(places: np.ndarray, size: int, table: int) -> np.ndarray:
    """One number for each cell, given by whole coordinates in the last axis."""
    name = np.full(places.shape[:-1], size * 64 + table, np.uint64)
    for k in range(places.shape[-1]):
        name = mix(name + places[..., k].astype(np.int64).view(np.uint64))
    return name.view(np.int64)


def visited_cells(vectors: np.ndarray, spread: float, table: int, probes: int) -> np.ndarray:
    """The cells that each query visits, likeliest first.

    A neighbour is the less likely to lie across a border the further away the
    border is; over several borders, the squares of the distances add up.
    """
    directions, offset = projections(vectors.shape[1], table)
    exact = vectors @ directions / (CELL_WIDTH * spread) + offset
    own = np.floor(exact)
    inside = exact - own
    cost = np.stack([inside ** 2, np.zeros_like(inside), (1 - inside) ** 2], axis=2)
    total = sum(cost[:, k][:, _STEPS[:, k] + 1] for k in range(PROJECTIONS))
    best = np.argsort(total, axis=1, kind="stable")[:, :probes]
    return cell_names(own[:, None, :] + _STEPS[best], vectors.shape[1], table)


def _by_size(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and matrix of the vectors of each length."""
    sizes, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield rows, values[starts[rows][:, None] + np.arange(size)]


def _rank(most: int):
    """The ``most`` nearest vectors of a block for each query of the block."""
    def rank(table: pa.Table) -> pa.Table:
        is_query = table["is_query"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        owner = table["owner"].to_numpy()
        q, v = np.flatnonzero(is_query), np.flatnonzero(~is_query)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        points = vectors[v]
        squares = (points ** 2).sum(1)
        for at in range(0, len(q) if len(v) else 0, 256):
            part = vectors[q[at:at + 256]]
            near = squares - 2 * part @ points.T
            if len(v) > most:
                slack = 1e-9 * (squares.max() + (part ** 2).sum(1))
                limit = np.partition(near, most - 1, axis=1)[:, most - 1] + slack
                row, col = np.nonzero(near <= limit[:, None])
            else:
                row, col = np.nonzero(np.ones(near.shape, bool))
            exact = np.sqrt(((part[row] - points[col]) ** 2).sum(1))
            order = np.lexsort((owner[v[col]], exact, row))
            row, col, exact = row[order], col[order], exact[order]
            first = np.searchsorted(row, row)
            keep = np.arange(len(row)) - first < most
            found.append((owner[q[at + row[keep]]], owner[v[col[keep]]], exact[keep]))
        queries, owners, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"query": queries, "owner": owners, "score": scores})

    return rank


def _rank_cells(entries: DataFrame, blocks: DataFrame, members: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest vectors for each query among those that share a cell with it, with their ids."""
    own = F.pmod(F.xxhash64("owner"), F.when(F.col("is_query"), F.col("query_blocks")).otherwise(F.col("blocks")))
    other = F.when(F.col("is_query"), F.col("blocks")).otherwise(F.col("query_blocks"))
    dealt = (entries.join(blocks, "cell").withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), other - 1))})
             .select("cell", "owner", "is_query", F.when(F.col("is_query"), F.col("other")).otherwise(F.col("own")).alias("block"),
                     F.when(F.col("is_query"), F.col("own")).otherwise(F.col("other")).alias("query_block")))
    ranked = (dealt.join(members.select("owner", "vector"), "owner").groupBy("cell", "block", "query_block")
              .applyInArrow(_rank(most), "query long, owner long, score double")
              .groupBy("query", "owner").agg(F.min("score").alias("score")))
    best = Window.partitionBy("query").orderBy("score", "owner")
    return (ranked.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
            .join(members.select("owner", "ids"), "owner").select("query", "score", "ids"))


def _count_blocks(entries: DataFrame) -> DataFrame:
    """In how many blocks the vectors and the queries of each cell are compared; cells without either are left out."""
    return entries.groupBy("cell").agg(F.ceil(F.count_if(~F.col("is_query")) / BLOCK).alias("blocks"),
                                       F.ceil(F.count_if("is_query") / BLOCK).alias("query_blocks")).where("blocks * query_blocks > 0")


def nearest(vectors: DataFrame, queries: Column, top: int = 10, probes: int = PROBES) -> DataFrame:
    """The ``top`` nearest other rows that were found for each row where ``queries`` holds; fewer only if there are no more.

    ``vectors`` has an integer ``vec_id`` and an array ``embedding``; other
    columns are left alone. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, the exact Euclidean distance; ties go to the smaller id.
    NULL ids and vectors that are NULL, empty, zero or hold NULL or non-finite
    components take no part. Repeated rows count once. Vectors are compared
    with those of their own length only.
    """
    # Adding zero turns a negative zero into a positive one, so that equal vectors are equal arrays.
    clean = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), queries.alias("is_query"),
                            F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("vector"))
             .where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                    & F.exists("vector", lambda x: x != 0)))
    clean = materialize(clean.dropDuplicates(["vec_id", "vector"]), "vectors")
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    members = materialize(clean.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= top + 1)
                          .groupBy("vector").agg(F.min("vec_id").alias("owner"), F.sort_array(F.collect_list("vec_id")).alias("ids")),
                          "distinct-vectors")
    asked = materialize(clean.where("is_query").select("vec_id", "vector").join(members, "vector")
                        .select(F.col("vec_id").alias("query_id"), F.col("owner").alias("query"), "vector"), "queries")
    sample = members.orderBy(F.xxhash64("owner")).select("vector").limit(SPREAD_SAMPLE).toArrow()["vector"].combine_chunks()
    spreads = {x.shape[1]: float((x @ projections(x.shape[1], 0)[0]).std()) or 1.0 for _, x in _by_size(sample)}

    def place(probing: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, x in _by_size(batch.column(1)):
                    spread = spreads.get(x.shape[1], 1.0)
                    for table in range(TABLES):
                        if probing:
                            cells = visited_cells(x, spread, table, probing)
                        else:
                            directions, offset = projections(x.shape[1], table)
                            cells = cell_names(np.floor(x @ directions / (CELL_WIDTH * spread) + offset), x.shape[1], table)[:, None]
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(np.repeat(rows, cells.shape[1]))), pa.array(cells.ravel())],
                            names=["owner", "cell"])

        return run

    placed = members.select("owner", "vector").mapInArrow(place(0), "owner long, cell long")
    probed = asked.select(F.col("query").alias("owner"), "vector").distinct().mapInArrow(place(probes), "owner long, cell long")
    entries = materialize(placed.withColumn("is_query", F.lit(False)).unionAll(probed.withColumn("is_query", F.lit(True))), "cells")
    ranked = materialize(_rank_cells(entries, _count_blocks(entries), members, top + 1), "ranked")
    full = ranked.groupBy("query").agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") > top)
    short = materialize(asked.select("query", F.size("vector").cast("long").alias("cell")).distinct().join(full, "query", "left_anti"),
                        "short-queries")
    if not short.isEmpty():
        # All vectors of one length are one cell here.
        entries = (members.select("owner", F.size("vector").cast("long").alias("cell"), F.lit(False).alias("is_query"))
                   .unionAll(short.select("query", "cell", F.lit(True))))
        ranked = (ranked.join(short, "query", "left_anti")
                  .unionAll(_rank_cells(entries, F.broadcast(_count_blocks(entries)), members, top + 1)))
    found = (ranked.select("query", "score", F.explode("ids").alias("vec_id"))
             .join(asked.select("query_id", "query"), "query").where("vec_id != query_id"))
    final = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
