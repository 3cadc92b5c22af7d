"""Exact nearest vectors by inner product, joining only the Voronoi cells that can hold them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import cut_lineage

SCALE = 256
MAX_PIVOTS = 512
# Largest number of vectors, and of queries, that meet in one task at a time.
BLOCK_ROWS = 4096
_EXACT = 2.0**53


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): components as floor(256 * x). Rows with null or non-finite components, or no id, drop out."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return (vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * SCALE)).alias("v")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as one matrix; shorter vectors are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows; floating point is used only where it cannot round."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if largest < _EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    rows, pivots = rows.astype(np.float64), pivots.astype(np.float64)
    squares = (rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """The k highest scores with their ids, ties to the smaller id, without the query's own rows."""
    allowed = ids != own
    scores, ids = scores[allowed], ids[allowed]
    if len(scores) > k:
        high = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[high], ids[high]
    order = np.lexsort((ids, -scores))[:k]
    return list(zip(ids[order].tolist(), scores[order].tolist()))


def nearest_vectors(vectors: DataFrame, every: int, k: int) -> DataFrame:
    """For each vector whose id is divisible by ``every``, its ``k`` highest inner products.

    Returns (query_id, rank, vec_id, score), ties to the smaller id. All other vectors are
    candidates; a query gets fewer rows if there are fewer. Vectors are compared by their scaled
    integer components, whose products must fit 64 bits; shorter vectors count as filled up with
    zeros. Exact repeats of a row count once. Null or non-finite vectors take no part.

    Pivots, a bounded sample of the vectors, split the data into Voronoi cells. No product in a cell
    exceeds that with its pivot plus the query's norm times the cell's radius, and a query's k-th
    best product with a pivot is a score it surely reaches. Queries go only to cells that can beat it.
    """
    spark = vectors.sparkSession
    rows = cut_lineage(scaled_vectors(vectors).distinct())
    # Of equal vectors only the k + 1 smallest ids can appear in any answer.
    equal = Window.partitionBy("v").orderBy("vec_id")
    data = cut_lineage(rows.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1).drop("place"))
    shape = data.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    width, wanted = shape.width or 0, max(1, min(MAX_PIVOTS, int(shape.n**0.5)))
    sample = data.orderBy(F.xxhash64("vec_id", "v"), "vec_id").limit(wanted).collect()
    pivots = np.zeros((len(sample), width), np.int64)
    for i, row in enumerate(sample):
        pivots[i, :len(row.v)] = row.v
    pivot_ids = np.array([x.vec_id for x in sample], np.int64)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_matrix(batch.column("v"), width), pivots)
            cell = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(away[np.arange(len(cell)), cell], pa.float64())],
                names=["vec_id", "v", "cell", "away"])

    assigned = cut_lineage(data.mapInArrow(assign, "vec_id long, v array<long>, cell int, away double"))
    cells = assigned.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).collect()
    radius, blocks = np.full(len(pivots), -np.inf), np.zeros(len(pivots), np.int64)
    for cell in cells:
        radius[cell.cell], blocks[cell.cell] = cell.radius, -(-cell.n // BLOCK_ROWS)
    queries = rows.where(F.col("vec_id") % every == 0)
    shares = max(1, -(-queries.count() // BLOCK_ROWS))

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, ids = _matrix(batch.column("v"), width), batch.column("vec_id").to_numpy()
            products = inner_products(matrix, pivots).astype(np.float64)
            norms = np.sqrt((matrix.astype(np.float64)**2).sum(1))[:, None]
            others = np.where(pivot_ids == ids[:, None], -np.inf, products)
            reached = np.sort(others, axis=1)[:, -k] if len(pivots) >= k else np.full(len(ids), -np.inf)
            most = products + norms * radius
            # Allow for rounding of the bounds.
            needed = (most + 1e-9 * np.abs(most) + 1 >= reached[:, None]) & (blocks > 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([np.flatnonzero(x).astype(np.int32) for x in needed], pa.list_(pa.int32()))],
                names=["vec_id", "v", "cells"])

    block_count = F.element_at(F.array(*map(F.lit, blocks.tolist())), F.col("cell") + 1) if len(pivots) else F.lit(1)
    routed = (queries.mapInArrow(route, "vec_id long, v array<long>, cells array<int>")
              .select("vec_id", "v", F.explode("cells").alias("cell"), F.pmod(F.xxhash64("vec_id"), F.lit(shares)).alias("share"))
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), block_count.cast("long") - 1))))
    stored = (assigned.select("vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id"), block_count.cast("long")).alias("block"))
              .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long")))))

    def solve(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if asked.num_rows and held.num_rows:
            ids = held.column("vec_id").to_numpy()
            matrix = _matrix(held.column("v").combine_chunks(), width)
            own = asked.column("vec_id").to_numpy()
            wanted = _matrix(asked.column("v").combine_chunks(), width)
            for first in range(0, len(own), 256):
                for query, scores in zip(own[first:first + 256].tolist(), inner_products(wanted[first:first + 256], matrix)):
                    found += [(query, *x) for x in _best(scores, ids, query, k)]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=["query_id", "vec_id", "score"])

    keys = ["cell", "block", "share"]
    found = routed.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
