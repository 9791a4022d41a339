"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Each half of a vector has its own small codebook; a pair of centroids is a
cell.  A query visits cells from the best sum of its two half scores
downwards, led by a heap, until they hold a set share of all vectors, and
every vector in them is scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seisflow.llm.common import read_table, stored

# Centroids per half.  They are fitted on at most this many vectors, taken by a hash of their ids.
CODEBOOK = 16
TRAINING_VECTORS = 20_000
# Share of all vectors that a query's cells hold; on unit vectors without clear clusters, where
# cells help least, this finds well over nine tenths of the true neighbours.
VISITED_SHARE = 0.7
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512


def usable(vector: Column) -> Column:
    """Whether a vector can be searched: not null or zero, and every component finite."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_codebook(points: np.ndarray, size: int, steps: int = 15) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's steps; an empty cluster keeps its centroid."""
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(steps):
        nearest = assign(points, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)


def visit_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> Iterator[int]:
    """Cells in falling order of first[i] + second[j] until they hold ``wanted`` vectors."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap, held = [(-(first[a[0]] + second[b[0]]), 0, 0)], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(second) + int(b[j])
        if sizes[cell]:
            held += sizes[cell]
            yield cell
        # Each pair of ranks is reached once: along its row, or down the first column.
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


def _matrix(lists: pa.Array) -> np.ndarray:
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(lists), -1)


def _block(column: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray]:
    members = column[row].values
    return members.field(0).to_numpy(), _matrix(members.field(1))


def nearest(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, rough: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best vectors of a block for one query, ties to the smaller id; never the query's own row."""
    others = np.flatnonzero(ids != query_id)
    if len(others) > k:
        # ``rough`` may differ in the last bits between equal vectors, so near ties stay in.
        bound = np.partition(rough[others], len(others) - k)[len(others) - k]
        others = others[rough[others] >= bound - 1e-9 * (1 + abs(bound))]
    exact = (vectors[others] * query).sum(axis=1)
    best = np.lexsort((ids[others], -exact))[:k]
    return ids[others][best], exact[best]


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, codebook: int = CODEBOOK,
           share: float = VISITED_SHARE) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query: (query_id, rank, vec_id, score).

    Both inputs have ``vec_id`` and ``embedding``.  A row with the query's own
    id is no candidate.  Vectors that are not ``usable``, or whose length
    differs from the most common one, take no part.  Fewer than ``k``
    candidates give fewer rows; empty inputs give none.
    """
    columns = ("vec_id", "embedding")
    usable_rows = vectors.select(*columns).where(usable(F.col("embedding")))
    common = usable_rows.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    schema = "query_id bigint, vec_id bigint, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size = common["d"]
    usable_rows = usable_rows.where(F.size("embedding") == size)
    sample = usable_rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).select("embedding").toArrow()
    points, half = _matrix(sample.column(0).combine_chunks()), (size + 1) // 2
    books = [fit_codebook(points[:, :half], codebook), fit_codebook(points[:, half:], codebook)]
    n_cells = len(books[0]) * len(books[1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            cell = assign(x[:, :half], books[0]) * len(books[1]) + assign(x[:, half:], books[1])
            yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), *batch.columns], names=["cell", *columns])

    placed = stored(usable_rows.mapInArrow(place, "cell int, vec_id bigint, embedding array<float>"), "vector-cells")
    # At most codebook ** 2 rows.
    sizes = np.zeros(n_cells, np.int64)
    for row in placed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    wanted = max(share * sizes.sum(), k + 1)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            scores = zip(x[:, :half] @ books[0].T, x[:, half:] @ books[1].T)
            visits = [(i, cell) for i, (a, b) in enumerate(scores) for cell in visit_cells(a, b, sizes, wanted)]
            if visits:
                row, cell = zip(*visits)
                yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), *[c.take(pa.array(row)) for c in
                                                                                 batch.columns]],
                                                 names=["cell", *columns])

    asked = queries.select(*columns).where(usable(F.col("embedding")) & (F.size("embedding") == size))
    visits = asked.mapInArrow(visit, "cell int, vec_id bigint, embedding array<float>")

    def blocks(rows: DataFrame, most: int, parts: list[int], name: str) -> DataFrame:
        """Rows of a cell in groups of about ``most``; a crowded cell has many groups."""
        n = F.element_at(F.array(*[F.lit(max(1, math.ceil(p / most))) for p in parts]), F.col("cell") + 1)
        return rows.groupBy("cell", F.pmod(F.xxhash64("vec_id"), n).alias("part")).agg(
            F.collect_list(F.struct(*columns)).alias(name)).drop("part")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (ids, x), (query_ids, q) = _block(batch.column(0), row), _block(batch.column(1), row)
                rough = q @ x.T
                found = [nearest(ids, x, query_ids[i], q[i], rough[i], k) for i in range(len(q))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(query_ids, [len(f[0]) for f in found])),
                    pa.array(np.concatenate([f[0] for f in found])),
                    pa.array(np.concatenate([f[1] for f in found]))], names=["query_id", "vec_id", "score"])

    asked_count = asked.count()
    pairs = (blocks(placed, BLOCK_VECTORS, sizes.tolist(), "members")
             .join(blocks(visits, BLOCK_QUERIES, [asked_count] * n_cells, "asking"), "cell")
             .select("members", "asking"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(score, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % 20 == 0))
