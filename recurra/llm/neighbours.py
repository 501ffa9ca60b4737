"""Approximate nearest neighbours by cosine with an inverted multi-index.

Unit vectors are cut into two halves, each half is quantised with its own
centroids, and a pair of centroids names a cell.  A query visits cells by the
sum of its two distances, nearest first, and what the cells hold is ranked by
the exact cosine.

How far queries go is measured rather than set: on the sample that the
centroids are fitted to, true neighbours show which share of all rows lies in
nearer cells.  Clustered vectors need few cells, evenly spread ones many.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.tables import handing_back, packed, record_batch, unpacked
from recurra.llm.vectors import matrix, ranked, usable_vectors
from recurra.sources.tables import load_table

# Vectors that centroids and the visited share are fitted to, at most; all rows are indexed.
SAMPLE_ROWS = 8192
ROWS_PER_CELL = 200
MOST_CENTROIDS = 256
# Every query meets this many shards of the rows, and each group of queries has tasks of its own.
SHARDS = 32
QUERIES_PER_GROUP = 2**17


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] + (centres**2).sum(1)[None] - 2 * points @ centres.T


def _centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(1)
        for j in range(k):
            own = points[nearest == j]
            centres[j] = own.mean(0) if len(own) else points[rng.integers(len(points))]
    return centres


class MultiIndex(NamedTuple):
    """Centroids of both halves, and the share of all rows that a query visits."""

    first: np.ndarray
    second: np.ndarray
    share: float

    def half_distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = unit.shape[1] // 2
        return _distances(unit[:, :half], self.first), _distances(unit[:, half:], self.second)

    def cells(self, unit: np.ndarray) -> np.ndarray:
        a, b = self.half_distances(unit)
        return a.argmin(1) * len(self.second) + b.argmin(1)


def fit(sample: np.ndarray, centroids: int, k: int, recall: float) -> MultiIndex:
    """Fit centroids to ``sample`` and measure how much must be visited to find ``recall`` of the ``k`` nearest."""
    unit = _unit(sample)
    half = unit.shape[1] // 2
    centroids = min(centroids, len(unit))
    index = MultiIndex(_centroids(unit[:, :half], centroids), _centroids(unit[:, half:], centroids), 1.0)
    queries = unit[:512]
    near = queries @ unit.T
    near[np.arange(len(queries)), np.arange(len(queries))] = -2
    true = np.argsort(-near, axis=1)[:, :k]
    a, b = index.half_distances(queries)
    order = (a[:, :, None] + b[:, None, :]).reshape(len(queries), -1)
    own = index.cells(unit)
    distance = order[np.arange(len(queries))[:, None], own[None, :].repeat(len(queries), 0)]
    nearer = np.sort(distance, axis=1)
    shares = [np.searchsorted(nearer[i], distance[i, true[i]], side="right") / len(unit) for i in range(len(queries))]
    return index._replace(share=float(np.quantile(np.concatenate(shares), recall)))


def reach(first: np.ndarray, second: np.ndarray, counts: np.ndarray, rows: float) -> float:
    """How far a query must go until the cells within that sum of distances hold ``rows`` rows.

    ``first`` and ``second`` are the distances to both halves' centroids, ``counts`` the rows of each cell.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, far, held = [(first[a[0]] + second[b[0]], 0, 0)], 0.0, 0
    while heap and held < rows:
        far, i, j = heapq.heappop(heap)
        held += counts[int(a[i]) * len(second) + int(b[j])]
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return float(far)


def _in_blocks(rows: DataFrame, key: str, name: str, size: int) -> DataFrame:
    """``rows`` with one ``key`` (at most ``size`` of them) as one value ``name``, rows of a cell side by side."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column(key))
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1), batch.num_rows]
            for start, end in zip(edges, edges[1:]):
                for first in range(start, end, size):
                    part = pa.Table.from_batches([batch.slice(first, min(size, end - first))])
                    yield record_batch(key=keys[first:first + 1], value=pa.array([packed(part)], pa.binary()))

    return (rows.repartition(key).sortWithinPartitions(key, "cell")
            .mapInArrow(handing_back(pack), "key long, value binary").toDF(key, name))


def nearest_by_cosine(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95) -> DataFrame:
    """Each query's ``k`` nearest among ``vectors``, its own id left out, as far as the visited cells hold them.

    Both have ``vec_id`` and ``vector`` (no zero vectors).  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the cosine; ties go to the smaller ``vec_id``.  ``recall`` is
    the share of true neighbours aimed at.

    Rows are dealt into ``SHARDS`` shards by their id, so a cell that holds a large share of all rows
    is spread as evenly as any other.  Every shard gives each query at most ``k`` rows.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    if not sample.num_rows:
        return vectors.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    total = vectors.count()
    centroids = min(MOST_CENTROIDS, max(1, round((total / ROWS_PER_CELL) ** 0.5)))
    index = fit(matrix(sample["vector"]), centroids, k, recall)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield record_batch(vec_id=batch.column("vec_id"), vector=batch.column("vector"),
                                   cell=index.cells(_unit(matrix(batch.column("vector")))))

    located = vectors.mapInArrow(handing_back(locate), "vec_id long, vector array<double>, cell long")
    counts = np.zeros(len(index.first) * len(index.second), np.int64)
    for cell, rows in located.groupBy("cell").count().collect():
        counts[cell] = rows

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(matrix(batch.column("vector")))
                far = [reach(a, b, counts, index.share * total + k + 1) for a, b in zip(*index.half_distances(unit))]
                yield record_batch(vec_id=batch.column("vec_id"), vector=batch.column("vector"), cell=index.cells(unit), far=far)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = ((q.as_py(), r.as_py()) for batch in batches for q, r in zip(batch.column("queries"), batch.column("rows")))
        for asked, met in groupby(pairs, key=itemgetter(0)):  # the join gives a block of queries all its rows in turn
            yield best_cosines(index, unpacked([pa.scalar(asked)]), (unpacked([pa.scalar(rows)]) for _, rows in met), k)

    asked = queries.mapInArrow(handing_back(ask), "vec_id long, vector array<double>, cell long, far double")
    groups = -(-queries.count() // QUERIES_PER_GROUP) or 1
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    rows = _in_blocks(located.withColumn("shard", dealt(SHARDS)), "shard", "rows", 2048).withColumn("group", every(groups))
    asked = _in_blocks(asked.withColumn("group", dealt(groups)), "group", "queries", 256).withColumn("shard", every(SHARDS))
    found = (asked.hint("merge").join(rows, ["shard", "group"]).select("queries", "rows")
             .mapInArrow(handing_back(rank), "query_id long, vec_id long, score double"))
    return ranked(found, k)


def best_cosines(index: MultiIndex, asked: pa.Table, blocks: Iterable[pa.Table], k: int) -> pa.RecordBatch:
    """The ``k`` best rows of all ``blocks`` for each query, from the cells that it reaches.

    A matrix product finds the candidates; their scores are then summed one
    component after another, so that equal vectors get equal scores.
    """
    ids, queries, far = np.asarray(asked["vec_id"]), matrix(asked["vector"]), np.asarray(asked["far"])
    unit = _unit(queries)
    first, second = index.half_distances(unit)
    length = lambda v: np.sqrt(np.einsum("ij,ij->i", v, v))
    query, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for block in blocks:
        r, rows = np.asarray(block["vec_id"]), matrix(block["vector"])
        cells, at = np.unique(np.asarray(block["cell"]), return_inverse=True)
        # Distances may differ in their last digits from those that set how far to go.
        reached = first[:, cells // len(index.second)] + second[:, cells % len(index.second)] <= far[:, None] + 1e-9
        i, j = np.flatnonzero(reached.any(axis=1)), np.flatnonzero(reached.any(axis=0)[at])
        if not len(i):
            continue
        near = np.where(reached[np.ix_(i, at[j])] & (ids[i][:, None] != r[j][None, :]), unit[i] @ _unit(rows[j]).T, -2)
        least = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(i), -1.5)
        x, y = np.nonzero((near >= least[:, None] - 1e-9) & (near > -1.5))
        x, y = i[x], j[y]
        product = np.zeros(len(x))
        for d in range(queries.shape[1]):
            product += queries[x, d] * rows[y, d]
        query, row = np.r_[query, x], np.r_[row, r[y]]
        score = np.r_[score, product / (length(queries)[x] * length(rows)[y])]
        order = np.lexsort((row, -score, query))
        order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
        query, row, score = query[order], row[order], score[order]
    return record_batch(query_id=ids[query], vec_id=row, score=score)


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth embedding among all others."""
    vectors = usable_vectors(load_table(spark, source, "embeddings"), nonzero=True)
    return nearest_by_cosine(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
