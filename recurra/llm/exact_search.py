"""Exact search for the vectors with the highest integer inner products.

The k-th best score of every query is found before any result is kept: all
scores are counted in histograms, which are summed over the table, and each
query's interval shrinks to the bin that holds its k-th score until the bin is
a single value.  A last pass keeps what lies above that value and, of the ties
on it, the smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.llm.tables import checkpointed, handing_back, record_batch
from recurra.llm.vectors import blocks, ranked, unpack, usable_vectors
from recurra.sources.tables import load_table

# Bins of each query's histogram: scores of 21 bits take three rounds.
BINS = 256


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each pair of blocks: query ids, their bounds and widths, row ids, and scores (own rows lowest)."""
    for batch in batches:
        for i in range(batch.num_rows):
            q, low, width, r = (unpack(batch.column(c), i, "<i8") for c in ("query_ids", "low", "width", "row_ids"))
            queries, rows = (unpack(batch.column(c), i, "<f8").reshape(len(n), -1) for c, n in (("query_vectors", q), ("row_vectors", r)))
            if queries.shape[1] != rows.shape[1]:
                raise ValueError(f"vectors of {queries.shape[1]} and {rows.shape[1]} components")
            scores = (queries @ rows.T).astype(np.int64)  # whole numbers below 2**53 are exact in doubles
            scores[q[:, None] == r[None, :]] = np.iinfo(np.int64).min
            yield q, low, width, r, scores


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for q, low, width, _, scores in _scores(batches):
        inside = scores >= low[:, None]
        row = np.nonzero(inside)[0]
        place = np.minimum((scores[inside] - low[row]) // width[row], BINS)  # the last bin is all that lies above
        bins, counts = np.unique(row * (BINS + 1) + place, return_counts=True)
        yield record_batch(query_id=q[bins // (BINS + 1)], bin=bins % (BINS + 1), rows=counts)


def _narrowed(bounds: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """``bounds`` (``query_id``, ``low``, ``width``) shrunk to the bin that holds the k-th best score."""
    counts = pairs.mapInArrow(handing_back(_count), "query_id long, bin long, rows long").groupBy("query_id", "bin").agg(F.sum("rows").alias("rows"))
    above = F.sum("rows").over(Window.partitionBy("query_id").orderBy(F.desc("bin")))
    # With fewer than k candidates in all, the lowest bin takes in every one.
    best = counts.withColumn("above", above).groupBy("query_id").agg(
        F.coalesce(F.max(F.when(F.col("above") >= k, F.col("bin"))), F.lit(0)).alias("bin"))
    return bounds.join(best, "query_id", "left").select(
        "query_id", "vector", (F.col("low") + F.coalesce("bin", F.lit(0)) * F.col("width")).alias("low"),
        F.greatest(F.lit(1), F.ceil(F.col("width") / BINS)).cast("long").alias("width"))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` highest inner products with ``vectors``, its own id left out.

    Both have ``vec_id`` and ``vector``, whose components are whole numbers.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.
    """
    rows = checkpointed(blocks(vectors, "row"))
    norm = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    longest = vectors.agg(F.max(norm(F.col("vector")))).first()[0] or 0.0
    reach = F.ceil(norm(F.col("vector")) * longest).cast("long") + 1
    bounds = queries.select(F.col("vec_id").alias("query_id"), "vector", (-reach).alias("low"),
                            F.ceil(2 * reach / BINS).cast("long").alias("width"))
    widest = bounds.agg(F.max("width")).first()[0] or 1
    while True:
        bounds = checkpointed(_narrowed(bounds, rows.crossJoin(_query_blocks(bounds)), k))
        if widest == 1:
            break
        widest = -(-widest // BINS)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q, low, _, r, scores in _scores(batches):
            order = np.argsort(r, kind="stable")
            r, scores = r[order], scores[:, order]
            at = np.nonzero(scores >= low[:, None])
            tie = scores[at] == low[at[0]]
            nth = np.cumsum(tie)  # ties count up per query, smallest id first
            before = np.r_[0, nth][np.searchsorted(at[0], at[0])]
            keep = ~tie | (nth - before <= k)
            yield record_batch(query_id=q[at[0][keep]], vec_id=r[at[1][keep]], score=scores[at][keep])

    found = rows.crossJoin(_query_blocks(bounds)).mapInArrow(handing_back(select), "query_id long, vec_id long, score long")
    return ranked(found, k)


def _query_blocks(bounds: DataFrame, rows: int = 256) -> DataFrame:
    """Queries with their bounds in blocks; a block of them is scored against a block of the table at a time."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                packed = {c: np.asarray(part.column(o)).tobytes() for c, o in (("query_ids", "query_id"), ("low", "low"), ("width", "width"))}
                packed["query_vectors"] = part.column("vector").flatten().to_numpy(zero_copy_only=False).tobytes()
                yield record_batch(**{c: pa.array([v], pa.binary()) for c, v in packed.items()})

    return bounds.mapInArrow(handing_back(pack), "query_ids binary, low binary, width binary, query_vectors binary")


def highest_inner_products(spark: SparkSession, source: str) -> DataFrame:
    """The 10 highest inner products of every hundredth embedding with all others, components taken as floor(1024 x)."""
    vectors = usable_vectors(load_table(spark, source, "embeddings")).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x * 1024).cast("double")).alias("vector"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)
