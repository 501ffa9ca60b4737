"""Embedding columns as matrices, and blocks of them to score against each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.llm.arrays import text_buffer
from recurra.llm.tables import handing_back, record_batch


def usable_vectors(embeddings: DataFrame, nonzero: bool = False) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows whose ``embedding`` is whole, one row per id.

    Left out are rows without an id and vectors that are null, empty or hold
    null, NaN or infinite components; with ``nonzero`` also vectors of zeros.  Of rows that
    share an id, the one with the smallest vector stays.
    """
    vector = F.col("embedding").cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & vector.isNotNull() & (F.size(vector) > 0) & whole)
    if nonzero:
        rows = rows.where(F.exists(vector, lambda x: x != 0))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(vector).alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unpack(column: pa.Array, row: int, kind: str) -> np.ndarray:
    """The numbers packed into one binary value."""
    return np.frombuffer(text_buffer(column.slice(row, 1))[0].tobytes(), kind)


def blocks(vectors: DataFrame, name: str, rows: int = 8192) -> DataFrame:
    """``vectors`` in blocks of at most ``rows``: ``<name>_ids`` and ``<name>_vectors``, packed."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                if size + part.num_rows > rows:
                    yield join(held)
                    held, size = [], 0
                held, size = [*held, part], size + part.num_rows
        if size:
            yield join(held)

    def join(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        return record_batch(**{f"{name}_ids": pa.array([np.asarray(table["vec_id"]).tobytes()], pa.binary()),
                               f"{name}_vectors": pa.array([matrix(table["vector"]).tobytes()], pa.binary())})

    return vectors.mapInArrow(handing_back(pack), f"{name}_ids binary, {name}_vectors binary")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's rows (``query_id``, ``vec_id``, ``score``), ties to the smaller ``vec_id``."""
    order: list[Column] = [F.desc("score"), F.asc("vec_id")]
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
