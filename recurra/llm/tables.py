"""Small helpers for running numpy code over the batches of a DataFrame."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recurra.llm.arrays import CHUNK_BYTES, forget_powers, row_chunks, text_buffer


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_bits(spark: SparkSession) -> int:
    """Leading bits of a hash that deal rows out: at least four slices for each shuffle partition, up to 2**20."""
    return min(20, max(2, (4 * shuffle_partitions(spark) - 1).bit_length()))


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with at most ``limit`` bytes of text, their bytes and each row's first byte."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(column))
        for first, last in row_chunks(offsets, limit):
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])


def keyed_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a hash of the text, which tells rows with the same id apart."""
    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))


def hand_back_memory() -> None:
    """Return memory that this process no longer uses to the system."""
    forget_powers()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def handing_back(run: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]) -> Callable:
    """For ``mapInArrow``: ``run``, with the memory it used returned to the system when the task ends.

    Spark keeps idle Python workers for later tasks.  Without this, each would hold on
    to most of what its largest task needed, next to the workers now busy.
    """
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            hand_back_memory()
    return mapped


def whole_partition(run: Callable[[pa.Table], Iterable[pa.RecordBatch]]) -> Callable:
    """For ``mapInArrow``: call ``run`` once with all rows of the partition, unless it is empty."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            yield from run(pa.Table.from_batches(rows))
    return handing_back(mapped)


def record_batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                                      names=list(columns))


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: the session's ``spark.checkpoint.dir``, or the checkpoint folder set in its place."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it from there, so lost executors cost no recomputation."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def schema_with(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` followed by the fields ``added`` (``name type, ...``)."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


class Folded:
    """Arrays as compressed bytes, to be broadcast and opened by each task.

    Spark's Python workers keep a broadcast value between tasks.  Folded arrays take a
    fraction of their size there, and what a task opens is freed when it ends.
    """

    def __init__(self, arrays: Iterable[np.ndarray]):
        self._parts = [(pa.compress(np.ascontiguousarray(a).data.cast("B") if a.size else b"", codec="zstd", asbytes=True), a.dtype, a.shape) for a in arrays]

    def open(self) -> list[np.ndarray]:
        return [np.frombuffer(pa.decompress(data, int(np.prod(shape)) * dtype.itemsize, codec="zstd"), dtype).reshape(shape)
                for data, dtype, shape in self._parts]


_COMPRESSED = pa.ipc.IpcWriteOptions(compression="zstd")


def packed(rows: pa.Table) -> bytes:
    """``rows`` as one compressed value, which shuffles in a fraction of their size."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=_COMPRESSED) as out:
        out.write_table(rows)
    return sink.getvalue().to_pybytes()


def unpacked(column: pa.ChunkedArray) -> pa.Table | None:
    """The rows of all values made by :func:`packed`; none if there is no value."""
    tables = [pa.ipc.open_stream(value.as_buffer()).read_all() for value in column if value.is_valid]
    return pa.concat_tables(tables) if tables else None
