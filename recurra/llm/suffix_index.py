"""Removing stretches of bytes that occur in an earlier document, with an index that grows by merging.

The index is a family of sorted arrays of suffixes, each cut where no further
match can start.  A new batch of documents gets its own array, which is scanned
for long matches against every existing level, and then joins the family: as long as a level of the same rank exists,
the two merge into one of the next rank.  A family of n batches has at most
log2(n) + 1 levels, and every suffix is merged as many times at most.

Arrays are dealt out by the suffixes' anchors, so each task scans and merges
its own part of every level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm import repeats
from recurra.llm.tables import (checkpointed, handing_back, keyed_texts, packed, record_batch, shuffle_partitions,
                                unpacked, whole_partition)
from recurra.sources.tables import load_table

_OUT = repeats.SPANS + ", slice int, level int, suffixes binary"


def _contains(level: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` stand in the sorted array ``level``."""
    at = np.searchsorted(level, hashes)
    at[at == len(level)] = 0
    return level[at] == hashes if len(level) else np.zeros(len(hashes), bool)


class SuffixIndex:
    """Levels of sorted suffixes of the documents added so far."""

    def __init__(self, windows: repeats.Windows, bit_map: repeats.BitMap):
        self._windows, self._map = windows, bit_map
        self.levels: dict[int, DataFrame] = {}

    def add(self, documents: DataFrame, keep: bool = True) -> DataFrame:
        """Spans of ``documents`` that stand in a document with a smaller id, here or in an earlier batch.

        All ids must exceed those of earlier batches.  With ``keep`` the batch
        joins the index.
        """
        w, spark = self._windows, documents.sparkSession
        rank = 0
        while keep and rank in self.levels:
            rank += 1

        def scan(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            for part in pc.unique(rows["slice"]).to_pylist():
                yield from scan_part(part, rows.filter(pc.equal(rows["slice"], part)))

        def scan_part(part: int, group: pa.Table) -> Iterator[pa.RecordBatch]:
            for spans in repeats.settled_spans(group):
                yield _spans(spans)
            levels = {level: unpacked(group["suffixes"].slice(i, 1)) for i, level in enumerate(group["level"].to_pylist()) if level is not None}
            new, fresh = unpacked(group["rows"]), []
            if new is not None:
                new = repeats.by_place(new)
                hashes, owner, place = repeats.windows_of(new, w)
                again = repeats.later_windows(new, hashes, owner, place, w)
                for level in levels.values():
                    again |= _contains(np.sort(repeats.windows_of(level, w)[0]), hashes)
                fresh = [new.select(["text", "count"]).take(pa.array(np.unique(owner[~again])))]
                again = np.flatnonzero(again)
                yield _spans(repeats.covered(new, owner[again], place[again], w))
            merged = pa.concat_tables([*fresh, *(level for k, level in levels.items() if k < rank)]) if keep and (fresh or levels) else None
            if merged is not None and merged.num_rows:
                yield _level(part, rank, merged.group_by(["text", "count"]).aggregate([]).sort_by("text"))

        rows = repeats.suffixes(keyed_texts(documents), w, self._map).withColumns(
            {"level": F.lit(None).cast("int"), "suffixes": F.lit(None).cast("binary")})
        for level in self.levels.values():
            rows = rows.unionByName(level, allowMissingColumns=True)
        out = checkpointed(rows.repartition(shuffle_partitions(documents.sparkSession), "slice")
                           .mapInArrow(whole_partition(scan), _OUT))
        if keep:
            self.levels = {k: level for k, level in self.levels.items() if k > rank}
            self.levels[rank] = out.where("suffixes is not null").select("slice", "level", "suffixes")
        return out.where("suffixes is null").select("doc_id", "text_key", "start", "end")


def _spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    n = spans.num_rows
    return record_batch(**{c: spans.column(c) for c in spans.schema.names}, slice=pa.nulls(n, pa.int32()),
                        level=pa.nulls(n, pa.int32()), suffixes=pa.nulls(n, pa.binary()))


def _level(part: int, rank: int, suffixes: pa.Table) -> pa.RecordBatch:
    none = {"doc_id": pa.int64(), "text_key": pa.int64(), "start": pa.int32(), "end": pa.int32()}
    return record_batch(**{c: pa.nulls(1, kind) for c, kind in none.items()}, slice=np.array([part], np.int32),
                        level=np.array([rank], np.int32), suffixes=pa.array([packed(suffixes)], pa.binary()))


def repeated_stretches(documents: DataFrame, length: int = 50, batches: int = 2) -> DataFrame:
    """Spans of bytes (``doc_id``, ``text_key``, ``start``, ``end``) whose every ``length``-byte window also
    starts in a document with a smaller id.

    Documents are added to the index in ``batches`` of rising ids and about equal
    numbers.  The result is the same for any number of batches; more batches need less
    room at a time.  Rows without an id take no part.
    """
    w = repeats.Windows(words=False, length=length, gram=max(1, length // 3), across=True)
    index = SuffixIndex(w, repeats.repeated_anchors(documents, w))
    cuts = documents.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    cuts = sorted({int(c) for c in cuts})
    spans = None
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        batch = documents
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        found = index.add(batch, keep=high is not None)
        spans = found if spans is None else spans.unionByName(found)
    return spans


def remove_repeated_stretches(documents: DataFrame, length: int = 50, batches: int = 2) -> DataFrame:
    """Each document without the bytes that stand in a ``length``-byte stretch of an earlier document.

    Texts are taken as UTF-8; a null text is empty, and a row without an id stays
    whole.  For the added columns see :func:`repeats.remove_spans`.
    """
    return repeats.remove_spans(documents, repeated_stretches(documents, length, batches), words=False)


def with_repeated_stretches_cut(documents: DataFrame, length: int = 50, batches: int = 2) -> DataFrame:
    """``documents`` with what :func:`remove_repeated_stretches` leaves of each ``text``.

    Characters that a cut runs through go as a whole; a null text stays null.
    ``n_chars``, if there, counts the remaining characters.
    """
    names = documents.columns
    at = names.index("text")

    def decode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            text = pa.array([None if old is None else new.decode("utf-8", "ignore") for old, new in zip(
                batch.column("_whole").to_pylist(), batch.column("kept").to_pylist(), strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([text if i == at else batch.column(c) for i, c in enumerate(names)], names=names)

    cut = remove_repeated_stretches(documents, length, batches).withColumn("_whole", F.when(F.col("text").isNotNull(), True))
    out = cut.drop("text", "n_units", "n_removed", "n_spans").mapInArrow(handing_back(decode), documents.schema)
    return out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in names else out


def documents_without_repeated_stretches(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its bytes, how many of them stand in an earlier document in stretches of 50, and a digest of the rest."""
    documents = load_table(spark, source, "documents").select("doc_id", "text")
    return remove_repeated_stretches(documents).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
