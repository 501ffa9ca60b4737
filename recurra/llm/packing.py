"""Packing token sequences of any length into training windows of one size."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.bpe import WordVocabulary
from recurra.llm.tables import handing_back, record_batch, schema_with, text_chunks, whole_partition
from recurra.sources.tables import load_table

# Sequence ids count up from the partition's number times this.
SEQUENCES_PER_TASK = 1 << 40


def token_pieces(documents: DataFrame, vocabulary: str, window: int = 4096, end: int = 2) -> DataFrame:
    """The pieces that each document's tokens are cut into: full windows, then the rest.

    A document's ids are those of its text followed by ``end``; a null text is
    empty, which leaves ``end`` alone.  Returns ``doc_id``, ``start`` (ids before the piece),
    ``length``, ``ids_crc32`` and ``doc_tokens``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordVocabulary(vocabulary)
        for batch, data, offsets in text_chunks(batches):
            raw = data.tobytes()
            ids, first = words.encode([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            ids = np.insert(ids, first[1:], end).astype("<u4")
            first = first + np.arange(len(first))
            size = np.diff(first)
            pieces = -(-size // window)
            row = np.repeat(np.arange(len(size)), pieces)
            start = window * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            length = np.minimum(window, size[row] - start)
            view, begin = memoryview(ids).cast("B"), 4 * (first[row] + start)
            crc = [zlib.crc32(view[a:b]) for a, b in zip(begin, begin + 4 * length, strict=True)]
            yield record_batch(doc_id=batch.column("doc_id").take(pa.array(row)), start=start, length=length,
                               ids_crc32=np.array(crc, np.int64), doc_tokens=size[row])

    return documents.select("doc_id", "text").mapInArrow(
        handing_back(cut), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


class OpenWindows:
    """Windows with room left, found by the least room that suffices.

    A segment tree over the possible amounts of room counts the windows of each amount.
    """

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, window: int, room: int) -> None:
        self._windows[room].append(window)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``length``, and its room."""
        count, node = self._count, self._leaves + length
        if not count[node]:
            while node & 1 or not count[node + 1]:  # up, until something lies to the right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self._leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._windows[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += by
            node >>= 1


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece and its place there; pieces come longest first."""
    rooms, sequence, offset, opened = OpenWindows(window), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        found = rooms.take_tightest(length)
        if found is None:
            found, opened = (opened, window), opened + 1
        sequence[i], offset[i] = found[0], window - found[1]
        if found[1] > length:
            rooms.add(found[0], found[1] - length)
    return sequence, offset


def pack_pieces(pieces: DataFrame, window: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each lies in one window, and windows have little room left.

    Pieces (of at most ``window`` tokens) are dealt out evenly by a hash, and every
    task packs its share by best fit, longest first.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]

    def pack(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        sequence, offset = best_fit(np.asarray(rows["length"]), window)
        sequence += TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        yield from rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    dealt = pieces.select(*names).repartition(F.xxhash64("doc_id", "start"))
    return dealt.mapInArrow(whole_partition(pack), schema_with(dealt, "sequence_id long, offset long"))


def pack_texts(documents: DataFrame, vocabulary: str | None = None, window: int = 4096) -> DataFrame:
    """Cut and pack the tokens of ``documents``; see :func:`token_pieces` and :func:`pack_pieces`.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(documents, vocabulary, window), window)


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    return pack_texts(load_table(spark, source, "documents"))
