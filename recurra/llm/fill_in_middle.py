"""Texts rearranged so that a model learns to fill in their middle.

A document is a piece table: a list of spans over buffers that never change,
one with its text and one with the marks.  Cutting splits spans, an
arrangement permutes them, and the digest reads them one after the other, so
no step copies the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.tables import handing_back, record_batch, text_chunks
from recurra.sources.tables import load_table

# The marks that stand before prefix, suffix and middle.
MARKS = b"<P><S><M>"
PREFIX, SUFFIX, MIDDLE = ((1, i, i + 3) for i in (0, 3, 6))
# Which part stands at each place of an arrangement: 0 prefix, 1 middle, 2 suffix.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_MARK_OF = (PREFIX, MIDDLE, SUFFIX)
_ANY_MARK = re.compile(b"<[PSM]>")


@dataclass(frozen=True)
class PieceTable:
    """``pieces`` are (buffer, start, end); buffer 0 is ``text``, buffer 1 holds the marks."""

    text: memoryview | bytes
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, text: memoryview | bytes) -> PieceTable:
        return cls(text, ((0, 0, len(text)),))

    def cut(self, places: Sequence[int]) -> PieceTable:
        """The same text, its only piece split at each of ``places`` (bytes, ascending)."""
        ((buffer, start, end),) = self.pieces
        edges = [start, *places, end]
        return PieceTable(self.text, tuple((buffer, a, b) for a, b in zip(edges, edges[1:])))

    def arranged(self, form: str) -> PieceTable:
        """Prefix, middle and suffix in the order of ``form``, each behind its mark."""
        return PieceTable(self.text, tuple(piece for part in ORDERS[form] for piece in (_MARK_OF[part], self.pieces[part])))

    def spans(self) -> Iterator[memoryview]:
        buffers = memoryview(self.text), memoryview(MARKS)
        return (buffers[buffer][start:end] for buffer, start, end in self.pieces)

    def digest(self) -> str:
        sha = hashlib.sha256()
        for span in self.spans():
            sha.update(span)
        return sha.hexdigest()

    def joined(self) -> bytes:
        return b"".join(self.spans())


def restored(output: bytes, form: str) -> PieceTable:
    """The text before :meth:`PieceTable.arranged`, read off its output."""
    if form == "plain":
        return PieceTable.of(output)
    spans, at = {}, 0
    for part, following in zip(ORDERS[form], (*ORDERS[form][1:], None)):
        _, first, last = _MARK_OF[part]
        start = at + last - first
        if following is None:
            at = len(output)
        else:
            _, first, last = _MARK_OF[following]
            at = output.index(MARKS[first:last], start)
        spans[part] = (0, start, at)
    return PieceTable(output, tuple(spans[part] for part in range(3)))


def fill_in_middle(documents: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rearrange ``rearranged`` of 100 texts, ``suffix_first`` of 100 of those with the suffix first.

    Cuts fall between code points at places drawn from the SHA-256 of ``<seed>:<doc_id>``,
    so a rerun draws the same.  Returns ``doc_id``, ``n`` (code points), ``form``, ``prefix_chars``,
    ``middle_chars``, ``output`` and its digest ``output_sha256``.  Form ``psm`` is
    ``<P>prefix<S>suffix<M>middle`` and ``spm`` is ``<S>suffix<P>prefix<M>middle``.  A text that is empty or
    holds a mark stays ``plain``, with null lengths; a null text is empty.  Rows that share an
    id are drawn alike.
    """
    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            lead = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each code point
            first = np.searchsorted(lead, offsets)
            view, rows = memoryview(data), []
            for i, draw in enumerate(batch.column("draw").to_pylist()):
                table, n = PieceTable.of(view[offsets[i]:offsets[i + 1]]), int(first[i + 1] - first[i])
                h1, h2, h3, h4 = (int(draw[k:k + 8], 16) for k in (0, 8, 16, 24))
                form, prefix, middle = "plain", None, None
                if n and h3 % 100 < rearranged and not _ANY_MARK.search(table.text):
                    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
                    form, prefix, middle = "spm" if h4 % 100 < suffix_first else "psm", low, high - low
                    places = [(lead[first[i] + k] if k < n else offsets[i + 1]) - offsets[i] for k in (low, high)]
                    table = table.cut(places).arranged(form)
                rows.append((n, form, prefix, middle, table.joined(), table.digest()))
            n, form, prefix, middle, output, digest = zip(*rows)
            yield record_batch(doc_id=batch.column("doc_id"), n=pa.array(n, pa.int64()), form=pa.array(form),
                               prefix_chars=pa.array(prefix, pa.int64()), middle_chars=pa.array(middle, pa.int64()),
                               output=pa.array(output, pa.binary()).cast(pa.string()), output_sha256=pa.array(digest))

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", draw.alias("draw")).mapInArrow(handing_back(arrange), (
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"))


def restore_texts(arranged: DataFrame) -> DataFrame:
    """``arranged`` with ``restored``, the text that ``output`` and ``form`` stand for, in place of ``output``."""
    kept = [c for c in arranged.columns if c not in ("output", "restored")]

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches, "output"):
            view, forms = data.tobytes(), batch.column("form").to_pylist()
            texts = [restored(view[offsets[i]:offsets[i + 1]], form).joined() for i, form in enumerate(forms)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.binary()).cast(pa.string())],
                                             names=[*kept, "restored"])

    types = dict(arranged.dtypes)
    return arranged.mapInArrow(handing_back(restore), ", ".join(f"`{c}` {types[c]}" for c in kept) + ", restored string")


def documents_to_fill_in(spark: SparkSession, source: str) -> DataFrame:
    """Per document: how it was cut and arranged, and digests of the output and of the text restored from it."""
    done = restore_texts(fill_in_middle(load_table(spark, source, "documents")))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                       F.sha2("restored", 256).alias("restored_sha256"))
