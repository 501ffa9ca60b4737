"""Finding every window of a given length that occurs more than once in a corpus.

A window is ``length`` consecutive units (bytes or words) of one document.
Comparing all windows would mean shuffling many times the corpus, so they are
first narrowed down:

* The *anchor* of a window is the run of ``gram`` units within it whose hash is
  smallest.  Equal windows have equal anchors, and neighbouring windows mostly
  share one, so there are few anchors.
* A census of the anchors (only their hashes are shuffled) leaves a bit map of
  fixed size of those that occur more than once.
* Only the text around repeated anchors is shuffled, by anchor, and its windows
  are compared there.  The bit map may let through a few anchors too many,
  which costs time and changes nothing.

Within a batch of rows, repeats of the very same stretch of text are settled on
the spot and leave as finished spans, so a passage that a third of all
documents share does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from recurra.llm.arrays import BYTE_VALUES, Spans, binary_column, gather_spans, mix, row_chunks, text_buffer, word_spans
from recurra.llm.tables import (handing_back, packed, record_batch, schema_with, shuffle_partitions, slice_bits,
                                text_chunks, unpacked, whole_partition)

# Size of the bit map of repeated anchors, as a power of two: 2**27 bits are 16 MB.
MAP_BITS = 27

SPANS = "doc_id long, text_key long, start int, end int"
# ``rows`` holds packed rows with doc_id, text_key, start, count and text; ``settled`` packed spans.
SUFFIXES = "slice int, rows binary, settled binary"


class BitMap:
    """A set of hashes by their leading ``MAP_BITS`` bits.

    It travels compressed: most maps are nearly empty, and every executor keeps a copy on disk.
    """

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    def __reduce__(self) -> tuple:
        return _restored_map, (pa.compress(self.bits.tobytes(), codec="zstd", asbytes=True), self.bits.size)


def _restored_map(compressed: bytes, size: int) -> BitMap:
    return BitMap(np.frombuffer(pa.decompress(compressed, size, codec="zstd"), np.uint8))


class Windows(NamedTuple):
    """What counts as a window, and which of two equal windows is the later one.

    ``across`` compares documents only: equal windows of one document are not repeats of each other.
    """

    words: bool
    length: int
    gram: int
    across: bool


class _Units(NamedTuple):
    values: np.ndarray
    first: np.ndarray
    starts: np.ndarray | None
    ends: np.ndarray | None


def _units(data: np.ndarray, offsets: np.ndarray, words: bool) -> _Units:
    if not words:
        return _Units(BYTE_VALUES[data], offsets, None, None)
    starts, ends, first = word_spans(data, offsets)
    return _Units(Spans(BYTE_VALUES[data]).hash(starts, ends), first, starts, ends)


class _Runs(NamedTuple):
    """Consecutive windows with the same anchor: their row, first window, number and the anchor's hash."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def _runs(units: _Units, spans: Spans, w: Windows) -> _Runs:
    n = len(units.values)
    if n < w.length:
        none = np.zeros(0, np.int64)
        return _Runs(none, none, none, none.astype(np.uint64))
    grams = spans.windows(w.gram)
    place = np.uint64((1 << max(22, n.bit_length())) - 1)
    low = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    width, step = w.length - w.gram + 1, 1
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if step < width:
        low = np.minimum(low[:len(low) - (width - step)], low[width - step:])
    inside = np.zeros(n + 1, np.int8)
    sizes = np.diff(units.first)
    long = np.flatnonzero(sizes >= w.length)
    inside[units.first[long]] += 1
    inside[units.first[long + 1] - w.length + 1] -= 1
    at = np.flatnonzero(np.cumsum(inside[:len(low)], dtype=np.int8))
    anchor = (low[at] & place).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (np.diff(at) != 1)])[:len(at)]
    start = at[new]
    return _Runs(np.searchsorted(units.first, start, side="right") - 1, start,
                 np.diff(np.r_[new, len(at)]), mix(grams[anchor[new]]))  # the smallest hashes are no even hashes


def slices(keys: np.ndarray, bits: int) -> tuple[np.ndarray, pa.Array]:
    """Sorted hashes split by their leading ``bits``: the parts' numbers, and the next 32 bits of each hash."""
    part, first = np.unique((keys >> np.uint64(64 - bits)).astype(np.int32), return_index=True)
    rest = ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
    return part, binary_column(rest.view(np.uint8), 4 * np.r_[first, len(keys)])


def map_of(spark: SparkSession, sliced: DataFrame, least: int = 2) -> BitMap:
    """Bit map of the hashes that occur ``least`` times (1 or 2) or more in ``sliced`` (``slice``, ``hashes``; see :func:`slices`).

    Its size is fixed, so it is safe to collect and broadcast however many hashes there are.
    """
    bits = slice_bits(spark)

    def count(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        data, offsets = text_buffer(rows["hashes"])
        part = np.repeat(np.asarray(rows["slice"]).astype(np.uint64), np.diff(offsets) // 4)
        hashes = np.sort((part << np.uint64(32)) | data.copy().view(np.uint32))
        if least == 2:
            hashes = hashes[1:][hashes[1:] == hashes[:-1]]
        bit = np.unique(hashes >> np.uint64(32 + bits - MAP_BITS)).astype(np.int64)
        part = bit >> (MAP_BITS - bits)
        for s in np.unique(part):
            own = np.zeros(1 << (MAP_BITS - bits), np.uint8)
            own[bit[part == s] & (len(own) - 1)] = 1
            yield record_batch(slice=np.array([s], np.int32), bits=pa.array([np.packbits(own).tobytes()], pa.binary()))

    found = sliced.repartition(shuffle_partitions(spark), "slice").mapInArrow(whole_partition(count), "slice int, bits binary")
    out = np.zeros((1 << bits, 1 << (MAP_BITS - bits - 3)), np.uint8)
    for row in found.collect():
        out[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return BitMap(out.reshape(-1))


def _id_hashes(ids: pa.Array) -> np.ndarray:
    return mix(np.asarray(ids.fill_null(0)).astype(np.int64).view(np.uint64))


def map_of_ids(ids: DataFrame) -> BitMap:
    """Bit map of the values in the one column of ``ids``."""
    bits, name = slice_bits(ids.sparkSession), ids.columns[0]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, hashes = slices(np.unique(_id_hashes(batch.column(name))), bits)
            yield record_batch(slice=part, hashes=hashes)

    return map_of(ids.sparkSession, ids.mapInArrow(handing_back(collect), "slice int, hashes binary"), least=1)


def with_ids(rows: DataFrame, column: str, bit_map: BitMap, present: bool = True, held: list[Broadcast] | None = None,
             then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None, schema: str | None = None) -> DataFrame:
    """The ``rows`` whose ``column`` is in the map of ids (a few others may pass too), or those that surely aren't.

    The broadcast map is added to ``held``, for a caller who can destroy it once the rows were used.
    ``then`` turns the rows kept into rows of ``schema`` within the same Python worker; a
    ``mapInArrow`` of its own would start a second worker for each task.
    """
    shared = rows.sparkSession.sparkContext.broadcast(bit_map)
    if held is not None:
        held.append(shared)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_map(_id_hashes(batch.column(column)), shared.value) == present))

    return rows.mapInArrow(handing_back(select if then is None else lambda batches: then(select(batches))), schema or rows.schema)


def without_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` except those whose ``doc_id`` is in ``ids``; only rows that may be among them are shuffled."""
    bit_map = map_of_ids(ids.select("doc_id"))
    checked = with_ids(documents, "doc_id", bit_map).join(ids.select("doc_id").distinct(), "doc_id", "left_anti")
    return with_ids(documents, "doc_id", bit_map, False).unionByName(checked)


def repeated_anchors(documents: DataFrame, w: Windows) -> BitMap:
    """Bit map of the anchors that occur more than once in the whole corpus."""
    bits = slice_bits(documents.sparkSession)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_chunks(batches):
            units = _units(data, offsets, w.words)
            anchors, counts = np.unique(_runs(units, Spans(units.values), w).anchor, return_counts=True)
            part, hashes = slices(np.repeat(anchors, np.minimum(counts, 2)), bits)
            yield record_batch(slice=part, hashes=hashes)

    return map_of(documents.sparkSession, documents.select("text").mapInArrow(handing_back(collect), "slice int, hashes binary"))


def in_map(anchors: np.ndarray, bit_map: BitMap) -> np.ndarray:
    bit = (anchors >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    return (bit_map.bits[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1


def _merged(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans that touch or overlap; starts and ends rise within a row."""
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (start[1:] > end[:-1])])[:len(row)]
    last = np.r_[new[1:], len(row)][:len(new)] - 1
    return row[new], start[new], end[last]


def _later(same: np.ndarray, doc: np.ndarray, start: np.ndarray, across: bool) -> np.ndarray:
    """Which items have an equal item in an earlier place; ``same`` holds hashes, items come sorted by document and start."""
    order = np.argsort(same, kind="stable")
    new = np.r_[True, same[order][1:] != same[order][:-1]][:len(order)]
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = doc[order] > doc[first]
    if not across:
        later |= (doc[order] == doc[first]) & (start[order] > start[first])
    out = np.zeros(len(same), bool)
    out[order] = later
    return out


def suffixes(texts: DataFrame, w: Windows, bit_map: BitMap) -> DataFrame:
    """The text around each repeated anchor, with its place, packed by slice; settled repeats come as spans without text.

    ``texts`` has ``doc_id`` (not null), ``text`` and ``text_key``.
    """
    spark = texts.sparkSession
    bits, shared = slice_bits(spark), spark.sparkContext.broadcast(bit_map)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            parts, slice_of, settled = [], [], []
            for batch, data, offsets in text_chunks([whole]):
                units = _units(data, offsets, w.words)
                spans = Spans(units.values)
                runs = _runs(units, spans, w)
                runs = _Runs(*(x[in_map(runs.anchor, shared.value)] for x in runs))
                doc, key = (np.asarray(batch.column(c)) for c in ("doc_id", "text_key"))
                start, end = runs.start - units.first[runs.row], runs.start + runs.count - 1 + w.length
                order = np.lexsort((start, doc[runs.row]))
                again = np.zeros(len(order), bool)
                again[order] = _later(spans.hash(runs.start, end)[order], doc[runs.row][order], start[order], w.across)
                row, first, last = _merged(runs.row[again], runs.start[again], end[again])
                settled.append(span_batch(doc[row], key[row], first - units.first[row], last - units.first[row]))
                row, first, last = runs.row[~again], runs.start[~again], end[~again]
                if w.words:
                    first, last = units.starts[first], units.ends[last - 1]
                slice_of.append((runs.anchor[~again] >> np.uint64(64 - bits)).astype(np.int32))
                parts.append(record_batch(doc_id=doc[row], text_key=key[row], start=start[~again].astype(np.int32),
                                          count=runs.count[~again].astype(np.int32), text=binary_column(*gather_spans(data, first, last))))
            if parts:
                settled = pa.Table.from_batches(settled)
                yield record_batch(slice=np.array([len(settled) % (1 << bits)], np.int32), rows=pa.nulls(1, pa.binary()),
                                   settled=pa.array([packed(settled)], pa.binary()))
                part = np.concatenate(slice_of)
                order = np.argsort(part, kind="stable")
                rows = pa.Table.from_batches(parts).take(pa.array(order)).combine_chunks()
                number, first = np.unique(part[order], return_index=True)
                if len(number):
                    yield record_batch(slice=number, rows=pa.array([packed(rows.slice(a, b - a)) for a, b in zip(first, np.r_[first[1:], len(part)], strict=True)], pa.binary()),
                                       settled=pa.nulls(len(number), pa.binary()))

    return texts.where("doc_id is not null").mapInArrow(handing_back(cut), SUFFIXES)


def windows_of(rows: pa.Table, w: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows in ``rows`` of suffixes, the row of each and its place in the row's text."""
    data, offsets = text_buffer(rows["text"])
    count = np.asarray(rows["count"]).astype(np.int64)
    hashes, owner, place = [], [], []
    for first, last in row_chunks(offsets):
        units = _units(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], w.words)
        own = count[first:last]
        index = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        hashes.append(Spans(units.values).windows(w.length)[np.repeat(units.first[:-1], own) + index])
        owner.append(np.repeat(np.arange(first, last, dtype=np.int32), own))
        place.append(index.astype(np.int32))
    return np.concatenate(hashes), np.concatenate(owner), np.concatenate(place)


def by_place(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])


def later_windows(rows: pa.Table, hashes: np.ndarray, owner: np.ndarray, place: np.ndarray, w: Windows) -> np.ndarray:
    """Which windows equal one in an earlier place among ``rows``, which come sorted by place."""
    doc, start = np.asarray(rows["doc_id"]), np.asarray(rows["start"])
    return _later(hashes, doc[owner], start[owner] + place, w.across)


def covered(rows: pa.Table, owner: np.ndarray, place: np.ndarray, w: Windows) -> pa.RecordBatch:
    """Spans of units covered by the given windows."""
    row, first, last = _merged(owner, place, place + w.length)
    start = np.asarray(rows["start"])[row] + first
    return span_batch(np.asarray(rows["doc_id"])[row], np.asarray(rows["text_key"])[row], start, start + last - first)


def span_batch(doc: np.ndarray, key: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return record_batch(doc_id=doc, text_key=key, start=start.astype(np.int32), end=end.astype(np.int32))


def settled_spans(group: pa.Table) -> Iterator[pa.RecordBatch]:
    settled = unpacked(group["settled"])
    if settled is not None:
        yield from settled.to_batches()


def remove_spans(documents: DataFrame, spans: DataFrame, words: bool) -> DataFrame:
    """Each document with what is left of it.

    Adds ``n_units`` (bytes or words), ``n_removed``, ``n_spans`` (longest runs
    of removed units) and ``kept`` (binary: the remaining bytes, or the remaining
    words joined by single spaces) to the columns of ``documents``, replacing
    columns of these names.
    """
    from pyspark.sql import functions as F

    added = ["n_units", "n_removed", "n_spans", "kept"]
    documents = documents.drop(*added)
    lists = spans.groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(
        F.collect_list(F.struct("start", "end")).alias("_spans"))
    # Documents without spans are finished where they are read; only the others are shuffled.
    touched = map_of_ids(spans.select("doc_id"))
    both = with_ids(documents, "doc_id", touched).join(
        lists, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_key")), "left").drop("_doc", "_key")
    both = both.unionByName(with_ids(documents, "doc_id", touched, False).withColumn("_spans", F.lit(None).cast(both.schema["_spans"].dataType)))
    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            if words:
                starts, ends, first = word_spans(data, offsets)
            else:
                first = offsets
            lists = batch.column("_spans")
            found = lists.flatten()
            row = np.repeat(np.arange(batch.num_rows), np.asarray(lists.value_lengths().fill_null(0)))
            cover = np.zeros(first[-1] + 1, np.int32)
            np.add.at(cover, first[row] + np.asarray(found.field("start")), 1)
            np.add.at(cover, first[row] + np.asarray(found.field("end")), -1)
            gone = np.cumsum(cover)[:-1] > 0
            total = np.r_[0, np.cumsum(gone)]
            begins = gone & ~np.r_[False, gone[:-1]]
            begins[first[:-1][np.diff(first) > 0]] |= gone[first[:-1][np.diff(first) > 0]]
            runs = np.r_[0, np.cumsum(begins)]
            left = np.flatnonzero(~gone)
            place = np.searchsorted(left, first)
            if words:
                spaced = np.r_[data, np.uint8(32)]
                text, at = gather_spans(spaced, starts[left], ends[left] + 1)
                if len(text):
                    text[at[1:] - 1] = 32
                last = np.maximum(at[place[1:]] - (np.diff(place) > 0), at[place[:-1]])
                text, kept = gather_spans(text, at[place[:-1]], last)
            else:
                text, kept = data[left], place
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names] + [pa.array(np.diff(first)), pa.array(np.diff(total[first])),
                                                    pa.array(np.diff(runs[first])), binary_column(text, kept)], names=names + added)

    return both.mapInArrow(handing_back(cut), schema_with(documents, "n_units long, n_removed long, n_spans long, kept binary"))


