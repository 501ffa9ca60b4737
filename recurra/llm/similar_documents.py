"""Groups of near-equal documents: an exact join on the Jaccard similarity of their word n-grams.

All n-grams stand in one global order, rare ones first, so that a document is
a path in a prefix tree.  Two similar documents differ in few n-grams, so their
paths share one within their first steps; each n-gram met there is the root of a subtree
in which the documents below it are compared.  Pairs leave a subtree only if
what remains of both paths is long enough to reach the similarity, and if their
sketches are alike.  A sketch counts n-grams per bin and keeps whether each count is odd: every
bin that differs is a difference between the sets, so no true pair is lost.
Those that are left are compared in full.

Very large groups of near copies would still give a pair for any two of them.
So the first round compares each document with one other of its subtrees,
and the second only documents that are not in one component by then.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.arrays import BYTE_VALUES, LOWER, Spans, binary_column, gather_spans, mix, text_buffer, word_spans
from recurra.llm.components import components
from recurra.llm.repeats import in_map, map_of, map_of_ids, slices, with_ids, without_ids
from recurra.llm.tables import (checkpointed, handing_back, record_batch, schema_with, shuffle_partitions, slice_bits,
                                text_chunks, whole_partition)
from recurra.sources.tables import load_table

# Counters for n-gram frequencies, as a power of two.  They only guide the order, so clashes cost time at most.
COUNTER_BITS = 20
_PART_BITS = 14
# Sketches have 8 words of 64 bins, and twice as many up to this number of times for larger sets.
_SKETCH_WORDS, _DOUBLINGS = 8, 3


class _Sets(NamedTuple):
    """Distinct n-grams of each row in rising order, and each row's first one (one more at the end)."""

    grams: np.ndarray
    first: np.ndarray


def _sets(data: np.ndarray, offsets: np.ndarray, n: int, ranks: np.ndarray | None = None) -> _Sets:
    """A row with fewer than ``n`` words has its whole sequence as its one n-gram.  ``ranks`` puts frequent n-grams last."""
    starts, ends, first = word_spans(data, offsets)
    spans = Spans(Spans(BYTE_VALUES[LOWER[data]]).hash(starts, ends))
    words = np.diff(first)
    count = np.where(words >= n, words - n + 1, np.minimum(words, 1))
    row = np.repeat(np.arange(len(words)), count)
    begin = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    grams = spans.hash(begin, np.minimum(begin + n, first[row + 1]))
    if ranks is not None:
        grams = (ranks[grams >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64) << np.uint64(59)) | (grams >> np.uint64(5))
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.r_[True, (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])][:len(row)]
    return _Sets(grams[new], np.searchsorted(row[new], np.arange(len(words) + 1)))


def frequency_ranks(documents: DataFrame, n: int) -> np.ndarray:
    """For each value of an n-gram's leading bits: 0, or higher the more its frequency stands out."""
    parts = 1 << (COUNTER_BITS - _PART_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.uint32)
        for _, data, offsets in text_chunks(batches):
            grams = (_sets(data, offsets, n).grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)
            total += np.bincount(grams, minlength=len(total)).astype(np.uint32)
        if total.any():
            yield record_batch(part=np.arange(parts, dtype=np.int32), counts=pa.array([x.tobytes() for x in np.split(total, parts)], pa.binary()))

    def add(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        part, counts = np.asarray(rows["part"]), text_buffer(rows["counts"])[0].copy().view(np.uint32).reshape(rows.num_rows, -1)
        for p in np.unique(part):
            yield record_batch(part=np.array([p], np.int32), counts=pa.array([counts[part == p].sum(0, dtype=np.uint64).tobytes()], pa.binary()))

    total = np.zeros((parts, 1 << _PART_BITS), np.uint64)
    for row in (documents.select("text").mapInArrow(handing_back(count), "part int, counts binary").repartition(parts, "part")
                .mapInArrow(whole_partition(add), "part int, counts binary").collect()):
        total[row["part"]] = np.frombuffer(row["counts"], np.uint64)
    usual = total.mean() + 8 * np.sqrt(total.mean()) + 8
    return np.clip(np.floor(np.log2(np.maximum(total.reshape(-1), 1) / usual)) + 1, 0, 31).astype(np.uint8)


def _prefix(size: np.ndarray, percent: int) -> np.ndarray:
    """How many leading n-grams two similar sets share one of, at least."""
    return size - -(-percent * size // 100) + 1


# One more leading n-gram in common is asked of documents for so many n-grams they have.
_STEP = 20


def _longer_prefix(size: np.ndarray, percent: int) -> np.ndarray:
    """Leading n-grams among which similar sets have several in common, the more the larger they are."""
    return np.minimum(size, _prefix(size, percent) + size // _STEP)


def _shared_in_prefix(size: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams of its longer prefix a set shares with that of any similar one, which may be smaller, at least."""
    return 1 + -(-percent * size // 100) // _STEP


def _sketches(grams: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each set's sketch, and each set's first word (one more at the end)."""
    words = _SKETCH_WORDS << np.searchsorted(64 * _SKETCH_WORDS << np.arange(_DOUBLINGS), size, side="left")
    first = np.r_[0, np.cumsum(words)]
    bins = mix(grams) % np.repeat(64 * words, size).astype(np.uint64)
    out = np.zeros(first[-1], np.uint64)
    np.bitwise_xor.at(out, np.repeat(first[:-1], size) + (bins >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bins & np.uint64(63)))
    return out, first


class _Distances:
    """Lower bounds for how many n-grams two sets of similar size don't share."""

    def __init__(self, words: np.ndarray, first: np.ndarray) -> None:
        self._length = np.diff(first)
        self._place = np.zeros((_DOUBLINGS + 1, len(self._length)), np.int32)
        self._equal = []
        for k in range(_DOUBLINGS + 1):
            width = _SKETCH_WORDS << k
            own, longer = (np.flatnonzero(self._length == n) for n in (width, 2 * width))
            self._place[k, np.r_[own, longer]] = np.arange(len(own) + len(longer))
            # Halves laid over each other give the sketch of half the length.
            halves = words[first[longer][:, None] + np.arange(2 * width)].reshape(-1, 2, width)
            self._equal.append(np.r_[words[first[own][:, None] + np.arange(width)], halves[:, 0] ^ halves[:, 1]])

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        width, out = np.minimum(self._length[a], self._length[b]), np.zeros(len(a), np.int64)
        for k in range(_DOUBLINGS + 1):
            at = np.flatnonzero(width == _SKETCH_WORDS << k)
            if len(at):
                one, other = (self._equal[k][self._place[k, x[at]]] for x in (a, b))
                out[at] = np.bitwise_count(one ^ other).sum(1, dtype=np.int64)
        return out


def _subtree_pairs(rows: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of documents under each n-gram that may be similar.

    Without components, each document comes with the first one that it may
    resemble, or with itself if that one comes later; with them, with all of other components.
    """
    every = "component" in rows.column_names
    node, sizes = np.asarray(rows["set_id"]), np.asarray(rows["size"])
    gram, first = text_buffer(rows["grams"])
    gram, place = gram.copy().view(np.uint64), text_buffer(rows["places"])[0].copy().view(np.int32)
    words, first_word = text_buffer(rows["sketch"])
    apart = _Distances(words.copy().view(np.uint64), first_word // 8)
    row = np.repeat(np.arange(len(node)), np.diff(first) // 8)
    order = np.lexsort((node[row], gram))
    gram, place, row = gram[order], place[order], row[order]
    size, component = sizes[row], (np.asarray(rows["component"]) if every else node)[row]
    end = np.searchsorted(gram, gram, side="right")
    partner = np.full(len(node), np.iinfo(np.int64).max)
    at, step = np.arange(len(gram)), 1
    while len(at := at[at + step < end[at]]):
        a, b = at, at + step
        few = np.minimum(size[a], size[b])
        needed = -(-percent * (size[a] + size[b]) // (100 + percent))  # n-grams in common, at least
        may = (component[a] != component[b]) & (few >= needed) & (np.minimum(size[a] - place[a], size[b] - place[b]) >= needed - np.minimum(place[a], place[b]))
        a, b, needed = a[may], b[may], needed[may]
        may = apart(row[a], row[b]) <= size[a] + size[b] - 2 * needed
        a, b = row[a[may]], row[b[may]]
        if not every:
            np.minimum.at(partner, a, node[a])
            np.minimum.at(partner, b, node[a])
        elif len(a):
            yield record_batch(a=node[a], b=node[b])
        step += 1
    if not every:
        found = partner <= node
        yield record_batch(a=partner[found], b=node[found])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int, held: list[Broadcast]) -> DataFrame:
    """The ``pairs`` whose sets have at least ``percent`` per cent of their union in common."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (x, fx), (y, fy) = (text_buffer(batch.column(c)) for c in ("grams_a", "grams_b"))
            x, fx, y, fy = x.copy().view(np.uint64), fx // 8, y.copy().view(np.uint64), fy // 8
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                one, other = x[fx[i]:fx[i + 1]], y[fy[i]:fy[i + 1]]
                common = int((other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one).sum())
                keep[i] = 100 * common >= percent * (len(one) + len(other) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    # Sets are large, so only those that a pair names are shuffled.
    one = with_ids(sets, "set_id", map_of_ids(pairs.select("a")), held=held).withColumnsRenamed({"set_id": "a", "grams": "grams_a"})
    other = with_ids(sets, "set_id", map_of_ids(pairs.select("b")), held=held).withColumnsRenamed({"set_id": "b", "grams": "grams_b"})
    return checkpointed(pairs.join(one, "a").join(other, "b").select("a", "b", "grams_a", "grams_b").mapInArrow(handing_back(compare), "a long, b long"))


def similar_documents(documents: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row.

    Words are what stands between white space, with A-Z in lower case.  Two
    documents are linked if their sets of ``n`` consecutive words have at least
    ``percent`` per cent of their union in common; ``component_id`` is the smallest ``doc_id`` that links
    lead to, the document's own included.  A document of fewer words has its whole
    sequence as one n-gram; one without words is linked with nothing.  Rows with the
    same id are one document; a row without an id has no component.
    """
    spark = documents.sparkSession
    bits, ranks = slice_bits(spark), spark.sparkContext.broadcast(frequency_ranks(documents, n))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with a hash of its set, and rows with the leading n-grams of all."""
        for batch, data, offsets in text_chunks(batches):
            sets = _sets(data, offsets, n, ranks.value)
            size = np.diff(sets.first)
            sums = np.r_[np.uint64(0), np.cumsum(mix(sets.grams))], np.r_[np.uint64(0), np.cumsum(mix(sets.grams ^ np.uint64(0x5BD1E995)))]
            keys = [(s[sets.first[1:]] - s[sets.first[:-1]]).view(np.int64) for s in sums]
            # Copies within the chunk count once.
            _, once = np.unique(np.stack(keys, 1), axis=0, return_index=True)
            once = once[size[once] > 0]
            leading = _longer_prefix(size[once], percent)
            at = np.repeat(sets.first[once], leading) + np.arange(leading.sum()) - np.repeat(np.cumsum(leading) - leading, leading)
            part, hashes = slices(np.sort(mix(sets.grams[at])), bits)
            rows, parts = batch.num_rows, len(part)
            none = lambda k, kind: pa.nulls(k, kind)
            yield record_batch(doc_id=batch.column("doc_id"), size=size, key_a=keys[0], key_b=keys[1],
                               slice=none(rows, pa.int32()), hashes=none(rows, pa.binary()))
            yield record_batch(doc_id=none(parts, pa.int64()), size=none(parts, pa.int64()), key_a=none(parts, pa.int64()),
                               key_b=none(parts, pa.int64()), slice=part, hashes=hashes)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summary = checkpointed(texts.mapInArrow(handing_back(summarise), "doc_id long, size long, key_a long, key_b long, slice int, hashes binary"))
    repeated = spark.sparkContext.broadcast(map_of(spark, summary.where("slice is not null").select("slice", "hashes")))

    held = [ranks, repeated]

    members = summary.where("size > 0 and doc_id is not null").select("doc_id", "key_a", "key_b")
    named = checkpointed(members.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("b")))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sets of documents with enough leading n-grams that occur elsewhere."""
        for batch, data, offsets in text_chunks(batches):
            sets = _sets(data, offsets, n, ranks.value)
            size = np.diff(sets.first)
            row = np.repeat(np.arange(len(size)), size)
            shared = np.arange(len(row)) - sets.first[row] < _longer_prefix(size, percent)[row]
            shared[shared] = in_map(mix(sets.grams[shared]), repeated.value)
            some = (size > 0) & (np.bincount(row[shared], minlength=len(size)) >= _shared_in_prefix(size, percent))
            yield record_batch(set_id=batch.column("doc_id").filter(pa.array(some)),
                               grams=binary_column(sets.grams[some[row]].view(np.uint8), 8 * np.r_[0, np.cumsum(size[some])]))

    # Of equal sets, the one with the smallest id stands for all.
    sets = checkpointed(with_ids(texts.where("doc_id is not null"), "doc_id", map_of_ids(named.select("b")), held=held,
                                 then=collect, schema="set_id long, grams binary"))

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The leading n-grams of each set that occur elsewhere, in a row for each slice of n-grams."""
        for batch in batches:
            data, offsets = text_buffer(batch.column("grams"))
            grams, first = data.copy().view(np.uint64), offsets // 8
            size = np.diff(first)
            row = np.repeat(np.arange(len(size)), size)
            place = np.arange(len(row)) - first[row]
            words, first_word = _sketches(grams, size)
            at = np.flatnonzero(place < _prefix(size, percent)[row])
            at = at[in_map(mix(grams[at]), repeated.value)]
            part = (mix(grams[at]) >> np.uint64(64 - bits)).astype(np.int32)
            order = np.lexsort((part, row[at]))
            at, part = at[order], part[order]
            new = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (row[at][1:] != row[at][:-1])][:len(at)])
            last = np.r_[new[1:], len(at)][:len(new)]
            for own in np.array_split(np.arange(len(new)), len(new) // 50_000 + 1):
                if len(own):
                    inside, ends = at[new[own[0]]:last[own[-1]]], np.r_[new[own], last[own[-1]]] - new[own[0]]
                    holder = row[at[new[own]]]
                    others = [batch.column(c).take(pa.array(holder)) for c in batch.schema.names if c != "grams"]
                    yield pa.RecordBatch.from_arrays(
                        [*others, pa.array(part[new[own]]), pa.array(size[holder]), binary_column(grams[inside].view(np.uint8), 8 * ends),
                         binary_column(place[inside].astype(np.int32).view(np.uint8), 4 * ends),
                         binary_column(*gather_spans(words.view(np.uint8), 8 * first_word[holder], 8 * first_word[holder + 1]))],
                        names=[*(c for c in batch.schema.names if c != "grams"), "slice", "size", "grams", "places", "sketch"])

    def pairs_of(sets: DataFrame) -> DataFrame:
        branches = sets.mapInArrow(handing_back(branch), schema_with(sets.drop("grams"), "slice int, size long, grams binary, places binary, sketch binary"))
        return branches.repartition(shuffle_partitions(spark), "slice").mapInArrow(
            whole_partition(lambda table: _subtree_pairs(table, percent)), "a long, b long")

    first_pairs = checkpointed(pairs_of(sets).groupBy("b").agg(F.min("a").alias("a")))
    links = _similar(first_pairs.where("a <> b"), sets, percent, held)
    copies = members.join(named, ["key_a", "key_b"]).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")
    found = components(links)
    # Sets that resembled none in the first round don't in the second.
    rest = with_ids(sets, "set_id", map_of_ids(first_pairs.select("b")), held=held).join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
    rest = rest.withColumn("component", F.coalesce("component", "set_id"))
    found = components(links.unionByName(_similar(checkpointed(pairs_of(rest).distinct()), sets, percent, held)).unionByName(copies))
    for shared in held:  # everything that needed them is written
        shared.destroy()
    return summary.where("slice is null").join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """``documents`` with only the smallest id of each group of similar ones; rows without an id stay."""
    return without_ids(documents, checkpointed(similar_documents(documents, n, percent).where("doc_id <> component_id").select("doc_id")))


def document_groups(spark: SparkSession, source: str) -> DataFrame:
    """Every document with its number of word shingles and the group of near copies it belongs to."""
    return similar_documents(load_table(spark, source, "documents"))
