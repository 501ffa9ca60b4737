"""Toxicity scores from the nearest labelled examples.

Texts are compared by the TF-IDF cosine over all words, and beginnings of words,
of the examples.  A term weighs the less the better chance alone explains how it
is spread over the two labels, so that what says nothing about toxicity hardly
blurs who is near whom, while many weak signs still add up.

Every text is compared with every example, so the neighbours found are exact:
frequent terms by multiplying matrices, the others by lists of the examples
that hold them.

The neighbours vote with their similarity.  A text that shares no term with any
example gets the share of toxic ones among examples of that kind.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.arrays import BYTE_VALUES, LOWER, Spans
from recurra.llm.repeats import without_ids
from recurra.llm.tables import Folded, checkpointed, hand_back_memory, handing_back, record_batch, shuffle_partitions, text_chunks, whole_partition
from recurra.sources.tables import load_table

# Labelled texts used as examples: at most so many of each label.
EXAMPLES_PER_LABEL = 4096
# Strength of a term's tie to the labels at which it has half of its full weight.
HALF_WEIGHT = 7.0
# Beginnings of words, in bytes, that count as terms next to whole words.
STEMS = (4, 5, 6, 7)
NEIGHBOURS = 15
# So many of the most frequent terms are compared by multiplying matrices, for so many texts at a time.
FREQUENT_TERMS = 1024
TEXTS_AT_A_TIME = 128
# Bytes of text handled at a time while the examples lie next to them in memory.
SCORED_BYTES = 1 << 18
# Terms whose numbers of texts travel together.
TERMS_PER_PART = 1024
# Similarity that the share among all examples weighs in with.
PRIOR = 0.1

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _terms(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hash of every word, then of every stem: words are runs of letters and digits, A-Z in lower case."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    row = np.searchsorted(offsets, starts, side="right") - 1
    spans = Spans(BYTE_VALUES[LOWER[data]])
    yield row, spans.hash(starts, ends)
    for stem in STEMS:
        longer = np.flatnonzero(ends - starts > stem)
        yield row[longer], spans.hash(starts[longer], starts[longer] + stem)


def term_strengths(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all terms of the examples, and how strongly the presence of each depends on the label.

    ``examples`` has ``text`` and ``toxic`` (0 or 1).  Tasks count in how many toxic and other
    texts each term stands; one task compares the counts, which are bounded like the examples.
    The strength is the log-likelihood ratio against independence: about 1 by chance alone.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            toxic = np.asarray(batch.column("toxic")).astype(np.int64)
            yield record_batch(term=np.zeros(1, np.int64), toxic=toxic.sum(keepdims=True), other=(1 - toxic).sum(keepdims=True))
            for row, term in _terms(data, offsets):
                order = np.lexsort((row, term))
                row, term = row[order], term[order]
                once = np.r_[True, (term[1:] != term[:-1]) | (row[1:] != row[:-1])][:len(term)]
                new, inverse = np.unique(term[once], return_inverse=True)
                with_label = np.bincount(inverse, toxic[row[once]], len(new)).astype(np.int64)
                yield record_batch(term=new.view(np.int64), toxic=with_label, other=np.bincount(inverse, minlength=len(new)) - with_label)

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        term, inverse = np.unique(np.asarray(rows["term"]).view(np.uint64), return_inverse=True)
        seen = np.stack([np.bincount(inverse, np.asarray(rows[c]), len(term)) for c in ("toxic", "other")], 1)
        total, term, seen = seen[0], term[1:], seen[1:]  # the term 0 stands for all texts
        table = np.stack([seen, total - seen], 1)
        expected = table.sum(2, keepdims=True) * table.sum(1, keepdims=True) / total.sum()
        with np.errstate(divide="ignore", invalid="ignore"):
            strength = 2 * np.where(table > 0, table * np.log(table / expected), 0).sum((1, 2))
        yield record_batch(term=term.view(np.int64), strength=np.maximum(0, strength))

    counts = examples.select("text", "toxic").mapInArrow(handing_back(count), "term long, toxic long, other long")
    told = counts.repartition(1).mapInArrow(whole_partition(compare), "term long, strength double").toArrow()
    return np.asarray(told["term"]).astype(np.int64).view(np.uint64), np.asarray(told["strength"]).astype(float)


def _known_terms(data: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms of each text that stand in the sorted array ``known``: each row's first (one more at the end), places and counts."""
    rows, found = len(offsets) - 1, [np.zeros(0, np.int64)]
    for row, term in _terms(data, offsets) if len(known) else ():
        at = np.minimum(np.searchsorted(known, term), len(known) - 1)
        hit = known[at] == term
        found.append(row[hit] * len(known) + at[hit])
    pairs, counts = np.unique(np.concatenate(found), return_counts=True)
    size = max(1, len(known))
    return np.searchsorted(pairs, np.arange(rows + 1) * size), pairs % size, counts


def texts_with_terms(documents: DataFrame, terms: Broadcast) -> tuple[int, np.ndarray]:
    """The number of ``documents``, and in how many of them each of the ``terms`` stands."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, texts = terms.value, 0
        seen = np.zeros(-(-(len(known) + 1) // TERMS_PER_PART) * TERMS_PER_PART, np.int64)
        for batch, data, offsets in text_chunks(batches):
            seen[:len(known)] += np.bincount(_known_terms(data, offsets, known)[1], minlength=len(known))
            texts += batch.num_rows
        seen[len(known)] = texts
        parts = seen.reshape(-1, TERMS_PER_PART)
        some = np.flatnonzero(parts.any(1))
        yield record_batch(part=some.astype(np.int32), seen=pa.array([row.tobytes() for row in parts[some]], pa.binary()))

    def add(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        part, inverse = np.unique(np.asarray(rows["part"]), return_inverse=True)
        total = np.zeros((len(part), TERMS_PER_PART), np.int64)
        for i, seen in zip(inverse, rows["seen"], strict=True):
            total[i] += np.frombuffer(seen.as_buffer(), np.int64)
        yield record_batch(part=part, seen=pa.array([row.tobytes() for row in total], pa.binary()))

    schema, size = "part int, seen binary", len(terms.value)
    counted = documents.select("text").mapInArrow(handing_back(count), schema)
    out = np.zeros((size // TERMS_PER_PART + 1, TERMS_PER_PART), np.int64)
    for row in counted.repartition(shuffle_partitions(documents.sparkSession), "part").mapInArrow(whole_partition(add), schema).collect():
        out[row["part"]] = np.frombuffer(row["seen"], np.int64)
    return int(out.reshape(-1)[size]), out.reshape(-1)[:size]


def count_terms(documents: DataFrame, terms: Broadcast) -> DataFrame:
    """``doc_id``, and per text the ``terms`` in it (their places) with their ``counts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            first, *found = _known_terms(data, offsets, terms.value)
            lists = (pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(x.astype(np.int32))) for x in found)
            yield record_batch(doc_id=batch.column("doc_id"), **dict(zip(("terms", "counts"), lists, strict=True)))

    return documents.select("doc_id", "text").mapInArrow(handing_back(count), "doc_id long, terms array<int>, counts array<int>")


def _rows_of(found: pa.Table) -> list[dict]:
    """The rows of :func:`count_terms` by id; their arrays are views of the table's."""
    rows = []
    for batch in (b for b in found.to_batches() if b.num_rows):
        lists = (np.split(np.asarray(batch[c].flatten()), np.cumsum(np.asarray(batch[c].value_lengths()))[:-1]) for c in ("terms", "counts"))
        rows += [dict(zip(("doc_id", "terms", "counts"), row, strict=True)) for row in zip(batch["doc_id"].to_pylist(), *lists, strict=True)]
    return sorted(rows, key=lambda row: row["doc_id"])


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    size = last - first
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


class Examples(NamedTuple):
    """Labelled examples with their labels, votes' weights and ids, and the shares of the terms in their unit vectors.

    ``frequent`` has a row for each of the most frequent terms, ``column`` its number for each term
    (-1 for the others).  The examples that hold term t are ``holder[first[t]:first[t + 1]]``.
    """

    term_weight: np.ndarray
    column: np.ndarray
    frequent: np.ndarray
    first: np.ndarray
    holder: np.ndarray
    part: np.ndarray
    toxic: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    base: float

    def similarities(self, first: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Cosines of texts (rows) and examples; text i has the terms from ``first[i]`` to ``first[i + 1]``."""
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        weights = (1 + np.log(counts)) * self.term_weight[terms]
        length = np.sqrt(np.bincount(row, weights ** 2, len(first) - 1))
        weights = (weights / np.where(length > 0, length, 1)[row]).astype(np.float32)
        column = self.column[terms]
        often = column >= 0
        dense = np.zeros((len(first) - 1, len(self.frequent)), np.float32)
        dense[row[often], column[often]] = weights[often]
        out = dense @ self.frequent
        for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            rare = terms[a:b][~often[a:b]]
            start, end = self.first[rare], self.first[rare + 1]
            at = _ranges(start, end)
            out[i] += np.bincount(self.holder[at], self.part[at] * np.repeat(weights[a:b][~often[a:b]], end - start), out.shape[1])
        return out

    def best(self, similarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples with a similarity above 0, and their similarities; of equally near ones the smaller ids."""
        least = np.partition(similarity, -NEIGHBOURS)[-NEIGHBOURS] if len(similarity) > NEIGHBOURS else 0
        near = np.flatnonzero((similarity >= least) & (similarity > 0))
        near = near[np.lexsort((self.ids[near], -similarity[near]))[:NEIGHBOURS]]
        return near, similarity[near].astype(float)

    def nearest(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`best` for one text."""
        return self.best(self.similarities(np.array([0, len(terms)]), terms, counts)[0])

    def scores(self, first: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> Iterator[tuple[float, list[int]]]:
        """For each text the chance that it is toxic, and the ids of the examples that say so."""
        for i in range(0, len(first) - 1, TEXTS_AT_A_TIME):
            own = first[i:i + TEXTS_AT_A_TIME + 1]
            for similarity in self.similarities(own - own[0], terms[own[0]:own[-1]], counts[own[0]:own[-1]]):
                best, near = self.best(similarity)
                votes = near * self.weight[best]
                yield float((votes @ self.toxic[best] + PRIOR * self.base) / (votes.sum() + PRIOR)), self.ids[best].tolist()


def build_examples(rows: list, toxic: dict[int, int], share: dict[int, float], term_weight: np.ndarray) -> Examples:
    """Index the examples; ``share`` is the part of each label's rows that became examples."""
    # One text at a time: numbers of double width for all terms of all examples would take hundreds of megabytes.
    length, parts = np.zeros(len(rows)), [np.zeros(0, np.float32)]
    for i, r in enumerate(rows):
        own = (1 + np.log(r["counts"])) * term_weight[np.asarray(r["terms"], np.int64)]
        length[i] = np.sqrt(np.cumsum(own ** 2)[-1]) if len(own) else 0
        parts.append((own / (length[i] or 1)).astype(np.float32))
    terms = np.concatenate([np.zeros(0, np.int32), *(np.asarray(r["terms"], np.int32) for r in rows)])
    row, part = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r["terms"]) for r in rows]), np.concatenate(parts)
    del parts
    label = np.array([toxic[row["doc_id"]] for row in rows], float)
    weight = np.array([1 / share[int(y)] for y in label])
    weight /= weight.max(initial=1)
    empty = length == 0
    base = (weight[empty] @ label[empty] + weight @ label / max(1e-9, weight.sum())) / (weight[empty].sum() + 1) if len(rows) else 0.0
    holders = np.bincount(terms, minlength=len(term_weight))
    often = np.argsort(-holders, kind="stable")[:FREQUENT_TERMS]
    column = np.full(len(term_weight), -1, np.int32)
    column[often] = np.arange(len(often))
    frequent = np.zeros((len(often), len(rows)), np.float32)
    dense = column[terms] >= 0
    frequent[column[terms[dense]], row[dense]] = part[dense]
    terms, row, part = terms[~dense], row[~dense], part[~dense]
    order = np.argsort(terms, kind="stable")
    first = np.r_[0, np.cumsum(np.bincount(terms, minlength=len(term_weight)))]
    ids = np.array([row["doc_id"] for row in rows], np.int64)
    return Examples(term_weight, column, frequent, first, row[order].astype(np.int32), part[order], label, weight, ids, float(base))


def held_out() -> Column:
    """Whether a document's label is kept for measuring: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (ids of the examples that voted, nearest first) of each document.

    Learns from ``labels`` (``doc_id``, ``toxic``) of documents that aren't held
    out, at most :data:`EXAMPLES_PER_LABEL` of each label, chosen by a hash of the id.  Of
    several labels for one document the highest counts.  Null texts are empty.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES_PER_LABEL) for y in (0, 1)]
    toxic = {r["doc_id"]: r["toxic"] for part in chosen for r in part.collect()}
    spark = documents.sparkSession
    ids = spark.createDataFrame(list(toxic.items()), "doc_id long, toxic long")
    texts = checkpointed(documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"]))
    known, strength = term_strengths(texts)
    terms = spark.sparkContext.broadcast(known)
    total, seen = texts_with_terms(documents, terms)
    weight = np.log1p(total / np.maximum(1, seen)) * strength ** 2 / (strength ** 2 + HALF_WEIGHT ** 2)
    rows = _rows_of(count_terms(texts, terms).toArrow())
    kept = {y: max(1, sum(v == y for v in toxic.values())) / max(1, totals.get(y, 0)) for y in (0, 1)}
    *arrays, base = build_examples(rows, toxic, kept, weight)
    del rows
    examples = spark.sparkContext.broadcast(Folded(arrays))
    del arrays
    hand_back_memory()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = Examples(*examples.value.open(), base)
        for batch, data, offsets in text_chunks(batches, limit=SCORED_BYTES):
            out = list(opened.scores(*_known_terms(data, offsets, terms.value)))
            yield record_batch(doc_id=batch.column("doc_id"), score=pa.array([s for s, _ in out], pa.float64()),
                               evidence=pa.array([e for _, e in out], pa.list_(pa.int64())))

    scores = checkpointed(documents.select("doc_id", "text").mapInArrow(handing_back(score), "doc_id long, score double, evidence array<long>"))
    for shared in (terms, examples):
        shared.destroy()
    return scores


def without_toxic_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that score 0.5 or more; rows without an id stay."""
    return without_ids(documents, checkpointed(toxicity_scores(documents, labels).where("score >= 0.5 and doc_id is not null").select("doc_id")))


def scored_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was held out from learning."""
    scores = toxicity_scores(load_table(spark, source, "documents"), load_table(spark, source, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
