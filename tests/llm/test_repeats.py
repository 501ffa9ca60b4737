"""Repeated passages and stretches against a plain search over all windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from recurra.llm.repeated_passages import documents_without_repeated_passages, remove_repeated_passages
from recurra.llm.suffix_index import documents_without_repeated_stretches, remove_repeated_stretches


def without_passages(rows, length):
    """(words, removed, rest) per row, by looking up every window."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc, _), own in zip(rows, words, strict=True):
        for i in range(len(own) - length + 1) if doc is not None else ():
            window = tuple(own[i:i + length])
            first[window] = min(first.get(window, (doc, i)), (doc, i))
    out = []
    for (doc, _), own in zip(rows, words, strict=True):
        gone = set()
        for i in range(len(own) - length + 1) if doc is not None else ():
            if first[tuple(own[i:i + length])] < (doc, i):
                gone.update(range(i, i + length))
        out.append((doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone).encode()))
    return out


def without_stretches(rows, length):
    first = {}
    texts = [(text or "").encode() for _, text in rows]
    for (doc, _), own in zip(rows, texts, strict=True):
        for i in range(len(own) - length + 1) if doc is not None else ():
            window = own[i:i + length]
            first[window] = min(first.get(window, doc), doc)
    out = []
    for (doc, _), own in zip(rows, texts, strict=True):
        gone = bytearray(len(own) + 1)
        for i in range(len(own) - length + 1) if doc is not None else ():
            if first[own[i:i + length]] < doc:
                gone[i:i + length] = b"\1" * length
        out.append((doc, len(own), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(own, gone) if not g)))
    return out


def odd_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(40))
    rows = [(None, passage), (None, None), (3, None), (4, ""), (5, " \n\t "), (6, "x"), (7, "a " * 300), (8, "a " * 301)]
    for i in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 60)))]
        if i % 3:
            begin = rng.randint(0, 100)
            parts.insert(rng.randint(0, 1), passage[begin:begin + rng.randint(20, 150)])
        rows.append((rng.randint(10, 60), rng.choice([" ", "\n", "  "]).join(parts)))
    return [*rows, rows[-1], rows[-1], (9, rows[-1][1])]


def by_row(rows):
    return sorted(rows, key=repr)


def test_passages_match_plain_search(spark):
    rows = odd_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_removed string")
    got = remove_repeated_passages(docs, length=8).select("doc_id", "n_units", "n_removed", "kept").collect()
    assert by_row((r[0], r[1], r[2], bytes(r[3])) for r in got) == by_row(without_passages(rows, 8))


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_stretches_match_plain_search(spark, batches):
    rows = odd_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    got = remove_repeated_stretches(docs, length=20, batches=batches).select("doc_id", "n_units", "n_removed", "n_spans", "kept").collect()
    assert by_row((*r[:4], bytes(r[4])) for r in got) == by_row(without_stretches(rows, 20))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
    assert remove_repeated_stretches(docs).count() == 0


def test_whole_table(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    digest = lambda b: hashlib.sha256(b).hexdigest()
    assert by_row(map(tuple, documents_without_repeated_passages(spark, odd).collect())) == by_row(
        (*r[:3], digest(r[3])) for r in without_passages(rows, 20))
    assert by_row(map(tuple, documents_without_repeated_stretches(spark, odd).collect())) == by_row(
        (*r[:4], digest(r[4])) for r in without_stretches(rows, 50))
