"""Rearranged texts against slicing strings, and their exact round trip."""

from __future__ import annotations

import hashlib

from recurra.llm.fill_in_middle import documents_to_fill_in, fill_in_middle, restore_texts


def expected(doc, text, seed=1):
    text, draw = text or "", hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draw[8 * i:8 * i + 8], 16) for i in range(4))
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h4 % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_odd_texts(spark):
    texts = [None, "", "a", "é", "🙂ß中", "<P>", "x<M>y", "<<S", "<P<S<M", "S>P>M>", "<" * 50, ">" * 50, "long 🙂 text " * 30000]
    texts += [f"text {i} with ümlauts < and > <S" for i in range(300)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, output string, n int")
    arranged = fill_in_middle(table)
    got = arranged.collect()
    assert len(got) == len(texts) + 1 and {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r)[1:6] == expected(r["doc_id"], texts[r["doc_id"]])
        assert r["output_sha256"] == hashlib.sha256(r["output"].encode()).hexdigest()
    for r in restore_texts(arranged).collect():
        assert r["restored"] == (texts[r["doc_id"]] or "")
    assert restore_texts(fill_in_middle(table.limit(0))).count() == 0


def test_documents_to_fill_in(spark, odd):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc, text in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        *cut, output = expected(doc, text)
        want.append((doc, *cut, sha(output), sha(text or "")))
    assert sorted(map(tuple, documents_to_fill_in(spark, odd).collect()), key=repr) == sorted(want, key=repr)
