"""Groups of similar documents against comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np

from recurra.llm.components import components
from recurra.llm.similar_documents import _Distances, _sketches, document_groups, one_of_each_group, similar_documents


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def groups(rows, n, percent):
    """(doc_id, size of its set, component) per row, by comparing all pairs that share an n-gram."""
    sets = [(doc, shingles(text, n)) for doc, text in rows]
    parent = {doc: doc for doc, _ in sets if doc is not None}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_gram = {}
    for i, (doc, own) in enumerate(sets):
        for gram in own if doc is not None else ():
            by_gram.setdefault(gram, []).append(i)
    seen = {(a, b) for rows in by_gram.values() for a in rows for b in rows if a < b}
    for a, b in seen:
        x, y = sets[a][1], sets[b][1]
        if 100 * len(x & y) >= percent * len(x | y):
            low, high = sorted((root(sets[a][0]), root(sets[b][0])))
            parent[high] = low
    return sorted(((doc, len(own), None if doc is None else root(doc)) for doc, own in sets), key=repr)


def odd_rows(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    common = [word() for _ in range(12)]
    rows = [(None, "a b c d e"), (None, None), (0, None), (1, ""), (2, " \n"), (3, "A b"), (4, "a  B"), (5, "a b c"), (6, "a b c d"), (7, "x " * 5000)]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(5, 120))]
        for _ in range(rng.choice([1, 2, 3, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = word()
            rows.append((rng.randint(10, 10**12), rng.choice([" ", "\t\n"]).join(copy + common * rng.randint(0, 1))))
    return [*rows, rows[-1], (rows[-1][0], rows[-20][1])]


def test_groups_match_all_pairs(spark):
    for seed in range(3):
        rows = odd_rows(seed)
        docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
        want = groups(rows, 4, 85)
        assert sorted(map(tuple, similar_documents(docs).collect()), key=repr) == want
    kept = [r["doc_id"] for r in one_of_each_group(docs).collect()]
    assert set(kept) == {d for d, _, c in want if d == c} | {None}


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_tables(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_groups(spark, odd).collect()), key=repr) == groups(rows, 4, 85)


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(1, 200)] + [(500, 300), (300, 400), (7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 201), 1), 300: 300, 400: 300, 500: 300}


def test_sketches_never_claim_more_differences_than_there_are():
    rng = np.random.default_rng(5)
    for size in (1, 40, 500, 520, 1100, 2100, 9000):
        one = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        other = np.r_[one[size // 8:], rng.integers(0, 1 << 63, size // 16, dtype=np.uint64)]
        apart = _Distances(*_sketches(np.r_[one, other], np.array([len(one), len(other)])))
        bound = apart(np.array([0, 0]), np.array([1, 0]))
        assert bound[0] <= len(np.setxor1d(one, other)) and bound[1] == 0
        assert size < 40 or bound[0] > 0


def test_components_of_random_links(spark):
    rng = random.Random(8)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    least = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    got = components(spark.createDataFrame([*links, (5, 5)], "a long, b long").repartition(7))
    assert {r["node"]: r["component"] for r in got.collect()} == least
