"""Vector search against scoring every pair."""

from __future__ import annotations

import math

import numpy as np

from recurra.llm.exact_search import highest_inner_products, top_inner_products
from recurra.llm.neighbours import nearest_by_cosine, nearest_embeddings
from recurra.llm.vectors import usable_vectors


def usable(rows, nonzero):
    out = {}
    for key, v, *_ in rows:
        if key is not None and v and all(x is not None and math.isfinite(x) for x in v) and (any(v) or not nonzero):
            out[key] = min(out.get(key, v), v)
    return out


def best(vectors, queries, k, score):
    out = []
    for q in queries:
        found = sorted((-score(vectors[q], v), i) for i, v in vectors.items() if i != q)[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(found)]
    return sorted(out)


def odd_rows():
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist(), "x") for i in range(300)]
    rows += [(i, [1.0, 2.0, 0.0, 0.0, 1.0, 0.0], "x") for i in range(300, 340)]
    return [*rows, rows[0], (400, None, "x"), (None, rows[1][1], "x"), (401, [math.nan] * 6, "x"), (402, [None] * 6, "x"),
            (403, [0.0] * 6, "x"), (404, [math.inf] * 6, "x"), (405, [], "x")]


def test_exact_search_with_ties(spark):
    rows = odd_rows()
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string"))
    for k in (1, 10, 1000):
        got = top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k).collect()
        own = usable(rows, False)
        assert sorted(map(tuple, got)) == best(own, [i for i in own if i % 20 == 0], k, lambda a, b: int(np.dot(a, b)))
    assert top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_highest_inner_products(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/embeddings.parquet").select("vec_id", "embedding").collect()
    own = {i: np.floor(np.array(v) * 1024) for i, v in usable(rows, False).items()}
    assert sorted(map(tuple, highest_inner_products(spark, tiny).collect())) == best(
        own, [i for i in own if i % 100 == 0], 10, lambda a, b: int(a @ b))


def test_nearest_find_nine_in_ten(spark, data_root):
    source = f"{data_root}/sf0.1"
    own = usable(spark.read.parquet(f"{source}/embeddings.parquet").select("vec_id", "embedding").collect(), True)
    own = {i: np.array(v) / np.linalg.norm(v) for i, v in own.items()}
    want = {r[:3:2]: r[3] for r in best(own, [i for i in own if i % 50 == 0], 5, lambda a, b: float(a @ b))}
    got = {(r["query_id"], r["vec_id"]): r["score"] for r in nearest_embeddings(spark, source).collect()}
    assert len(got) == len(want) and len(got.keys() & want.keys()) >= 0.9 * len(want)
    assert all(abs(got[x] - want[x]) < 1e-12 for x in got.keys() & want.keys())


def test_nearest_odd_rows(spark):
    rows = odd_rows()
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string"), nonzero=True)
    got = nearest_by_cosine(vectors, vectors.where("vec_id % 50 = 0"), 5, recall=1.0).collect()
    assert {r["query_id"] for r in got} == {i for i in usable(rows, True) if i % 50 == 0}
    tied = [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == 300]
    assert tied == [301, 302, 303, 304, 305]
    assert nearest_by_cosine(vectors.limit(0), vectors.limit(0)).count() == 0


def test_nearest_among_many_copies(spark):
    """A third of all rows share one vector, over many partitions: their smallest ids win, and no query lacks a row."""
    rng = np.random.default_rng(9)
    rows = [(i, [1.0, 2.0, 3.0, 4.0] if i % 3 == 0 else rng.normal(size=4).tolist()) for i in range(3000)]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(40), nonzero=True)
    got = nearest_by_cosine(vectors, vectors.where("vec_id % 100 = 0"), 5, recall=1.0).collect()
    own = dict(rows)
    cosine = lambda a, b: float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))
    want = best(own, range(0, 3000, 300), 5, lambda a, b: round(cosine(a, b), 12))
    assert sorted((r["query_id"], r["rank"], r["vec_id"], round(r["score"], 12)) for r in got if r["query_id"] % 300 == 0) == want
    assert len(got) == 30 * 5
