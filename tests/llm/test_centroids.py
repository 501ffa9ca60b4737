"""Clustering by bit planes against plain integer arithmetic."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from recurra.llm.centroids import cluster_vectors, clustered_embeddings, component_sums, inner_products, to_planes


def expected(rows, clusters=16, rounds=3, scale=64):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows if i is not None and v is not None and len(v) == 64
            and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]
    centroids = [v for _, v in start]

    def assign():
        out = []
        for i, v in kept:
            far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((i, far.index(min(far)), min(far), v))
        return out

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for _, c, _, v in found if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = [sum(d for _, c, d, _ in found if c == n) for n in range(len(centroids))]
    return sorted((i, c, d, inertia[c], sum(inertia), centroids[c]) for i, c, d, _ in found)


def test_planes_keep_products_and_sums():
    rng = np.random.default_rng(5)
    a, b = rng.integers(-500, 500, (2, 40, 64))
    pa, pb = to_planes(a, 10), to_planes(b, 10)
    assert (inner_products(pa, pb) == (a * b).sum(axis=1)).all() and (inner_products(pa, pb[0]) == a @ b[0]).all()
    assert (component_sums(pa) == a.sum(axis=0)).all()


def test_odd_vectors(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=64) * (1 + i % 3)).tolist(), "x") for i in range(300)]
    rows += [(i, rows[7][1], "x") for i in range(300, 330)]
    rows += [(400, None, "x"), (None, rows[1][1], "x"), (401, [math.nan] * 64, "x"), (402, [None] * 64, "x"), (403, [0.0] * 64, "x"),
             (404, [math.inf] * 64, "x"), (405, [], "x"), (406, [1.0] * 63, "x"), (407, [1.0] * 65, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")
    assert sorted(map(tuple, cluster_vectors(table).collect())) == expected(rows)
    assert sorted(map(tuple, cluster_vectors(table.where("vec_id < 5")).collect())) == expected(rows[:5])
    assert cluster_vectors(table.where("vec_id = 0").unionAll(table.where("vec_id = 0"))).count() == 2
    assert cluster_vectors(table.limit(0)).count() == 0


def test_clustered_embeddings(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/embeddings.parquet").select("vec_id", "embedding").collect()
    want = [(*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in expected(rows)]
    assert sorted(map(tuple, clustered_embeddings(spark, tiny).collect())) == want
