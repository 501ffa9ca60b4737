"""Toxicity scores: exact neighbours, odd rows and accuracy on held-out labels."""

from __future__ import annotations

import pickle
import random

import numpy as np

from recurra.llm.tables import Folded
from recurra.llm.toxicity import NEIGHBOURS, build_examples, scored_documents, toxicity_scores, without_toxic_documents


def test_neighbours_equal_full_search():
    rng = np.random.default_rng(3)
    own = lambda: {"terms": (t := np.sort(rng.choice(40, rng.integers(0, 6), replace=False))).tolist(), "counts": rng.integers(1, 4, len(t)).tolist()}
    rows = [{"doc_id": i, **own()} for i in range(500)]
    labels = {i: int(rng.random() < 0.3) for i in range(500)}
    idf = rng.random(40) + 0.1
    examples = build_examples(rows, labels, {0: 1.0, 1: 1.0}, idf)
    dense = lambda r: np.bincount(np.array(r["terms"], int), (1 + np.log(r["counts"])) * idf[np.array(r["terms"], int)], 40)
    table = np.array([dense(r) for r in rows])
    for query in (own() for _ in range(50)):
        if query["terms"]:
            q = dense(query)
            cosine = table @ q / np.maximum(1e-12, np.linalg.norm(table, axis=1) * np.linalg.norm(q))
            want = np.sort(cosine[cosine > 1e-12])[::-1][:NEIGHBOURS]
            _, near = examples.nearest(np.array(query["terms"]), np.array(query["counts"]))
            assert np.allclose(near, want)


def test_examples_travel_folded():
    """Workers keep a broadcast between tasks, so it must be far smaller than the arrays that a task opens."""
    rng = np.random.default_rng(4)
    rows = [{"doc_id": i, "terms": (t := np.flatnonzero(rng.random(3000) < 0.02)), "counts": rng.integers(1, 4, len(t))} for i in range(1000)]
    *arrays, _ = build_examples(rows, {i: i % 2 for i in range(1000)}, {0: 1.0, 1: 1.0}, rng.random(3000) + 0.1)
    folded = Folded(arrays)
    assert len(pickle.dumps(folded)) < 0.5 * sum(a.nbytes for a in arrays)
    for was, now in zip(arrays, folded.open(), strict=True):
        assert was.dtype == now.dtype and np.array_equal(was, now)
    assert [a.shape for a in Folded([np.zeros((0, 5)), np.zeros(0, np.int32)]).open()] == [(0, 5), (0,)]


def test_odd_rows(spark):
    rng = random.Random(1)
    words = lambda: " ".join(rng.choice(["river", "stone", "cloud", "grass", "light"]) for _ in range(20))
    rows = [(i, words() + (" Grumblefoo!" if i % 4 == 0 else ""), "x") for i in range(400)]  # an insult made up for the test
    rows += [(None, "grumblefoo", "x"), (None, None, "x"), (900, None, "x"), (901, "", "x"), (902, "GRUMBLEFOO", "x"), (903, "grumblefoos " * 90000, "x"), rows[4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(400)] + [(None, 1, 1), (5, None, 1), (999, 1, 1)], "doc_id long, toxic int, score int")
    got = toxicity_scores(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    for r in got:
        if r["doc_id"] is not None:
            assert (r["score"] >= 0.5) == (r["doc_id"] in (902, 903) or r["doc_id"] < 400 and r["doc_id"] % 4 == 0)
    assert without_toxic_documents(docs, labels).count() == 300 + 4
    assert toxicity_scores(docs.limit(0), labels).count() == 0
    assert {r["score"] for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}


def test_held_out_accuracy(spark, data_root):
    source = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{source}/labels.parquet")
    english = spark.read.parquet(f"{source}/documents.parquet").where("lang = 'en'").select("doc_id")
    rows = scored_documents(spark, source).where("held_out").join(labels, "doc_id").join(english, "doc_id").collect()
    toxic = [r for r in rows if r["toxic"] == 1]
    clean = [r for r in rows if r["toxic"] == 0]
    assert sum(r["predicted"] for r in toxic) >= 0.85 * len(toxic) > 20
    assert sum(r["predicted"] for r in clean) <= 0.02 * len(clean)


def test_held_out_accuracy_in_every_language(spark, data_root):
    source = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{source}/labels.parquet")
    languages = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang")
    rows = scored_documents(spark, source).where("held_out").join(labels, "doc_id").join(languages, "doc_id").collect()
    caught = {}
    for language in ("en", "de", "fr", "es"):
        toxic, clean = ([r["predicted"] for r in rows if r["lang"] == language and r["toxic"] == y] for y in (1, 0))
        caught[language] = toxic
        assert sum(clean) <= 0.03 * len(clean)
    # Only six of the held-out Spanish texts are toxic: too few for a share of their own.
    for toxic in (caught["en"], caught["de"], caught["fr"], caught["de"] + caught["fr"] + caught["es"]):
        assert sum(toxic) >= 0.8 * len(toxic) > 0


def test_many_weak_signs_add_up(spark):
    # Words made up for the test: each toxic text holds a few of 300 words that are rare by themselves.
    rng = random.Random(2)
    text = lambda toxic: " ".join([f"plain{rng.randrange(50)}x" for _ in range(20)] + [f"{'rude' if toxic else 'kind'}{rng.randrange(300)}y" for _ in range(12)])
    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    wrong = [r for r in toxicity_scores(docs, labels).collect() if r["doc_id"] >= 400 and (r["score"] >= 0.5) != (r["doc_id"] % 4 == 0)]
    assert len(wrong) <= 4
