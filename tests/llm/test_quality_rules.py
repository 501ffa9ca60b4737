"""Quality rules against plain counting, a plain Kneser-Ney model and labelled texts."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np

from recurra.llm.character_model import BITS, CLASSES, ORDER, character_model
from recurra.llm.quality_rules import judged_documents, text_quality


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated), failed)


def plain_model(texts):
    """Probability of each n-gram (a tuple of classes, oldest first) by the textbook's formulas."""
    grams = Counter()
    for text in texts:
        classes = [0] * (ORDER - 1) + [int(CLASSES[b]) for b in (text or "").encode()]
        grams.update(tuple(classes[i:i + ORDER]) for i in range(len(classes) - ORDER + 1))
    orders = {ORDER: grams}
    for n in range(ORDER - 1, 0, -1):
        orders[n] = Counter(g[1:] for g in orders[n + 1])
    below = defaultdict(lambda: 1 / (1 << BITS))
    for n in range(1, ORDER + 1):
        times = Counter(min(c, 5) for c in orders[n].values())
        y = times[1] / (times[1] + 2 * times[2]) if times[1] else 0
        give = [0, *(min(i, max(0, i - (i + 1) * y * times[i + 1] / times[i])) if times[i] else 0 for i in (1, 2, 3))]
        total, left = Counter(), Counter()
        for g, c in orders[n].items():
            total[g[:-1]] += c
            left[g[:-1]] += give[min(c, 3)]
        below = {g: (c - give[min(c, 3)] + left[g[:-1]] * below[g[1:]]) / total[g[:-1]] for g, c in orders[n].items()}
    return below


def test_model_equals_textbook(spark):
    texts = ["The cat sat on the mat.", "THE DOG | 12 *** é中", None, "", "a", "the cat sat " * 40, "zebra; (quilt) - vow, jinx!"]
    codes, surprise = character_model(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    want = {sum(c << BITS * (ORDER - 1 - i) for i, c in enumerate(g)): -math.log(p) for g, p in plain_model(texts).items()}
    assert codes.tolist() == sorted(want)
    assert np.allclose(surprise, [want[c] for c in codes.tolist()], atol=1e-5)


def test_counts_of_odd_texts(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    got = judged_documents(spark, odd).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(((doc, *counted(text)) for doc, text in rows), key=repr)


def test_odd_tables(spark):
    words = [f"{a}{b}ing" for a in ("walk", "talk", "sing", "read", "cook", "pack", "turn", "help") for b in ("", "er", "s", "ed", "ly", "ful", "er", "th", "an")]
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(words, 80)), None if i % 2 else "", 1) for i in range(60)]
    rows += [(100, "§ - ! " * 40, "", 1), (101, None, "en", 1), (102, " ".join("".join(rng.choice(list("XQJZ0|#"), 7)) for _ in range(90)), None, 1)]
    table = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, kept int")
    got = text_quality(table).collect()
    assert len(got) == len(rows) + 1
    kept = {r["doc_id"]: r["kept"] for r in got}
    assert all(kept[i] for i in range(60)) and not any(kept[i] for i in (100, 101, 102))
    assert text_quality(table.limit(0)).count() == 0


def test_labelled_texts(spark, data_root):
    source = f"{data_root}/sf0.1"
    good = dict(spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "quality").collect())
    judged = [r for r in judged_documents(spark, source).collect() if r["doc_id"] in good and not r["base_failed"]]
    clean = [r["kept"] for r in judged if good[r["doc_id"]]]
    junk = [r["kept"] for r in judged if not good[r["doc_id"]]]
    assert sum(clean) >= 0.99 * len(clean) and sum(junk) <= 0.1 * len(junk)
