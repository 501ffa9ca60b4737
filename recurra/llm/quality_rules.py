"""Rules that tell prose from junk: counts within the text, then how a language model takes it.

A text that passes the basic rules is kept if a character model of the whole
corpus finds it about as surprising as other texts of its language.  Repeated
words and boilerplate fall below that band; tables, symbol soup and random
letters rise above it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.character_model import character_model, surprises
from recurra.llm.tables import checkpointed, handing_back, record_batch, text_chunks
from recurra.operators.joins import BROADCAST_ROW_LIMIT, HOT_KEY_BUCKETS, left_lookup
from recurra.sources.tables import load_table

SYMBOLS = b"#*$%&|<>"
FEWEST_WORDS = 50
# Percent of words that may stand in repeated runs of three.
MOST_REPEATED = 50
# Half the width of a language's band, in median deviations from its median, and the least such deviation.
WIDTH, LEAST_DEVIATION = 6, 0.01
# Surprises are compared by their logarithm, rounded to this step, so a language has a bounded number of them.
STEP = 0.0005

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and words in repeated runs of three words."""
    words = text.split()
    chars = sum(len(w) for w in words) - len(text.translate(None, bytes(range(0x80)) + bytes(range(0xC0, 0x100))))
    lines = [line for line in text.split(b"\n") if line.strip()]
    runs = list(zip(words, words[1:], words[2:]))
    times, repeated = Counter(runs), 0
    if len(times) < len(runs):
        again = np.array([times[run] > 1 for run in runs])
        within = np.zeros(len(words), bool)
        for i in range(3):
            within[i:i + len(again)] |= again
        repeated = int(within.sum())
    return len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated


def text_quality(documents: DataFrame) -> DataFrame:
    """Judge every text (``doc_id``, ``text``, ``lang``).

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``perplexity`` (of a letter or digit, which also bears what stands between them) and
    ``kept``.  A text fails the basic rules with fewer than 50 words or with over half of
    its words in repeated runs of three.  Others are kept if their perplexity lies within the band
    of their language, which is as wide on either side as six median deviations.

    A null text is empty; an empty one, or one without letters, has a null perplexity and is not kept.
    Null and empty ``lang`` are one language.  Repeated rows are judged each.
    """
    model = documents.sparkSession.sparkContext.broadcast(character_model(documents))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            surprise, letters = surprises(data, offsets, model.value)
            raw = data.tobytes()
            rows = np.array([text_statistics(raw[a:b]) for a, b in zip(offsets, offsets[1:])], np.int64).reshape(-1, 5)
            level = np.log(np.maximum(surprise, 1e-9) / np.maximum(letters, 1)) / STEP
            yield record_batch(doc_id=batch.column("doc_id"), lang=batch.column("lang"), **dict(zip(_COUNTS, rows.T)),
                               level=pa.array(np.rint(level).astype(np.int64), mask=letters == 0))

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("lang", F.lit("")).alias("lang"))
    measured = checkpointed(columns.mapInArrow(handing_back(measure), "doc_id long, lang string, " + ", ".join(f"{c} long" for c in _COUNTS) + ", level long"))
    model.destroy()
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    # Exact medians over the few rounded levels of each language, never over its texts.
    levels = measured.where(~failed).groupBy("lang", "level").agg(F.count(F.lit(1)).alias("texts"))
    middles = levels.groupBy("lang").agg(F.percentile("level", 0.5, F.col("texts")).alias("middle"))
    away = F.abs(F.col("level") - F.col("middle"))
    bands = levels.join(middles, "lang").groupBy(F.col("lang").alias("band_lang"), "middle").agg(
        F.percentile(away, 0.5, F.col("texts")).alias("spread"))
    within = away <= WIDTH * F.greatest("spread", F.lit(LEAST_DEVIATION / STEP))
    judged = left_lookup(measured, bands, [("lang", "band_lang")], broadcast_rows=BROADCAST_ROW_LIMIT,
                         hot_key_buckets=HOT_KEY_BUCKETS, row_hash=("doc_id",))
    return judged.select(
        "doc_id", *_COUNTS, "base_failed", F.exp(F.exp(F.col("level") * STEP)).alias("perplexity"),
        (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))


def judged_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's word and line statistics, whether it fails the basic rules, and whether it is kept."""
    return text_quality(load_table(spark, source, "documents"))
