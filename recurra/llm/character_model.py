"""A modified Kneser-Ney model of the characters of a corpus.

Characters fall into 64 classes, so that five of them make a code of 30 bits.
The model is a sorted array of these codes, each its n-gram's own hash without
collisions, beside an array of log probabilities.  A language uses few of the
possible codes, so their number hardly grows with the corpus and every task can
hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.llm.tables import checkpointed, handing_back, record_batch, text_chunks

ORDER, BITS = 5, 6
# A task adds up its counts whenever it holds this many.
MOST_HELD = 1 << 22


def _classes() -> np.ndarray:
    """The class of each byte: white space, each letter by case, digits, stops, other marks of prose, parts of
    characters beyond ASCII, and the rest.  Class 0 stands for what precedes a text."""
    classes = np.full(256, 63, np.uint32)
    classes[[ord(c) for c in " \t\n\v\f\r"]] = 1
    classes[ord("a"):ord("z") + 1] = np.arange(2, 28)
    classes[ord("A"):ord("Z") + 1] = np.arange(28, 54)
    classes[ord("0"):ord("9") + 1] = 54
    classes[[ord(c) for c in ".;:"]] = 55
    classes[[ord(c) for c in ",'\"()-"]] = 56
    classes[128:] = 57 + np.arange(128) % 5
    return classes


CLASSES = _classes()
IS_LETTER = ((CLASSES >= 2) & (CLASSES <= 54)) | ((CLASSES >= 57) & (CLASSES < 62))


def ngrams_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The code of the n-gram that ends at each byte; the newest character is in the lowest bits."""
    classes = CLASSES[data]
    codes = classes.copy()
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, ORDER):
        codes[back:] |= np.where(place[back:] >= back, classes[:-back] << np.uint32(BITS * back), np.uint32(0))
    return codes


def count_ngrams(documents: DataFrame) -> DataFrame:
    """``ngram`` and ``rows``, how often it stands in all texts; each task adds up its own first."""
    def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return codes, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))], 0
        for _, data, offsets in text_chunks(batches):
            parts.append(np.unique(ngrams_of(data, offsets), return_counts=True))
            held += len(parts[-1][0])
            if held > MOST_HELD:
                parts = [added(parts)]
                held = 0
        codes, rows = added(parts)
        yield record_batch(ngram=codes.astype(np.int64), rows=rows)

    counted = documents.select("text").mapInArrow(handing_back(count), "ngram long, rows long")
    return counted.groupBy("ngram").agg(F.sum("rows").alias("rows"))


def _discounts(grams: DataFrame) -> Column:
    """What a count of ``rows`` gives up to rarer n-grams, from how many n-grams occur once to four times."""
    n1, n2, n3, n4 = grams.agg(*[F.count_if(F.col("rows") == i) for i in (1, 2, 3, 4)]).first()
    share = n1 / (n1 + 2 * n2) if n1 else 0.0
    once, twice, more = (min(i, max(0.0, i - (i + 1) * share * above / here)) if here else 0.0
                         for i, here, above in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    return F.when(F.col("rows") == 1, once).when(F.col("rows") == 2, twice).otherwise(more)


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``ngram`` and ``probability`` of its last character after the ones before.

    Shorter n-grams count the different characters before them instead of their
    occurrences, and every order passes its discounts on to the next shorter one.
    """
    orders = {ORDER: counts}
    for n in range(ORDER - 1, 0, -1):
        shorter = F.col("ngram").bitwiseAND((1 << BITS * n) - 1)
        orders[n] = orders[n + 1].groupBy(shorter.alias("ngram")).agg(F.count(F.lit(1)).alias("rows"))
    below = None
    for n in range(1, ORDER + 1):
        grams = orders[n].select("ngram", "rows", _discounts(orders[n]).alias("given"), F.shiftright("ngram", BITS).alias("context"))
        contexts = grams.groupBy("context").agg(F.sum("rows").alias("total"), F.sum("given").alias("left"))
        rows = grams.join(contexts, "context")
        if below is None:
            rows = rows.withColumn("backoff", F.lit(1 / (1 << BITS)))
        else:
            rows = rows.withColumn("suffix", F.col("ngram").bitwiseAND((1 << BITS * (n - 1)) - 1)).join(below, "suffix")
        probability = (F.col("rows") - F.col("given") + F.col("left") * F.col("backoff")) / F.col("total")
        below = rows.select(F.col("ngram").alias("suffix"), probability.alias("backoff"))
    return below.select(F.col("suffix").alias("ngram"), F.col("backoff").alias("probability"))


def character_model(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The sorted codes of all n-grams in the texts and minus the logarithm of each one's probability.

    Eight bytes for each different n-gram, some hundred thousand in a corpus of prose, are collected.
    """
    model = kneser_ney(checkpointed(count_ngrams(documents))).select(
        F.col("ngram").cast("int").alias("ngram"), (-F.log("probability")).cast("float").alias("surprise")).toArrow()
    codes = model["ngram"].to_numpy().astype(np.uint32)
    order = np.argsort(codes)
    return codes[order], model["surprise"].to_numpy()[order]


def surprises(data: np.ndarray, offsets: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each text that the model has counted: the surprise of its characters in all, and its letters and digits."""
    codes, surprise = model
    found = surprise[np.searchsorted(codes, ngrams_of(data, offsets))].astype(np.float64)
    total, letters = np.r_[0.0, np.cumsum(found)], np.r_[0, np.cumsum(IS_LETTER[data])]
    return np.diff(total[offsets]), np.diff(letters[offsets])
