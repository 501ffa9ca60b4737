"""Removing passages of words that occurred before in the corpus.

Suffixes are split into groups by their prefix, each small enough for one
task; a group is one subtree of the corpus's suffix tree.  Its nodes of at least
``length`` words that have several suffixes below them are the repeated
passages, and neighbouring ones join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm import repeats
from recurra.llm.tables import checkpointed, keyed_texts, shuffle_partitions, unpacked, whole_partition
from recurra.sources.tables import load_table


def repeated_passages(documents: DataFrame, length: int = 20) -> DataFrame:
    """Spans of words (``doc_id``, ``text_key``, ``start``, ``end``) that repeat an earlier passage of ``length`` words.

    Earlier means a smaller ``doc_id``, or the same document and an earlier
    start.  Rows without an id take no part.  Spans may overlap.
    """
    w = repeats.Windows(words=True, length=length, gram=max(1, length * 3 // 10), across=False)
    bit_map = repeats.repeated_anchors(documents, w)

    def subtrees(group: pa.Table) -> Iterator[pa.RecordBatch]:
        yield from repeats.settled_spans(group)
        rows = unpacked(group["rows"])
        if rows is not None:
            rows = repeats.by_place(rows)
            hashes, owner, place = repeats.windows_of(rows, w)
            again = np.flatnonzero(repeats.later_windows(rows, hashes, owner, place, w))
            yield repeats.covered(rows, owner[again], place[again], w)

    return checkpointed(repeats.suffixes(keyed_texts(documents), w, bit_map)
                        .repartition(shuffle_partitions(documents.sparkSession), "slice")
                        .mapInArrow(whole_partition(subtrees), repeats.SPANS))


def remove_repeated_passages(documents: DataFrame, length: int = 20) -> DataFrame:
    """Each document without the words that repeat an earlier passage of ``length`` words.

    Words are what stands between white space.  A null text has no words; a row
    without an id stays whole.  For the added columns see :func:`repeats.remove_spans`.
    """
    return repeats.remove_spans(documents, repeated_passages(documents, length), words=True)


def documents_without_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its words, how many of them repeat an earlier passage of 20 words, and a digest of the rest."""
    documents = load_table(spark, source, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
