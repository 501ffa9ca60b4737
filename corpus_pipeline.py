"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and is written
before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recurra.llm.packing import pack_texts
from recurra.llm.similar_documents import one_of_each_group
from recurra.llm.suffix_index import with_repeated_stretches_cut
from recurra.llm.tables import shared_folder
from recurra.llm.toxicity import without_toxic_documents
from recurra.sources.tables import load_table


def drop_toxic(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Documents that don't score as toxic by the labels of ``source``."""
    return without_toxic_documents(documents, load_table(spark, source, "labels"))


def drop_near_copies(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return one_of_each_group(documents, n=5, percent=80)


def cut_repeated_stretches(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Documents without the stretches of 50 bytes or more that stand in an earlier one."""
    return with_repeated_stretches_cut(documents)


def pack(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """The documents' tokens in sequences of 4096."""
    return pack_texts(documents)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated stretches", cut_repeated_stretches),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of ``source`` and return the packed pieces."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    documents = load_table(spark, source, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, source).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
