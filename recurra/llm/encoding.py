"""Byte-level encoding of texts into token ids, and back."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.arrays import binary_column
from recurra.llm.bpe import ByteVocabulary
from recurra.llm.pretokens import split_pieces
from recurra.llm.tables import handing_back, record_batch, schema_with, text_chunks
from recurra.sources.tables import load_table



def encode_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``ends`` of each text; both are binary arrays of little-endian unsigned 32-bit integers.

    ``ends`` holds where each id's bytes end in the text, so an id can be traced
    to its characters.  ``vocabulary`` is a file of base64 tokens and ranks that
    every executor can open.  A null text is empty and has no ids.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = ByteVocabulary(vocabulary)
        for batch, data, offsets in text_chunks(batches):
            starts, ends = split_pieces(data, offsets)
            ids, first = words.encode(data, starts, ends)
            first = first[np.searchsorted(starts, offsets)]
            stops = np.cumsum(words.lengths[ids]) - np.repeat(offsets[:-1], np.diff(first))
            yield record_batch(doc_id=batch.column("doc_id"), ids=binary_column(ids.astype("<u4").view(np.uint8), 4 * first),
                               ends=binary_column(stops.astype("<u4").view(np.uint8), 4 * first))

    return documents.select("doc_id", "text").mapInArrow(handing_back(encode), "doc_id long, ids binary, ends binary")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes its ``ids`` stand for."""
    names = [c for c in encoded.columns if c != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = ByteVocabulary(vocabulary)
        for batch, data, offsets in text_chunks(batches, "ids", 1 << 22):
            text, first = words.decode(np.ascontiguousarray(data).view("<u4"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), binary_column(text, first[offsets // 4])],
                                             names=[*names, "decoded"])

    return encoded.select(*names).mapInArrow(handing_back(decode), schema_with(encoded.select(*names), "decoded binary"))


def encoded_documents(spark: SparkSession, source: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: its number of tokens, a digest of their ids and a digest of the text decoded from them.

    ``vocabulary`` defaults to ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(load_table(spark, source, "documents"), vocabulary).drop("ends")
    return decode_ids(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
