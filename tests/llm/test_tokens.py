"""Encoding and packing against the public tokenizer libraries and a plain best fit."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from recurra.llm.bpe import ByteVocabulary
from recurra.llm.encoding import decode_ids, encode_texts, encoded_documents
from recurra.llm.packing import best_fit, pack_texts, packed_documents

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_FILE = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def reference():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ByteVocabulary(BYTE_FILE).ranks, special_tokens={})


def odd_texts():
    rng = random.Random(2)
    parts = [*"aabcst'''  \n\t,.!1290éß€ñΣİ²½", "'s", "'re", "'ll", " ", "中", "́", "🙂", "the", "<|endoftext|>", "　", "\x85", "’"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    return [*texts, None, "", " ", "'", "a" * 5000, "ab" * 3000, "".join(rng.choice("abcdefgh") for _ in range(20000)), " " * 999]


def test_encoding_equals_library_and_decodes(spark):
    texts, library = odd_texts(), reference()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = decode_ids(encode_texts(docs, BYTE_FILE), BYTE_FILE).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == library.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()
        assert np.frombuffer(row["ends"], "<u4").tolist() == np.cumsum([len(library.decode_single_token_bytes(i)) for i in ids]).tolist()


def test_every_code_point_splits_as_in_the_library(spark):
    library, every = reference(), [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c} {c}" for c in every[i:i + 4096]) for i in range(0, len(every), 4096)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in encode_texts(docs, BYTE_FILE).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(texts[row["doc_id"]])


def test_encoded_documents(spark, odd):
    library = reference()
    want = []
    for doc, text in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode_ordinary(text or "")
        want.append((doc, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, encoded_documents(spark, odd).collect()), key=repr) == sorted(want, key=repr)


def check_packing(rows, texts):
    """Every id lies in one piece, pieces fill their sequences without gaps; returns the share of padding."""
    library = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    library.encode_special_tokens = True
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for doc, text in texts.items():
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(pieces[doc], key=lambda r: r["start"]):
            part = np.array(ids[at:at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part))
            at += r["length"]
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    return 1 - sum(r["length"] for r in rows) / (4096 * len(sequences))


def test_packing_odd_texts(spark):
    texts = dict(enumerate(odd_texts()))
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, offset int")
    check_packing(pack_texts(docs).collect(), texts)
    assert pack_texts(docs.limit(0)).count() == 0


def test_packed_documents(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()
    assert check_packing(packed_documents(spark, tiny).collect(), {r[0]: r[1] for r in rows}) < 0.05


def test_best_fit_takes_the_tightest_window():
    rng = np.random.default_rng(1)
    for window in (1, 7, 64):
        lengths = np.sort(rng.integers(1, window + 1, 300))[::-1]
        sequence, offset = best_fit(lengths, window)
        rooms = []
        for length, s, o in zip(lengths, sequence, offset, strict=True):
            fitting = [r for r in rooms if r >= length]
            if not fitting:
                assert s == len(rooms) and o == 0
                rooms.append(window)
            else:
                assert rooms[s] == min(fitting) and o == window - rooms[s]
            rooms[s] -= length
