"""Byte-pair merging of many words at once.

All distinct words of a batch are laid end to end and merged together: each
round finds every word's lowest-ranked pair and joins that pair wherever it
stands in the word.  A pair that contains a merged symbol always ranks after
the merge that made the symbol, so this gives the same symbols as joining one
pair at a time.  Merged words are kept for the next batches.
"""

from __future__ import annotations

import base64
import functools
import json
import re
import unicodedata

import numpy as np

from recurra.llm.arrays import BYTE_VALUES, Spans, gather_spans
from recurra.llm.pretokens import split_words

NO_RANK = np.int64(1 << 40)
# Beyond these (Latin letters without the dotted capital I, quotes, dashes, the
# euro sign), Unicode versions and lower-casing rules can differ between libraries.
UNCOMMON = re.compile("[^\x00-\u012f\u0131-\u017f\u2010-\u2027\u20ac]")


class PairTable:
    """Rank and result of each mergeable pair of symbols, found by hashing into a sparse table."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        self._bits = max(8, len(keys).bit_length() + 2)
        slots = self._slot(keys)
        size = 1 << self._bits
        order = np.argsort(slots, kind="stable")
        # Pairs that share a slot are looked up in further layers, few and ever emptier.
        self._layers = []
        while len(order):
            first = np.ones(len(order), bool)
            first[1:] = slots[order[1:]] != slots[order[:-1]]
            taken = order[first]
            key, value = np.full(size, np.uint64(2**64 - 1)), np.zeros((size, 2), np.int64)
            key[slots[taken]] = keys[taken]
            value[slots[taken], 0], value[slots[taken], 1] = rank[taken], merged[taken]
            self._layers.append((key, value))
            order = order[~first]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slots = self._slot(keys)
        rank, merged = np.full(len(keys), NO_RANK), np.zeros(len(keys), np.int64)
        open_ = np.arange(len(keys))
        for key, value in self._layers:
            hit = key[slots[open_]] == keys[open_]
            found = open_[hit]
            rank[found], merged[found] = value[slots[found], 0], value[slots[found], 1]
            open_ = open_[~hit & (key[slots[open_]] != np.uint64(2**64 - 1))]
            if not len(open_):
                break
        return rank, merged


def merge_words(symbols: np.ndarray, offsets: np.ndarray, pairs: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge each word's symbols as far as they go; returns the ids laid end to end and each word's first one."""
    words = len(offsets) - 1
    done_ids, done_words = [], []
    ids = symbols.astype(np.int64)
    word = np.repeat(np.arange(words), np.diff(offsets))
    rank, merged = pairs.find(ids[:-1], ids[1:]) if len(ids) > 1 else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    rank = np.where(word[:-1] == word[1:], rank, NO_RANK)
    while len(ids):
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        lowest = np.minimum.reduceat(np.r_[rank, NO_RANK], first)
        sizes = np.diff(np.r_[first, len(ids)])
        active = np.repeat(lowest < NO_RANK, sizes)
        if not active.all():
            done_ids.append(ids[~active])
            done_words.append(word[~active])
            keep = np.flatnonzero(active)
            ids, word = ids[keep], word[keep]
            rank, merged = np.r_[rank, NO_RANK][keep][:-1], np.r_[merged, 0][keep][:-1]
            lowest, sizes = lowest[lowest < NO_RANK], sizes[lowest < NO_RANK]
            if not len(ids):
                break
        at = np.flatnonzero(rank == np.repeat(lowest, sizes)[:-1])
        # Of touching pairs (a a a), every second one counts from the left.
        run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
        ids[at] = merged[at]
        keep = np.ones(len(ids), bool)
        keep[at + 1] = False
        place = np.cumsum(keep) - 1
        ids, word = ids[keep], word[keep]
        kept = np.flatnonzero(keep)[:-1]
        rank, merged = np.r_[rank, NO_RANK][kept], np.r_[merged, 0][kept]
        changed = place[at]
        changed = np.unique(np.r_[changed, changed - 1])
        changed = changed[(changed >= 0) & (changed < len(ids) - 1)]
        r, m = pairs.find(ids[changed], ids[changed + 1])
        rank[changed] = np.where(word[changed] == word[changed + 1], r, NO_RANK)
        merged[changed] = m
    all_ids = np.concatenate(done_ids) if done_ids else np.zeros(0, np.int64)
    all_words = np.concatenate(done_words) if done_words else np.zeros(0, np.int64)
    order = np.argsort(all_words, kind="stable")
    return all_ids[order], np.searchsorted(all_words[order], np.arange(words + 1))


class WordCache:
    """Ids of words already merged, found by the word's hash.

    Holds at most ``limit`` words and starts afresh beyond it, so a worker's
    memory stays bounded; words are then merged again.
    """

    def __init__(self, limit: int = 600_000):
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.start = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def ids_of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, encode) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each span of ``data``, end to end, and each span's first one.

        ``encode(bytes, offsets)`` gives the same for distinct words not met before.
        """
        hashes = Spans(BYTE_VALUES[data]).hash(starts, ends)
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if len(new):
            ids, offsets = encode(*gather_spans(data, starts[first[new]], ends[first[new]]))
            merged = np.concatenate([self.keys, keys[new]])
            order = np.argsort(merged, kind="stable")
            self.keys = merged[order]
            self.start = np.concatenate([self.start, offsets[:-1] + len(self.ids)])[order]
            self.count = np.concatenate([self.count, np.diff(offsets)])[order]
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            at = np.searchsorted(self.keys, keys)
        begin = self.start[at][inverse]
        return gather_spans(self.ids, begin, begin + self.count[at][inverse])


class ByteVocabulary:
    """A byte-level vocabulary from a file of base64 tokens and their ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        left, right, rank = [], [], []
        for token, number in self.ranks.items():
            for cut in range(1, len(token)):
                a, b = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a), right.append(b), rank.append(number)
        rank = np.array(rank, np.int64)
        self.pairs = PairTable(np.array(left, np.int64), np.array(right, np.int64), rank, rank)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        tokens = sorted(self.ranks, key=self.ranks.__getitem__)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.cache = WordCache()

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return merge_words(self.single[data], offsets, self.pairs)

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.cache.ids_of(data, starts, ends, self._merge)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ``ids`` stand for, end to end, and each id's first byte (one more at the end)."""
        return gather_spans(self.bytes, self.ends[ids] - self.lengths[ids], self.ends[ids])


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in tokenizer files: itself if it prints, else the next free one from U+0100."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(free)) for b in range(256)]


class WordVocabulary:
    """A lower-case vocabulary with word ends, from a tokenizer file.

    Texts of Latin letters and common signs are split and merged here, with
    the same result as the ``tokenizers`` library in a fraction of its time.  A
    text with any other character goes through the library.
    """

    def __init__(self, path: str):
        self._path = path
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, merged = (np.array(x, np.int64) for x in zip(
            *((vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges), strict=True))
        self.pairs = PairTable(left, right, np.arange(len(merges)), merged)
        self.inner = np.array([vocabulary[c] for c in _byte_letters()], np.int64)
        self.last = np.array([vocabulary[c + end] for c in _byte_letters()], np.int64)
        self.cache = WordCache()

    @functools.cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols = self.inner[data]
        symbols[offsets[1:] - 1] = self.last[data[offsets[1:] - 1]]
        return merge_words(symbols, offsets, self.pairs)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and each text's first one (one more at the end)."""
        other = [i for i, text in enumerate(texts) if not text.isascii() and UNCOMMON.search(text)]
        library = {i: x.ids for i, x in zip(other, self._tokenizer.encode_batch(
            [texts[i] for i in other], add_special_tokens=False), strict=True)} if other else {}
        plain = [b"" if i in library else unicodedata.normalize("NFC", text).lower().encode()
                 for i, text in enumerate(texts)]
        data = np.frombuffer(b"".join(plain), np.uint8)
        offsets = np.cumsum([0, *map(len, plain)])
        starts, ends = split_words(data, offsets)
        ids, first = self.cache.ids_of(data, starts, ends, self._merge)
        first = first[np.searchsorted(starts, offsets)]
        if not library:
            return ids, first
        pieces = [np.array(library[i], np.uint32) if i in library else ids[first[i]:first[i + 1]]
                  for i in range(len(texts))]
        return np.concatenate(pieces), np.cumsum([0, *map(len, pieces)])
