"""Splitting text into the pieces that byte-pair merging works on, without regular expressions.

Each character's class (letter, number, white space, other) acts as the
transition function of a small automaton.  Every one of these functions resets
the automaton to a state that depends on the character alone, so composing
them along a text comes down to comparing each character with its neighbours,
which is done for a whole batch of texts at once.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import tiktoken

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
#: Endings that form a piece with the apostrophe before them.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]


@functools.cache
def classes() -> np.ndarray:
    """The class of every code point, read off the tokenizer library, whose Unicode tables differ from Python's."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    ranks = {bytes([b]): b for b in range(256)}
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        library = tiktoken.Encoding(f"class {kind}", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        found = bytes(library.encode_ordinary(every)).decode()
        table[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    return table


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and class of each character of UTF-8 text."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at].astype(np.int64)
    code = lead.copy()
    padded = np.r_[data, np.zeros(3, np.uint8)].astype(np.int64)
    for low, bits, more in ((0xC0, 0x1F, 1), (0xE0, 0x0F, 2), (0xF0, 0x07, 3)):
        which = np.flatnonzero((lead >= low) & (lead < (low | (low >> 1) & 0x70 if more < 3 else 0x100)))
        value = lead[which] & bits
        for k in range(1, more + 1):
            value = (value << 6) | (padded[at[which] + k] & 0x3F)
        code[which] = value
    return at, classes()[np.minimum(code, sys.maxunicode)]


def _endings(data: np.ndarray, at: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many letters after each apostrophe form an ending with it; ``limit`` is the end of its text."""
    padded = np.r_[data, np.zeros(2, np.uint8)]
    first, second = padded[at + 1], padded[at + 2]
    size = np.zeros(len(at), np.int64)
    for ending in ENDINGS:
        letters = ending.encode()
        match = (first == letters[0]) & (at + len(letters) < limit)
        if len(letters) == 2:
            match &= second == letters[1]
        size[match & (size == 0)] = len(letters)
    return size


def _starts(data: np.ndarray, offsets: np.ndarray, joins_space: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters, their classes and whether a piece starts at each."""
    at, kind = characters(data)
    if not len(at):
        return at, kind, np.zeros(0, bool)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    fresh = edge[at]
    before = np.r_[np.uint8(0), kind[:-1]]
    before[fresh] = 0
    after = np.r_[kind[1:], np.uint8(0)]
    after[np.r_[fresh[1:], True]] = 0
    blank_before = np.r_[False, data[at[:-1]] == 0x20] & ~fresh
    start = kind != before
    if joins_space:
        start &= ~(blank_before & (kind != SPACE))
        # The last white space before a word is a piece or belongs to the word.
        start |= (kind == SPACE) & (after != SPACE) & (after != 0)
    else:
        start |= kind == NUMBER
    quotes = np.flatnonzero(start & (data[at] == 0x27))
    size = _endings(data, at[quotes], offsets[np.searchsorted(offsets, at[quotes], side="right")])
    quotes, size = quotes[size > 0], size[size > 0]
    start[quotes + 1] = False
    behind = quotes + 1 + size
    behind = behind[behind < len(at)]
    start[behind] |= kind[behind] == LETTER
    return at, kind, start


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each piece: runs of letters, of numbers or of signs, each with one blank before it; endings; white space.

    Equals the matches of
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`` in each text.
    """
    at, _, start = _starts(data, offsets, joins_space=True)
    starts = at[start]
    return starts, np.r_[starts[1:], len(data)][:len(starts)]


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: runs of letters or of signs, single numerals, endings; white space is left out.

    Equals the matches of ``'s|'t|'re|'ve|'m|'ll|'d|\\p{L}+|\\p{N}|[^\\s\\p{L}\\p{N}]+`` in each text.
    """
    at, kind, start = _starts(data, offsets, joins_space=False)
    starts = at[start]
    ends = np.r_[starts[1:], len(data)][:len(starts)]
    keep = kind[start] != SPACE
    return starts[keep], ends[keep]
