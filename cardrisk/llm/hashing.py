"""Hashes of the words and word shingles of a text, computed on whole arrays of bytes.

These helpers run inside Arrow tasks on one document at a time; Spark partitions and
shuffles everything around them.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
#: Longest stretch of text hashed at once, so that very long texts need little memory.
PIECE_BYTES = 1 << 22
POSITIONS = 1 << 12


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole range."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


#: Value of each byte, with capital A-Z as small letters and nothing for white space.
VALUES = mixed(np.arange(1, 257, dtype=U64))
VALUES[65:91] = VALUES[97:123]
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
VALUES[SEPARATOR] = 0
#: Weight of each place in a word.
WEIGHTS = mixed(np.arange(1000, 1000 + POSITIONS, dtype=U64)) | U64(1)


def _pieces(text: bytes):
    """Cut very long texts between words."""
    begin = 0
    while len(text) - begin > PIECE_BYTES:
        end = begin + PIECE_BYTES
        while end < len(text):
            gaps = np.flatnonzero(SEPARATOR[np.frombuffer(text, np.uint8, min(4096, len(text) - end), end)])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(len(text), end + 4096)
        yield np.frombuffer(text, np.uint8, end - begin, begin)
        begin = end
    yield np.frombuffer(text, np.uint8, len(text) - begin, begin)


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text; words are runs of bytes other than white space, A-Z as a-z."""
    found = []
    for data in _pieces(text):
        gap = SEPARATOR[data]
        begins = ~gap
        begins[1:] &= gap[:-1]
        starts = np.flatnonzero(begins)
        if len(starts):
            spans = np.diff(np.append(starts, len(data)))
            place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
            terms = VALUES[data[starts[0]:]] * WEIGHTS[place & (POSITIONS - 1)]
            found.append(np.add.reduceat(terms, starts - starts[0]))
    return mixed(np.concatenate(found)) if found else np.empty(0, U64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is one shingle, a text without words none."""
    if not len(words):
        return words
    size = min(size, len(words))
    factors = mixed(np.arange(7, 7 + size, dtype=U64)) | U64(1)
    total = np.full(len(words) - size + 1, size, dtype=U64)
    for k in range(size):
        total = total + words[k:len(words) - size + 1 + k] * factors[k]
    return mixed(total)


def shingle_set(text: str | bytes | None, size: int) -> np.ndarray:
    """The distinct shingles of a text in ascending order."""
    if not text:
        return np.empty(0, U64)
    return np.unique(shingles(word_hashes(text.encode() if isinstance(text, str) else text), size))
