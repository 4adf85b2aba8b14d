"""Word hashes of many texts at once, without a Python object for each word."""

from __future__ import annotations

import numpy as np

#: Bytes that part words: 0x20 and 0x09-0x0D.
BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, one to one (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


_weights = mix(np.arange(1, 1025, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def weights(n: int) -> np.ndarray:
    """A fixed odd 64-bit weight for each of the first ``n`` places in a word."""
    global _weights
    if n > len(_weights):
        _weights = mix(np.arange(1, 2 * n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    return _weights


def split_words(texts: list[bytes], parting: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts: bytes of all texts in one array, start and end of each word there, first word of each text.

    The last result has one entry more than there are texts.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    blank = parting[data]
    ends_of_texts = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    # Texts are joined by a blank, which parts words under any rule.
    blank[ends_of_texts - 1] = True
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    return data, starts, ends, np.concatenate([[0], np.searchsorted(starts, ends_of_texts)])


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a weighted sum of its bytes, scrambled."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    chars = data[place + np.repeat(starts, lengths)].astype(np.uint64)
    return mix(np.add.reduceat((chars + np.uint64(1)) * weights(int(lengths.max()))[place], first))
