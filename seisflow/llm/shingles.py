"""Hash the words and word shingles of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from seisflow.llm.common import text_bytes

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# ASCII letters in lower case, and which bytes separate words.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    tables = []
    for base in (_BASE, _INVERSE):
        table = np.full(1 << bits, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and the number of words in each text.

    The sum of byte codes times powers of the base is taken once over all
    bytes; a word's hash is the difference at its ends, shifted to place 0.
    """
    data, offsets = text_bytes(texts)
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    power, inverse = _powers(max(20, (len(data) - 1).bit_length()))
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~inside))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[_LOWER[data]] * power[:len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def rolling_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of the shingle that starts at each word, as if all words were one text."""
    rolled = np.zeros(len(words), np.uint64)
    for i in range(width):
        rolled[:len(words) - i] = rolled[:len(words) - i] * np.uint64(_BASE) + words[i:]
    return mixed(rolled)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer words is one shingle; one without words has none.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    rolled = rolling_shingles(words, width)
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist()):
        if count >= width:
            sets.append(np.unique(rolled[end - count:end - width + 1]))
        else:
            whole = np.uint64(count)
            for w in words[end - count:end]:
                whole = np.uint64((int(whole) * _BASE + int(w)) % (1 << 64))
            sets.append(mixed(np.array([whole])) if count else np.zeros(0, np.uint64))
    return sets
