"""Word hashes of whole text columns, with numpy over the UTF-8 bytes of an Arrow batch.

Spark hands a task its texts as Arrow record batches. These helpers split every
text of a batch into words and give each word, or each run of k words, a 64-bit
hash. All word separators are ASCII, so working on bytes is exact for UTF-8.
Memory is bounded by the batch: hashes are computed piece by piece, also inside
one very long text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Hashes of all words of a batch; text i has the words bounds[i]:bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hash_between(self, first: np.ndarray, until: np.ndarray) -> np.ndarray:
        """One hash for each range of words, equal for equal words in the same order."""
        place = np.ones((2, len(self.hashes) + 1), dtype=np.uint64)
        place[0, 1:], place[1, 1:] = _FACTOR, _INVERSE
        up, down = np.multiply.accumulate(place, axis=1)
        total = np.zeros(len(self.hashes) + 1, dtype=np.uint64)
        np.cumsum(self.hashes * up[:-1], out=total[1:])
        return mix((total[until] - total[first]) * down[first] + (until - first).astype(np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * _FACTOR)


def _powers(base: np.uint64) -> np.ndarray:
    steps = np.full(_PIECE, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}
_UP, _DOWN = _powers(_FACTOR), _powers(_INVERSE)

#: Bytes that belong to words: everything but ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that belong to words: ASCII digits and letters, and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, alphabet: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Hash every maximal run of `alphabet` bytes in each text; lower folds A-Z only."""
    data, offsets = utf8(texts)
    starts, ends = word_bytes(data, offsets, alphabet)
    return Words(_hash_runs(data, starts, ends, _CODES[lower]), np.searchsorted(starts, offsets))


def word_bytes(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte of every word; a word ends where its text ends."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = alphabet[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        until = int(np.searchsorted(ends, begin + _PIECE, side="right"))
        if until == at:
            out[at] = _hash_long(data[begin : ends[at]], codes)
            at += 1
            continue
        piece = codes[data[begin : ends[until - 1]]]
        piece *= _UP[: len(piece)]
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(piece, out=total[1:])
        s, e = starts[at:until] - begin, ends[at:until] - begin
        out[at:until] = (total[e] - total[s]) * _DOWN[s]
        at = until
    return mix(out ^ (ends - starts).astype(np.uint64))


def _hash_long(word: np.ndarray, codes: np.ndarray) -> np.uint64:
    """The hash of a word longer than a piece."""
    value, scale = np.zeros(1, np.uint64), np.ones(1, np.uint64)
    for at in range(0, len(word), _PIECE):
        part = codes[word[at : at + _PIECE]]
        value += (part * _UP[: len(part)]).sum(dtype=np.uint64) * scale
        scale = scale * _UP[-1] * _FACTOR
    return value[0]


def join_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash every run of k consecutive values, whatever text they belong to."""
    n = max(0, len(hashes) - k + 1)
    value = hashes[:n].copy()
    for j in range(1, k):
        value *= _FACTOR
        value += hashes[j : j + n]
    return mix(value)


def runs_inside(words: Words, k: int) -> np.ndarray:
    """Positions in the batch where a run of k words of one text starts."""
    owner = words.owners()
    return np.flatnonzero(owner[: max(0, len(owner) - k + 1)] == owner[k - 1 :])


def hash_runs_of(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of k consecutive words of one text: the runs' first positions, and the hashes."""
    at = runs_inside(words, k)
    return at, join_hashes(words.hashes, k)[at]
