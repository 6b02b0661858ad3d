"""Suffix arrays of small byte arrays by induced sorting, with numpy.

Every suffix is smaller (S) or larger (L) than the one that starts a byte later.
The suffixes that start a run of S suffixes are sorted first, by naming the
substrings between them and ranking runs of names; one pass up and one pass down
the array then put all others in order, bucket by bucket.
"""

from __future__ import annotations

import numpy as np

#: Ends every string of an array; no UTF-8 text holds this byte.
SEPARATOR = 0xFF


def _classify(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes are of type S, and where the leftmost of each run of them start."""
    n = len(data)
    rises = np.zeros(n, dtype=bool)
    rises[:-1] = data[:-1] < data[1:]
    decided = np.ones(n, dtype=bool)
    decided[:-1] = data[:-1] != data[1:]
    follow = np.where(decided, np.arange(n, dtype=np.int32), np.int32(n))
    small = rises[np.minimum.accumulate(follow[::-1])[::-1]]
    return small, np.flatnonzero(small[1:] & ~small[:-1]) + 1


def _induce(data: np.ndarray, small: np.ndarray, lefts: np.ndarray) -> np.ndarray:
    """The order of all suffixes, given that of the leftmost S suffixes."""
    counts = np.bincount(data, minlength=256)
    ends = np.cumsum(counts)
    starts = ends - counts
    order = np.full(len(data), -1, dtype=np.int32)

    def place(before: np.ndarray, free: np.ndarray, step: int) -> None:
        """Put suffixes into the next free places of their buckets, in the order given."""
        byte = data[before]
        by_byte = np.argsort(byte, kind="stable")
        sizes = np.bincount(byte, minlength=256)
        rank = np.arange(len(before)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order[free[byte[by_byte]] + step * rank] = before[by_byte]
        free += step * sizes

    def preceding(at: np.ndarray, is_small: bool) -> np.ndarray:
        before = at[at > 0] - 1
        return before[small[before] == is_small]

    used = np.flatnonzero(counts)
    heads = starts.copy()
    left_ends = np.cumsum(np.bincount(data[lefts], minlength=256))
    place(np.array([len(data) - 1], dtype=np.int32), heads, 1)
    for c in used:
        at = starts[c]
        while at < heads[c]:
            at, fresh = heads[c], order[at : heads[c]]
            place(preceding(fresh, False), heads, 1)
        place(preceding(lefts[left_ends[c - 1] if c else 0 : left_ends[c]], False), heads, 1)
    tails = ends - 1
    for c in used[::-1]:
        at = ends[c] - 1
        while at > tails[c]:
            at, fresh = tails[c], order[tails[c] + 1 : at + 1][::-1]
            place(preceding(fresh, True), tails, -1)
        place(preceding(order[starts[c] : heads[c]][::-1], True), tails, -1)
    return order


#: A difference between two runs of eight bytes that begins in the last, second to last, ... byte is below these.
_BYTES = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    padded = np.append(data, np.full(8, SEPARATOR, dtype=np.uint8))
    return np.ndarray(len(data) + 1, dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)


def _common(words: np.ndarray, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes two suffixes share from their start, up to a bound for each pair."""
    found = most.copy()
    going = np.arange(len(most))
    done = 0
    while len(going):
        end = len(words) - 1
        differ = words[np.minimum(one[going] + done, end)] ^ words[np.minimum(other[going] + done, end)]
        stop = differ != 0
        equal = 7 - np.searchsorted(_BYTES, differ[stop], side="right")
        found[going[stop]] = np.minimum(done + equal, most[going[stop]])
        done += 8
        going = going[~stop & (most[going] > done)]
    return found


def _rank(names: np.ndarray) -> np.ndarray:
    """The rank of every suffix of a string of names: pairs of neighbours are named again until no two are equal."""
    span = 1
    while names.max(initial=-1) + 1 < len(names):
        follower = np.zeros(len(names), dtype=np.int64)
        follower[:-span] = names[span:] + 1
        names = np.unique(names * (len(names) + 1) + follower, return_inverse=True)[1]
        span *= 2
    return names


def sort_suffixes(data: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes of a byte array, in order; the end of the array sorts first."""
    if not len(data):
        return np.zeros(0, dtype=np.int32)
    small, lefts = _classify(data)
    if not len(lefts):
        return _induce(data, small, lefts)
    is_left = np.zeros(len(data), dtype=bool)
    is_left[lefts] = True
    order = _induce(data, small, lefts[np.argsort(data[lefts], kind="stable")])
    found = order[is_left[order]]
    length = np.zeros(len(data), dtype=np.int32)
    length[lefts[:-1]] = np.diff(lefts) + 1
    one, other = found[:-1], found[1:]
    same = (length[one] == length[other]) & (length[one] > 0)
    same[same] = _common(_words(data), one[same], other[same], length[one[same]]) == length[one[same]]
    names = np.zeros(len(data), dtype=np.int32)
    names[found] = np.append(0, np.cumsum(~same))
    return _induce(data, small, lefts[np.argsort(_rank(names[lefts].astype(np.int64)))])


def common_prefixes(data: np.ndarray, order: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix sorted just before it, and how many bytes the two share.

    `rest` bounds the shared bytes at each position; it falls by one from a byte
    to the next inside a string. Only where the bytes before the two suffixes
    differ are they compared: elsewhere they share one byte less than the
    suffixes that start a byte earlier.
    """
    before = np.full(len(data), -1, dtype=np.int32)
    before[order[1:]] = order[:-1]
    fresh = np.ones(len(data), dtype=bool)
    fresh[1:] = (before[1:] <= 0) | (data[:-1] != data[before[1:] - 1]) | (rest[1:] >= rest[:-1])
    at = np.flatnonzero(fresh)
    shared = np.zeros(len(at), dtype=np.int64)
    paired = before[at] >= 0
    shared[paired] = _common(_words(data), at[paired], before[at[paired]], rest[at[paired]])
    latest = np.cumsum(fresh) - 1
    return before, np.maximum(shared[latest] - (np.arange(len(data)) - at[latest]), 0)
