"""Suffix arrays of byte strings by induced sorting, in whole-array steps.

A suffix is *small* if it sorts before the one that starts a byte later, else
*large*; a small one after a large one is *leftmost-small*.  Once these are in
order, one sweep over the 256 buckets upwards places all large suffixes and
one sweep downwards all small ones, each suffix being induced by the one a byte
later.  A run of equal bytes is placed in one step, so a sweep takes as many
steps as there are different bytes, whatever the length.

The leftmost-small suffixes get their order from their substrings: a first
pair of sweeps sorts these, equal ones get equal names, and the string of names
is sorted in turn.  Names are too many for buckets, so there neighbouring names
are paired and renamed, which doubles their reach each time, until all differ or
the first ``depth`` bytes are decided.

Positions take 32 bits, so a text has fewer than 2**31 bytes.
"""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on; ``text`` needs seven bytes more at its end."""
    return np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))


def by_byte(positions: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Appends the positions to their buckets, keeping their order."""
    if not len(positions):
        return
    values = text[positions]
    order = np.argsort(values, kind="stable")
    positions, ends = positions[order], np.cumsum(np.bincount(values, minlength=256))
    for value in np.flatnonzero(np.diff(ends, prepend=0)):
        buckets[value].append(positions[ends[value - 1] if value else 0 : ends[value]])


def with_runs(seeds: list[np.ndarray], run_start: np.ndarray) -> np.ndarray:
    """Each seed, and then the positions before it in its run of equal bytes,
    nearer ones first across all seeds."""
    if not seeds:
        return np.empty(0, np.int32)
    positions = np.concatenate(seeds)
    more = positions - run_start[positions]
    if not more.any():
        return positions
    starts = (np.cumsum(more + 1) - more - 1).astype(np.int32)
    back = np.arange(len(positions) + more.sum(), dtype=np.int32) - np.repeat(starts, more + 1)
    return (np.repeat(positions, more + 1) - back)[np.argsort(back, kind="stable")]


def induced(text: np.ndarray, run_start: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-small ones in order."""
    n, none = len(text), np.empty(0, np.int32)
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    held: list[list[np.ndarray]] = [[] for _ in range(256)]
    by_byte(leftmost, text, held)
    large, small = [none] * 256, [none] * 256
    seeds[text[n - 1]].append(np.array([n - 1], np.int32))
    for value in range(256):
        large[value] = with_runs(seeds[value], run_start)
        for later in (large[value], *held[value]):
            before = later[later > 0] - 1
            by_byte(before[text[before] > value], text, seeds)
    seeds = [[] for _ in range(256)]
    for value in range(255, -1, -1):
        small[value] = with_runs(seeds[value], run_start)
        for later in (small[value], large[value][::-1]):
            before = later[later > 0] - 1
            by_byte(before[text[before] < value], text, seeds)
    return np.concatenate([part for value in range(256) for part in (large[value], small[value][::-1])])


def same_substring(padded: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether ``lengths`` bytes from ``a`` and from ``b`` on are equal."""
    words, same, left = words_at(padded), np.ones(len(a), bool), np.arange(len(a))
    done = 0
    while len(left):
        rest = np.minimum(lengths[left] - done, 8).astype(np.uint64)
        differ = (words[a[left] + done] ^ words[b[left] + done]) << (np.uint64(64) - np.uint64(8) * rest)
        same[left[differ != 0]] = False
        done += 8
        left = left[(differ == 0) & (lengths[left] > done)]
    return same


def sorted_names(names: np.ndarray, depth: int) -> np.ndarray:
    """The order of the suffixes of a string of names; each name stands for two bytes at least."""
    reach = 1
    while names.max() + 1 < len(names) and 2 * reach < depth:
        after = np.zeros(len(names), np.int64)
        after[:-reach] = names[reach:] + 1
        names = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1]
        reach *= 2
    return np.argsort(names, kind="stable")


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` (uint8) in the order of their suffixes, which may
    be left open among suffixes that agree in their first ``depth`` bytes."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    places = np.arange(n, dtype=np.int32)
    change = np.append(text[1:] != text[:-1], True)
    run_end = np.minimum.accumulate(np.where(change, places, np.int32(n))[::-1])[::-1]
    run_start = np.maximum.accumulate(np.where(np.append(True, change[:-1]), places, np.int32(0)))
    small = np.append(text, 0)[run_end + 1] > text
    small[run_end == n - 1] = False
    leftmost = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    if len(leftmost) > 1:
        marked = np.zeros(n, bool)
        marked[leftmost] = True
        order = induced(text, run_start, leftmost)
        order = order[marked[order]]
        ends = np.append(leftmost[1:] + 1, np.int32(n))
        length = np.zeros(n, np.int32)
        length[leftmost] = ends - leftmost
        same = length[order[1:]] == length[order[:-1]]
        padded = np.append(text, np.zeros(16, np.uint8))
        same[same] = same_substring(padded, order[1:][same], order[:-1][same], length[order[1:]][same])
        # the last substring ends with the text, before anything else that begins like it
        same &= (order[1:] != leftmost[-1]) & (order[:-1] != leftmost[-1])
        name = np.zeros(n, np.int32)
        name[order] = np.cumsum(np.append(0, ~same))
        leftmost = leftmost[sorted_names(name[leftmost].astype(np.int64), depth)]
    return induced(text, run_start, leftmost)


def repeats_one_before(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether its suffix shares ``length`` bytes or more
    with the one before it in ``order``: the permuted common prefixes, taken in
    the order of the text and only as far as they matter."""
    before = np.full(len(text), -1, np.int32)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero((before >= 0) & (np.maximum(before, np.arange(len(text))) <= len(text) - length))
    shared = np.zeros(len(text), bool)
    shared[at] = same_substring(np.append(text, np.zeros(16, np.uint8)), at, before[at], np.full(len(at), length))
    return shared
