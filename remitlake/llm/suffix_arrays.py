"""Suffix arrays and common prefixes of many short strings at once, in numpy."""

from __future__ import annotations

import numpy as np

SYMBOLS = 7


def suffix_array(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all suffixes in order, and the rank of each place.

    data holds the strings one after the other, ends the end of the string at each place; a
    suffix ends with its string. Larsson and Sadakane's refinement: suffixes are sorted by
    their first symbols, then groups that are still equal by the ranks of what follows, twice
    as far each time. Suffixes that are equal to their ends keep the order of their places.
    """
    n = len(data)
    place = np.arange(n)
    padded = np.concatenate([data, np.zeros(SYMBOLS, np.uint8)]).astype(np.int64) + 1
    key = np.zeros(n, np.int64)
    for k in range(SYMBOLS):
        key = (key << 9) | np.where(place + k < ends, padded[k:n + k], 0)
    order = np.argsort(key, kind="stable")
    key = key[order]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, place, 0))
    depth, longest = SYMBOLS, int((ends - place).max(initial=0))
    while depth < longest:
        equal = np.bincount(rank, minlength=n)[rank] > 1
        members = np.flatnonzero(equal)
        if not len(members):
            break
        slots = np.flatnonzero(equal[order])
        follows = members + depth
        inside = follows < ends[members]
        following = np.where(inside, rank[np.where(inside, follows, 0)] + 1, 0)
        key = (rank[members] << 32) | following
        by_key = np.argsort(key, kind="stable")
        members, key = members[by_key], key[by_key]
        order[slots] = members
        rank[members] = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, slots, 0))
        depth *= 2
    rank[order] = place
    return order, rank


def common_prefixes(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, ends: np.ndarray,
                    order: np.ndarray, rank: np.ndarray, most: int) -> np.ndarray:
    """Length, up to most, of the prefix shared with the suffix before in order.

    Computed for the first counts places of each string (0 elsewhere) by Kasai's rule: the
    next suffix of a string shares at least one symbol less. All strings advance together.
    """
    shared = np.zeros(len(data), np.int64)
    length = np.zeros(len(starts), np.int64)
    for step in range(int(counts.max(initial=0))):
        live = np.flatnonzero(counts > step)
        here = starts[live] + step
        before = order[rank[here] - 1]
        found = np.where(rank[here] > 0, np.maximum(length[live] - 1, 0), 0)
        limit = np.where(rank[here] > 0, np.minimum(np.minimum(ends[here] - here, ends[before] - before), most), 0)
        growing = np.arange(len(live))
        while len(growing := growing[found[growing] < limit[growing]]):
            same = data[here[growing] + found[growing]] == data[before[growing] + found[growing]]
            growing = growing[same]
            found[growing] += 1
        length[live] = shared[here] = found
    return shared
