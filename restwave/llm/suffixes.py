"""Suffix arrays by induced sorting, in numpy.

Suffixes are classed by whether they are smaller or larger than the next one. Only
the leftmost smaller ones of each run are sorted directly; the order of all others
follows from them in two sweeps over the buckets of first bytes. Here a sweep moves
whole buckets at a time.

The order is exact for the first ``depth`` bytes, which bounds the work for texts that
repeat over long stretches.
"""

from __future__ import annotations

import numpy as np


def smaller_than_next(codes: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one counts as smaller."""
    ends = np.flatnonzero(np.append(codes[1:] != codes[:-1], True))
    rising = np.append(codes[ends[:-1]] < codes[ends[:-1] + 1], True)
    return np.repeat(rising, np.diff(ends, prepend=-1))


def spread(order: np.ndarray, places: np.ndarray, codes: np.ndarray, heads: np.ndarray, step: int) -> None:
    """Puts ``places`` one after another into their buckets of ``order``, from ``heads`` on."""
    first = codes[places]
    by_code = np.argsort(first, kind="stable")
    first = first[by_code]
    starts = np.flatnonzero(np.diff(first, prepend=-1))
    sizes = np.diff(np.append(starts, len(first)))
    within = np.arange(len(first)) - np.repeat(starts, sizes)
    order[heads[first] + step * within] = places[by_code]
    heads[first[starts]] += step * sizes


def induce(codes: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes from the order ``seeds`` of the leftmost smaller ones."""
    counts = np.bincount(codes)
    ends = np.cumsum(counts)
    begins = ends - counts
    order = np.full(len(codes), -1, dtype=np.int64)
    seeds_of = np.split(seeds[np.argsort(codes[seeds], kind="stable")], np.cumsum(np.bincount(codes[seeds], minlength=len(counts)))[:-1])
    heads = begins.copy()
    for c in np.flatnonzero(counts):
        at = begins[c]
        while at < heads[c]:
            wave, at = order[at : heads[c]], heads[c]
            before = wave[wave > 0] - 1
            spread(order, before[~smaller[before]], codes, heads, 1)
        if len(seeds_of[c]):
            before = seeds_of[c][seeds_of[c] > 0] - 1
            spread(order, before[~smaller[before]], codes, heads, 1)
    larger_end, tails = heads, ends - 1
    for c in np.flatnonzero(counts)[::-1]:
        at = ends[c] - 1
        while at > tails[c]:
            wave, at = order[tails[c] + 1 : at + 1][::-1], tails[c]
            before = wave[wave > 0] - 1
            spread(order, before[smaller[before]], codes, tails, -1)
        wave = order[begins[c] : larger_end[c]][::-1]
        before = wave[wave > 0] - 1
        spread(order, before[smaller[before]], codes, tails, -1)
    # The last suffix has no successor to follow from; it is the only one of its code.
    order[0] = len(codes) - 1
    return order


def name_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ranks of the pairs; equal pairs share one."""
    # Ranks stay below the number of codes, so a pair fits into one number.
    pairs = first * (second.max() + 1) + second
    order = np.argsort(pairs)
    new = np.append(True, np.diff(pairs[order]) != 0)
    names = np.empty(len(first), dtype=np.int64)
    names[order] = np.cumsum(new)
    return names


def leftmost_order(codes: np.ndarray, smaller: np.ndarray, depth: int) -> np.ndarray:
    """Leftmost smaller suffixes in the order of their first ``depth`` codes.

    A first sweep orders the stretches between them. Equal stretches share a name, and
    names are then joined in pairs of growing reach until all differ or reach far enough.
    """
    leftmost = np.flatnonzero(smaller & np.append(False, ~smaller[:-1]))
    if len(leftmost) < 2:
        return leftmost
    swept = induce(codes, smaller, leftmost)
    is_leftmost = np.zeros(len(codes), dtype=bool)
    is_leftmost[leftmost] = True
    ordered = swept[is_leftmost[swept]]
    ends = np.append(leftmost[1:], len(codes) - 1)
    length = np.zeros(len(codes), dtype=np.int64)
    length[leftmost] = ends - leftmost + 1
    same = length[ordered[1:]] == length[ordered[:-1]]
    at = 0
    open_pairs = np.flatnonzero(same)
    while len(open_pairs):
        a, b = ordered[open_pairs], ordered[open_pairs + 1]
        equal = codes[a + at] == codes[b + at]
        same[open_pairs[~equal]] = False
        at += 1
        open_pairs = open_pairs[equal & (length[a] > at)]
    names = np.empty(len(codes), dtype=np.int64)
    names[ordered] = np.cumsum(np.append(True, ~same))
    names, reach = names[leftmost], 1
    while names.max() < len(names) and reach < depth:
        later = np.append(names[reach:], np.zeros(min(reach, len(names)), dtype=np.int64))
        names = name_pairs(names, later)
        reach *= 2
    return leftmost[np.argsort(names, kind="stable")]


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``codes`` in the order of their first ``depth`` codes.

    The last code must be 0 and occur only there.
    """
    smaller = smaller_than_next(codes)
    return induce(codes, smaller, leftmost_order(codes, smaller, depth))
