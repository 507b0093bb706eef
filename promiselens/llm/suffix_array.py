"""Suffix arrays of many short passages, by two-stage sorting.

Suffixes that are smaller than their successors are sorted directly.  All
others follow from them: scanning the buckets of first bytes in order, the
suffix that begins one byte before each scanned one takes the next place in
its own bucket.  Suffixes end with their passage.
"""

from __future__ import annotations

import numpy as np

from promiselens.llm.texts import SpanHash

_U = np.uint64
#: Zero bytes that must follow every passage, so that eight bytes can be read at its end.
PAD = 8


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each place, the next eight bytes as one number that sorts like them."""
    k = np.append(data, np.zeros(PAD, np.uint8)).astype(_U)
    for step in (1, 2, 4):
        k = k[:-step] << _U(8 * step) | k[step:]
    return k[:len(data)]


def suffix_array(data: np.ndarray, end: np.ndarray, heads: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes, sorted by at least their first ``depth`` bytes.

    ``end`` holds the end of the passage at each place and equals the place
    itself between passages; ``heads`` are the ``eight_bytes`` of ``data``.
    """
    n = len(data)
    symbol = np.where(end > np.arange(n), data.astype(np.int16) + 1, 0)
    last = np.flatnonzero(np.append(symbol[1:] != symbol[:-1], True))
    rises = np.append(symbol[last[:-1]] < symbol[last[1:]], False)
    smaller = np.repeat(rises, np.diff(np.append(-1, last))) & (symbol > 0)
    direct = np.flatnonzero(smaller)
    alike = SpanHash(data)(direct, np.minimum(direct + depth, end[direct]))
    direct = _sorted(direct, end, heads, alike, depth)
    edges = np.searchsorted(symbol[direct], np.arange(258))

    waiting: list[list[np.ndarray]] = [[] for _ in range(257)]

    def induce(scanned: np.ndarray, bucket: int) -> np.ndarray:
        """Hands the suffixes before the scanned ones to their buckets; returns those of this bucket."""
        before = scanned[scanned > 0] - 1
        before = before[(symbol[before] > 0) & ~smaller[before]]
        first = symbol[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        own = before[:0]
        for part in np.split(before, cuts):
            if len(part):
                if symbol[part[0]] == bucket:
                    own = part
                else:
                    waiting[symbol[part[0]]].append(part)
        return own

    ends = np.unique(end[symbol > 0])
    induce(ends, 0)
    found = []
    for bucket in range(1, 257):
        larger = np.concatenate(waiting[bucket]) if waiting[bucket] else direct[:0]
        while len(larger):
            found.append(larger)
            larger = induce(larger, bucket)
        own = direct[edges[bucket]:edges[bucket + 1]]
        if len(own):
            found.append(own)
            induce(own, bucket)
    return np.concatenate(found) if found else direct


def _sorted(places: np.ndarray, end: np.ndarray, heads: np.ndarray, alike: np.ndarray, most: int) -> np.ndarray:
    """Sorts suffixes by a few bytes at a time, up to ``most``.

    ``alike`` holds a hash of these bytes for each of them; of those with the same
    one, a single suffix is sorted and the others take their places beside it.
    """
    order = np.argsort(alike)
    places, alike = places[order], alike[order]
    first = np.flatnonzero(np.append(True, alike[1:] != alike[:-1])[:len(alike)])
    chosen = places[first]
    ranked = np.argsort(heads[chosen])
    key = heads[chosen[ranked]]
    open_ = np.arange(len(ranked))
    depth = 8
    while depth < most:
        same = key[1:] == key[:-1]
        if not same.any():
            break
        tied = np.append(same, False) | np.append(False, same)
        open_, key = open_[tied], key[tied]
        group = np.cumsum(np.append(False, key[1:] != key[:-1]))
        # the group and the next bytes share one number
        taken = min(7, (64 - int(group[-1]).bit_length()) // 8)
        at = chosen[ranked[open_]]
        key = group.astype(_U) << _U(8 * taken) | heads[np.minimum(at + depth, end[at])] >> _U(64 - 8 * taken)
        order = np.argsort(key)
        ranked[open_], key = ranked[open_[order]], key[order]
        depth += taken
    sizes = np.diff(np.append(first, len(places)))[ranked]
    return places[np.arange(len(places)) + np.repeat(first[ranked] - (np.cumsum(sizes) - sizes), sizes)]


def common_prefix_reaches(length: int, suffixes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Whether each suffix shares its first ``length`` bytes with the one before it in the list."""
    same = np.zeros(len(suffixes), bool)
    alive = np.arange(1, len(suffixes))
    for depth in range(0, length, 8):
        rest = _U(max(0, 8 - (length - depth)) * 8)
        a, b = heads[suffixes[alive] + depth] >> rest, heads[suffixes[alive - 1] + depth] >> rest
        alive = alive[a == b]
    same[alive] = True
    return same
