"""Suffix sorting by grouping, in time linear in the text.

Suffixes start in groups by their first symbol. Groups are taken in descending
order; each suffix of a group points to the nearest one before it that lies in
a smaller group. Suffixes pointed at by more members of the group are larger
than the others of their own group, so they split off above it. In the end each
group holds the suffixes with the same longest Lyndon prefix.

A second pass over the growing order follows the same pointers from each sorted
suffix and puts every suffix that it meets at the front of its group. No group
is renamed and no smaller problem is solved in between.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``symbols``, numbers from 0 on, in lexicographic order."""
    symbols = np.append(np.asarray(symbols, np.int64) + 1, 0)  # an end smaller than any symbol
    size = len(symbols)
    order = np.argsort(symbols, kind="stable").tolist()
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    place = place.tolist()
    group = np.searchsorted(np.sort(symbols), symbols).tolist()  # a group's name is its first place
    count = Counter(group)
    smaller = [-1] * size

    top = size
    while top > 0:
        start = group[order[top - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(order[start:top]) if top - start > 1 else order[start:top]:
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        top = start
        if len(pointed) == 1:
            parts = [((0, 0), list(pointed))]
        else:
            split = defaultdict(list)
            for p, times in pointed.items():
                split[-times, group[p]].append(p)
            parts = sorted(split.items())
        for _, members in parts:
            old = group[members[0]]
            left = count[old] - len(members)
            if not left:
                continue
            new = old + left
            end = new + len(members)
            for p in members:
                end -= 1
                at, other = place[p], order[end]
                order[at], order[end] = other, p
                place[other], place[p] = at, end
                group[p] = new
            count[old], count[new] = left, len(members)

    front = dict.fromkeys(group, 0)
    result = [-1] * size
    result[0] = size - 1
    done = bytearray(size)
    done[size - 1] = 1
    for at in range(size):
        i = result[at] - 1
        while i >= 0 and not done[i]:
            g = group[i]
            result[g + front[g]] = i
            front[g] += 1
            done[i] = 1
            i = smaller[i]
    return np.array(result[1:], np.int64)
