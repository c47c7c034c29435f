"""Suffix arrays by grouping suffixes on their Lyndon prefixes, in linear time and without recursion."""

from __future__ import annotations

from array import array
from collections import defaultdict

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order.

    The last symbol must be smaller than every other.

    First, suffixes are sorted into groups that share their Lyndon prefix.  Groups are taken from the
    highest down.  Each member points to the nearest earlier suffix in a lower group; the suffixes pointed
    at continue with this group's prefix, so they rank above the rest of their own group, and the more
    often they are pointed at, the higher.  Then one pass in ascending order puts each suffix at the next
    free place of its group: behind every suffix just placed stand those that it is the next smaller one of.
    """
    n = len(text)
    members = np.argsort(text, kind="stable")
    symbols = text[members]
    starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
    size = dict(zip(starts.tolist(), np.diff(np.r_[starts, n]).tolist()))
    group = np.empty(n, np.int64)
    group[members] = np.repeat(starts, np.diff(np.r_[starts, n]))
    place = np.empty(n, np.int64)
    place[members] = np.arange(n)
    # Plain arrays take an eighth of the memory of lists, which counts where one passage is in very many documents.
    members, group, place, smaller = (array("q", x.astype(np.int64).tobytes()) for x in (members, group, place, np.full(n, -1)))

    end = n
    while end:
        start = group[members[end - 1]]
        pointed = {}
        for i in sorted(members[start:end]) if end - start > 1 else members[start:end]:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        by_count = defaultdict(list)
        for j, times in pointed.items():
            by_count[times].append(j)
        for times in sorted(by_count, reverse=True):
            moved = defaultdict(int)
            for j in by_count[times]:
                own = group[j]
                size[own] -= 1
                last = own + size[own]
                other, at = members[last], place[j]
                members[at], place[other] = other, at
                members[last], place[j] = j, last
                moved[own] += 1
            raised = {own: own + size[own] for own in moved}
            for own, number in moved.items():
                size[raised[own]] = number
            for j in by_count[times]:
                group[j] = raised[group[j]]
        end = start

    free = array("q", range(n))
    order, placed = array("q", bytes(8 * n)), bytearray(n)
    order[0], placed[n - 1] = n - 1, True
    for rank in range(n):
        j = order[rank] - 1
        while j >= 0 and not placed[j]:
            at = free[group[j]]
            order[at], placed[j] = j, True
            free[group[j]] = at + 1
            j = smaller[j]
    return np.frombuffer(order, np.int64)
