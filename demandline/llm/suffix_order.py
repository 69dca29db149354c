"""Linear suffix sorting by grouping.

Suffixes are grouped by their longest Lyndon prefix: groups are taken from the
greatest down, and each extends the prefixes of the suffixes just before it,
which are found through pointers to the previous smaller group. A second pass
emits the order within every group from the order of smaller suffixes, so no
string is renamed and sorted again.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def suffix_order(symbols: np.ndarray) -> list[int]:
    """The starts of all suffixes in ascending order; a suffix that ends first is the smaller one."""
    n = len(symbols) + 1
    text = np.append(symbols.astype(np.int64) - (symbols.min() if n > 1 else 0) + 1, 0)  # ends with the least symbol
    by_symbol = np.argsort(text, kind="stable")
    heads = np.searchsorted(text[by_symbol], text)
    order, group = by_symbol.tolist(), heads.tolist()
    place = np.empty(n, np.int64)
    place[by_symbol] = np.arange(n)
    place = place.tolist()
    size = np.bincount(heads, minlength=n).tolist()
    previous = _group_by_lyndon_prefix(order, place, group, size)

    # Suffixes leave their groups in ascending order.
    out, filled, emitted = [n - 1] * n, [0] * n, bytearray(n)
    emitted[n - 1] = 1
    for i in range(n):
        j = out[i] - 1
        while j >= 0 and not emitted[j]:
            at = group[j]
            out[at + filled[at]] = j
            filled[at] += 1
            emitted[j] = 1
            j = previous[j]
    return out[1:]


def _group_by_lyndon_prefix(order: list[int], place: list[int], group: list[int], size: list[int]) -> list[int]:
    """Refines the groups in place; returns each suffix's pointer to the previous smaller group.

    A group is named by its first place in ``order``.
    """
    previous = [-1] * len(order)
    end = len(order)
    while end:
        start = group[order[end - 1]]
        pointed = []
        for i in sorted(order[start:end]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                pointed.append(j)
        end = start
        counts = Counter(pointed)
        by_count: dict[int, list[int]] = {}
        for j, count in counts.items():
            by_count.setdefault(count, []).append(j)
        for count in sorted(by_count, reverse=True):  # those extended most often come last in their group
            moved = by_count[count]
            for j in moved:
                size[group[j]] -= 1
                to = group[j] + size[group[j]]
                other, at = order[to], place[j]
                order[at], place[other] = other, at
                order[to], place[j] = j, to
            for j, head in [(j, group[j] + size[group[j]]) for j in moved]:
                group[j] = head
                size[head] += 1
    return previous
