"""Suffix sorting by groups of equal Lyndon prefixes, in linear work."""

from __future__ import annotations

from collections import Counter, defaultdict


def suffix_array(text: list[int]) -> list[int]:
    """The start positions of all suffixes of ``text`` in lexicographic order.

    The longest Lyndon prefix of a suffix ends where the next smaller suffix
    begins. The first pass sorts suffixes into groups by that prefix: it starts
    with groups of equal first symbols and takes them in descending order.
    Every member points to the nearest position before it in a lower group,
    whose prefix thereby grows by the member's; positions with the same group
    and the same number of such pointers move to a group of their own. The
    second pass writes the suffixes in order: whenever one is written, those
    whose Lyndon prefix ends there are the next of their groups.
    """
    n = len(text)
    group, members, last = [0] * n, {}, {}  # a group is named by its first rank
    by_symbol: dict[int, list[int]] = defaultdict(list)
    for i, symbol in enumerate(text):
        by_symbol[symbol].append(i)
    rank = 0
    for symbol in sorted(by_symbol):
        members[rank] = set(by_symbol[symbol])
        for i in by_symbol[symbol]:
            group[i] = rank
        last[rank + len(by_symbol[symbol]) - 1] = rank
        rank += len(by_symbol[symbol])

    before = [-1] * n
    end = n - 1
    while end >= 0:
        name = last[end]
        pointers: Counter[int] = Counter()
        for i in sorted(members[name]):
            j = i - 1
            while j >= 0 and group[j] >= name:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointers[j] += 1
        moves: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, count in pointers.items():
            moves[count, group[j]].append(j)
        for (_, old), moved in sorted(moves.items(), reverse=True):
            stay = members[old]
            stop = old + len(stay)
            stay.difference_update(moved)
            new = old + len(stay)
            if stay:
                last[new - 1] = old
                members[new] = set(moved)
                for j in moved:
                    group[j] = new
            else:
                members[old] = set(moved)
            last[stop - 1] = new
        end = name - 1

    order, written, free = [-1] * n, [False] * n, list(range(n))
    at = -1  # the empty suffix comes first
    while at < n:
        j = (order[at] if at >= 0 else n) - 1
        while j >= 0 and not written[j]:
            written[j] = True
            order[free[group[j]]] = j
            free[group[j]] += 1
            j = before[j]
        at += 1
    return order
