"""Suffix sorting by Lyndon groups, in linear time and without renaming and recursion.

Suffixes are first grouped by their longest Lyndon prefix. The groups are processed from the highest
to the lowest: each suffix of a group points to the nearest earlier suffix of a lower group, and those
that are pointed at move to higher places of their own group, the more pointers the higher. Then one
pass from the smallest suffix on emits the order within each group along the same pointers.
"""

from __future__ import annotations


def suffix_order(symbols: list[int]) -> list[int]:
    """Starts of all suffixes in ascending order. The last symbol must be the only smallest one."""
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * n
    begin = 0
    for at, suffix in enumerate(order):
        if symbols[suffix] != symbols[order[begin]]:
            begin = at
        place[suffix], group[suffix] = at, begin
        size[begin] += 1

    smaller = [-1] * n
    end = n
    while end > 0:
        current = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for suffix in sorted(order[current:end]):
            before = suffix - 1
            while before >= 0 and group[before] >= current:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                pointed[before] = pointed.get(before, 0) + 1
        by_count: dict[int, list[int]] = {}
        for suffix, count in pointed.items():
            by_count.setdefault(count, []).append(suffix)
        for count in sorted(by_count, reverse=True):
            moved = by_count[count]
            for suffix in moved:  # to the end of what is left of its group
                home = group[suffix]
                size[home] -= 1
                last, at = home + size[home], place[suffix]
                other = order[last]
                order[last], order[at] = suffix, other
                place[suffix], place[other] = last, at
            homes = [group[suffix] for suffix in moved]
            left = {home: size[home] for home in homes}
            for suffix, home in zip(moved, homes):
                new = home + left[home]
                group[suffix] = new
                size[new] += 1
        end = current

    free = list(range(n))
    placed = [False] * n
    result = [n - 1] * n
    placed[n - 1] = True
    for at in range(n):
        suffix = result[at] - 1
        while suffix >= 0 and not placed[suffix]:
            home = group[suffix]
            result[free[home]] = suffix
            free[home] += 1
            placed[suffix] = True
            suffix = smaller[suffix]
    return result
