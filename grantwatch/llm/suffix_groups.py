"""Suffix sorting in linear time by Lyndon grouping.

Suffixes are first grouped by their longest Lyndon prefix. Groups are processed from the
largest to the smallest: each suffix of a group points to the nearest earlier suffix that is
smaller, and that suffix's prefix grows by the group's, which moves it just above its old group.
One pass over the finished groups then emits the order: a suffix's neighbours to the left,
reached over the same pointers, take the next free places of their groups. Nothing is renamed or sorted recursively.
"""

from __future__ import annotations

from collections import Counter


def sort_suffixes(text: list[int]) -> list[int]:
    """Order of all suffixes of ``text``, whose last symbol must be its only smallest one."""
    size = len(text)
    members: list[list[int]] = [[] for _ in range(max(text) + 1)]
    for at, symbol in enumerate(text):
        members[symbol].append(at)
    group = list(text)
    below = list(range(-1, len(members) - 1))  # next smaller group; -1 ends the list
    above = [*range(1, len(members)), -1]
    smaller = [-1] * size  # nearest earlier suffix in a smaller group
    done = bytearray(size)
    order = []
    current = len(members) - 1
    while current >= 0:
        held = [at for at in members[current] if group[at] == current]
        members[current] = held
        if held:
            order.append(current)
            held.sort()
            for at in held:
                done[at] = 1
            found = []
            for at in held:
                left = at - 1
                while left >= 0 and done[left]:
                    left = smaller[left]
                smaller[at] = left
                if left >= 0:
                    found.append(left)
            if len(found) == 1:
                moves = [(1, found)]
            else:
                times: dict[int, list[int]] = {}
                for left, n in Counter(found).items():
                    times.setdefault(n, []).append(left)
                moves = sorted(times.items(), reverse=True)
            for _, lefts in moves:
                fresh: dict[int, int] = {}
                for left in lefts:
                    old = group[left]
                    new = fresh.get(old)
                    if new is None:
                        fresh[old] = new = len(members)
                        members.append([])
                        higher = above[old]
                        below.append(old)
                        above.append(higher)
                        above[old] = new
                        if higher >= 0:
                            below[higher] = new
                    members[new].append(left)
                    group[left] = new
        current = below[current]
    free, start = {}, 0
    for current in reversed(order):
        free[current] = start
        start += len(members[current])
    result, placed = [-1] * size, bytearray(size)
    result[0] = size - 1
    placed[size - 1] = 1
    for rank in range(size):
        at = result[rank] - 1
        while at >= 0 and not placed[at]:
            place = free[group[at]]
            free[group[at]] = place + 1
            result[place] = at
            placed[at] = 1
            at = smaller[at]
    return result
