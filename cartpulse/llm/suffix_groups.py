"""Suffix arrays of many strings at once, built by grouping suffixes in linear time.

Suffixes with the same Lyndon prefix form a group. Groups are taken in descending order.
Each suffix of the current one is then the last part of the Lyndon prefix of the suffix
before it, found by a pointer to the previous smaller suffix; the groups of those are split
by what was added to their prefixes, always behind the suffixes that got nothing. When every group
is final, the order inside each follows from the next smaller suffix, whose rank is known by then.
Nothing is renamed or sorted recursively.

All strings advance together, one group each at a step, so that numpy does the work.
"""

from __future__ import annotations

import numpy as np


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each start to before its end, one range after the other."""
    size = end - start
    return np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())


def suffix_arrays(symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Positions in ``symbols`` by the order of their suffixes, string by string.

    String i is ``symbols[at[i]:at[i + 1]]``; its last symbol is smaller than all others in it.
    """
    n = len(symbols)
    string = np.repeat(np.arange(len(at) - 1), np.diff(at))
    slots = np.argsort(string * 256 + symbols, kind="stable").astype(np.int64)  # positions by group
    place = np.empty(n, np.int64)
    place[slots] = np.arange(n)
    new = np.ones(n, bool)
    new[1:] = (symbols[slots[1:]] != symbols[slots[:-1]]) | (string[slots[1:]] != string[slots[:-1]])
    starts = np.flatnonzero(new)
    group = np.empty(n, np.int64)  # of each position: the first slot of its group
    group[slots] = np.repeat(starts, np.diff(np.append(starts, n)))
    group_end = np.zeros(n + 1, np.int64)
    group_end[starts] = np.append(starts[1:], n)
    before, after = np.arange(n) - 1, np.arange(n) + 1  # neighbours among the suffixes that aren't final
    before[at[:-1]], after[at[1:] - 1] = -1, -1
    level, base = np.zeros(n, np.int64), np.zeros(n, np.int64)
    moved = np.zeros(n, bool)

    top, floor, steps = at[1:].copy(), at[:-1].copy(), []
    while len(top):
        first = group[slots[top - 1]]
        members = np.sort(slots[_ranges(first, top)])
        steps.append((first, top, members))
        # Members that follow each other are repetitions of the same Lyndon word.
        follows = np.zeros(len(members), bool)
        follows[1:] = before[members[1:]] == members[:-1]
        heads = np.flatnonzero(~follows)
        lengths = np.diff(np.append(heads, len(members)))
        tails = heads + lengths - 1
        smaller, next_smaller = before[members[heads]], after[members[tails]]
        level[members] = np.repeat(tails, lengths) - np.arange(len(members))
        base[members] = np.repeat(next_smaller, lengths)
        has_next, has = next_smaller >= 0, smaller >= 0
        before[next_smaller[has_next]] = smaller[has_next]
        after[smaller[has]] = next_smaller[has]

        grown, times = smaller[has], lengths[has]
        if len(grown):
            order = np.lexsort((times, group[grown]))
            grown, times = grown[order], times[order]
            old = group[grown]
            edge = np.ones(len(old), bool)
            edge[1:] = old[1:] != old[:-1]
            run = np.flatnonzero(edge)
            count = np.diff(np.append(run, len(old)))
            end = group_end[old[run]]
            target = _ranges(end - count, end)
            # The suffixes that got longer prefixes move to the end of their group, in exchange for others.
            moved[grown] = True
            there = slots[target]
            others = there[~moved[there]]
            free = place[grown][place[grown] < np.repeat(end - count, count)]
            moved[grown] = False
            slots[free], place[others] = others, free
            slots[target], place[grown] = grown, target
            edge[1:] |= times[1:] != times[:-1]
            cut = np.flatnonzero(edge)
            group_end[old[run]] = end - count
            last = np.append(cut[1:], len(old)) - 1
            group_end[target[cut]] = target[last] + 1
            group[grown] = np.repeat(target[cut], last - cut + 1)
        more = first > floor
        top, floor = first[more], floor[more]

    rank = np.zeros(n + 1, np.int64)
    for first, top, members in reversed(steps):
        place_of = _ranges(first, top)
        if len(members) > len(first):
            members = members[np.lexsort((rank[base[members]], level[members], np.repeat(first, top - first)))]
        rank[members] = place_of
        slots[place_of] = members
    return slots


def repeated_windows(symbols: np.ndarray, at: np.ndarray, window: int, longest: int) -> np.ndarray:
    """For each position, whether the ``window`` symbols from it also start at another position of its string.

    Only common beginnings up to ``longest`` symbols are told apart.
    """
    n = len(symbols)
    order = suffix_arrays(symbols, at)
    previous = np.full(n, -1, np.int64)  # the suffix before each one in the order of suffixes
    previous[order[1:]] = order[:-1]
    previous[order[at[:-1]]] = -1
    here = np.flatnonzero(previous >= 0)
    there = previous[here]
    # Where the symbols before both are equal, the common beginning is one shorter than that of the position before.
    own = (here == 0) | (there == 0) | (symbols[here - 1] != symbols[there - 1]) | (symbols[here - 1] == 0)
    here, there = here[own], there[own]
    padded = np.concatenate([symbols, np.zeros(longest + 16, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    common, active = np.zeros(len(here), np.int64), np.arange(len(here))
    while len(active):
        a, b = eight[here[active] + common[active]], eight[there[active] + common[active]]
        same = np.cumprod(a == b, axis=1).sum(axis=1)
        common[active] += same
        active = active[(same == 8) & (common[active] < longest)]
    reach = np.zeros(n, np.int64)
    reach[here] = here + common
    length = np.maximum.accumulate(reach) - np.arange(n)
    found = (length >= window) & (previous >= 0)
    found[previous[found]] = True
    return found
