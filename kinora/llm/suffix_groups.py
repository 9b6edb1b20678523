"""Suffix sorting by linear grouping, for many small texts at once.

A suffix is grouped by its longest prefix that is a Lyndon word. The first phase works
through the groups of a text from the highest to the lowest: every member points to the
nearest earlier suffix of a lower group, and the suffixes pointed at move up, behind the
rest of their own group and in the order of how many pointers they got. The second phase
walks the sorted suffixes from the smallest and puts each one's chain of previous-smaller
suffixes into the next free places of their groups. Neither phase compares strings or
renames groups recursively.

All texts advance in step, one group or one suffix each, so that every numpy call works
on thousands of texts.
"""

from __future__ import annotations

import numpy as np


def sort_suffixes(symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Positions of all suffixes, text by text, each text's in ascending order.

    Text ``t`` is ``symbols[begins[t]:begins[t + 1]]``. It ends with a 0, its only one.
    """
    begins = np.asarray(begins, dtype=np.int64)
    size = int(begins[-1])
    if not size:
        return np.zeros(0, dtype=np.int64)
    # One more place in front is the end of a text before the first one: pointers stop at such ends.
    lengths = np.diff(begins)
    symbols = np.concatenate([[0], symbols]).astype(np.int64)
    text_of = np.repeat(np.arange(1, len(lengths) + 1), lengths)
    first = begins[:-1] + 1
    previous, group = _group(symbols, text_of, first, lengths, size)
    return _emit(symbols, previous, group, first, lengths, size) - 1


def _group(symbols, text_of, first, lengths, size):
    """Previous-smaller pointers, and for each suffix the first place of its group."""
    keys = np.concatenate([[0], text_of]).astype(np.int64) * (int(symbols.max()) + 1) + symbols
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    opens = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))
    widths = np.diff(np.append(opens, size + 1))
    start_at = np.repeat(opens, widths)
    place = np.empty(size + 1, dtype=np.int64)
    place[order] = np.arange(size + 1, dtype=np.int64)
    group = np.empty(size + 1, dtype=np.int64)
    group[order] = start_at
    last = np.zeros(size + 1, dtype=np.int64)
    last[opens] = opens + widths - 1
    previous = np.arange(-1, size, dtype=np.int64)
    pointed = np.zeros(size + 1, dtype=np.int64)

    top = first + lengths - 1
    floor = first
    while True:
        # The lowest group of a text is its end alone, which has nothing to move.
        live = top > floor
        if not live.all():
            top, floor = top[live], floor[live]
        if not len(top):
            return previous, group
        low = group[order[top]]
        widths = top - low + 1
        total = int(widths.sum())
        if total == len(top):
            members, bound = order[top], low
        else:
            shift = np.repeat(low - (np.cumsum(widths) - widths), widths)
            members, bound = order[np.arange(total) + shift], np.repeat(low, widths)
        open_members, open_bound = members, bound
        while True:
            to = previous[open_members]
            above = group[to] >= open_bound
            if not above.any():
                break
            open_members, open_bound = open_members[above], open_bound[above]
            previous[open_members] = previous[to[above]]
        top = low - 1
        targets = previous[members]
        targets = targets[symbols[targets] != 0]
        if not len(targets):
            continue
        np.add.at(pointed, targets, 1)
        counts = pointed[targets]
        if total > len(top):
            # Each target once: the one whose number is left standing in its place.
            previous_count = counts
            pointed[targets] = np.arange(len(targets))
            once = pointed[targets] == np.arange(len(targets))
            targets, counts = targets[once], previous_count[once]
        pointed[targets] = 0
        old = group[targets]
        if len(targets) > 1:
            by = np.lexsort((counts, old))
            targets, counts, old = targets[by], counts[by], old[by]
        new_old = np.concatenate([[True], old[1:] != old[:-1]])
        heads = np.flatnonzero(new_old)
        moved = np.diff(np.append(heads, len(old)))
        ends = last[old[heads]]
        slots = np.arange(len(old)) + np.repeat(ends - moved + 1 - heads, moved)
        # Whoever stays in the group but stands in these slots takes a place that becomes free.
        pointed[targets] = 1
        standing = order[slots]
        stay = pointed[standing] == 0
        pointed[targets] = 0
        if stay.any():
            held = place[targets]
            free = held[held < np.repeat(ends - moved + 1, moved)]
            stayers = standing[stay]
            order[free] = stayers
            place[stayers] = free
        order[slots] = targets
        place[targets] = slots
        last[old[heads]] = ends - moved
        new = new_old | np.concatenate([[True], counts[1:] != counts[:-1]])
        opens = np.flatnonzero(new)
        widths = np.diff(np.append(opens, len(old)))
        group[targets] = np.repeat(slots[opens], widths)
        last[slots[opens]] = slots[opens] + widths - 1


def _emit(symbols, previous, group, first, lengths, size):
    """Fill each group's places in the order in which its suffixes are reached."""
    out = np.zeros(size + 1, dtype=np.int64)
    out[first] = first + lengths - 1
    free = np.arange(size + 1, dtype=np.int64)
    rank = first.copy()
    end = first + lengths
    suffix = out[rank] - 1
    while len(rank):
        # A chain stops at the end of the text before or at a suffix that has its place.
        place = free[group[suffix]]
        go = (symbols[suffix] != 0) & (group[suffix] >= 0)
        moving = suffix[go]
        out[place[go]] = moving
        free[group[moving]] += 1
        group[moving] = -1
        step = ~go
        rank[step] += 1
        done = rank >= end
        if done.any():
            keep = ~done
            rank, end, suffix, go = rank[keep], end[keep], suffix[keep], go[keep]
        suffix = np.where(go, previous[suffix], out[rank] - 1)
    return out[1:]
