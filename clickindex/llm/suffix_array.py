"""Suffix arrays by induced sorting, and common prefixes in text order.

A suffix is smaller (S) or larger (L) than the one that starts a byte later. The
leftmost-smaller suffixes, each an S after an L, are sorted first: the stretches
between them get ranks as names, and the string of names is sorted recursively.
Their order then induces that of all others in two linear scans over the
buckets of first bytes. A bucket is scanned in runs with numpy, not byte by byte.
"""

from __future__ import annotations

import numpy as np


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the empty suffix is the smallest of all."""
    changes = np.flatnonzero(text[1:] != text[:-1])
    run = np.searchsorted(changes, np.arange(len(text)))
    rises = np.append(text[changes] < text[changes + 1], False)
    return rises[run]


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in order."""
    n = len(text)
    ends = np.cumsum(np.bincount(text, minlength=256))
    starts = ends - np.bincount(text, minlength=256)
    out = np.empty(n, np.int64)
    head, tail = starts.copy(), ends.copy()
    seed_bytes = text[seeds]
    order = np.argsort(seed_bytes, kind="stable")
    seeds = seeds[order]
    cuts = np.searchsorted(seed_bytes[order], np.arange(257))

    def push(found: np.ndarray, wanted: bool) -> None:
        """Place the suffixes one byte before those ``found``, if they are of the wanted type."""
        before = found[found > 0] - 1
        before = before[smaller[before] == wanted]
        if not len(before):
            return
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        counts = np.bincount(first, minlength=256)
        within = np.arange(len(before)) - (np.cumsum(counts) - counts)[first]
        if wanted:
            out[tail[first] - 1 - within] = before
            tail[:] -= counts
        else:
            out[head[first] + within] = before
            head[:] += counts

    used = np.flatnonzero(ends > starts)
    push(np.array([n]), False)  # the last suffix precedes the empty one
    for byte in used:
        at = starts[byte]
        while at < head[byte]:
            at, now = head[byte], out[at : head[byte]].copy()
            push(now, False)
        push(seeds[cuts[byte] : cuts[byte + 1]], False)
    for byte in used[::-1]:
        at = ends[byte]
        while at > tail[byte]:
            at, now = tail[byte], out[tail[byte] : at][::-1].copy()
            push(now, True)
        push(out[starts[byte] : head[byte]][::-1], True)
    return out


def _name_stretches(text: np.ndarray, sorted_seeds: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """A rank for the stretch from each leftmost-smaller suffix to the next one, in text order; equal stretches share it."""
    place = np.empty(len(text) + 1, np.int64)
    place[seeds] = np.arange(len(seeds))
    stops = np.append(seeds[1:] + 1, len(text) + 1)[place[sorted_seeds]]
    sizes = stops - sorted_seeds
    padded = np.append(text, np.zeros(16, np.uint8))
    words = np.ndarray(len(text) + 8, np.uint64, padded.data, 0, (1,))
    same = sizes[1:] == sizes[:-1]
    # The last stretch reaches the end of the text and equals no other.
    same &= (stops[1:] <= len(text)) & (stops[:-1] <= len(text))
    open_, at = np.flatnonzero(same), 0
    while len(open_):
        left = np.minimum(sizes[open_] - at, 8).astype(np.uint64)
        mask = np.where(left == 8, ~np.uint64(0), (np.uint64(1) << (left * np.uint64(8) & np.uint64(63))) - np.uint64(1))
        equal = ((words[sorted_seeds[open_] + at] ^ words[sorted_seeds[open_ + 1] + at]) & mask) == 0
        same[open_[~equal]] = False
        at += 8
        open_ = open_[equal & (sizes[open_] > at)]
    names = np.empty(len(seeds), np.int64)
    names[place[sorted_seeds]] = np.concatenate([[0], np.cumsum(~same)])
    return names


def _sort_names(names: np.ndarray, reach: int = 1) -> np.ndarray:
    """Ranks of the suffixes of a string of names: pairs of names get names, until none repeats."""
    if len(names) == 0 or names.max() == len(names) - 1:
        return names
    after = np.zeros(len(names), np.int64)
    after[:-reach] = names[reach:] + 1
    pairs = names * (len(names) + 1) + after
    return _sort_names(np.unique(pairs, return_inverse=True)[1], 2 * reach)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of a byte array start, smallest suffix first."""
    if len(text) == 0:
        return np.zeros(0, np.int64)
    smaller = _is_smaller(text)
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(seeds) > 1:
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        by_stretch = _induce(text, smaller, seeds)
        ranks = _sort_names(_name_stretches(text, by_stretch[is_seed[by_stretch]], seeds))
        ordered = np.empty(len(seeds), np.int64)
        ordered[ranks] = seeds
        seeds = ordered
    return _induce(text, smaller, seeds)


def shared_prefixes(text: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """For each place of the text, the bytes that its suffix shares with the one before it in order, ``most`` at most."""
    before = np.full(len(text), -1, np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    padded = np.append(text, np.zeros(most + 16, np.uint8))
    words = np.ndarray(len(text) + most + 8, np.uint64, padded.data, 0, (1,))
    shared = np.zeros(len(text), np.int64)
    open_ = np.flatnonzero(before >= 0)
    for at in range(0, most, 8):
        differ = words[open_ + at] ^ words[before[open_] + at]
        # The lowest set bit tells how many bytes agree, since the first byte is the lowest.
        low = differ & (~differ + np.uint64(1))
        shared[open_] += np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8)
        open_ = open_[differ == 0]
    room = len(text) - np.maximum(np.arange(len(text)), before)
    return np.minimum(np.minimum(shared, room), most) * (before >= 0)
