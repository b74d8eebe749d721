"""Suffix arrays by two-stage sorting, and the lengths that neighbours share.

Only suffixes smaller than their successor are sorted directly. The others follow
from one scan over the buckets of first bytes: a suffix larger than its successor
comes right after those already placed in its bucket, in the successors' order.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For every suffix, whether it is smaller than the one after it (the last isn't)."""
    n = len(text)
    differs = np.flatnonzero(text[:-1] != text[1:])
    if not len(differs):
        return np.zeros(n, dtype=bool)
    # Within a run of one byte the first different byte after it decides.
    decided_at = differs[np.minimum(np.searchsorted(differs, np.arange(n)), len(differs) - 1)]
    smaller = text[decided_at] < text[np.minimum(decided_at + 1, n - 1)]
    smaller[differs[-1] + 1 :] = False
    return smaller


def _sorted_directly(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` bytes from each; equal ones stay as given."""
    padded = np.concatenate([text, np.zeros(depth + 8, dtype=np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    order = starts.copy()
    open_at, group = np.arange(len(order)), np.zeros(len(order), dtype=np.int64)
    for at in range(0, depth, 8):
        if not len(open_at):
            break
        keys = words[order[open_at] + at].view(">u8").ravel().astype(np.uint64)
        same_group = group[1:] == group[:-1]
        unlike = np.flatnonzero(same_group & (keys[1:] != keys[:-1]))
        if not len(unlike):
            continue
        # Only groups that these bytes tell apart are sorted.
        apart = np.zeros(group[-1] + 1, dtype=bool)
        apart[group[unlike]] = True
        sorted_now = np.flatnonzero(apart[group])
        rank = sorted_now[np.lexsort((keys[sorted_now], group[sorted_now]))]
        order[open_at[sorted_now]], keys[sorted_now] = order[open_at[rank]], keys[rank]
        group = np.cumsum(np.concatenate([[False], ~same_group | (keys[1:] != keys[:-1])]))
        tied = np.bincount(group)[group] > 1
        open_at, group = open_at[tied], group[tied]
    return order


def _with_successors(wanted: np.ndarray, smaller: np.ndarray) -> np.ndarray:
    """``wanted`` and the suffixes that their order follows from, up to the next one sorted directly."""
    places = np.arange(len(wanted))
    last_wanted = np.maximum.accumulate(np.where(wanted, places, -1))
    last_direct = np.concatenate([[-1], np.maximum.accumulate(np.where(smaller, places, -1))[:-1]])
    return (last_wanted >= 0) & (last_direct < last_wanted)


def suffix_array(text: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Starts of the suffixes of ``text`` (bytes), in the order of their first ``depth`` bytes at least.

    With a mask ``wanted``, only those suffixes and the few that their order
    depends on are in the array.
    """
    n = len(text)
    if not n:
        return np.empty(0, dtype=np.int64)
    smaller = _smaller_than_next(text)
    needed = np.ones(n, dtype=bool) if wanted is None else _with_successors(wanted, smaller)
    ends = np.cumsum(np.bincount(text[needed], minlength=256))
    heads = np.concatenate([[0], ends[:-1]])
    array = np.full(ends[-1], -1, dtype=np.int64)
    direct = _sorted_directly(text, np.flatnonzero(smaller & needed), depth)
    by_byte = np.bincount(text[direct], minlength=256)
    done = 0
    for byte in range(256):  # the smaller ones close their bucket
        array[ends[byte] - by_byte[byte] : ends[byte]] = direct[done : done + by_byte[byte]]
        done += by_byte[byte]
    fill = heads.copy()
    induced = needed & ~smaller

    def induce(successors: np.ndarray) -> None:
        before = successors[successors > 0] - 1
        before = before[induced[before]]
        if not len(before):
            return
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        counts = np.bincount(first, minlength=256)
        offsets = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        array[fill[first] + offsets] = before
        fill[:] += counts

    induce(np.array([n]))  # the last suffix follows the end of the text
    for byte in range(256):
        scanned = heads[byte]
        while scanned < fill[byte]:  # runs of this byte place further suffixes in this bucket
            scanned, part = fill[byte], array[scanned : fill[byte]]
            induce(part)
        induce(array[ends[byte] - by_byte[byte] : ends[byte]])
    return array


def common_prefixes(text: np.ndarray, array: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``array``, counted up to ``most``."""
    padded = np.concatenate([text, np.zeros(most + 8, dtype=np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    left, right = array[:-1], array[1:]
    shared = np.zeros(len(array), dtype=np.int64)
    open_at = np.arange(len(left))
    for at in range(0, most, 8):
        if not len(open_at):
            break
        a, b = words[left[open_at] + at], words[right[open_at] + at]
        same = (a.view(np.uint64) == b.view(np.uint64)).ravel()
        shared[open_at[same] + 1] += 8
        shared[open_at[~same] + 1] += (a[~same] == b[~same]).argmin(axis=1)
        open_at = open_at[same]
    shared[1:] = np.minimum(shared[1:], np.minimum(most, len(text) - np.maximum(left, right)))
    return shared
