"""Suffix arrays and common prefixes of byte texts, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order (Larsson-Sadakane refinement).

    Suffixes are sorted by their first eight bytes.  Groups that are still
    equal are sorted again by the group of the suffix that follows, which
    doubles the compared length each time; sorted suffixes are not touched.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + n]
    order = np.argsort(key, kind="stable")
    key = key[order]
    fresh = np.ones(n, bool)
    fresh[1:] = key[1:] != key[:-1]
    # Texts may hold zero bytes, so suffixes shorter than the key stand alone.
    tail = order > n - 8
    fresh |= tail
    fresh[1:] |= tail[:-1]
    first = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    group = np.empty(n + 1, np.int64)
    group[order], group[n] = first, -1
    if tail.any():  # order equal keys at the end of the text by length, shortest first
        short = np.sort(key[tail])
        for value in np.unique(short):
            lo, hi = np.searchsorted(key, value), np.searchsorted(key, value, "right")
            inside = order[lo:hi]
            ended = inside > n - 8
            inside = np.concatenate([np.sort(inside[ended])[::-1], inside[~ended]])
            order[lo:hi] = inside
            group[inside] = lo + np.minimum(np.arange(hi - lo), ended.sum())
    step = 8
    sizes = np.bincount(group[:n], minlength=n)
    open_ = np.flatnonzero(sizes[group[order]] > 1)
    while len(open_):
        starts = order[open_]
        pair = (group[starts].astype(np.uint64) << np.uint64(32)) | (group[np.minimum(starts + step, n)] + 1).astype(np.uint64)
        by = np.argsort(pair, kind="stable")
        pair, starts = pair[by], starts[by]
        order[open_] = starts
        fresh = np.ones(len(pair), bool)
        fresh[1:] = pair[1:] != pair[:-1]
        first = open_[np.maximum.accumulate(np.where(fresh, np.arange(len(pair)), 0))]
        group[starts] = first
        alone = fresh & np.append(fresh[1:], True)
        open_ = open_[~alone]
        step *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix with the one before it in ``order``.

    Kasai's observation in array form: where a suffix and its neighbour follow
    the same byte, their common prefix is one shorter than that of the suffix
    before.  Only the other suffixes are compared byte by byte.
    """
    n = len(order)
    if not n:
        return np.empty(0, np.int64)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    compared = np.ones(n, bool)
    compared[1:] = (before[1:] <= 0) | (text[:-1] != text[before[1:] - 1])
    at = np.flatnonzero(compared & (before >= 0))
    length = np.zeros(n, np.int64)
    live = at
    while len(live):
        a, b = live + length[live], before[live] + length[live]
        inside = np.maximum(a, b) < n
        live, a, b = live[inside], a[inside], b[inside]
        live = live[text[a] == text[b]]
        length[live] += 1
    last = np.maximum.accumulate(np.where(compared, np.arange(n), 0))
    return np.maximum(length[last] - (np.arange(n) - last), 0)[order]
