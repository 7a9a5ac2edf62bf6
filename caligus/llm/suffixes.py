"""Suffix arrays by induced sorting, in numpy.

Suffixes are L (larger than the next one) or S (smaller). The leftmost S ones (LMS) are sorted by
recursion on their substrings; from them the order of all others follows in one pass up and one
down. A pass handles at once all entries up to the first place still empty, so it takes few steps.
"""

from __future__ import annotations

import numpy as np

from caligus.llm.words import RangeHasher, range_hashes


def _places(heads: np.ndarray, letters: np.ndarray, up: bool) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``letters``, and the next free places of their buckets in that order; moves ``heads``."""
    order = letters.argsort(kind="stable")
    ranked = letters[order]
    places = heads[ranked]
    differs = ranked[1:] != ranked[:-1]
    if differs.all():
        heads[ranked] += 1 if up else -1
        return order, places
    first = np.concatenate([[0], differs.nonzero()[0] + 1])
    count = np.concatenate([first[1:], [len(ranked)]]) - first
    step = np.arange(len(ranked)) - first.repeat(count)
    heads[ranked[first]] += count if up else -count
    return order, places + step if up else places - step


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes from ``seeds``, the LMS ones in the order of their buckets."""
    n, letters = len(text), int(text.max()) + 1
    count = np.bincount(text, minlength=letters)
    large = np.bincount(text[~small], minlength=letters)
    lms = np.bincount(text[seeds], minlength=letters)
    # Upwards: each bucket has its L suffixes, then its LMS ones.
    end = np.cumsum(large + lms)
    found = np.full(end[-1], -1, np.int32)
    group = text[seeds]
    given = (end - lms)[group] + np.arange(len(seeds)) - (np.cumsum(lms) - lms)[group]
    found[given] = seeds
    heads = end - lms - large
    at, reach = 0, 256
    while at < len(found):
        part = found[at: at + reach]
        empty = part < 0
        stop = int(empty.argmax()) or len(part)
        part = part[:stop]
        reach = min(max(256, 2 * stop), 1 << 20)
        at += stop
        before = part[part > 0] - 1
        before = before[~small[before]]
        if len(before):
            order, places = _places(heads, text[before], True)
            found[places] = before[order]
    # Downwards: each bucket has its L suffixes, then its S ones.
    own = np.delete(found, given)
    group = text[own]
    end = np.cumsum(count)
    result = np.full(n, -1, np.int32)
    result[(end - count)[group] + np.arange(len(own)) - (np.cumsum(large) - large)[group]] = own
    result[0] = n - 1
    heads = end - 1
    at, reach = n, 256
    while at > 0:
        part = result[max(0, at - reach): at][::-1]
        empty = part < 0
        stop = int(empty.argmax()) or len(part)
        part = part[:stop]
        reach = min(max(256, 2 * stop), 1 << 20)
        at -= stop
        before = part[part > 0] - 1
        before = before[small[before]]
        if len(before):
            order, places = _places(heads, text[before], False)
            result[places] = before[order]
    return result


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order. The last value of ``text`` is 0 and the only 0."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int32)
    small = np.ones(n, bool)
    small[:-1] = text[:-1] < text[1:]
    same = text[:-1] == text[1:]
    equal, differs = np.flatnonzero(same), np.flatnonzero(~same)
    small[equal] = small[differs[np.searchsorted(differs, equal)]]  # equal neighbours take after the next different ones
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    order = _induce(text, small, lms[np.argsort(text[lms], kind="stable")])
    is_lms = np.zeros(n, bool)
    is_lms[lms] = True
    order = order[is_lms[order]]
    rank = np.zeros(n, np.int64)
    rank[lms] = np.arange(len(lms))
    ends = np.minimum(np.append(lms[1:], n - 1) + 1, n)
    content = range_hashes(text.astype(np.uint64) + np.uint64(1), lms, ends)[rank[order]]
    names = np.cumsum(np.concatenate([[0], content[1:] != content[:-1]]))
    if names[-1] + 1 < len(lms):
        reduced = np.zeros(len(lms), np.int32)
        reduced[rank[order]] = names
        order = lms[suffix_array(reduced)]
    return _induce(text, small, order)


def repeated_starts(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` values from each place on also start elsewhere.

    Common prefixes are taken in text order: where a suffix and its lower neighbour are preceded by
    the same value, their prefix is one shorter than that of the suffix before. Only the others, if
    they reach ``length`` at all, are measured.
    """
    n = len(text)
    lower = np.full(n, -1, np.int64)
    lower[order[1:]] = order[:-1]
    places = np.arange(n)
    chained = (places > 0) & (lower > 0)
    chained[chained] = text[places[chained] - 1] == text[lower[chained] - 1]
    begins = np.flatnonzero(~chained)
    some = begins[(lower[begins] >= 0) & (np.maximum(begins, lower[begins]) + length <= n)]
    content = RangeHasher(text.astype(np.uint64))
    some = some[content(some, some + length) == content(lower[some], lower[some] + length)]
    size, step = np.full(len(some), length), 1 << int(n).bit_length()
    while step:
        at = np.flatnonzero(np.maximum(some, lower[some]) + size + step <= n)
        here, there = some[at] + size[at], lower[some[at]] + size[at]
        size[at[content(here, here + step) == content(there, there + step)]] += step
        step >>= 1
    prefix = np.zeros(len(begins), np.int64)
    prefix[np.searchsorted(begins, some)] = size
    since = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, n)))
    shares = prefix[since] - (places - begins[since]) >= length
    result = shares.copy()
    result[lower[shares]] = True
    return result
