"""Suffix arrays of byte strings by induced sorting, in numpy.

A suffix is smaller (S) or larger (L) than the next one.  Only the leftmost S suffixes of
each run need sorting: their substrings are named in order and the names sorted by prefix
doubling, as far as the order is needed.  All other suffixes follow in two linear sweeps over the byte buckets.  A
sweep takes each bucket's suffixes together; those that it induces into the same bucket form
the next step, so the number of numpy calls depends on the alphabet, not on the length.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next; the last one is larger than the end."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = np.zeros(n, bool)
    rises[change] = text[change] < text[change + 1]
    nearest = np.searchsorted(change, np.arange(n))
    known = nearest < len(change)
    out = np.zeros(n, bool)
    out[known] = rises[change[nearest[known]]]
    return out


def _place(out: np.ndarray, at: np.ndarray, suffixes: np.ndarray, keys: np.ndarray, step: int) -> None:
    """Append ``suffixes`` to their buckets in order; ``at`` holds the next free places."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    counts = np.bincount(keys, minlength=256)
    rank = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
    out[at[keys] + step * rank] = suffixes[order]
    at += step * counts


def _induce(text: np.ndarray, smaller: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """The suffix array that follows from the order of the leftmost S suffixes ``marked``."""
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    starts = ends - counts
    out = np.full(len(text), -1, np.int32)
    by_byte = np.split(marked[np.argsort(text[marked], kind="stable")],
                       np.cumsum(np.bincount(text[marked], minlength=256))[:-1])

    def induce(found: np.ndarray, at: np.ndarray, kind: bool) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        _place(out, at, before, text[before], -1 if kind else 1)

    at = starts.copy()
    # The last suffix is larger than the end of the text, which comes first.
    _place(out, at, np.array([len(text) - 1], np.int32), text[-1:], 1)
    for b in np.flatnonzero(counts):
        done = starts[b]
        while done < at[b]:
            found, done = out[done:at[b]], at[b]
            induce(found, at, False)
        induce(by_byte[b], at, False)
    at = ends - 1
    for b in np.flatnonzero(counts)[::-1]:
        done = ends[b] - 1
        while done > at[b]:
            found, done = out[at[b] + 1:done + 1][::-1], at[b]
            induce(found, at, True)
        # What is left of the bucket are its L suffixes.
        induce(out[starts[b]:at[b] + 1][::-1], at, True)
    return out


def _names(text: np.ndarray, marked: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Ranks of the substrings between leftmost S suffixes, equal for equal ones."""
    ends = np.append(marked[1:] + 1, len(text))
    length = np.zeros(len(text), np.int32)
    length[marked] = ends - marked
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    a, b = ordered[:-1], ordered[1:]
    same = length[a] == length[b]
    open_pairs, offset = np.flatnonzero(same), 0
    while len(open_pairs):
        x, y = a[open_pairs], b[open_pairs]
        rest = length[x] - offset
        drop = (8 * np.maximum(8 - rest, 0)).astype(np.uint64)
        equal = ((eight[x + offset] ^ eight[y + offset]) << drop) == 0
        same[open_pairs[~equal]] = False
        open_pairs = open_pairs[equal & (rest > 8)]
        offset += 8
    rank = np.zeros(len(text), np.int64)
    rank[ordered] = np.concatenate([[0], np.cumsum(~same)])
    return rank[marked]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` in the order of their first ``depth`` bytes at least."""
    if not len(text):
        return np.zeros(0, np.int32)
    smaller = _smaller(text)
    marked = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    rough = _induce(text, smaller, marked)
    if not len(marked):
        return rough
    is_marked = np.zeros(len(text), bool)
    is_marked[marked] = True
    rank = _names(text, marked, rough[is_marked[rough]])
    span, order = 1, np.argsort(rank, kind="stable")
    while span < len(marked) and rank.max() < len(marked) - 1 and (marked[span:] - marked[:-span]).min() < depth:
        after = np.zeros(len(rank), np.int64)
        after[:-span] = rank[span:] + 1
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        span *= 2
    return _induce(text, smaller, marked[order])


def permuted_common_prefixes(text: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """For each of ``suffixes``, the bytes it shares with the one before it, up to ``most``.

    Compared in text order, where neighbouring suffixes lie side by side in memory.
    """
    padded = np.concatenate([text, np.zeros(8 + most, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    turn = np.argsort(suffixes, kind="stable")
    turn = turn[turn > 0]
    here, previous = suffixes[turn], suffixes[turn - 1]
    shared = np.zeros(len(turn), np.int32)
    going = np.arange(len(turn))
    for offset in range(0, most, 8):
        differ = eight[here[going] + offset] ^ eight[previous[going] + offset]
        low = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int32) // 8)
        shared[going] += same
        going = going[same == 8]
    room = len(text) - np.maximum(here, previous)
    out = np.zeros(len(suffixes), np.int32)
    out[turn] = np.minimum(np.minimum(shared, most), room)
    return out
