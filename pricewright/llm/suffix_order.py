"""Suffix arrays of byte strings by two-stage sorting, vectorised with numpy.

A suffix is either smaller or larger than its successor, the suffix one byte
on. Only the smaller ones are sorted directly, eight bytes at a time. The
others follow by scanning the buckets of first bytes in order: each suffix
found there puts its predecessor, if that is one of the larger kind, next in
its own bucket.

The order is exact to DEPTH bytes; suffixes that agree that far may stand in
any order among themselves.
"""

from __future__ import annotations

import numpy as np

DEPTH = 56


def padded(text: np.ndarray) -> np.ndarray:
    return np.concatenate([text, np.zeros(DEPTH + 8, np.uint8)])


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as numbers that sort like the bytes."""
    return np.ndarray((len(text) - 7,), ">u8", text, strides=(1,))


def smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Marks suffixes below their successor; in a run of one byte, the byte after it decides."""
    change = np.flatnonzero(text[1:] != text[:-1])
    rising = np.append(text[change + 1] > text[change], False)  # the last run is followed by the empty suffix
    return rising[np.searchsorted(change, np.arange(len(text)))]


def sort_directly(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Suffixes in order, by eight bytes at a time; only those still equal are looked at again."""
    if not len(places):
        return places
    key = words[places].astype(np.uint64)
    order = np.argsort(key)
    places, key = places[order], key[order]
    new = np.append(True, key[1:] != key[:-1])
    group, open_ = np.cumsum(new), np.arange(len(places))
    for depth in range(8, DEPTH, 8):
        alone = np.append(new[1:], True) & new
        open_, group = open_[~alone], group[~alone]
        if not len(open_):
            break
        key = words[places[open_] + depth].astype(np.uint64)
        order = np.lexsort((key, group))
        places[open_] = places[open_][order]
        key, group = key[order], group[order]
        new = np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1]))
        group = np.cumsum(new)
    return places


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of each suffix of a byte array, in order."""
    if not len(text):
        return np.zeros(0, np.int64)
    direct = sort_directly(words_at(padded(text)), np.flatnonzero(smaller_than_successor(text)))
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))  # before the empty suffix, the smallest of all
    found = []
    for byte in range(256):
        bucket = [np.concatenate(induced[byte])] if induced[byte] else []
        while bucket and len(bucket[-1]):  # predecessors in a run of the same byte
            before = bucket[-1][bucket[-1] > 0] - 1
            bucket.append(before[text[before] == byte])
        bucket.append(direct[bounds[byte] : bounds[byte + 1]])
        bucket = np.concatenate(bucket)
        found.append(bucket)
        before = bucket[bucket > 0] - 1
        first = text[before]
        larger = first > byte
        before, first = before[larger], first[larger]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, cuts) if len(before) else ():
            induced[text[part[0]]].append(part)
        induced[byte] = []
    return np.concatenate(found)


def common_prefix_reaches(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares its first ``length`` bytes (8 to DEPTH) with the one before it in order."""
    words = words_at(padded(text))
    same = np.zeros(len(order), bool)
    same[1:] = words[order[1:]] == words[order[:-1]]
    for depth in [*range(8, length - 7, 8), length - 8]:
        at = np.flatnonzero(same)
        same[at] = words[order[at] + depth] == words[order[at - 1] + depth]
    return same
