"""Suffix arrays by two-stage sorting, vectorised, and the long strings that occur more than once in them."""

from __future__ import annotations

import numpy as np


def packed(data: np.ndarray) -> np.ndarray:
    """For each position the next eight bytes as a big-endian number, with zeros beyond the end."""
    value = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        value = (value[:-width] << np.uint64(8 * width)) | value[width:]
    return value[: len(data)]


def _smaller_than_next(data: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one that starts a byte later; the last one never does."""
    n = len(data)
    differs = np.append(data[:-1] != data[1:], True)
    at = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    return (at < n - 1) & (data[at] < data[np.minimum(at + 1, n - 1)])


def _sort_directly(words: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of their suffixes' first ``depth`` bytes, eight at a time among those still equal."""
    places = places[np.argsort(words[places], kind="stable")]
    new = np.append(True, words[places[1:]] != words[places[:-1]]) if len(places) else np.zeros(0, bool)
    group, slots = np.cumsum(new), np.arange(len(places))
    for step in range(8, depth, 8):
        tied = ~(new & np.append(new[1:], True))
        slots, group, mine = slots[tied], group[tied], places[slots[tied]]
        if not len(slots):
            break
        value = words[np.minimum(mine + step, len(words) - 1)] * (mine + step < len(words))
        order = np.lexsort((value, group))
        places[slots], value = mine[order], value[order]
        new = np.append(True, (group[1:] != group[:-1]) | (value[1:] != value[:-1]))
        group = np.cumsum(new)
    return places


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their suffixes' first ``depth`` bytes at least.

    Only suffixes smaller than their successor are sorted.  Scanning the result by first byte then
    yields all others in order: a larger suffix takes its place when its successor is met.
    """
    words, small = packed(data), _smaller_than_next(data)
    sorted_part = _sort_directly(words, np.flatnonzero(small), depth)
    bounds = np.searchsorted(data[sorted_part], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([len(data) - 1]))
    out = []

    def induce(places: np.ndarray, byte: int) -> np.ndarray:
        before = places[places > 0] - 1
        before = before[~small[before]]
        first = data[before]
        order = np.argsort(first, kind="stable")
        before, cuts = before[order], np.searchsorted(first[order], np.arange(byte, 257))
        for k in np.flatnonzero(np.diff(cuts)[1:]) + 1:
            waiting[byte + k].append(before[cuts[k] : cuts[k + 1]])
        return before[: cuts[1]]

    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(wave):
            out.append(wave)
            wave = induce(wave, byte)
        direct = sorted_part[bounds[byte] : bounds[byte + 1]]
        if len(direct):
            out.append(direct)
            induce(direct, byte)
    return np.concatenate(out)


def repeated_starts(segments: list[bytes], length: int) -> list[np.ndarray]:
    """For each segment, the starts of its strings of ``length`` bytes that start anywhere else in the segments too.

    Equal strings are neighbours in the suffix array, so the common prefixes of neighbours tell.
    """
    data = np.frombuffer(b"\0".join([*segments, b""]), np.uint8)
    sizes = np.array([len(s) for s in segments])
    begins = np.cumsum(sizes + 1) - sizes - 1
    whole = np.zeros(len(data) + 1, np.int64)
    whole[begins] += 1
    np.add.at(whole, begins + np.maximum(sizes - length + 1, 0), -1)
    whole = np.cumsum(whole[:-1]) > 0
    order = suffix_array(data, length)
    order = order[whole[order]]
    words, same = packed(data), np.arange(len(order) - 1)
    for step in [*range(0, length - 8, 8), length - 8]:
        same = same[words[order[same] + step] == words[order[same + 1] + step]]
    found = np.zeros(len(data), bool)
    found[order[same]] = found[order[same + 1]] = True
    return [np.flatnonzero(found[a : a + n]) for a, n in zip(begins.tolist(), sizes.tolist())]
