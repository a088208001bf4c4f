"""Two-stage suffix sorting of many short pieces of text, and the strings they repeat.

Only suffixes smaller than their successor are sorted directly.  Every other suffix is its
first byte followed by a smaller suffix, so scanning the buckets of first bytes upwards puts
it in place: when a suffix is placed, the one that starts a byte earlier goes to the end of
its own bucket's induced part.  Suffixes are ordered by their first ``depth`` bytes; those
that agree so far are neighbours.
"""

from __future__ import annotations

import numpy as np


def next_true(flags: np.ndarray) -> np.ndarray:
    """The first place at or behind each place where ``flags`` holds (the last place if none)."""
    places = np.where(flags, np.arange(len(flags)), len(flags) - 1)
    return np.minimum.accumulate(places[::-1])[::-1]


def smaller_than_successor(text: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the end of a piece (``last``) is smallest of all."""
    following = np.r_[text[1:], 0]
    decided = next_true(last | (text != following))
    return ~last[decided] & (text[decided] < following[decided])


def sorted_suffixes(buffer: bytes, ends: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Places of the wanted suffixes in order of their first ``depth`` bytes.

    ``ends`` has the end of each piece in ``buffer``, ``wanted`` a flag for each byte.
    """
    text = np.frombuffer(buffer, "u1")
    last = np.zeros(len(text), bool)
    last[ends - 1] = True
    rising = smaller_than_successor(text, last)
    # An induced suffix needs its successor placed, up to the next one that is sorted directly.
    needed = wanted.copy()
    falling = np.flatnonzero(wanted & ~rising & ~np.r_[wanted[1:], False])
    anchor = next_true(rising | last)[falling]
    edges = np.zeros(len(text) + 1, "i8")
    np.add.at(edges, falling, 1)
    np.add.at(edges, anchor + 1, -1)
    needed |= np.cumsum(edges[:-1]) > 0

    piece_end = np.repeat(ends, np.diff(np.r_[0, ends]))
    direct = np.flatnonzero(needed & rising)
    direct = direct[np.argsort(text[direct], kind="stable")]
    by_byte = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(placed: np.ndarray) -> None:
        """File the suffixes that start one byte before the placed ones, in the same order."""
        before = placed[placed > 0] - 1
        before = before[needed[before] & ~rising[before] & ~last[before]]
        file(before)

    def file(before: np.ndarray) -> None:
        firsts = text[before]
        order = np.argsort(firsts, kind="stable")
        bounds = np.flatnonzero(np.r_[True, np.diff(firsts[order]) != 0]) if len(order) else []
        for part in np.split(order, bounds[1:]) if len(order) else []:
            waiting[firsts[part[0]]].append(before[part])

    file(np.flatnonzero(last & needed))
    out = []
    for byte in range(256):
        while waiting[byte]:  # a run of one byte is induced from its end, one place at a time
            placed = np.concatenate(waiting[byte])
            waiting[byte] = []
            out.append(placed)
            induce(placed)
        places = direct[by_byte[byte]:by_byte[byte + 1]]
        if len(places):
            keys = [buffer[p:min(p + depth, e)] for p, e in zip(places.tolist(), piece_end[places].tolist())]
            placed = places[sorted(range(len(keys)), key=keys.__getitem__)]
            out.append(placed)
            induce(placed)
    order = np.concatenate(out) if out else np.empty(0, "i8")
    return order[wanted[order]]


def repeated_starts(buffer: bytes, ends: np.ndarray, wanted: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """Flags for the wanted places whose next ``length`` bytes start at another place as well.

    ``copies`` says for each place how often its piece occurs.  Neighbours in suffix order
    whose common prefix reaches ``length`` are equal.
    """
    order = sorted_suffixes(buffer, ends, wanted, length)
    found = np.zeros(len(buffer), bool)
    found[order[copies[order] > 1]] = True
    places = order.tolist()
    strings = [buffer[p:p + length] for p in places[:1]]
    same = np.zeros(len(places) + 1, bool)
    previous = strings[0] if strings else b""
    for n in range(1, len(places)):
        current = buffer[places[n]:places[n] + length]
        same[n] = current == previous
        previous = current
    found[order[same[:-1] | same[1:]]] = True
    return found
