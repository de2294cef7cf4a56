"""Which suffixes of a text share a long prefix, from its Burrows-Wheeler transform.

Extending a string backwards maps its interval of suffixes to the interval of a string one symbol
longer.  Done breadth first from the empty string, this meets the borders between neighbouring
suffixes in order of the length of their common prefix.  The search stops at the wanted length:
neighbours whose border it has not met by then share at least that much.
"""

from __future__ import annotations

import numpy as np

INDEX_BITS = 21
LONGEST_TEXT = 1 << INDEX_BITS


def rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``text``, sorted by the ``depth`` symbols (below 512) from there, read as a ring."""
    n, shift = len(text), np.uint64(INDEX_BITS)
    place = np.arange(n, dtype=np.uint64)
    key = text.astype(np.uint64)
    key = key << np.uint64(9) | np.roll(key, -1)
    key = key << np.uint64(18) | np.roll(key, -2)
    sorted_by = 4
    while True:
        packed = np.sort(key << shift | place)
        order = (packed & np.uint64(LONGEST_TEXT - 1)).astype(np.int64)
        if sorted_by >= depth:
            return order
        packed >>= shift
        rank = np.empty(n, np.uint64)
        rank[order] = np.concatenate([[0], np.cumsum(packed[1:] != packed[:-1])]).astype(np.uint64)
        key = rank << shift | np.roll(rank, -sorted_by)
        sorted_by *= 2


def shared_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted places of ``text``, and for each whether its first ``length`` symbols differ from
    those of the place before it."""
    n = len(text)
    order = rotations(text, length + 1)
    before = text[order - 1].astype(np.uint16)  # the Burrows-Wheeler transform
    by_symbol = np.argsort(before, kind="stable")
    extended = np.empty(n, np.int32)  # where the suffix that is one symbol longer stands
    extended[by_symbol] = np.arange(n, dtype=np.int32)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    previous, following = np.full(n, -1, np.int32), np.full(n, n, np.int32)  # with the same symbol before them
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    start, end = np.array([0], np.int32), np.array([n], np.int32)
    for _ in range(length):
        size = end - start
        total = np.cumsum(size, dtype=np.int32)
        inside = np.repeat(start - total + size, size) + np.arange(total[-1], dtype=np.int32)
        first = inside[previous[inside] < np.repeat(start, size)]
        last = inside[following[inside] >= np.repeat(end, size)]
        # Intervals of different strings of one length are apart, so sorting pairs starts and ends.
        start, end = np.sort(extended[first]), np.sort(extended[last]) + 1
        fresh = ~border[end]
        start, end = start[fresh], end[fresh]
        border[end] = True
        if not len(end):
            break
    return order, border[:n]
