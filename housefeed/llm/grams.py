"""Hashes of all fixed-length runs of bytes or words, computed for whole arrays at once."""

from __future__ import annotations

import numpy as np

_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """A hash of each 64-bit number; different numbers keep different hashes."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_ODD[0])
    values ^= values >> np.uint64(29)
    values *= np.uint64(_ODD[2])
    return values ^ (values >> np.uint64(32))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring parts, in this order, by their hashes."""
    return mix(left * np.uint64(_ODD[1]) + right)


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` values (8 or more bytes), by doubling the runs."""
    value = data.astype(np.uint64)
    size = 1
    while size < 8:
        value = value[:-size] | value[size:] << np.uint64(8 * size)
        size *= 2
    value = mix(value)
    while 2 * size <= length:
        value = joined(value[:-size], value[size:])
        size *= 2
    rest = length - size
    return joined(value[:-rest], value[rest:]) if rest else value


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values
