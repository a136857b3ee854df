"""Hashes of all runs of consecutive words, computed on whole arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_WORD = (1 << 64) - 1


def run_hashes(words: np.ndarray, width: int, base: int) -> np.ndarray:
    """64-bit polynomial hash of each run of ``width`` word hashes, by doubling."""
    n = max(0, len(words) - width + 1)
    total, taken, block, size = np.zeros(n, np.uint64), 0, words, 1
    while n:
        factor = np.uint64(pow(base, size, _WORD + 1))
        if width & size:
            total = total * factor + block[taken:taken + n]
            taken += size
        if 2 * size > width:
            break
        block = block[:-size] * factor + block[size:]
        size *= 2
    return total


def sliding(choose: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``width`` values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return choose(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The least of each ``width`` consecutive grams, and the positions of all grams that are.

    Equal runs have equal least grams at equal places, so however often a run of words
    occurs, its least gram is selected at least as often.
    """
    least = sliding(np.minimum, grams, width)
    if not len(least):
        return least, np.zeros(0, np.int64)
    edge = np.zeros(width - 1, np.uint64)
    return least, np.nonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), width) == grams)[0]
