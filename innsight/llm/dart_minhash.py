"""Weighted MinHash signatures by throwing darts.

An element of weight w owns a strip of width w. Hashed darts fall on it at a
rate of one per unit of area, each with a rank and a signature coordinate, and
every coordinate keeps its earliest dart. Two sets keep the same dart with the
probability of their weighted Jaccard similarity. A set only looks at ranks up
to the point where about k ln k + 2k darts have fallen, so the work is one pass
over its elements instead of one per coordinate.
"""

from __future__ import annotations

import math

import numpy as np

# Chances of at most n darts on one unit of area.
_POISSON = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
_MOST = np.uint64(2 ** 64 - 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def cells(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows repeated ``counts`` times, and the number of each repetition."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, k: int) -> np.ndarray:
    """``sets`` x ``k`` signatures of weighted sets given as flat arrays.

    ``owner`` is the set of each element. Every set needs positive weight.
    """
    out = np.full((sets, k), _MOST)
    total = np.bincount(owner, weights, sets)
    reach = (k * math.log(k) + 2 * k) / np.maximum(total, 1e-300)
    open_sets = np.ones(sets, bool)
    while len(elements):
        _throw(out, elements, weights, owner, reach, k)
        open_sets = (out == _MOST).any(axis=1)
        left = open_sets[owner]  # a coordinate got no dart: look further
        elements, weights, owner = elements[left], weights[left], owner[left]
        reach *= 2
    return out


def _throw(out, elements, weights, owner, reach, k) -> None:
    rows, column = cells(np.ceil(weights).astype(np.int64))
    own, step = cells(np.ceil(reach[owner[rows]]).astype(np.int64))
    rows, column = rows[own], column[own].astype(np.uint64)
    cell = mixed(elements[rows] + mixed((column << np.uint64(32)) + step.astype(np.uint64)))
    darts, number = cells(np.searchsorted(_POISSON, (cell >> np.uint64(11)) * 2.0 ** -53))
    rows, step, column = rows[darts], step[darts], column[darts]
    dart = mixed(cell[darts] + np.uint64(0x9E3779B97F4A7C15) * (number + 1).astype(np.uint64))
    low = (dart >> np.uint64(40)).astype(np.float64) * 2.0 ** -24
    across = ((dart >> np.uint64(24)) & np.uint64(0xFFFF)).astype(np.float64) * 2.0 ** -16
    hit = (step + low <= reach[owner[rows]]) & (column + across <= weights[rows])
    dart, rows, step = dart[hit], rows[hit], step[hit]
    coordinate = ((dart & np.uint64(0xFFFFFF)) * np.uint64(k)) >> np.uint64(24)
    # Rank in the upper 40 bits, the dart's own mark below.
    rank = (step.astype(np.uint64) << np.uint64(24)) | (dart >> np.uint64(40))
    mark = (rank << np.uint64(24)) | (mixed(dart) & np.uint64(0xFFFFFF))
    np.minimum.at(out.reshape(-1), owner[rows] * k + coordinate.astype(np.int64), mark)
