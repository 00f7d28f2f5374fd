"""A run-length compressed Burrows-Wheeler index of text pieces.

The transform of repetitive text has long runs of equal symbols. The index
keeps one entry per run: where it starts and where its first row maps to when
the text is extended to the left, which places every other row of the run
too. Intervals of rows that share their first ``width`` bytes keep the
smallest owner among them as their sample. Pieces are streamed backwards
through the index; at every step the row's interval tells in which owner's
text the longest match of at least ``width`` bytes was first seen.
"""

from __future__ import annotations

import numpy as np

from innsight.llm.dart_minhash import mixed

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))


_known: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The powers 0 to ``n`` of ``base``, kept for the next call."""
    if len(found := _known.get(int(base), _BASE[None])) <= n:
        found = np.full(n + n // 4 + 2, base)
        found[0] = 1
        _known[int(base)] = found = np.cumprod(found, dtype=np.uint64)
    return found[:n + 1]


class WindowHash:
    """64-bit hashes of any stretch of a byte array."""

    def __init__(self, data: np.ndarray):
        terms = _powers(_BASE, len(data))[:len(data)] * (data.astype(np.uint64) + np.uint64(1))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self.inverse = _powers(_INVERSE, len(data))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all stretches of ``width`` bytes."""
        n = max(len(self.sums) - width, 0)
        return mixed((self.sums[width:] - self.sums[:n]) * self.inverse[:n])

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


_BITS = 21  # two ranks and a position of this many bits fit one number


def _sorted(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pairs (high, low), equal ones as they stand, and their dense ranks from 1.

    Sorting numbers that carry their own position is several times faster than
    sorting positions, so this is done wherever they fit.
    """
    n = len(high)
    if n < 1 << _BITS:
        packed = np.sort((high << 2 * _BITS) | (low << _BITS) | np.arange(n))
        order, keys = packed & ((1 << _BITS) - 1), packed >> _BITS
    else:
        order = np.lexsort((low, high))
        keys = high[order] * (n + 1) + low[order]
    ranks = np.empty(n, np.int64)
    ranks[order] = np.cumsum(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return order, ranks


class Marks:
    """A bitmap of marked rows that tells how many marks lie up to a row."""

    def __init__(self, marked: np.ndarray):
        words = np.zeros((len(marked) + 63) // 64, np.uint64)
        packed = np.packbits(marked, bitorder="little")
        words.view(np.uint8)[:len(packed)] = packed
        self.words, counts = words, np.bitwise_count(words)
        self.before = np.cumsum(counts, dtype=np.int64) - counts

    def last(self, rows: np.ndarray) -> np.ndarray:
        """The number, from 0, of the last mark at or above each row."""
        word = rows >> 6
        upto = self.words[word] << (63 - (rows & 63)).astype(np.uint64)
        return self.before[word] + np.bitwise_count(upto) - 1


class RunIndex:
    """``data`` holds the pieces one after the other, ``sizes`` their lengths, ``owners`` ascending numbers."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray, owners: np.ndarray, width: int):
        self.sizes, self.owners = sizes, owners
        pieces = len(sizes)
        piece = np.repeat(np.arange(pieces), sizes + 1)
        ends = np.cumsum(sizes + 1) - 1  # each piece is followed by an end mark, symbol 0
        text = np.zeros(len(piece) + _BITS * 2, np.uint64)
        body = np.ones(len(piece), bool)
        body[ends] = False
        text[:len(piece)][body] = data.astype(np.uint64) + np.uint64(1)
        place, end = np.arange(len(piece)), ends[piece]

        # Few different bytes occur, so several fit into the first sort.
        dense = np.cumsum(np.bincount(text.astype(np.int64), minlength=257) > 0) - 1
        letters, bits = dense[text.astype(np.int64)], int(dense[-1]).bit_length()
        half = _BITS // bits
        packed = [np.zeros(len(piece), np.int64) for _ in range(2)]
        for ahead in range(2 * half):
            packed[ahead // half] <<= bits
            packed[ahead // half] |= np.where(place + ahead < end, letters[ahead:len(piece) + ahead], 0)
        order, ranks = _sorted(*packed)
        known = 2 * half
        while known <= int(sizes.max(initial=0)):
            ahead = place + known
            order, ranks = _sorted(ranks, np.where(ahead < end, ranks[np.minimum(ahead, end)], 0))
            known *= 2

        before = np.where(order > 0, text[order - 1], np.uint64(0))
        new_run = np.concatenate([[True], before[1:] != before[:-1]])
        heads = np.flatnonzero(new_run)
        lengths = np.diff(np.append(heads, len(piece)))
        by_symbol = np.argsort(before[heads], kind="stable")
        maps = np.empty(len(heads), np.int64)
        maps[by_symbol] = np.cumsum(lengths[by_symbol]) - lengths[by_symbol]
        self.runs, self.shift = Marks(new_run), maps - heads

        window = np.zeros(len(piece), np.uint64)
        hashes = WindowHash(text[:len(piece)].astype(np.uint16)).windows(width)
        window[:len(hashes)] = hashes
        sorted_windows, long = window[order], (end - place >= width)[order]
        new = np.concatenate([[True], (sorted_windows[1:] != sorted_windows[:-1]) | ~long[1:] | ~long[:-1]])
        starts = np.flatnonzero(new)
        first = np.minimum.reduceat(owners[piece[order]], starts)
        self.intervals, self.first_owner = Marks(new), np.where(long[starts], first, np.iinfo(np.int64).max)

    def seen_before(self) -> tuple[np.ndarray, np.ndarray]:
        """Pieces and offsets whose next ``width`` bytes also start in a piece of a smaller owner."""
        longest_first = np.argsort(-self.sizes, kind="stable")
        left = self.sizes[longest_first].copy()
        rows = longest_first.astype(np.int64)  # the end marks sort first, in the order of the pieces
        pieces, offsets = [], []
        active = len(rows)
        for step in range(int(self.sizes.max(initial=0))):
            active = int(np.searchsorted(-left, -step, side="left"))  # pieces longer than ``step``
            rows = rows[:active]
            rows = rows + self.shift[self.runs.last(rows)]
            own = longest_first[:active]
            hit = np.flatnonzero(self.first_owner[self.intervals.last(rows)] < self.owners[own])
            pieces.append(own[hit])
            offsets.append(self.sizes[own[hit]] - step - 1)
        if not pieces:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(pieces), np.concatenate(offsets)
