"""Directly addressable codes for token ids.

Ids are cut into bytes, lowest first. Level 0 holds the lowest byte of every
id; each further level holds the next byte of those ids that need it. A
bitmap per level marks the ids that continue, and a rank directory counts the
marks before every 64-bit word, so the place of an id's next byte is one
addition and one bit count away. Any id is read without decoding others.
"""

from __future__ import annotations

import numpy as np

_HEAD = np.dtype("<u8")


def encode(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids. Layout: level count, then each level's length, bytes, bitmap, ranks."""
    rest = np.asarray(ids, dtype="<u4")
    levels = []
    while True:
        more = rest > 0xFF
        words = np.zeros((len(rest) + 63) // 64 + 1, dtype="<u8")
        packed = np.packbits(more, bitorder="little")
        words.view(np.uint8)[:len(packed)] = packed
        ranks = np.zeros(len(words), dtype="<u4")
        ranks[1:] = np.cumsum(np.bitwise_count(words[:-1]), dtype=np.uint64)
        levels.append((rest.astype(np.uint8), words, ranks))
        if not more.any():
            break
        rest = rest[more] >> np.uint32(8)
    parts = [np.array([len(levels)], _HEAD).tobytes()]
    for low, words, ranks in levels:
        parts += [np.array([len(low)], _HEAD).tobytes(), low.tobytes(), words.tobytes(), ranks.tobytes()]
    return b"".join(parts)


def _levels(blob: bytes) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    at, out = 8, []
    for _ in range(int(np.frombuffer(blob, _HEAD, 1)[0])):
        n = int(np.frombuffer(blob, _HEAD, 1, at)[0])
        words = (n + 63) // 64 + 1
        out.append((np.frombuffer(blob, np.uint8, n, at + 8),
                    np.frombuffer(blob, "<u8", words, at + 8 + n),
                    np.frombuffer(blob, "<u4", words, at + 8 + n + 8 * words)))
        at += 8 + n + 12 * words
    return out


def access(blob: bytes, positions: np.ndarray) -> np.ndarray:
    """The ids at ``positions`` alone."""
    at = np.asarray(positions, dtype=np.int64)
    out, rows = np.zeros(len(at), dtype=np.uint32), np.arange(len(at))
    for level, (low, words, ranks) in enumerate(_levels(blob)):
        out[rows] |= low[at].astype(np.uint32) << np.uint32(8 * level)
        word, bit = words[at >> 6], (at & 63).astype(np.uint64)
        more = (word >> bit) & np.uint64(1) == 1
        before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        at, rows = (ranks[at >> 6] + before.astype(np.int64))[more], rows[more]
        if not len(rows):
            break
    return out


def decode(blob: bytes) -> np.ndarray:
    """All ids in order."""
    out = rows = None
    for level, (low, words, _) in enumerate(_levels(blob)):
        if out is None:
            out, rows = low.astype("<u4"), np.arange(len(low))
        else:
            out[rows] |= low.astype(np.uint32) << np.uint32(8 * level)
        more = np.unpackbits(words.view(np.uint8), count=len(low), bitorder="little").astype(bool)
        rows = rows[more]
    return out
