"""Hashed character features of the pieces of a byte string, as table look-ups."""

from __future__ import annotations

import numpy as np

TABLE = 1 << 16  # rows of a weight table; row 0 stays zero
_CHUNK = 1 << 18


def trigrams(data: np.ndarray) -> np.ndarray:
    """Table row of the three bytes around each position."""
    wide = np.concatenate([[32], data, [32]]).astype(np.uint32)
    code = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    return _row(code)


def _row(code: np.ndarray) -> np.ndarray:
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64) % (TABLE - 1) + 1


def ends(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the first and the last three bytes of each piece, and so of its affixes."""
    wide = np.concatenate([data, [32, 32]]).astype(np.uint32)
    short = lambda i, edge: np.where(i < edge, wide[np.minimum(i, len(wide) - 1)], 0)
    first = (short(start, stop) << 16) | (short(start + 1, stop) << 8) | short(start + 2, stop)
    back = lambda k: np.where(stop - k >= start, wide[np.maximum(stop - k, 0)], 0)
    last = (back(3) << 16) | (back(2) << 8) | back(1)
    return _row(first ^ np.uint32(0x5BD1E995)), _row(last ^ np.uint32(0x1B873593))


def names(rows: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Table row of each whole piece, from the rows of its trigrams: its entry in the lexicon."""
    mixed = (rows * 0x9E3779B1 ^ (rows >> 7) * 0x85EBCA77) & 0xFFFFFFFF
    return _row(np.add.reduceat(mixed, start).astype(np.uint32)) if len(start) else start


def pooled(table: np.ndarray, rows: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Sum of ``table[rows]`` from each start to the next one, in steps of bounded memory."""
    out = np.zeros((len(start), table.shape[1]), table.dtype)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(start, start[at] + _CHUNK)))
        stop = start[to] if to < len(start) else len(rows)
        if to == at + 1:  # one long piece
            for i in range(start[at], stop, _CHUNK):
                out[at] += table[rows[i:min(stop, i + _CHUNK)]].sum(0)
        else:
            out[at:to] = np.add.reduceat(table[rows[start[at]:stop]], start[at:to] - start[at], axis=0)
        at = to
    return out


def scattered(rows: np.ndarray, change: np.ndarray) -> np.ndarray:
    """The table that has the sum of the ``change`` rows at each of ``rows``; row 0 stays zero."""
    out = np.stack([np.bincount(rows, change[:, k], TABLE) for k in range(change.shape[1])], 1)
    out[0] = 0
    return out
