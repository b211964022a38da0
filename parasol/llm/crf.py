"""Linear-chain conditional random fields over many sequences at once."""

from __future__ import annotations

import numpy as np


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: label probabilities of every item, and expected counts of moves between labels.

    ``scores`` (items, labels) has the log scores of the sequences' items one
    after the other, ``lengths`` how many items each sequence has, ``moves``
    (labels, labels) the log score of a step from a label to another. All
    sequences advance together, the longest first, so a step is one matrix
    product however many sequences there are.
    """
    rate = np.exp(scores - scores.max(1, keepdims=True)) if len(scores) else scores
    step = np.exp(moves)
    order = np.argsort(-lengths, kind="stable")
    start = (np.cumsum(lengths) - lengths)[order]
    ascending = lengths[order][::-1]
    running = len(lengths) - np.searchsorted(ascending, np.arange(ascending[-1] if len(lengths) else 0), "right")
    ahead, out, used = np.empty_like(rate), np.empty_like(rate), np.zeros_like(step)
    state = None
    for t, m in enumerate(running):
        at = start[:m] + t
        state = rate[at] if state is None else rate[at] * (state[:m] @ step)
        state /= state.sum(1, keepdims=True)
        ahead[at] = state
    back = np.ones((len(lengths), scores.shape[1]), rate.dtype)
    for t in range(len(running) - 1, -1, -1):
        m = running[t]
        at = start[:m] + t
        if t + 1 < len(running):
            n = running[t + 1]
            seen = rate[at[:n] + 1] * back[:n]
            back[:n] = seen @ step.T
            whole = (ahead[at[:n]] * back[:n]).sum(1, keepdims=True)
            used += (ahead[at[:n]] / whole).T @ seen * step
            back[:n] /= back[:n].sum(1, keepdims=True)
        found = ahead[at] * back[:m]
        out[at] = found / found.sum(1, keepdims=True)
    return out, used


def moves_seen(labels: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """How often each label follows each other one inside the sequences."""
    last = np.zeros(len(labels), bool)
    last[np.cumsum(lengths)[lengths > 0] - 1] = True
    pairs = labels[:-1][~last[:-1]] * n + labels[1:][~last[:-1]]
    return np.bincount(pairs, minlength=n * n).reshape(n, n)
