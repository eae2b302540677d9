"""A linear-chain conditional random field with two states, in NumPy.

State 1 is content, state 0 boilerplate. A sequence is scored by one weight per feature
for content over boilerplate and one weight for every pair of neighbouring states.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_STEPS, _RATE, _RIDGE = 80, 0.15, 1e-3
#: Longer sequences are fitted in pieces of this many lines; decoding takes them whole.
PIECE = 64


@dataclass
class LineField:
    weights: np.ndarray
    pairs: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Most likely state of every line of consecutive sequences (Viterbi).

        All sequences advance together; a sequence leaves once it has ended."""
        score = features @ self.weights
        size = np.diff(bounds)
        order = np.argsort(-size, kind="stable")
        first, size = bounds[:-1][order], size[order]
        came = np.zeros((len(features), 2), dtype=np.int8)
        best = np.zeros((len(order), 2))
        for step in range(int(size[0]) if len(size) else 0):
            active = int(np.searchsorted(-size, -step, side="left"))
            line = first[:active] + step
            own = np.stack([np.zeros(active), score[line]], axis=1)
            if step:
                paths = best[:active, :, None] + self.pairs
                came[line] = paths.argmax(axis=1)
                own += paths.max(axis=1)
            best[:active] = own
        states = np.zeros(len(features), dtype=np.int64)
        at = best.argmax(axis=1)
        for step in range(int(size[0]) - 1 if len(size) else -1, -1, -1):
            active = int(np.searchsorted(-size, -step, side="left"))
            line = first[:active] + step
            states[line] = at[:active]
            at[:active] = came[line, at[:active]]
        return states


def _normal(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def fit(features: np.ndarray, bounds: np.ndarray, states: np.ndarray) -> LineField:
    """Maximise the likelihood of the states with gradients from the forward-backward sums."""
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    starts = np.concatenate([np.arange(a, b, PIECE) for a, b in zip(bounds, bounds[1:])] or [np.zeros(0)]).astype(int)
    if not len(starts):
        return field
    ends = np.minimum(starts + PIECE, bounds[np.searchsorted(bounds, starts, side="right")])
    line = starts[:, None] + np.arange(PIECE)
    real = line < ends[:, None]
    line = np.where(real, line, 0)
    x, y = features[line] * real[:, :, None], np.where(real, states[line], 0)
    both = real[:, 1:]
    seen_pairs = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    seen = np.einsum("st,stf->f", y * real, x)
    total, moment, spread = real.sum(), np.zeros(len(seen) + 4), np.zeros(len(seen) + 4)
    for step in range(1, _STEPS + 1):
        own = np.stack([np.zeros(line.shape), x @ field.weights], axis=2)
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for t in range(1, PIECE):
            moved = _normal(ahead[:, t - 1, :, None] + field.pairs, 1) + own[:, t]
            ahead[:, t] = np.where(real[:, t, None], moved, ahead[:, t - 1])
        for t in range(PIECE - 2, -1, -1):
            moved = _normal(field.pairs + (own[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(real[:, t + 1, None], moved, 0)
        whole = _normal(ahead[:, -1], 1)
        content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole[:, None]) * real
        joint = np.exp(
            ahead[:, :-1, :, None]
            + field.pairs
            + (own[:, 1:] + behind[:, 1:])[:, :, None, :]
            - whole[:, None, None, None]
        )
        expected_pairs = (joint * both[:, :, None, None]).sum(axis=(0, 1))
        slope = np.concatenate([seen - np.einsum("st,stf->f", content, x), (seen_pairs - expected_pairs).ravel()]) / total
        slope -= _RIDGE * np.concatenate([field.weights, field.pairs.ravel()])
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = _RATE * moment / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        field.weights += move[:-4]
        field.pairs += move[-4:].reshape(2, 2)
    return field
