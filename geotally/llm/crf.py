"""Linear-chain conditional random field over tokens with few-valued features.

Every feature column holds a number below its size; a token's score for a label
is the sum of one weight for each column. Label 0 stands for 'outside'.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Chain:
    weights: list[np.ndarray]   # for each column, a row of label scores for each value
    moves: np.ndarray           # score of each label after each other

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Label scores of all tokens; features has a row for each column."""
        total = np.zeros((features.shape[1], len(self.moves)), np.float32)
        for column, weights in zip(features, self.weights):
            total += weights[column]
        return total

    def decode(self, scores: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Best labels (Viterbi) of sequences laid end to end.

        Where 'outside' leads by more than any two moves can make up for, it is
        in every best path. The search runs only between such tokens, and for
        all stretches between them at once.
        """
        moves = self.moves
        gain = max(float((moves[:, y, None] + moves[y] - moves[:, 0, None] - moves[0]).max())
                   for y in range(1, len(moves)))
        labels = np.zeros(len(scores), np.int8)
        open_ = np.flatnonzero(scores[:, 0] - scores[:, 1:].max(axis=1) <= gain)
        if not len(open_):
            return labels
        new = np.append(True, np.diff(open_) > 1) | np.isin(open_, begins)
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(open_)))
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        back = np.zeros((len(open_), len(moves)), np.int8)
        best = moves[0] + scores[open_[first]]
        for step in range(1, length[0]):
            going = int(np.searchsorted(-length, -step))  # stretches longer than step
            ways = best[:going, :, None] + moves
            back[first[:going] + step] = ways.argmax(axis=1)
            best[:going] = ways.max(axis=1) + scores[open_[first[:going] + step]]
        last = (best + moves[:, 0]).argmax(axis=1)
        for step in range(length[0] - 1, -1, -1):
            going = int(np.searchsorted(-length, -step))
            labels[open_[first[:going] + step]] = last[:going]
            last[:going] = back[first[:going] + step, last[:going]]
        return labels


def fit(features: np.ndarray, labels: np.ndarray, length: int, sizes: list[int], n_labels: int = 3,
        steps: int = 150, penalty: float = 1e-3) -> Chain:
    """Fit a chain by likelihood to sequences of ``length`` tokens each.

    Sequences count as preceded and followed by label 0.
    """
    starts = np.concatenate([[0], np.cumsum(sizes)])
    index = features.T + starts[:-1]
    n = len(labels) // length
    truth = labels.reshape(n, length)
    weights = np.zeros((starts[-1], n_labels))
    moves = np.zeros((n_labels, n_labels))
    padded = np.pad(truth, ((0, 0), (1, 1)))
    seen_moves = np.zeros_like(moves)
    np.add.at(seen_moves, (padded[:, :-1].ravel(), padded[:, 1:].ravel()), 1)
    momentum = [np.zeros_like(weights), np.zeros_like(moves)]
    squares = [np.zeros_like(weights), np.zeros_like(moves)]
    for step in range(1, steps + 1):
        scores = weights[index].sum(axis=1).reshape(n, length, n_labels)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = moves[0] + scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        behind[:, -1] = moves[:, 0]
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1] + moves[:, 0], 1)
        share = np.exp(ahead + behind - total[:, None, None])
        wrong = share - np.eye(n_labels)[truth]
        flat = wrong.reshape(-1, n_labels)
        slope = np.stack([np.bincount(index.ravel(), np.repeat(flat[:, y], len(sizes)), starts[-1])
                          for y in range(n_labels)], 1) / n + penalty * weights
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :]
                       - total[:, None, None, None]).sum(axis=(0, 1))
        pairs[0] += share[:, 0].sum(axis=0)
        pairs[:, 0] += share[:, -1].sum(axis=0)
        slopes = [slope, (pairs - seen_moves) / n + penalty * moves]
        for i, (value, own) in enumerate(zip((weights, moves), slopes)):
            momentum[i] += 0.1 * (own - momentum[i])
            squares[i] += 0.01 * (own * own - squares[i])
            value -= 0.1 * (momentum[i] / (1 - 0.9 ** step)) / (
                np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
    return Chain([weights[a:b].astype(np.float32) for a, b in zip(starts[:-1], starts[1:])],
                 moves.astype(np.float32))
