"""A linear-chain conditional random field, small enough to read, trained and decoded in numpy batches.

A sequence is a list of tokens, a token a list of feature names.  The score of
a labelling sums a weight for each feature with its token's label and one for
each pair of neighbouring labels.  Sequences start and end next to the label
``OUTSIDE``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

OUTSIDE = "O"
Tokens = list[list[str]]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


@dataclass
class LinearChainCrf:
    labels: list[str]
    features: dict[str, int]
    emit: np.ndarray  # feature x label
    move: np.ndarray  # label x next label

    def scores(self, token: list[str]) -> np.ndarray:
        """Score of each label for a token on its own; unknown features count nothing."""
        known = [self.features[name] for name in token if name in self.features]
        return self.emit[known].sum(axis=0)

    def surely_outside(self, token: list[str]) -> bool:
        """Whether a token is OUTSIDE in the best labelling whatever its neighbours are."""
        out, scores = self.labels.index(OUTSIDE), self.scores(token)
        through = self.move[:, :, None] + self.move[None]  # from, label, to
        gain = (through - through[:, [out], :]).max(axis=(0, 2))
        gain[out] = 0.0
        return bool(np.argmax(scores + gain) == out)

    def decode(self, sequences: list[Tokens]) -> list[list[str]]:
        """The best labels of each sequence (Viterbi), all sequences in step."""
        if not sequences:
            return []
        order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        lengths = np.array([len(sequences[i]) for i in order])
        out = self.labels.index(OUTSIDE)
        best = np.tile(self.move[out], (len(order), 1))
        back: list[np.ndarray] = []
        for step in range(lengths[0]):
            active = int(np.searchsorted(-lengths, -step, side="left"))  # sequences longer than step
            if step:
                paths = best[:active, :, None] + self.move
                back.append(paths.argmax(axis=1))
                best[:active] = paths.max(axis=1)
            best[:active] += np.array([self.scores(sequences[i][step]) for i in order[:active]])
        last = (best + self.move[:, out]).argmax(axis=1)
        found: list[list[str]] = [[] for _ in sequences]
        for row, i in enumerate(order):
            label, path = int(last[row]), []
            for step in range(lengths[row] - 1, -1, -1):
                path.append(self.labels[label])
                if step:
                    label = int(back[step - 1][row, label])
            found[i] = path[::-1]
        return found


def fit_crf(
    sequences: list[Tokens], labels: list[list[str]], steps: int = 150, rate: float = 0.2, penalty: float = 0.02
) -> LinearChainCrf:
    """Maximise the penalised likelihood of ``labels`` by gradient steps with a rate for each weight (Adam).

    Without labelled words, every word is outside.
    """
    names = [OUTSIDE, *sorted({label for row in labels for label in row} - {OUTSIDE})]
    features = {name: i for i, name in enumerate(sorted({f for row in sequences for token in row for f in token}))}
    pairs = [(row, tags) for row, tags in zip(sequences, labels) if row]
    count, longest, size = len(pairs), max((len(row) for row, _ in pairs), default=0), len(names)

    if not pairs:
        return LinearChainCrf(names, features, np.zeros((len(features), size)), np.zeros((size, size)))

    seen = np.zeros((count, longest, len(features)), dtype=np.float32)
    gold = np.zeros((count, longest), dtype=np.int64)
    real = np.zeros((count, longest), dtype=bool)
    for i, (row, tags) in enumerate(pairs):
        for step, (token, tag) in enumerate(zip(row, tags)):
            seen[i, step, [features[name] for name in token]] = 1
            gold[i, step], real[i, step] = names.index(tag), True
    ends = real.sum(axis=1) - 1
    rows = np.arange(count)

    # Label pairs of the labelled sequences, with OUTSIDE before the first and after the last token.
    observed = np.zeros((size, size))
    for i, end in enumerate(ends):
        path = [0, *gold[i, : end + 1], 0]
        np.add.at(observed, (path[:-1], path[1:]), 1)

    weights = np.zeros((len(features) + size, size))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step_number in range(1, steps + 1):
        emit, move = weights[:-size], weights[-size:]
        scores = seen @ emit
        forward = np.zeros((count, longest, size))
        backward = np.zeros((count, longest, size))
        for step in range(longest):
            before = forward[:, step - 1, :, None] + move if step else np.tile(move[0], (count, 1))[:, None, :]
            forward[:, step] = scores[:, step] + _log_sum(before, 1)
        for step in range(longest - 1, -1, -1):
            if step + 1 < longest:
                after = move + (scores[:, step + 1] + backward[:, step + 1])[:, None, :]
                backward[:, step] = _log_sum(after, 2)
            backward[ends == step, step] = move[:, 0]
        total = _log_sum(forward[rows, ends] + move[:, 0], 1)
        share = np.exp(forward + backward - total[:, None, None]) * real[:, :, None]
        expected = np.zeros((size, size))
        expected[0] += share[:, 0].sum(axis=0)
        expected[:, 0] += share[rows, ends].sum(axis=0)
        for step in range(1, longest):
            pair = forward[:, step - 1, :, None] + move + (scores[:, step] + backward[:, step])[:, None, :]
            expected += (np.exp(pair - total[:, None, None]) * real[:, step, None, None]).sum(axis=0)
        right = np.eye(size)[gold] * real[:, :, None]
        gradient = np.concatenate([np.einsum("itf,itl->fl", seen, right - share), observed - expected])
        gradient = gradient / max(count, 1) - penalty * weights / max(count, 1)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights += rate * (mean / (1 - 0.9**step_number)) / (np.sqrt(square / (1 - 0.999**step_number)) + 1e-8)
    return LinearChainCrf(names, features, weights[:-size], weights[-size:])
