"""A bidirectional recurrent network that labels every element of a sequence, in numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one array (sequence, place, feature), and which places are used."""
    sizes = np.array([len(s) for s in sequences])
    out = np.zeros((len(sequences), sizes.max(), sequences[0].shape[1]), dtype=np.float32)
    for row, s in zip(out, sequences):
        row[: len(s)] = s
    return out, np.arange(sizes.max()) < sizes[:, None]


def turned(x: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Each sequence from its last element to its first; padding stays at the end."""
    sizes = used.sum(1, keepdims=True)
    order = np.where(used, sizes - 1 - np.arange(used.shape[1]), np.arange(used.shape[1]))
    return np.take_along_axis(x, order[:, :, None], axis=1)


class Direction:
    """One LSTM layer that reads sequences from left to right."""

    def __init__(self, inputs: int, hidden: int, rng: np.random.Generator):
        self.hidden = hidden
        self.weights = (rng.standard_normal((inputs + hidden, 4 * hidden)) / np.sqrt(inputs + hidden)).astype(np.float32)
        self.bias = np.concatenate([np.zeros(hidden), np.ones(hidden), np.zeros(2 * hidden)]).astype(np.float32)

    def forward(self, x: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
        """Outputs, and the steps that ``backward`` needs if ``learning``."""
        n, d = len(x), self.hidden
        h, c = np.zeros((n, d), np.float32), np.zeros((n, d), np.float32)
        out, steps = np.empty((n, x.shape[1], d), np.float32), []
        for t in range(x.shape[1]):
            joined = np.concatenate([x[:, t], h], axis=1)
            z = joined @ self.weights + self.bias
            take, keep, show = (sigmoid(z[:, k * d : (k + 1) * d]) for k in range(3))
            new = np.tanh(z[:, 3 * d :])
            before, c = c, keep * c + take * new
            h = show * np.tanh(c)
            out[:, t] = h
            if learning:
                steps.append((joined, take, keep, show, new, before, c))
        return out, steps

    def backward(self, steps: list, d_out: np.ndarray) -> list[np.ndarray]:
        """Gradients of weights and bias from those of the outputs."""
        d_weights, d_bias = np.zeros_like(self.weights), np.zeros_like(self.bias)
        dh, dc = np.zeros_like(d_out[:, 0]), np.zeros_like(d_out[:, 0])
        for t in reversed(range(len(steps))):
            joined, take, keep, show, new, before, c = steps[t]
            dh, squashed = dh + d_out[:, t], np.tanh(c)
            dc = dc + dh * show * (1 - squashed**2)
            dz = np.concatenate(
                [
                    dc * new * take * (1 - take),
                    dc * before * keep * (1 - keep),
                    dh * squashed * show * (1 - show),
                    dc * take * (1 - new**2),
                ],
                axis=1,
            )
            d_weights += joined.T @ dz
            d_bias += dz.sum(0)
            dh, dc = (dz @ self.weights.T)[:, -self.hidden :], dc * keep
        return [d_weights, d_bias]


class SequenceLabeller:
    """Probability of a yes for each element, given all of its sequence."""

    def __init__(self, inputs: int, hidden: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.sides = [Direction(inputs, hidden, rng) for _ in range(2)]
        self.top = (rng.standard_normal(2 * hidden + 1) * 0.1).astype(np.float32)

    def _run(self, x: np.ndarray, used: np.ndarray, learning: bool):
        ahead, steps = self.sides[0].forward(x, learning)
        back, back_steps = self.sides[1].forward(turned(x, used), learning)
        both = np.concatenate([ahead, turned(back, used), np.ones((*used.shape, 1), np.float32)], axis=2)
        return both, steps, back_steps

    def predict(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        if not sequences:
            return []
        x, used = padded(sequences)
        chance = sigmoid(self._run(x, used, learning=False)[0] @ self.top)
        return [row[: len(s)] for row, s in zip(chance, sequences)]

    def gradients(self, sequences: list[np.ndarray], answers: list[np.ndarray]) -> list[np.ndarray]:
        """Gradients of the mean logistic loss, in the order of ``parameters``."""
        x, used = padded(sequences)
        wanted = padded([a[:, None] for a in answers])[0][:, :, 0]
        both, steps, back_steps = self._run(x, used, learning=True)
        d_score = (sigmoid(both @ self.top) - wanted) * used / used.sum()
        d_both = d_score[:, :, None] * self.top
        d = self.sides[0].hidden
        return [
            *self.sides[0].backward(steps, d_both[:, :, :d]),
            *self.sides[1].backward(back_steps, turned(d_both[:, :, d : 2 * d], used)),
            np.einsum("nt,ntk->k", d_score, both),
        ]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [p for side in self.sides for p in (side.weights, side.bias)] + [self.top]

    def fit(self, sequences: list[np.ndarray], answers: list[np.ndarray], steps: int = 300, batch: int = 48, rate: float = 0.02) -> None:
        """Adam steps on random batches."""
        rng = np.random.default_rng(11)
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parameters]
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(sequences), size=min(batch, len(sequences)))
            found = self.gradients([sequences[i] for i in chosen], [answers[i] for i in chosen])
            for p, g, (mean, square) in zip(self.parameters, found, moments):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
