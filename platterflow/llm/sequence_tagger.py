"""A small character tagger in NumPy: bidirectional LSTM scores with CRF transitions.

Training and tagging work on windows of equal length, all windows of a batch at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _lstm(inputs: np.ndarray, table: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states over time (first axis) for character classes ``inputs`` (time, batch)."""
    steps, batch = inputs.shape
    size = recurrent.shape[0]
    h = c = np.zeros((batch, size), np.float32)
    states, tape = np.empty((steps, batch, size), np.float32), []
    for t in range(steps):
        gates = table[inputs[t]] + h @ recurrent
        i, f, o = np.split(_sigmoid(gates[:, : 3 * size]), 3, axis=1)
        g = np.tanh(gates[:, 3 * size :])
        before, before_h = c, h
        c = f * c + i * g
        bent = np.tanh(c)
        h = o * bent
        states[t] = h
        tape.append((i, f, o, g, before, before_h, bent))
    return states, tape


def _lstm_gradients(
    inputs: np.ndarray, d_states: np.ndarray, tape: list, table: np.ndarray, recurrent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    d_table, d_recurrent = np.zeros_like(table), np.zeros_like(recurrent)
    d_h = d_c = np.zeros_like(d_states[0])
    for t in range(len(tape) - 1, -1, -1):
        i, f, o, g, before, before_h, bent = tape[t]
        d_h = d_h + d_states[t]
        d_c = d_c + d_h * o * (1 - bent**2)
        d_gates = np.concatenate(
            [d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * bent * o * (1 - o), d_c * i * (1 - g**2)], axis=1
        )
        np.add.at(d_table, inputs[t], d_gates)
        d_recurrent += before_h.T @ d_gates
        d_h, d_c = d_gates @ recurrent.T, d_c * f
    return d_table, d_recurrent


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class Tagger:
    """Weights: per direction an input table and recurrent matrix, an output layer, CRF transitions."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, classes: int, tags: int, size: int = 12, seed: int = 7) -> Tagger:
        rng = np.random.default_rng(seed)

        def matrix(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.3).astype(np.float32)

        return cls(
            {
                "ahead_in": matrix(classes, 4 * size), "ahead": matrix(size, 4 * size),
                "back_in": matrix(classes, 4 * size), "back": matrix(size, 4 * size),
                "out": matrix(2 * size, tags), "bias": np.zeros(tags, np.float32),
                "moves": np.zeros((tags, tags), np.float32),
            }
        )

    def _scores(self, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
        w, ahead = self.weights, windows.T
        forward, forward_tape = _lstm(ahead, w["ahead_in"], w["ahead"])
        backward, backward_tape = _lstm(ahead[::-1], w["back_in"], w["back"])
        hidden = np.concatenate([forward, backward[::-1]], axis=2)
        return hidden @ w["out"] + w["bias"], (ahead, hidden, forward_tape, backward_tape)

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (windows, length), by Viterbi decoding."""
        scores, _ = self._scores(windows)
        best, came_from = scores[0], []
        for t in range(1, len(scores)):
            options = best[:, :, None] + self.weights["moves"]
            came_from.append(options.argmax(axis=1))
            best = options.max(axis=1) + scores[t]
        tags = np.empty(windows.shape, np.int8)
        tags[:, -1] = now = best.argmax(axis=1)
        rows = np.arange(len(windows))
        for t in range(len(came_from) - 1, -1, -1):
            tags[:, t] = now = came_from[t][rows, now]
        return tags

    def _gradients(self, windows: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the true tag sequences."""
        w = self.weights
        scores, (ahead, hidden, forward_tape, backward_tape) = self._scores(windows)
        moves, steps, batch, tags = w["moves"], len(scores), len(windows), len(w["bias"])
        alpha, beta = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, steps):
            alpha.append(_log_sum(alpha[-1][:, :, None] + moves, 1) + scores[t])
        for t in range(steps - 1, 0, -1):
            beta.append(_log_sum(moves + (scores[t] + beta[-1])[:, None, :], 2))
        beta.reverse()
        total = _log_sum(alpha[-1], 1)
        one = np.eye(tags, dtype=np.float32)
        d_scores = np.exp(np.stack(alpha) + np.stack(beta) - total[:, None]) - one[truth.T]
        d_moves = np.zeros_like(moves)
        for t in range(1, steps):
            joint = alpha[t - 1][:, :, None] + moves + (scores[t] + beta[t])[:, None, :] - total[:, None, None]
            d_moves += np.exp(joint).sum(axis=0) - one[truth[:, t - 1]].T @ one[truth[:, t]]
        d_scores /= batch
        d_hidden = d_scores @ w["out"].T
        size = w["ahead"].shape[0]
        ahead_in, ahead_rec = _lstm_gradients(ahead, d_hidden[:, :, :size], forward_tape, w["ahead_in"], w["ahead"])
        back_in, back_rec = _lstm_gradients(ahead[::-1], d_hidden[::-1, :, size:], backward_tape, w["back_in"], w["back"])
        return {
            "ahead_in": ahead_in, "ahead": ahead_rec, "back_in": back_in, "back": back_rec,
            "out": np.einsum("tbh,tbk->hk", hidden, d_scores), "bias": d_scores.sum(axis=(0, 1)), "moves": d_moves / batch,
        }

    def fit(self, windows: np.ndarray, truth: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02, seed: int = 7) -> None:
        """Adam on random batches; the rate falls to zero towards the end."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(windows), batch)
            for k, d in self._gradients(windows[rows], truth[rows]).items():
                d = np.clip(d, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * d
                square[k] = 0.99 * square[k] + 0.01 * d * d
                fair = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                self.weights[k] = (self.weights[k] - rate * (1 - (step - 1) / steps) * fair).astype(np.float32)
