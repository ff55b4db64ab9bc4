"""Small recurrent networks in numpy: layers with their gradients, and the Adam optimiser.

Sequences are arrays (batch, time, features) with a mask (batch, time); masked steps
leave the state as it is. Weights are float32 arrays in a dictionary.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def gru(x: np.ndarray, mask: np.ndarray, u: np.ndarray, back: bool, keep: list | None = None) -> np.ndarray:
    """States (batch, time, h) of a gated recurrent unit; x holds the inputs of its three gates, already projected."""
    n, steps, width = x.shape
    h = width // 3
    state, out = np.zeros((n, h), np.float32), np.empty((n, steps, h), np.float32)
    for t in range(steps - 1, -1, -1) if back else range(steps):
        from_state = state @ u
        gates = sigmoid(x[:, t, : 2 * h] + from_state[:, : 2 * h])
        update, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(x[:, t, 2 * h :] + reset * from_state[:, 2 * h :])
        if keep is not None:
            keep.append((t, state, update, reset, new, from_state[:, 2 * h :]))
        state = np.where(mask[:, t, None], new + update * (state - new), state)
        out[:, t] = state
    return out


def gru_gradient(d_out: np.ndarray, mask: np.ndarray, u: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of u."""
    n, steps, h = d_out.shape
    d_x, d_u, d_state = np.zeros((n, steps, 3 * h), np.float32), np.zeros_like(u), np.zeros((n, h), np.float32)
    for t, before, update, reset, new, inner in reversed(kept):
        d = d_state + d_out[:, t]
        on = mask[:, t, None]
        step = d * on
        d_new = step * (1 - update) * (1 - new * new)
        d_update = step * (before - new) * update * (1 - update)
        d_reset = d_new * inner * reset * (1 - reset)
        gates = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        d_u += before.T @ gates
        d_state = d * ~on + step * update + gates @ u.T
        d_x[:, t] = np.concatenate([d_update, d_reset, d_new], axis=1)
    return d_x, d_u


def lstm(x: np.ndarray, mask: np.ndarray, u: np.ndarray, back: bool, keep: list | None = None) -> np.ndarray:
    """States (batch, time, h) of a long short-term memory; x holds the inputs of its four gates, already projected."""
    n, steps, width = x.shape
    h = width // 4
    state, cell, out = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32), np.empty((n, steps, h), np.float32)
    for t in range(steps - 1, -1, -1) if back else range(steps):
        all_gates = x[:, t] + state @ u
        gates, new = sigmoid(all_gates[:, : 3 * h]), np.tanh(all_gates[:, 3 * h :])
        let_in, hold, let_out = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
        on = mask[:, t, None]
        next_cell = np.where(on, hold * cell + let_in * new, cell)
        shown = np.tanh(next_cell)
        if keep is not None:
            keep.append((t, state, cell, let_in, hold, let_out, new, shown))
        state, cell = np.where(on, let_out * shown, state), next_cell
        out[:, t] = state
    return out


def lstm_gradient(d_out: np.ndarray, mask: np.ndarray, u: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of u."""
    n, steps, h = d_out.shape
    d_x, d_u = np.zeros((n, steps, 4 * h), np.float32), np.zeros_like(u)
    d_state, d_cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
    for t, before, cell, let_in, hold, let_out, new, shown in reversed(kept):
        d = d_state + d_out[:, t]
        on = mask[:, t, None]
        d_now = d_cell * on + d * on * let_out * (1 - shown * shown)
        gates = np.concatenate(
            [d_now * new * let_in * (1 - let_in), d_now * cell * hold * (1 - hold), d * on * shown * let_out * (1 - let_out), d_now * let_in * (1 - new * new)], axis=1
        )
        d_u += before.T @ gates
        d_state, d_cell = d * ~on + gates @ u.T, d_cell * ~on + d_now * hold
        d_x[:, t] = gates
    return d_x, d_u


class Adam:
    """Adam steps on a dictionary of weights."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean = {name: np.zeros_like(w) for name, w in weights.items()}
        self.square = {name: np.zeros_like(w) for name, w in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.turn += 1
        for name, gradient in gradients.items():
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient * gradient - square)
            scale = np.sqrt(square / (1 - 0.999**self.turn)) + 1e-8
            self.weights[name] -= self.rate * mean / (1 - 0.9**self.turn) / scale
