"""The arithmetic of a one-layer LSTM with a linear read-out, as one task applies it to its rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quotemill.session import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class Lstm:
    """A network's shape. Its weights are one flat vector, so that tasks' copies can be averaged."""

    inputs: int
    hidden: int
    outputs: int

    def initial_weights(self, seed: int = 0) -> np.ndarray:
        """Random gates and a zero read-out: the untrained network predicts zero."""
        fan_in = self.inputs + self.hidden + 1
        gates = np.random.default_rng(seed).normal(
            0, fan_in**-0.5, fan_in * 4 * self.hidden
        )
        return np.concatenate([gates, np.zeros((self.hidden + 1) * self.outputs)])

    def predict(self, weights: np.ndarray, sequences: np.ndarray) -> np.ndarray:
        """The outputs for ``sequences``, which are laid out as examples, steps, inputs."""
        gates, read_out = self._layers(weights, sequences.dtype)
        return (read_out @ self._unroll(gates, sequences)[0]).T

    def gradient(
        self, weights: np.ndarray, sequences: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """The gradient of half the squared error per example. NaN targets are left out."""
        gates, read_out = self._layers(weights, sequences.dtype)
        final, steps = self._unroll(gates, sequences)
        error = np.nan_to_num(read_out @ final - targets.T) / len(sequences)

        d_gates = np.zeros_like(gates)
        d_hidden, d_cell = read_out[:, :-1].T @ error, 0.0
        for seen, (admit, keep, emit), proposal, old_cell, squashed in reversed(steps):
            d_cell = d_cell + d_hidden * emit * (1 - squashed**2)
            d_raw = np.concatenate(
                [
                    d_cell * proposal * admit * (1 - admit),
                    d_cell * old_cell * keep * (1 - keep),
                    d_hidden * squashed * emit * (1 - emit),
                    d_cell * admit * (1 - proposal**2),
                ]
            )
            d_gates += d_raw @ seen.T
            d_hidden = gates[:, self.inputs : -1].T @ d_raw
            d_cell = d_cell * keep
        return np.concatenate([d_gates.ravel(), (error @ final.T).ravel()])

    def fit(
        self,
        weights: np.ndarray,
        sequences: np.ndarray,
        targets: np.ndarray,
        rate: float,
        batch_size: int = 128,
    ) -> np.ndarray:
        """The weights after one pass of Adam over the examples, in their given order."""
        mean = square = np.zeros_like(weights)
        for step, start in enumerate(range(0, len(sequences), batch_size), 1):
            batch = slice(start, start + batch_size)
            slope = self.gradient(weights, sequences[batch], targets[batch])
            mean = 0.9 * mean + 0.1 * slope
            square = 0.999 * square + 0.001 * slope**2
            scale = np.sqrt(square / (1 - 0.999**step)) + 1e-8
            weights = weights - rate * mean / (1 - 0.9**step) / scale
        return weights

    def _layers(
        self, weights: np.ndarray, precision: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        gates, read_out = np.split(
            weights.astype(precision), [-(self.hidden + 1) * self.outputs]
        )
        return gates.reshape(4 * self.hidden, -1), read_out.reshape(self.outputs, -1)

    def _unroll(
        self, gates: np.ndarray, sequences: np.ndarray
    ) -> tuple[np.ndarray, list]:
        """The last hidden state with a bias, and what each step's gradient needs.

        States have one column per example.
        """
        ones = np.ones((1, len(sequences)), sequences.dtype)
        hidden = cell = np.zeros((self.hidden, len(sequences)), sequences.dtype)
        steps = []
        for inputs in sequences.transpose(1, 2, 0):
            seen = np.concatenate([inputs, hidden, ones])
            raw = (gates @ seen).reshape(4, *hidden.shape)
            admit, keep, emit = valves = 0.5 + 0.5 * np.tanh(raw[:3] / 2)
            proposal = np.tanh(raw[3])
            old_cell = cell
            cell = keep * cell + admit * proposal
            squashed = np.tanh(cell)
            hidden = emit * squashed
            steps.append((seen, valves, proposal, old_cell, squashed))
        return np.concatenate([hidden, ones]), steps
