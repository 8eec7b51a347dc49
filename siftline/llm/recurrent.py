"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

A window is a row of indices into an embedding table. Arrays use the axis order (step, gate, direction, window, unit),
omitting axes that do not apply. The gates are update, reset and candidate; direction 1 is the backward direction.
The activation is softsign, x / (1 + |x|), because tanh is eight times as expensive and would dominate inference time.
"""

from dataclasses import dataclass, fields

import numpy as np

# BLAS parallelizes larger matrix products across all cores, and its threads then busy-wait between small training steps.
_ROWS_PER_BATCH = 512


@dataclass
class AttentiveGru:
    """The network's weights, or their gradients."""

    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    readout: np.ndarray
    readout_bias: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "AttentiveGru":
        def sample(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        # Initialize attention to the readout weights so that it attends to positions that raise the score.
        readout = sample(2, hidden_size, 1)
        biases = np.zeros((3, 2, 1, hidden_size), np.float32)
        return cls(
            sample(3, 2, input_size, hidden_size),
            sample(3, 2, hidden_size, hidden_size),
            biases,
            readout.copy(),
            readout,
            np.zeros(1, "f"),
        )

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def project(self, embeddings: np.ndarray) -> np.ndarray:
        """Compute each gate's input projection, once per distinct embedding rather than per position."""
        projected = np.empty(
            (3, 2, len(embeddings), self.gate_bias.shape[-1]), self.gate_bias.dtype
        )
        for start in range(0, len(embeddings), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            np.add(
                embeddings[rows] @ self.input_weights,
                self.gate_bias,
                out=projected[:, :, rows],
            )
        return projected

    def logits(self, projected: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the logit of each window."""
        return self._pool(self._run(projected, windows))[0]

    def gradients(
        self, embeddings: np.ndarray, windows: np.ndarray, d_logits: np.ndarray
    ) -> tuple["AttentiveGru", np.ndarray]:
        """Return the gradients of ``sum(d_logits * logits)`` with respect to the weights and ``embeddings``."""
        cache = []
        projected = self.project(embeddings)
        states = self._run(projected, windows, cache)
        logits, attn_weights, values = self._pool(states)
        d_values = (attn_weights * d_logits)[:, None, :, None]
        d_scores = d_values * (values - logits + self.readout_bias)[:, None, :, None]
        d_states = _reverse_backward_states(
            d_values * self.readout.mT + d_scores * self.attention.mT
        )

        d_gates = np.empty((len(cache), 3, *states.shape[1:]), states.dtype)
        d_state_weights = np.zeros_like(self.state_weights)
        d_state = 0
        for step, (prev_state, update, reset, candidate, state_proj) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - np.abs(candidate)) ** 2
            d_update = d_state * (candidate - prev_state) * _gate_derivative(update)
            d_gates[step] = (
                d_update,
                d_candidate * state_proj * _gate_derivative(reset),
                d_candidate,
            )
            d_recurrent = d_gates[step].copy()
            d_recurrent[2] *= reset
            d_state_weights += prev_state.mT @ d_recurrent
            d_state = d_state * (1 - update) + (
                d_recurrent @ self.state_weights.mT
            ).sum(axis=0)

        d_gates[:, :, 1] = d_gates[::-1, :, 1]
        d_embeddings = np.zeros_like(embeddings)
        np.add.at(
            d_embeddings, windows.T, (d_gates @ self.input_weights.mT).sum(axis=(1, 2))
        )
        d_weights = AttentiveGru(
            (embeddings[windows.T].mT[:, None, None] @ d_gates).sum(axis=0),
            d_state_weights,
            d_gates.sum(axis=(0, 3))[:, :, None],
            (states.mT @ d_scores).sum(axis=0),
            (states.mT @ d_values).sum(axis=0),
            d_logits.sum(keepdims=True),
        )
        return d_weights, d_embeddings

    def _run(
        self, projected: np.ndarray, windows: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return both directions' hidden states per position, saving activations to ``cache`` for backpropagation."""
        table = projected.reshape(3, -1, projected.shape[-1])
        indices = np.stack([windows.T, windows.T[::-1] + projected.shape[2]], axis=1)
        states = np.empty((*indices.shape, table.shape[-1]), table.dtype)
        state = np.zeros_like(states[0])
        for step, step_indices in enumerate(indices):
            input_proj = table.take(step_indices, axis=1)
            state_proj = state @ self.state_weights
            update, reset = 0.5 + 0.5 * _softsign(input_proj[:2] + state_proj[:2])
            candidate = _softsign(input_proj[2] + reset * state_proj[2])
            if cache is not None:
                cache.append((state, update, reset, candidate, state_proj[2]))
            state = states[step] = state + update * (candidate - state)
        return _reverse_backward_states(states)

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply attention pooling and return the logits and the per-position attention weights and readout values."""
        scores, values = np.moveaxis(
            (states @ np.concatenate([self.attention, self.readout], -1)).sum(axis=1),
            -1,
            0,
        )
        attn_weights = np.exp(scores - scores.max(axis=0))
        attn_weights /= attn_weights.sum(axis=0)
        return (
            (attn_weights * values).sum(axis=0) + self.readout_bias,
            attn_weights,
            values,
        )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, params: list[np.ndarray]):
        self._arrays, self._steps = params, 0
        self._means = [np.zeros_like(param) for param in params]
        self._squares = [np.zeros_like(param) for param in params]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, mean, mean_square, gradient in zip(
            self._arrays, self._means, self._squares, gradients, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            param -= learning_rate * mean / (np.sqrt(mean_square) + 1e-8)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _softsign(values: np.ndarray) -> np.ndarray:
    return values / (1 + np.abs(values))


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2


def _reverse_backward_states(states: np.ndarray) -> np.ndarray:
    """Reverse the backward states in place, converting between processing order and position order."""
    states[:, 1] = states[::-1, 1]
    return states
