"""A byte-level bidirectional GRU (Cho et al. 2014) that predicts a label at every position.

Gates and candidates use the softsign activation, ``x / (1 + |x|)`` (Glorot and Bengio 2010). There are six
activations per byte and hidden unit, and on some processors ``tanh`` would take five times as long.
"""

from __future__ import annotations

from typing import NamedTuple, Self

import numpy as np

# Padding symbol for short windows. It leaves the hidden state unchanged.
PAD_ID = 256


class ByteGRU(NamedTuple):
    """GRU weights. The leading axes are the gate (update, reset, candidate) and the direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, n_labels: int, rng: np.random.Generator
    ) -> Self:
        """Initialise random weights, biasing the update gates towards zero so the state persists for several bytes."""
        inputs = rng.normal(0, 0.3, (3, 2, PAD_ID + 1, hidden_size))
        inputs[0] -= np.linspace(0, 3, hidden_size)
        inputs[0, :, PAD_ID] = -1e30
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 0.3, (2, n_labels, hidden_size))
        return cls(
            *(
                values.astype(np.float32)
                for values in (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
            )
        )

    def probabilities(
        self, symbols: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return probabilities of shape (position, label, window) for ``symbols`` of shape (position, window)."""
        length, n_windows = symbols.shape
        hidden_size = self.inputs.shape[-1]
        rows = _input_row_indexes(symbols)
        embeddings = self.inputs.reshape(3, -1, hidden_size)
        state = np.zeros((2, n_windows, hidden_size), self.inputs.dtype)
        direction_logits = np.empty((length, 2, len(self.bias), n_windows), state.dtype)
        for step in range(length):
            activations = embeddings.take(rows[step], axis=1)
            hidden_proj = state @ self.recurrent
            gates, candidate = activations[:2], activations[2]
            gates += hidden_proj[:2]
            _softsign(gates, hidden_proj[:2])
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            next_state = _softsign(candidate, hidden_proj[0]) - state
            next_state *= gates[0]
            next_state += state
            if cache is not None:
                cache.append((state, next_state, *activations, hidden_proj[2]))
            state = next_state
            np.matmul(self.outputs, state.mT, out=direction_logits[step])
        logits = direction_logits[:, 0] + direction_logits[::-1, 1]
        logits += self.bias
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy over non-padding positions by backpropagation through time."""
        cache, valid_mask = [], symbols != PAD_ID
        grad_logits = self.probabilities(symbols, cache)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= (valid_mask / valid_mask.sum())[:, None]
        grad_direction_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        prev_state, next_state, update, reset, candidate, hidden_proj = map(
            np.stack, zip(*cache)
        )

        # Derivatives of the new state with respect to the three input projections and the three hidden projections.
        d_candidate = update * (1 - np.abs(candidate)) ** 2
        d_update = (candidate - prev_state) * 2 * np.minimum(update, 1 - update) ** 2
        d_reset = d_candidate * hidden_proj * 2 * np.minimum(reset, 1 - reset) ** 2
        grad_input_proj = np.stack([d_update, d_reset, d_candidate], axis=1)
        grad_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
        grad_state = grad_direction_logits.mT @ self.outputs
        recurrent_t = self.recurrent.mT.copy()
        for step in reversed(range(len(symbols))):
            grad_hidden_proj[step] *= grad_state[step]
            if step:
                grad_state[step - 1] += grad_state[step] * (1 - update[step]) + (
                    grad_hidden_proj[step] @ recurrent_t
                ).sum(axis=0)
        grad_input_proj *= grad_state[:, None]

        rows = _input_row_indexes(symbols).ravel()
        n_rows = 2 * (PAD_ID + 1)
        grad_by_unit = grad_input_proj.transpose(1, 4, 0, 2, 3).reshape(
            3, -1, len(rows)
        )
        grad_inputs = np.array(
            [
                [np.bincount(rows, unit, n_rows) for unit in gate]
                for gate in grad_by_unit
            ]
        ).mT
        return [
            grad_inputs.reshape(self.inputs.shape),
            (prev_state[:, None].mT @ grad_hidden_proj).sum(axis=0),
            (grad_direction_logits @ next_state).sum(axis=0),
            grad_logits.sum(axis=(0, 2))[:, None],
        ]


def _softsign(values: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """Apply softsign to ``values`` in place, overwriting the ``scratch`` buffer."""
    np.abs(values, out=scratch)
    scratch += 1
    values /= scratch
    return values


def _input_row_indexes(symbols: np.ndarray) -> np.ndarray:
    """Return embedding row indexes of shape (step, direction, window); the second direction is reversed."""
    return np.stack([symbols, symbols[::-1] + PAD_ID + 1], axis=1).astype(np.intp)
