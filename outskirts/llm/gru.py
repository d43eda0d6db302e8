"""A gated recurrent unit (Cho et al., 2014) with a class-factored softmax (Goodman, 2001), in NumPy.

Symbol arrays have shape (time steps, batch size), and each column is an independent sequence.
Symbol 0 is EOS: it resets the hidden state and is the input used to predict the first symbol of the next text.
"""

import math
from typing import NamedTuple

import numpy as np

EOS_ID = 0

_MAX_GRADIENT_NORM = 1.0


class Weights(NamedTuple):
    """Views into one flat vector. The last column of the input, class and symbol matrices is a bias."""

    embedding: np.ndarray
    input: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


class GRUNetwork:
    """Predicts the next symbol as P(class | state) P(symbol | class, state).

    ``frequencies`` are the smoothed symbol counts. Classes are ranges of symbols with equal total square-root
    frequency, and the biases are initialized so that the untrained network is the unigram model.
    """

    def __init__(
        self, frequencies: np.ndarray, hidden: int, n_classes: int, seed: int
    ) -> None:
        sqrt_freqs = np.sqrt(frequencies)
        bins = (
            (sqrt_freqs.cumsum() - sqrt_freqs) / sqrt_freqs.sum() * n_classes
        ).astype(int)
        _, starts, class_ids = np.unique(bins, return_index=True, return_inverse=True)
        self.hidden = hidden
        self.class_of = class_ids.astype(np.uint16)
        self.class_starts = [*starts, len(bins)]
        self._shapes = [
            (len(bins), hidden),
            (3 * hidden, hidden + 1),
            (3 * hidden, hidden),
            (len(starts), hidden + 1),
            (len(bins), hidden + 1),
        ]
        self.parameters = np.zeros(sum(map(math.prod, self._shapes)), np.float32)

        weights = self.split(self.parameters)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.input[:, :-1], weights.recurrent):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(hidden), matrix.shape)
        # Spread the update gate biases so that some units retain long-range context from the start of training.
        weights.input[:hidden, -1] = np.linspace(-3, 1, hidden)
        weights.classes[:, -1] = np.log(
            np.add.reduceat(frequencies, starts) / frequencies.sum()
        )
        weights.symbols[:, -1] = np.log(frequencies / frequencies.sum())

    def split(self, flat: np.ndarray) -> Weights:
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in self._shapes])[:-1]
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def initial_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.hidden, batch_size), self.parameters.dtype)

    def log_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the natural log probability of each target in a window, and the state for the next window."""
        weights = self.split(self.parameters)
        states, _ = self._forward(weights, inputs, state)
        return self._predict(weights, states, targets, None)[0], states[-1]

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss and the final state. Backpropagation is truncated to the window."""
        flat = np.zeros_like(self.parameters)
        size = self.hidden
        weights = self.split(self.parameters)
        grads = self.split(flat)
        states, activations = self._forward(weights, inputs, state)
        _, d_states = self._predict(weights, states, targets, grads)

        d_state = np.zeros_like(state)
        d_gates = np.empty((3 * size, inputs.shape[1]), flat.dtype)
        d_embedded = np.empty((size, *inputs.shape), flat.dtype)
        for t, (
            embedded,
            prev_state,
            update,
            reset,
            hidden_proj,
            candidate,
        ) in reversed(list(enumerate(activations))):
            d_state += d_states[t].T
            d_candidate = d_state * update
            d_gates[:size] = d_candidate * (candidate - prev_state) * (1 - update)
            d_gates[2 * size :] = d_candidate * (1 - candidate * candidate)
            d_hidden_proj = d_gates[2 * size :] * reset
            d_gates[size : 2 * size] = d_hidden_proj * hidden_proj * (1 - reset)
            grads.input[:] += d_gates @ embedded
            d_embedded[:, t] = weights.input[:, :-1].T @ d_gates

            d_gates[2 * size :] = d_hidden_proj
            grads.recurrent[:] += d_gates @ prev_state.T
            d_state = (d_state - d_candidate + weights.recurrent.T @ d_gates) * (
                inputs[t] != EOS_ID
            ).astype(flat.dtype)
        for unit in range(size):
            grads.embedding[:, unit] = np.bincount(
                inputs.ravel(), d_embedded[unit].ravel(), len(grads.embedding)
            )
        return flat / inputs.size, states[-1]

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Return the hidden state after each step and the activations needed for backpropagation."""
        size, activations = self.hidden, []
        states = np.empty((len(inputs), *state.shape), state.dtype)
        embedded = _append_bias_column(weights.embedding).take(inputs, axis=0)
        state_mask = (inputs != EOS_ID).astype(state.dtype)
        for t, input_proj in enumerate(weights.input @ embedded.transpose(0, 2, 1)):
            prev_state = state * state_mask[t]
            recurrent = weights.recurrent @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[: 2 * size] + recurrent[: 2 * size])
            )
            update = gates[:size]
            reset = gates[size:]
            hidden_proj = recurrent[2 * size :]
            candidate = np.tanh(input_proj[2 * size :] + reset * hidden_proj)
            state = states[t] = prev_state + update * (candidate - prev_state)
            activations.append(
                (embedded[t], prev_state, update, reset, hidden_proj, candidate)
            )
        return states, activations

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probabilities of the targets.

        If ``grads`` is given, write the output layer gradients to it and also return the hidden state gradients.
        """
        order = np.argsort(self.class_of[targets.ravel()], kind="stable")
        symbols = targets.ravel()[order]
        classes = self.class_of[symbols]
        features = (
            _append_bias_column(states.transpose(0, 2, 1))
            .reshape(len(order), -1)
            .take(order, axis=0)
        )

        log_probs, d_features = _softmax_layer(
            weights.classes, features, classes, grads and grads.classes
        )
        bounds = classes.searchsorted(
            np.arange(len(self.class_starts), dtype=classes.dtype)
        )
        for low, high, begin, end in zip(
            self.class_starts, self.class_starts[1:], bounds, bounds[1:]
        ):
            if high - low > 1 and end > begin:
                layer = weights.symbols[low:high]
                grad = grads and grads.symbols[low:high]
                symbol_log_probs, d_slice = _softmax_layer(
                    layer, features[begin:end], symbols[begin:end] - low, grad
                )
                log_probs[begin:end] += symbol_log_probs
                if grads:
                    d_features[begin:end] += d_slice

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        inverse_order = inverse_order.reshape(targets.shape)
        return log_probs[inverse_order], (
            d_features.take(inverse_order, axis=0) if grads else None
        )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with gradient clipping. Updates a flat parameter vector in place."""

    def __init__(self, parameters: np.ndarray) -> None:
        self._parameters, self._steps = parameters, 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        gradient = gradient / max(
            1.0, float(np.linalg.norm(gradient)) / _MAX_GRADIENT_NORM
        )
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_corrected_rate = (
            learning_rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self._parameters -= (
            bias_corrected_rate * self._mean / (np.sqrt(self._square) + 1e-5)
        )


def _append_bias_column(values: np.ndarray) -> np.ndarray:
    extended = np.ones((*values.shape[:-1], values.shape[-1] + 1), values.dtype)
    extended[..., :-1] = values
    return extended


def _softmax_layer(
    layer: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
    grad: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the log probabilities of the targets.

    If ``grad`` is given, write the layer's gradient to it and also return the feature gradients.
    """
    logits = layer @ features.T
    columns = np.arange(len(targets))
    logits -= logits.max(axis=0)
    log_probs = logits[targets, columns]
    probs = np.exp(logits, out=logits)
    total = probs.sum(axis=0)
    log_probs -= np.log(total)
    if grad is None:
        return log_probs, None
    probs /= total
    probs[targets, columns] -= 1
    grad[:] = probs @ features
    return log_probs, probs.T @ layer[:, :-1]
