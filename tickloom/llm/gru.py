"""A gated recurrent unit (GRU) language model over token ids, implemented in NumPy.

The softmax is factored: first a class, then a token within it (Mikolov et al., "Extensions of
Recurrent Neural Network Language Model", 2011). Classes are ranges of tokens sorted by frequency.

Hidden states have a row per unit and a column per sequence, so each gate is a contiguous block.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import log
from types import SimpleNamespace

import numpy as np

from tickloom.llm.batches import sizes_to_offsets, concat_ranges
from tickloom.llm.optimizers import Adam, named_views, sigmoid, zero_vector

# End-of-sequence token. It is also the first input of the next sequence and resets the hidden state.
END = 0

_TOKENS_PER_WINDOW = 16_384
_STATES_AT_A_TIME = 2_048
_LEAST_UPDATES = 64
_SAFE_LOGIT = 60
_LEAST_PROBABILITY = 1e-37


@dataclass(frozen=True)
class GruSettings:
    """Hyperparameters. `window` is the backpropagation length and `lanes` the maximum batch size."""

    units: int = 16
    classes: int = 64
    window: int = 16
    lanes: int = 512
    learning_rate: float = 0.01
    seed: int = 0


class Gru:
    """A GRU language model initialized to the smoothed unigram distribution of `counts`."""

    def __init__(self, counts: np.ndarray, settings: GruSettings = GruSettings()):
        self.settings, units = settings, settings.units
        token_probs = (counts + 1) / (counts + 1).sum()
        # Binning by equal sums of square-root frequency keeps the classes of common tokens small.
        sqrt_probs = np.sqrt(token_probs)
        bins = (
            (np.cumsum(sqrt_probs) - sqrt_probs) / sqrt_probs.sum() * settings.classes
        ).astype(int)
        self._class_of = np.unique(bins, return_inverse=True)[1].astype(np.int16)
        self._class_bounds = sizes_to_offsets(np.bincount(self._class_of))
        class_probs = np.bincount(self._class_of, token_probs)
        # The last column of each output layer is its bias.
        self._shapes = {
            "embeddings": (len(counts), units),
            "from_input": (3 * units, units),
            "from_state": (3 * units, units),
            "gate_bias": (3 * units, 1),
            "classes": (len(class_probs), units + 1),
            "tokens": (len(counts), units + 1),
        }
        self.vector = zero_vector(self._shapes)
        weights = self._named(self.vector)
        rng = np.random.default_rng(settings.seed)
        for matrix in (weights.embeddings, weights.from_input, weights.from_state):
            matrix += rng.standard_normal(matrix.shape) / np.sqrt(units)
        weights.classes[:, -1] = np.log(class_probs)
        weights.tokens[:, -1] = np.log(token_probs / class_probs[self._class_of])

    def log_likelihoods(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each sequence concatenated in `tokens`.

        Sequences are batched longest first, and each carries its hidden state across windows.
        """
        weights = self._named(self.vector)
        order = np.argsort(-lengths, kind="stable")
        starts = sizes_to_offsets(lengths)[order]
        inputs = np.roll(tokens, 1)
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        window_ids = sizes_to_offsets(active_counts)[:-1] // _TOKENS_PER_WINDOW
        window_starts = np.flatnonzero(np.diff(window_ids, prepend=-1))
        state = np.zeros((self.settings.units, len(lengths)), self.vector.dtype)
        totals = np.zeros(len(lengths))
        for start, end in pairwise([*window_starts, len(active_counts)]):
            batch_sizes = active_counts[start:end]
            sequence_ids = concat_ranges(0 * batch_sizes, batch_sizes)
            positions = starts[sequence_ids] + np.repeat(
                np.arange(start, end), batch_sizes
            )
            embedded = weights.embeddings.take(inputs[positions], axis=0)
            outputs = np.ones(
                (len(positions), self.settings.units + 1), self.vector.dtype
            )
            for low, high in pairwise(sizes_to_offsets(batch_sizes).tolist()):
                state, _ = _forward_step(
                    weights, embedded[low:high], state[:, : high - low]
                )
                outputs[low:high, :-1] = state.T
            log_probabilities = self._predict(weights, outputs, tokens[positions])
            totals[order[: batch_sizes[0]]] += np.bincount(
                sequence_ids, log_probabilities
            )
        return totals

    def train(self, tokens: np.ndarray, optimizer: Adam, pace: float = 1.0) -> None:
        """Train for one epoch using truncated backpropagation through time."""
        window = self.settings.window
        batch_size = int(
            np.clip(len(tokens) // (window * _LEAST_UPDATES), 1, self.settings.lanes)
        )
        # Smaller batches give noisier gradients, so scale down the learning rate.
        learning_rate = (
            self.settings.learning_rate
            * pace
            * (batch_size / self.settings.lanes) ** 0.5
        )
        # Pad to a multiple of the batch size by wrapping around to the first tokens.
        stream = np.resize(tokens, -(-len(tokens) // batch_size) * batch_size)
        targets = stream.reshape(batch_size, -1).T
        inputs = np.append(END, stream[:-1]).reshape(batch_size, -1).T
        state = np.zeros((self.settings.units, batch_size), self.vector.dtype)
        for start in range(0, len(targets), window):
            steps = slice(start, start + window)
            gradient, state = self.gradient(inputs[steps], targets[steps], state)
            optimizer.step(
                gradient / max(1.0, float(np.linalg.norm(gradient))), learning_rate
            )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's mean loss, and the final hidden state."""
        flat_grad = np.zeros_like(self.vector)
        units = self.settings.units
        weights = self._named(self.vector)
        gradient = self._named(flat_grad)
        embedded = weights.embeddings.take(inputs, axis=0)
        state_mask = (inputs != END).astype(flat_grad.dtype, "C")
        outputs = np.ones((*inputs.shape, units + 1), flat_grad.dtype)
        caches = []
        for step in range(len(inputs)):
            state, cache = _forward_step(
                weights, embedded[step], state * state_mask[step]
            )
            outputs[step, :, :-1] = state.T
            caches.append(cache)

        self._predict(
            weights, outputs.reshape(-1, units + 1), targets.ravel(), gradient
        )
        grad_output = gradient.outputs.reshape(*inputs.shape, units)
        grad_state = np.zeros_like(state)
        grad_embedded = np.empty((units, *inputs.shape), flat_grad.dtype)
        for step in reversed(range(len(inputs))):
            grad_state += grad_output[step].T
            grad_gates, grad_state = _backward_step(
                weights, gradient, grad_state, *caches[step]
            )
            grad_state *= state_mask[step]
            gradient.from_input += grad_gates @ embedded[step]
            gradient.gate_bias += grad_gates.sum(axis=1, keepdims=True)
            grad_embedded[:, step] = weights.from_input.T @ grad_gates
        input_ids = inputs.ravel().astype(np.int64)
        for unit, grad_unit in enumerate(grad_embedded):
            gradient.embeddings[:, unit] = np.bincount(
                input_ids, grad_unit.ravel(), len(self._class_of)
            )
        return flat_grad / inputs.size, state

    def _named(self, vector: np.ndarray) -> SimpleNamespace:
        return named_views(self._shapes, vector)

    def _predict(
        self,
        weights: SimpleNamespace,
        outputs: np.ndarray,
        targets: np.ndarray,
        gradient: SimpleNamespace | None = None,
    ) -> np.ndarray:
        """Return the log probability of each target.

        If `gradient` is given, accumulate the output layers' gradients into it and set
        `gradient.outputs` to the gradient with respect to `outputs`.
        """
        order = np.argsort(self._class_of.take(targets), kind="stable")
        states = outputs.take(order, axis=0)
        targets = targets[order]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        classes = self._class_of.take(targets).astype(np.int64)
        grad_state = np.zeros_like(states[:, :-1]) if gradient else None

        class_softmax = _Softmax(
            weights.classes, gradient and gradient.classes, states, grad_state
        )
        for start in range(0, len(states), _STATES_AT_A_TIME):
            class_softmax.choose(
                slice(None), classes, slice(start, start + _STATES_AT_A_TIME)
            )
        token_softmax = _Softmax(
            weights.tokens, gradient and gradient.tokens, states, grad_state
        )
        indices_in_class = targets - self._class_bounds[classes]
        class_ranges = pairwise(self._class_bounds.tolist())
        for (low, high), rows in zip(
            class_ranges, pairwise(sizes_to_offsets(np.bincount(classes)).tolist())
        ):
            if high - low > 1:
                token_softmax.choose(slice(low, high), indices_in_class, slice(*rows))
        if gradient:
            gradient.outputs = grad_state.take(inverse_order, axis=0)
        return (class_softmax.log_probabilities() + token_softmax.log_probabilities())[
            inverse_order
        ]


class _Softmax:
    """A softmax output layer. If `gradient` is given, accumulates gradients into it and `grad_state`."""

    def __init__(
        self,
        weights: np.ndarray,
        gradient: np.ndarray | None,
        states: np.ndarray,
        grad_state: np.ndarray | None,
    ):
        self._weights = weights
        self._in_bits = weights / log(2)
        self._gradient = gradient
        self._states, self._by_state = states, grad_state
        self._chosen, self._totals = np.ones((2, len(states)), states.dtype)
        self._ones = np.ones(len(weights), states.dtype)
        self._columns = np.arange(len(states))
        # Hidden states lie in [-1, 1], so the weights alone determine whether `exp` could overflow.
        self._is_extreme = (
            np.abs(weights) @ np.ones_like(weights[0])
        ).max() > _SAFE_LOGIT

    def choose(self, weight_rows: slice, choices: np.ndarray, rows: slice) -> None:
        """Evaluate the softmax over `weight_rows` for the states in `rows`, with `choices` as targets."""
        weights = self._weights[weight_rows]
        states = self._states[rows]
        scores = self._in_bits[weight_rows] @ states.T
        if self._is_extreme:
            scores -= scores.max(axis=0)
        np.exp2(scores, out=scores)
        flat_scores = scores.ravel()
        target_indices = choices[rows] * len(states) + self._columns[: len(states)]
        self._chosen[rows], self._totals[rows] = (
            flat_scores[target_indices],
            self._ones[weight_rows] @ scores,
        )
        if self._gradient is not None:
            scores *= 1 / self._totals[rows]
            flat_scores[target_indices] -= 1
            self._gradient[weight_rows] += scores @ states
            self._by_state[rows] += scores.T @ weights[:, :-1]

    def log_probabilities(self) -> np.ndarray:
        return np.log(np.maximum(self._chosen / self._totals, _LEAST_PROBABILITY))


def _forward_step(
    weights: SimpleNamespace, embedded: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Return the next hidden state and the cached activations needed by `_backward_step`."""
    units = len(state)
    input_proj = weights.from_input @ embedded.T
    state_proj = weights.from_state @ state
    input_proj += weights.gate_bias
    gates = input_proj[: 2 * units]
    candidate = input_proj[2 * units :]
    gated_proj = state_proj[2 * units :]
    gates += state_proj[: 2 * units]
    sigmoid(gates, out=gates)
    update_gate = gates[:units]
    reset_gate = gates[units:]
    gated_proj *= reset_gate
    candidate += gated_proj
    np.tanh(candidate, out=candidate)
    gated_delta = state - candidate
    gated_delta *= update_gate
    return candidate + gated_delta, (
        state,
        update_gate,
        reset_gate,
        gated_proj,
        candidate,
        gated_delta,
    )


def _backward_step(
    weights: SimpleNamespace,
    gradient: SimpleNamespace,
    grad_next_state: np.ndarray,
    *cache: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss gradients with respect to one step's gate pre-activations and previous state."""
    state, update_gate, reset_gate, gated_proj, candidate, gated_delta = cache
    grad_candidate = grad_next_state * (1 - update_gate)
    grad_candidate_preact = grad_candidate * (1 - candidate * candidate)
    grad_reset_preact = grad_candidate_preact * gated_proj * (1 - reset_gate)
    grad_gates = np.concatenate(
        [grad_candidate * gated_delta, grad_reset_preact, grad_candidate_preact]
    )
    grad_state_proj = grad_gates.copy()
    grad_state_proj[2 * len(state) :] *= reset_gate
    gradient.from_state += grad_state_proj @ state.T
    return (
        grad_gates,
        grad_next_state - grad_candidate + weights.from_state.T @ grad_state_proj,
    )
