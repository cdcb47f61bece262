"""A GRU language model over symbols, with a class-factored softmax, in NumPy.

A symbol's probability is P(class) * P(symbol | class), so a prediction touches a few dozen output
rows rather than the whole vocabulary. Hidden states are stored with one column per sequence, which
keeps each gate contiguous.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from quarterbook.llm.arrays import (
    order_runs_by_length,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_offsets,
    iter_bounded_slices,
)

# End-of-document symbol. As an input, it resets the hidden state and starts the next document.
END = 0
_TOKENS_PER_SCORING_WINDOW = 1 << 14
_MOST_LANES, _LEAST_UPDATES = 512, 64


class Weights(NamedTuple):
    """Views into a flat parameter vector. The last column of an output layer is its bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray


class GRUNetwork:
    """A GRU language model, initialised to the unigram distribution given by `frequencies`."""

    def __init__(
        self, frequencies: np.ndarray, hidden: int, classes: int, seed: int = 0
    ):
        # Bin symbols by equal sqrt-frequency mass, so frequent symbols get small classes.
        mass = np.sqrt(frequencies)
        self.class_offsets = run_offsets(
            ((np.cumsum(mass) - mass) / mass.sum() * classes) // 1
        )
        self.class_of = lengths_to_run_ids(np.diff(self.class_offsets)).astype(np.int16)
        self.hidden = hidden
        vocab_size = len(frequencies)
        classes = len(self.class_offsets) - 1
        self._shapes = [
            (vocab_size, hidden),
            (3 * hidden, hidden),
            (3 * hidden, hidden),
            (3 * hidden, 1),
            (classes, hidden + 1),
            (vocab_size, hidden + 1),
        ]
        self.parameters = np.zeros(np.prod(self._shapes, axis=1).sum(), np.float32)
        weights = self.views(self.parameters)
        rng = np.random.default_rng(seed)
        for matrix in weights[:3]:
            matrix[:] = rng.normal(0, hidden**-0.5, matrix.shape)
        weights.gate_bias[:hidden] = 1
        weights.to_class[:, -1] = np.log(np.bincount(self.class_of, frequencies))
        weights.to_symbol[:, -1] = np.log(frequencies)

    def views(self, vector: np.ndarray) -> Weights:
        parts = np.split(vector, np.cumsum(np.prod(self._shapes, axis=1))[:-1])
        return Weights(*map(np.reshape, parts, self._shapes))

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log probability of each `END`-terminated document concatenated in `symbols`.

        Documents are scored as one batch, window by window, carrying hidden state across windows.
        """
        weights = self.views(self.parameters)
        inputs = np.roll(symbols, 1)
        order, active_counts = order_runs_by_length(lengths)
        starts = lengths_to_offsets(lengths)[order]
        totals = np.zeros(len(lengths))
        state = np.zeros((self.hidden, len(lengths)), self.parameters.dtype)
        for window in iter_bounded_slices(active_counts, _TOKENS_PER_SCORING_WINDOW):
            batch_sizes = active_counts[window]
            sequence_ids = concat_ranges(0, batch_sizes)
            positions = (
                starts[sequence_ids] + window.start + lengths_to_run_ids(batch_sizes)
            )
            input_projs = self._drives(weights, inputs[positions])[1]
            states = []
            for input_proj in np.split(
                input_projs, np.cumsum(batch_sizes[:-1]), axis=1
            ):
                state, _ = self._step(
                    weights, input_proj, state[:, : input_proj.shape[1]]
                )
                states.append(state)
            log_p, _ = self._predict(weights, np.hstack(states), symbols[positions])
            totals[order[: batch_sizes[0]]] += np.bincount(sequence_ids, log_p)
        return totals

    def trained_on(
        self, streams: Iterable[np.ndarray], bptt_steps: int, learning_rate: float
    ) -> tuple:
        """Run one epoch of Adam over the streams; return the new parameters and the symbol count.

        Each stream is split into a batch of sequences for truncated backpropagation through time:
        hidden state is carried between windows of `bptt_steps` symbols, but gradients are not.
        """
        parameters = self.parameters.copy()
        num_updates = 0
        num_symbols = 0
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for stream in streams:
            batch_size = int(
                np.clip(len(stream) // (bptt_steps * _LEAST_UPDATES), 1, _MOST_LANES)
            )
            shape = batch_size, -(-len(stream) // batch_size)
            inputs = np.resize(np.roll(stream, 1), shape).T
            targets = np.resize(stream, shape).T
            state = np.zeros((self.hidden, batch_size), parameters.dtype)
            for start in range(0, len(inputs), bptt_steps):
                window = (
                    inputs[start : start + bptt_steps],
                    targets[start : start + bptt_steps],
                )
                _, gradient, state = self.gradient(parameters, *window, state)
                num_updates += 1
                # The epsilon keeps unused rows from decaying into slow subnormal numbers.
                first_moment += 0.1 * (gradient + 1e-20 - first_moment)
                second_moment += 0.01 * (gradient * gradient + 1e-20 - second_moment)
                bias_correction = (1 - 0.99**num_updates) ** 0.5 / (
                    1 - 0.9**num_updates
                )
                parameters -= (
                    learning_rate
                    * bias_correction
                    * first_moment
                    / (np.sqrt(second_moment) + 0.1)
                )
            num_symbols += len(stream)
        return parameters, num_symbols

    def gradient(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed loss, its gradient and the final state for a (steps, batch) window."""
        gradient = np.zeros_like(parameters)
        weights = self.views(parameters)
        grads = self.views(gradient)
        embedded, input_projs = self._drives(weights, inputs.ravel())
        state_masks = (inputs != END).astype(parameters.dtype)
        caches = []
        states = []
        for input_proj, mask in zip(np.hsplit(input_projs, len(inputs)), state_masks):
            state, cache = self._step(weights, input_proj, state * mask)
            caches.append(cache)
            states.append(state)
        log_p, d_outputs = self._predict(
            weights, np.hstack(states), targets.ravel(), grads
        )

        d_state = 0
        d_input_projs = []
        d_outputs = np.hsplit(d_outputs, len(inputs))
        for d_output, cache, mask in zip(
            d_outputs[::-1], caches[::-1], state_masks[::-1]
        ):
            prev_state, update, reset, hidden_proj, candidate = cache
            d_state = d_state + d_output
            d_candidate = d_state * (1 - update)
            d_preactivation = d_candidate * (1 - candidate * candidate)
            d_hidden_proj = d_preactivation * reset
            d_gates = d_candidate * update * (
                prev_state - candidate
            ), d_hidden_proj * hidden_proj * (1 - reset)
            d_input_projs.append(np.concatenate([*d_gates, d_preactivation]))
            d_recurrent = np.concatenate([*d_gates, d_hidden_proj])
            grads.from_state[:] += d_recurrent @ prev_state.T
            d_state = (d_state * update + weights.from_state.T @ d_recurrent) * mask
        d_input_projs = np.hstack(d_input_projs[::-1])
        grads.from_input[:] = d_input_projs @ embedded
        grads.gate_bias[:, 0] = d_input_projs.sum(axis=1)
        for column, values in zip(
            grads.embedding.T, weights.from_input.T @ d_input_projs
        ):
            column[:] = np.bincount(inputs.ravel(), values, len(column))
        return -log_p.sum(), gradient, state

    def _drives(
        self, weights: Weights, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        embedded = weights.embedding.take(inputs, axis=0)
        return embedded, weights.from_input @ embedded.T + weights.gate_bias

    def _step(
        self, weights: Weights, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple:
        """Return the next hidden state and the activations needed for the backward pass."""
        recurrent = weights.from_state @ state
        split = 2 * self.hidden
        gates = 0.5 * np.tanh(0.5 * (input_proj[:split] + recurrent[:split])) + 0.5
        update = gates[: self.hidden]
        reset = gates[self.hidden :]
        hidden_proj = recurrent[split:]
        candidate = np.tanh(input_proj[split:] + reset * hidden_proj)
        return candidate + update * (state - candidate), (
            state,
            update,
            reset,
            hidden_proj,
            candidate,
        )

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the targets' log probabilities and, if `grads` is given, the states' gradient.

        The output layers' gradients are written to `grads` in place.
        """
        classes = self.class_of.take(targets)
        order = np.argsort(classes, kind="stable")
        inverse_order = np.empty(len(targets), np.int64)
        inverse_order[order] = np.arange(len(targets))
        classes = classes.take(order)
        targets = targets.take(order)
        features = np.ones((len(targets), self.hidden + 1), states.dtype)
        features[:, :-1] = states.take(order, axis=1).T

        log_p, d_features = _softmax(
            weights.to_class, features, classes, grads and grads.to_class
        )
        bounds = run_offsets(classes)
        for group in map(slice, bounds[:-1], bounds[1:]):
            rows = slice(*self.class_offsets[classes[group.start] :][:2])
            symbol_log_p, d_group_features = _softmax(
                weights.to_symbol[rows],
                features[group],
                targets[group] - rows.start,
                grads and grads.to_symbol[rows],
            )
            log_p[group] += symbol_log_p
            if grads:
                d_features[group] += d_group_features
        return (
            log_p.take(inverse_order),
            grads and d_features.take(inverse_order, axis=0)[:, :-1].T.copy(),
        )


def _softmax(
    layer: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
    d_layer: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    scores = layer @ features.T
    target_indices = (targets, np.arange(len(targets)))
    scores -= scores.max(axis=0)
    target_logits = scores[target_indices]
    sum_exp = np.exp(scores, out=scores).sum(axis=0)
    if d_layer is None:
        return target_logits - np.log(sum_exp), None
    scores *= 1 / sum_exp
    scores[target_indices] -= 1
    d_layer[:] = scores @ features
    return target_logits - np.log(sum_exp), scores.T @ layer
