"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Sequences are batched and processed one window of time steps at a time. The hidden state carries
over between windows and is reset at the start of each sequence, while gradients stop at window
boundaries (truncated BPTT). A token's probability is P(class) * P(token | class), so a step costs
about 2 * sqrt(V) rather than V for a vocabulary of size V.
"""

import heapq
from typing import NamedTuple

import numpy as np

from cabstand.llm.arrays import Ragged, lengths_to_offsets, find_runs

# End-of-sequence token. As an input, it also marks the start of the next sequence.
END_TOKEN = 0

_BPTT_STEPS = 16
_MAX_BATCH_SIZE = 512
# The batch size only grows while a call to train still takes at least this many optimizer steps.
_MIN_STEPS = 96


class Weights(NamedTuple):
    """Views into a flat parameter vector.

    Gates are ordered reset, update, candidate. The last column of each output matrix is its bias.
    """

    embeddings: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    classes: np.ndarray
    tokens: np.ndarray


class _ForwardCache(NamedTuple):
    """One window's activations, cached for the backward pass as steps x features x batch."""

    embedded: np.ndarray
    continues: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class Network:
    """GRU architecture for a vocabulary with the given token counts; parameters are passed in.

    Token ids should be assigned by descending count. Each class is then a contiguous id range with
    an equal share of the square-rooted counts, so frequent tokens fall into small classes.
    """

    def __init__(
        self, counts: np.ndarray, hidden_size: int, embedding_size: int
    ) -> None:
        self._counts = counts + 1.0
        self._size = hidden_size
        sqrt_counts = np.sqrt(self._counts)
        n_classes = max(1, round(len(counts) ** 0.5 / 2))
        class_starts, class_sizes = find_runs(
            np.floor(
                (np.cumsum(sqrt_counts) - sqrt_counts) / sqrt_counts.sum() * n_classes
            )
        )
        self._class_borders = lengths_to_offsets(class_sizes)
        self._class_of = np.repeat(
            np.arange(len(class_starts), dtype=np.int16), class_sizes
        )
        self._shapes = [
            (len(counts), embedding_size),
            (3 * hidden_size, embedding_size),
            (3 * hidden_size, hidden_size),
            (3 * hidden_size, 1),
            (len(class_starts), hidden_size + 1),
            (len(counts), hidden_size + 1),
        ]
        self._borders = lengths_to_offsets(
            [rows * columns for rows, columns in self._shapes]
        )

    def weights(self, parameters: np.ndarray) -> Weights:
        parts = np.split(parameters, self._borders[1:-1])
        return Weights(*map(np.reshape, parts, self._shapes))

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Initialize parameters to a unigram model, with update gates biased toward long memory."""
        parameters = np.zeros(self._borders[-1], np.float32)
        weights = self.weights(parameters)
        rng = np.random.default_rng(seed)
        weights.embeddings[:] = rng.normal(0, 0.1, weights.embeddings.shape)
        for matrix in (weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, 0.5 * matrix.shape[1] ** -0.5, matrix.shape)
        weights.gate_bias[self._size : 2 * self._size, 0] = np.linspace(
            -1, 3, self._size
        )
        class_counts = np.bincount(self._class_of, self._counts)
        weights.classes[:, -1] = np.log(class_counts / class_counts.sum())
        weights.tokens[:, -1] = np.log(self._counts / class_counts[self._class_of])
        return parameters

    def log_likelihoods(self, parameters: np.ndarray, sequences: Ragged) -> np.ndarray:
        """Return the natural log-likelihood of each sequence, which must end in ``END_TOKEN``."""
        weights = self.weights(parameters)
        targets, seq_ids = _pack_sequences(sequences)
        inputs = np.vstack([np.full_like(targets[:1], END_TOKEN), targets[:-1]])
        state = np.zeros((self._size, targets.shape[1]), parameters.dtype)
        log_probs = np.empty(targets.shape, parameters.dtype)
        for start in range(0, len(targets), _BPTT_STEPS):
            window = slice(start, start + _BPTT_STEPS)
            states = self._forward(weights, inputs[window], state).after
            log_probs[window].flat = self._output(weights, states, targets[window])[0]
            state = states[-1]
        return np.bincount(seq_ids.ravel(), log_probs.ravel(), len(sequences) + 1)[:-1]

    def train(
        self,
        parameters: np.ndarray,
        grad_sq_sum: np.ndarray,
        tokens: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Update ``parameters`` in place with one AdaGrad pass over concatenated sequences.

        ``grad_sq_sum`` accumulates the squared gradients and is also updated in place.
        """
        batch_size = int(
            np.clip(len(tokens) // (_BPTT_STEPS * _MIN_STEPS), 1, _MAX_BATCH_SIZE)
        )
        # Pad the last batch slot by wrapping around to the start of the token stream.
        shape = (batch_size, -(-len(tokens) // batch_size))
        inputs, targets = (
            np.resize(s, shape).T.copy() for s in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((self._size, batch_size), parameters.dtype)
        for start in range(0, len(targets), _BPTT_STEPS):
            window = slice(start, start + _BPTT_STEPS)
            gradient, state = self.gradient(
                parameters, inputs[window], targets[window], state
            )
            grad_sq_sum += gradient * gradient
            gradient *= learning_rate
            gradient /= np.sqrt(grad_sq_sum)
            parameters -= gradient

    def gradient(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's negative log-likelihood and its final hidden state."""
        gradient = np.zeros_like(parameters)
        weights = self.weights(parameters)
        grads = self.weights(gradient)
        cache = self._forward(weights, inputs, state)
        _, state_grads = self._output(weights, cache.after, targets, grads)
        self._backward(weights, cache, inputs, state_grads, grads)
        return gradient, cache.after[-1]

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        hidden_size = self._size
        embedded = weights.embeddings.take(inputs, axis=0)
        gates = weights.from_input @ embedded.transpose(0, 2, 1)
        gates += weights.gate_bias
        state_mask = (inputs != END_TOKEN).astype(state.dtype)
        prev_states, gated_projs, states = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )
        for step, gate in enumerate(gates):
            prev_state = np.multiply(state, state_mask[step], out=prev_states[step])
            state_proj = weights.from_state @ prev_state
            sigmoid_gates = gate[: 2 * hidden_size]
            candidate = gate[2 * hidden_size :]
            sigmoid_gates += state_proj[: 2 * hidden_size]
            _sigmoid_in_place(sigmoid_gates)
            candidate += np.multiply(
                sigmoid_gates[:hidden_size],
                state_proj[2 * hidden_size :],
                out=gated_projs[step],
            )
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=states[step])
            state *= sigmoid_gates[hidden_size:]
            state += candidate
        return _ForwardCache(
            embedded, state_mask, prev_states, gated_projs, gates, states
        )

    def _backward(
        self,
        weights: Weights,
        cache: _ForwardCache,
        inputs: np.ndarray,
        state_grads: np.ndarray,
        grads: Weights,
    ) -> None:
        hidden_size = self._size
        gate_grads = np.empty_like(cache.gates)
        d_prev_state = 0
        for step in reversed(range(len(inputs))):
            reset, update, candidate = cache.gates[step].reshape(3, hidden_size, -1)
            d_gates = gate_grads[step]
            d_reset, d_update, d_candidate = d_gates.reshape(3, hidden_size, -1)
            d_state = state_grads[step] + d_prev_state
            d_prev_state = d_state * update
            d_state -= d_prev_state
            np.multiply(d_state, cache.after[step] - candidate, out=d_update)
            d_state *= 1 - candidate * candidate
            np.multiply(d_state, reset, out=d_candidate)
            np.multiply(d_state - d_candidate, cache.recalled[step], out=d_reset)
            # Here d_candidate is still scaled by the reset gate, as the recurrent path requires.
            grads.from_state[:] += d_gates @ cache.before[step].T
            d_prev_state += weights.from_state.T @ d_gates
            d_prev_state *= cache.continues[step]
            d_candidate[:] = d_state
        grads.gate_bias[:, 0] = gate_grads.sum(axis=0).sum(axis=1)
        grads.from_input[:] = (gate_grads @ cache.embedded).sum(axis=0)
        d_embedded = (weights.from_input.T @ gate_grads).transpose(1, 0, 2)
        tokens = inputs.ravel().astype(np.intp)
        for column, values in zip(grads.embeddings.T, d_embedded, strict=True):
            column[:] = np.bincount(tokens, values.ravel(), len(column))

    def _output(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log-probabilities and, if ``grads`` is given, the state gradients.

        Output layer gradients are accumulated into ``grads``.
        """
        (n_steps, hidden_size, batch_size), targets = states.shape, targets.ravel()
        # Sort by class so that each class's rows are contiguous.
        order = np.argsort(self._class_of[targets], kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        targets, classes = targets[order], self._class_of[targets[order]]
        features = np.ones((n_steps, batch_size, hidden_size + 1), states.dtype)
        features[:, :, :hidden_size] = states.transpose(0, 2, 1)
        features = features.reshape(-1, hidden_size + 1).take(order, axis=0)

        feature_grads = np.zeros_like(features) if grads else None
        log_probs = _softmax(
            weights.classes, features, classes, grads and (grads.classes, feature_grads)
        )
        for start, n_rows in zip(*find_runs(classes), strict=True):
            rows = slice(start, start + n_rows)
            class_tokens = slice(
                *self._class_borders[classes[start] : classes[start] + 2]
            )
            grad_views = grads and (grads.tokens[class_tokens], feature_grads[rows])
            labels = targets[rows] - class_tokens.start
            log_probs[rows] += _softmax(
                weights.tokens[class_tokens], features[rows], labels, grad_views
            )
        if not grads:
            return log_probs[inverse_order], None
        feature_grads = feature_grads.take(inverse_order, axis=0).reshape(
            n_steps, batch_size, -1
        )
        return (
            log_probs[inverse_order],
            feature_grads[:, :, :hidden_size].transpose(0, 2, 1).copy(),
        )


def _softmax(
    weights: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    grads: tuple[np.ndarray, np.ndarray] | None,
) -> np.ndarray:
    """Return the log-probability of each row's label.

    If ``grads`` is given, the weight and feature gradients are accumulated into it.
    """
    logits = weights @ features.T
    logits -= logits.max(axis=0)
    label_indices = labels.astype(np.intp) * len(features) + np.arange(len(features))
    label_logits = logits.take(label_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if grads:
        weight_grads, feature_grads = grads
        logits *= 1 / sum_exp
        logits.ravel()[label_indices] -= 1
        weight_grads += logits @ features
        feature_grads += logits.T @ weights
    return label_logits - np.log(sum_exp)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _pack_sequences(sequences: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Pack sequences into steps x batch arrays of tokens and sequence ids.

    Sequences are assigned greedily, longest first, to the batch slot with the fewest tokens.
    Padding has the sequence id ``len(sequences)``.
    """
    lengths = sequences.lengths
    batch_size = int(np.clip(lengths.sum() // lengths.max(), 1, _MAX_BATCH_SIZE))
    slot_heap = [(0, slot) for slot in range(batch_size)]
    assignments = []
    for seq_id in np.argsort(-lengths, kind="stable").tolist():
        start, slot = slot_heap[0]
        end = start + int(lengths[seq_id])
        heapq.heapreplace(slot_heap, (end, slot))
        assignments.append((seq_id, slot, slice(start, end)))
    shape = (batch_size, max(slot_heap)[0])
    tokens = np.full(shape, END_TOKEN, np.int32)
    seq_ids = np.full(shape, len(sequences), np.int32)
    for seq_id, slot, steps in assignments:
        tokens[slot, steps], seq_ids[slot, steps] = sequences[seq_id], seq_id
    return tokens.T.copy(), seq_ids.T.copy()
