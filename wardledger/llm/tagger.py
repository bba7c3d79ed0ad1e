"""A character-level BiLSTM-CRF tagger (Huang, Xu and Yu, 2015), implemented in NumPy.

The model runs on every character of a corpus, so it is small and uses piecewise linear gates, at a tenth of
the cost of a sigmoid. Arrays are time-major with the batch axis last, so each step works on contiguous rows.
"""

from typing import NamedTuple

import numpy as np

_EMBEDDING_DIM = 7
_HIDDEN_DIM = 16
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_GRADIENT_CLIP = 5.0


class Tagger(NamedTuple):
    """Model weights. `gates` and `emissions` have one matrix per direction; `transitions` is indexed by (tag, next tag).

    The gate input concatenates the symbol embedding, the hidden state and a constant 1 for the bias.
    """

    embeddings: np.ndarray
    gates: np.ndarray
    emissions: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for each window."""
        return viterbi(self._scores(symbols), self.transitions)

    def loss_and_gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Tagger"]:
        """Return the mean negative log-likelihood per window and its gradient, using backpropagation through time."""
        activations = []
        loss, d_scores, d_transitions = _crf_loss(
            self._scores(symbols, activations), self.transitions, tags
        )
        hidden = np.array(
            [_split_gates(gates)[2] * cell for _, gates, _, cell in activations]
        )
        d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_hidden = self.emissions.swapaxes(1, 2) @ d_direction_scores

        d_gates, d_inputs = np.zeros_like(self.gates), []
        d_state = np.zeros_like(activations[0][0])
        d_cell = 0
        for (state, gates, prev_cell, cell), d_output in zip(
            reversed(activations), d_hidden[::-1]
        ):
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            d_output = d_output + d_state[:, _EMBEDDING_DIM:-1]
            d_cell = (d_cell + d_output * output_gate) * (np.abs(cell) < 1)
            d_preactivation = np.concatenate(
                [
                    d_cell * (candidate - 0.5),
                    d_cell * prev_cell,
                    d_output * cell,
                    d_cell * input_gate,
                ],
                1,
            )
            d_preactivation *= (gates > 0) & (gates < 1)
            d_gates += d_preactivation @ state.swapaxes(1, 2)
            d_state = self.gates.swapaxes(1, 2) @ d_preactivation
            d_cell = d_cell * forget_gate
            d_inputs.append(d_state[:, :_EMBEDDING_DIM])

        d_inputs = np.array(d_inputs)
        d_embedded = (
            (d_inputs[::-1, 0] + d_inputs[:, 1])
            .swapaxes(0, 1)
            .reshape(_EMBEDDING_DIM, -1)
        )
        d_embeddings = np.array(
            [
                np.bincount(symbols.ravel(), row, self.embeddings.shape[1])
                for row in d_embedded
            ]
        )
        d_emissions = (d_direction_scores @ hidden.swapaxes(2, 3)).sum(axis=0)
        return loss, Tagger(
            d_embeddings, d_gates, d_emissions, d_scores.sum(axis=(0, 2)), d_transitions
        )

    def _scores(
        self, symbols: np.ndarray, activations: list | None = None
    ) -> np.ndarray:
        """Compute emission scores, running both directions together. Save each step to `activations` for training.

        Every step reuses the same buffers so that they stay in the CPU cache.
        """
        (length, batch_size), dtype = symbols.shape, self.gates.dtype
        state, gates, cell = (
            np.zeros((2, size, batch_size), dtype)
            for size in (self.gates.shape[2], 4 * _HIDDEN_DIM, _HIDDEN_DIM)
        )
        state[:, -1] = 1
        hidden, (input_gate, forget_gate, output_gate, candidate) = state[
            :, _EMBEDDING_DIM:-1
        ], _split_gates(gates)
        scores = np.tile(self.bias[:, None], (length, 1, batch_size))
        for timesteps in zip(range(length), reversed(range(length))):
            for direction, t in enumerate(timesteps):
                self.embeddings.take(
                    symbols[t],
                    axis=1,
                    out=state[direction, :_EMBEDDING_DIM],
                    mode="clip",
                )
            np.matmul(self.gates, state, out=gates).clip(0, 1, out=gates)
            if activations is not None:
                activations.append([state.copy(), gates.copy(), cell.copy()])
            candidate -= 0.5
            candidate *= input_gate
            cell *= forget_gate
            cell += candidate
            np.multiply(output_gate, cell.clip(-1, 1, out=cell), out=hidden)
            if activations is not None:
                activations[-1].append(cell.copy())
            for t, direction_scores in zip(timesteps, self.emissions @ hidden):
                scores[t] += direction_scores
        return scores


def init_tagger(
    symbol_groups: np.ndarray, tag_count: int, rng: np.random.Generator
) -> Tagger:
    """Initialize random weights, with gate biases of 0.5 and a higher forget bias to retain the cell state.

    `symbol_groups` holds a group id per symbol. Symbols in the same group start with similar embeddings.
    """
    gates = rng.normal(0, 0.08, (2, 4 * _HIDDEN_DIM, _EMBEDDING_DIM + _HIDDEN_DIM + 1))
    gates[:, :, -1] = np.repeat([0.5, 0.8, 0.5, 0.5], _HIDDEN_DIM)
    weights = (
        rng.normal(0, 1, (_EMBEDDING_DIM, len(symbol_groups)))[:, symbol_groups]
        + rng.normal(0, 0.2, (_EMBEDDING_DIM, len(symbol_groups))),
        gates,
        rng.normal(0, 0.5, (2, tag_count, _HIDDEN_DIM)),
        np.zeros(tag_count),
        2 * np.eye(tag_count),
    )
    return Tagger(*(values.astype(np.float32) for values in weights))


def fit_tagger(
    tagger: Tagger,
    symbols: np.ndarray,
    tags: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place on windows (one per column), using Adam with a learning rate that decays to zero."""
    means, variances = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(symbols.shape[1], size=_BATCH_SIZE)
        _, gradients = tagger.loss_and_gradient(
            symbols[:, batch_indices], tags[:, batch_indices]
        )
        clip_scale = _GRADIENT_CLIP / max(
            np.sqrt(sum(np.square(grad).sum() for grad in gradients)), _GRADIENT_CLIP
        )
        step_size = (
            _LEARNING_RATE
            * min(1, 2 * (steps + 1 - step) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, mean, variance in zip(tagger, gradients, means, variances):
            mean += 0.1 * (grad * clip_scale - mean)
            variance += 0.01 * (np.square(grad * clip_scale) - variance)
            weights -= step_size * mean / (np.sqrt(variance) + 1e-8)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each window, given scores of shape (time, tag, window).

    For most windows the all-zero path matches the best score, so backtracking is skipped for them.
    """
    length, _, batch_size = scores.shape
    best_scores = scores.copy()
    zero_path_score = scores[0, 0].copy()
    for t in range(1, length):
        best_scores[t] += (best_scores[t - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
        zero_path_score = scores[t, 0] + (zero_path_score + transitions[0, 0])
    tags = np.zeros((length, batch_size), np.uint8)
    tagged_windows = (best_scores[-1].max(axis=0) > zero_path_score).nonzero()[0]
    best_scores = best_scores[:, :, tagged_windows]
    transition_scores = 0
    for t in reversed(range(length)):
        tags[t, tagged_windows] = best_tags = (
            best_scores[t] + transition_scores
        ).argmax(axis=0)
        transition_scores = transitions[:, best_tags]
    return tags


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean loss and its gradients for scores and transitions, using the scaled forward-backward algorithm."""
    length, tag_count, batch_size = scores.shape
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores.astype(float))
    exp_transitions = np.exp(transitions.astype(float))
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scale = np.empty((length, 1, batch_size))
    for t in range(length):
        unnormalized = exp_scores[t] * (exp_transitions.T @ forward[t - 1] if t else 1)
        scale[t] = unnormalized.sum(axis=0)
        forward[t] = unnormalized / scale[t]
    exp_scores /= scale
    for t in range(length - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

    one_hot_tags = (tags[:, None] == np.arange(tag_count)[:, None]).astype(float)
    observed_transitions = (one_hot_tags[:-1] @ one_hot_tags[1:].swapaxes(1, 2)).sum(
        axis=0
    )
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - (one_hot_tags * scores).sum()
        - (observed_transitions * transitions).sum()
    )
    d_scores = ((forward * backward - one_hot_tags) / batch_size).astype(scores.dtype)
    return (
        loss / batch_size,
        d_scores,
        (expected_transitions - observed_transitions) / batch_size,
    )


def _split_gates(gates: np.ndarray) -> np.ndarray:
    """Split `gates` into the input, forget and output gates and the candidate values."""
    return gates.reshape(2, 4, _HIDDEN_DIM, -1).swapaxes(0, 1)
