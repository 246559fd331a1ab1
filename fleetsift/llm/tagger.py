"""A character-level bidirectional LSTM with a CRF output layer (Lample et al., 2016), in NumPy.

Each character gets one tag: 0 outside any span, otherwise the ID of the span type. Arrays use their last axis as
the batch dimension, so each time step is a single matrix product over all windows in the batch.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from fleetsift.llm.arrays import lengths_to_offsets, concat_ranges, run_starts

_EMBEDDING, _HIDDEN = 8, 8

# The vocabulary is the ASCII codes, one symbol for all non-ASCII characters, and one for padding.
_OTHER, PADDING = 128, 129
# Characters in the same class share part of their embedding, so a few examples generalize to all digits or letters.
_CHAR_CLASSES = np.array(
    [
        ord("0" if c.isdigit() else "a" if c.isalpha() else " " if c.isspace() else c)
        for c in map(chr, range(128))
    ]
    + [ord("a"), PADDING]
)

# Each window scores only its core; the overlap with adjacent windows provides context on both sides.
_CORE, _OVERLAP = 448, 32
_WINDOW_BATCH_SIZE = 512
_MAX_TRANSITION_SCORE = 1.0


def encode_symbols(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), _OTHER
    ).astype(np.uint8)


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF sequence tagger.

    `gates` holds each direction's input, forget, output and candidate weights over (embedding, hidden state, 1).
    """

    characters: np.ndarray
    types: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sample_batch: Callable[[np.random.Generator], tuple[np.ndarray, np.ndarray]],
        tags: int,
        steps: int,
    ) -> "Tagger":
        """Train with Adam on batches of symbols and tags, both shaped (characters, windows)."""
        rng = np.random.default_rng(0)

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return (scale * rng.standard_normal(shape)).astype(np.float32)

        model = cls(
            characters=init_weights(0, PADDING + 1, _EMBEDDING),
            types=init_weights(0.5, PADDING + 1, _EMBEDDING),
            gates=init_weights(0.3, 2, 4 * _HIDDEN, _EMBEDDING + _HIDDEN + 1),
            readout=init_weights(0.3, 2, tags, _HIDDEN),
            bias=init_weights(0, tags, 1),
            transitions=init_weights(0, tags, tags),
        )
        model.gates[:, _HIDDEN : 2 * _HIDDEN, -1] = 1
        params = list(vars(model).values())
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, steps + 1):
            step_size = (
                0.04
                * min(1.0, 2.05 - 2 * step / steps)
                * (1 - 0.98**step) ** 0.5
                / (1 - 0.9**step)
            )
            _, gradients = model.loss_and_gradients(*sample_batch(rng))
            for param, m, v, gradient in zip(
                params, first_moments, second_moments, gradients
            ):
                m += 0.1 * (gradient - m)
                v += 0.02 * (gradient**2 - v)
                param -= (
                    step_size
                    * (0.1 if param is model.characters else 1)
                    * m
                    / (np.sqrt(v) + 1e-8)
                )
            np.clip(
                model.transitions,
                -_MAX_TRANSITION_SCORE,
                _MAX_TRANSITION_SCORE,
                out=model.transitions,
            )
        return model

    def tag(self, texts: Sequence[str]) -> list[list[tuple[int, int, int]]]:
        """Return each text's spans as (tag, start, end), decoded from the Viterbi path over the full text."""
        # A padding symbol after each text prevents spans from crossing text boundaries.
        offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        symbols = encode_symbols(" ".join([*texts, ""]))
        symbols[offsets[1:] - 1] = PADDING
        scores = self._stitched_scores(symbols, offsets)
        scores[0, offsets[1:] - 1] = np.inf
        path = self.best_path(scores)
        bounds = np.append(run_starts(path), len(path))
        spans = [[] for _ in texts]
        for run in np.flatnonzero(path[bounds[:-1]]):
            text_idx = np.searchsorted(offsets, bounds[run], "right") - 1
            spans[text_idx].append(
                (
                    int(path[bounds[run]]),
                    *(bounds[run : run + 2] - offsets[text_idx]).tolist(),
                )
            )
        return spans

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """Return the exact Viterbi path for scores shaped (tags, characters), assuming tag 0 before and after.

        Wherever tag 0 leads by more than the maximum transition gain, every optimal path uses it. The segments
        between those positions are independent, so they are decoded as one batch, sorted by descending length.
        """
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        is_ambiguous = (scores[1:] + max_gain[1:, None] >= scores[0]).any(axis=0)
        starts, ends = (
            np.flatnonzero(np.diff(is_ambiguous, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        order = np.argsort(starts - ends)
        starts, lengths = starts[order], (ends - starts)[order]
        active_counts = np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0))
        ).tolist()
        best_scores = np.full((len(starts), len(transitions)), -np.inf)
        best_scores[:, 0] = 0
        backpointers = []
        for step, num_active in enumerate(active_counts):
            candidate_scores = best_scores[:num_active, :, None] + transitions
            backpointers.append(candidate_scores.argmax(axis=1).astype(np.int8))
            best_scores[:num_active] = (
                candidate_scores.max(axis=1) + scores[:, starts[:num_active] + step].T
            )
        path = np.zeros(scores.shape[1], np.int8)
        tags = (best_scores + transitions[:, 0]).argmax(axis=1)
        for step, num_active in reversed(list(enumerate(active_counts))):
            path[starts[:num_active] + step] = tags[:num_active]
            tags[:num_active] = backpointers[step][
                np.arange(num_active), tags[:num_active]
            ]
        return path

    def _stitched_scores(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the network over overlapping windows of each text and concatenate the scores of their cores."""
        window_counts = -(-np.diff(offsets) // _CORE)
        text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        core_starts = _CORE * concat_ranges(np.zeros_like(window_counts), window_counts)
        remaining = np.diff(offsets)[text_idx] - core_starts
        positions = np.arange(-_OVERLAP, _CORE + _OVERLAP)
        views = np.lib.stride_tricks.sliding_window_view(
            np.pad(symbols, (_OVERLAP, len(positions))), len(positions)
        )
        batch_scores = []
        for batch_start in range(0, len(text_idx), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            in_text = (positions >= -core_starts[batch, None]) & (
                positions < remaining[batch, None]
            )
            windows = np.where(
                in_text,
                views[offsets[text_idx[batch]] + core_starts[batch]],
                np.uint8(PADDING),
            )
            scores = self._read_out(
                state for *_, state in self._steps(np.ascontiguousarray(windows.T))
            )
            in_core = in_text[:, _OVERLAP:-_OVERLAP]
            batch_scores.append(
                [
                    tag_scores.T[in_core]
                    for tag_scores in scores[_OVERLAP:-_OVERLAP].swapaxes(0, 1)
                ]
            )
        return np.block(list(map(list, zip(*batch_scores))))

    def _steps(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's inputs, gate activations, mask, cell, tanh(cell) and hidden state for both
        directions. Padding resets the cell state."""
        embeddings = np.ascontiguousarray(
            (self.characters + self.types[_CHAR_CLASSES]).T
        )
        bidirectional_symbols = np.stack([symbols, symbols[::-1]], axis=1)
        masks = (bidirectional_symbols != PADDING).astype(np.float32)[:, :, None]
        # sigmoid(x) = (tanh(x / 2) + 1) / 2, so a single tanh call computes all four gates.
        gate_weights = (
            self.gates
            * np.repeat(np.float32([0.5, 1]), [3 * _HIDDEN, _HIDDEN])[:, None]
        )
        cell = state = np.zeros((2, _HIDDEN, symbols.shape[1]), np.float32)
        for step_symbols, mask in zip(bidirectional_symbols, masks):
            inputs = np.empty((2, gate_weights.shape[2], symbols.shape[1]), np.float32)
            for direction in (0, 1):
                embeddings.take(
                    step_symbols[direction],
                    axis=1,
                    out=inputs[direction, :_EMBEDDING],
                    mode="clip",
                )
            inputs[:, _EMBEDDING:-1], inputs[:, -1] = state, 1
            gates = gate_weights @ inputs
            np.tanh(gates, out=gates)
            gates[:, : 3 * _HIDDEN] += 1
            gates[:, : 3 * _HIDDEN] *= 0.5
            i_gate, f_gate, o_gate, candidate = gates = gates.reshape(
                2, 4, _HIDDEN, -1
            ).swapaxes(0, 1)
            cell = (f_gate * cell + i_gate * candidate) * mask
            c_tanh = np.tanh(cell)
            state = o_gate * c_tanh
            yield inputs, gates, mask, cell, c_tanh, state

    def _read_out(self, states: Iterator[np.ndarray]) -> np.ndarray:
        direction_scores = np.stack([self.readout @ state for state in states])
        return direction_scores[:, 0] + direction_scores[::-1, 1] + self.bias

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Compute the mean loss per window and each parameter's gradient by backpropagation through time."""
        inputs, gates, masks, cells, c_tanh, states = map(
            np.stack, zip(*self._steps(symbols))
        )
        loss, d_scores, d_transitions = _tagging_loss(
            self._read_out(states), tags, self.transitions
        )
        d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_states = self.readout.swapaxes(1, 2) @ d_direction_scores

        i_gate, f_gate, o_gate, candidate = gates.swapaxes(0, 1)
        c_prev = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        partials = [
            candidate * i_gate * (1 - i_gate),
            c_prev * f_gate * (1 - f_gate),
            c_tanh * o_gate * (1 - o_gate),
        ]
        d_gates = np.stack([*partials, i_gate * (1 - candidate**2)], axis=2)
        d_state_d_cell = o_gate * (1 - c_tanh**2)
        transposed_weights = self.gates.swapaxes(1, 2)
        d_inputs = np.empty_like(inputs)
        d_cell = 0
        d_state = 0
        for step in reversed(range(len(symbols))):
            d_state = d_state + d_states[step]
            d_cell = (d_cell + d_state * d_state_d_cell[step]) * masks[step]
            d_gates[step] *= np.stack([d_cell, d_cell, d_state, d_cell], axis=1)
            d_inputs[step] = transposed_weights @ d_gates[step].reshape(
                2, 4 * _HIDDEN, -1
            )
            d_cell = d_cell * f_gate[step]
            d_state = d_inputs[step, :, _EMBEDDING:-1]

        d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1])[:, :_EMBEDDING].swapaxes(0, 1)
        d_chars = np.stack(
            [
                np.bincount(symbols.ravel(), grad.ravel(), PADDING + 1)
                for grad in d_embedded
            ],
            axis=1,
        )
        d_types = np.zeros_like(d_chars)
        np.add.at(d_types, _CHAR_CLASSES, d_chars)
        d_weights = (
            d_gates.reshape(len(symbols), 2, 4 * _HIDDEN, -1) @ inputs.swapaxes(2, 3)
        ).sum(axis=0)
        d_readout = (d_direction_scores @ states.swapaxes(2, 3)).sum(axis=0)
        return loss, [
            d_chars,
            d_types,
            d_weights,
            d_readout,
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]


def _tagging_loss(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF negative log-likelihood (forward-backward) plus per-character cross-entropy, with gradients.

    The cross-entropy term makes the emission scores confident on ordinary text, leaving few ambiguous positions for
    Viterbi decoding.
    """
    one_hot = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        scores.dtype
    )
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    norms = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        norms[step] = forward[step].sum(axis=0)
        forward[step] /= norms[step]
    weighted_backward = exp_scores / norms
    for step in reversed(range(1, len(exp_scores))):
        weighted_backward[step] *= backward[step]
        backward[step - 1] = exp_transitions @ weighted_backward[step]
    observed = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    expected = exp_transitions * (
        forward[:-1] @ weighted_backward[1:].swapaxes(1, 2)
    ).sum(axis=0)
    softmax_norms = exp_scores.sum(axis=1, keepdims=True)
    n = tags.shape[1]
    loss = (
        np.log(norms).sum()
        + np.log(softmax_norms).sum()
        - 2 * (scores * one_hot).sum()
        - (transitions * observed).sum()
    )
    return (
        loss / n,
        (forward * backward + exp_scores / softmax_norms - 2 * one_hot) / n,
        (expected - observed) / n,
    )
