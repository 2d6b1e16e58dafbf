"""A small causal self-attention language model in NumPy, cheap enough to train on and score a whole corpus.

The model has one attention head, a residual connection and a learned relative position bias. The output layer is a
two-level hierarchical softmax (Goodman 2001; Mikolov et al. 2011): it predicts a frequency class, then a token in
that class. This gives an exact distribution over the vocabulary from a few dozen logits per token. Logits are base 2.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cardsift.llm.arrays import RaggedArray, ranges

SCORE_LIMIT = 50.0
SAFE_ODDS = (1e-30, 1e30)
LOGITS_PER_BLOCK = 1 << 16
WINDOWS_PER_BLOCK = 128
STATES_PER_BLOCK = 5000
CACHE_LINE_BYTES = 64
FIRST_BATCH_WINDOWS = 32
BATCH_WINDOWS = 2048
BATCH_GROWTH = 1.02


class ModelShape(NamedTuple):
    """Model dimensions. A window of ``context`` tokens predicts at its last ``stride`` positions; the rest overlap."""

    width: int = 16
    context: int = 32
    stride: int = 16
    classes: int = 32


class ParameterViews(NamedTuple):
    """Views into a single weight or gradient matrix. The last column of each output matrix is the bias."""

    embeddings: np.ndarray
    token_outputs: np.ndarray
    class_outputs: np.ndarray
    query: np.ndarray
    value: np.ndarray
    distance_bias: np.ndarray


class Windows(NamedTuple):
    """A batch of windows, each with ``context + 1`` tokens, a count of non-padding targets and a text index."""

    tokens: np.ndarray
    filled: np.ndarray
    text: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Windows:
        return Windows(*(field[rows] for field in self))


class AttentionBuffers(NamedTuple):
    """Preallocated buffers for attention activations, indexed by window and prediction."""

    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray

    @classmethod
    def empty(
        cls, num_windows: int, shape: ModelShape, dtype: np.dtype
    ) -> AttentionBuffers:
        width, context, stride, _ = shape
        return cls(
            *(
                _empty_aligned((num_windows, stride, size), dtype)
                for size in (width, width, context, width)
            )
        )

    def take(self, rows: slice) -> AttentionBuffers:
        return AttentionBuffers(*(buffer[rows] for buffer in self))


@dataclass(frozen=True)
class AttentionModel:
    """A single-head attention language model whose tokens are numbered by descending frequency.

    Ids not seen in training map to one out-of-vocabulary token and split its probability. The last id marks a text
    boundary: it left-pads the context and is predicted once at the end of each text.
    """

    shape: ModelShape
    token_of_id: np.ndarray
    class_bounds: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_counts(
        cls, id_counts: np.ndarray, shape: ModelShape = ModelShape(), seed: int = 0
    ) -> AttentionModel:
        """Initialize an untrained model that predicts the smoothed unigram distribution."""
        ids_by_frequency = np.argsort(-id_counts, kind="stable")
        token_of_id = np.empty(len(id_counts), np.intp)
        token_of_id[ids_by_frequency] = np.minimum(
            np.arange(len(id_counts)), np.count_nonzero(id_counts)
        )
        counts = np.bincount(token_of_id, id_counts) + 0.5
        mass = np.sqrt(counts)
        token_classes = ((np.cumsum(mass) - mass) / mass.sum() * shape.classes).astype(
            int
        )
        bounds = np.append(np.unique(token_classes, return_index=True)[1], len(counts))

        num_rows = 2 * len(counts) + len(bounds) - 1 + 2 * shape.width + shape.context
        model = cls(
            shape, token_of_id, bounds, np.zeros((num_rows, shape.width), np.float32)
        )
        params = model.parts(model.weights)
        rng = np.random.default_rng(seed)
        for param in (params.embeddings, params.query, params.value):
            param[:] = rng.normal(0, shape.width**-0.5, param.shape)
        class_counts = np.add.reduceat(counts, bounds[:-1])
        params.class_outputs[:, -1] = np.log2(class_counts / counts.sum())
        params.token_outputs[:, -1] = np.log2(
            counts / np.repeat(class_counts, np.diff(bounds))
        )
        params.distance_bias[:] = -0.5 * np.abs(np.arange(shape.context) - 1)
        return model

    def parts(self, matrix: np.ndarray) -> ParameterViews:
        vocab_size = self.class_bounds[-1]
        width = self.shape.width
        *views, bias = np.split(
            matrix,
            np.cumsum(
                [vocab_size, vocab_size, len(self.class_bounds) - 1, width, width]
            ),
        )
        return ParameterViews(*views, bias[:, 0])

    def windows(self, ids: RaggedArray) -> Windows:
        """Split texts into overlapping windows so that each id and end-of-text marker is predicted exactly once."""
        _, context, stride, _ = self.shape
        left_pad = context - stride + 1
        num_targets = ids.lengths + 1
        counts = -(-num_targets // stride)
        sizes = left_pad + counts * stride
        starts = np.cumsum(sizes) - sizes
        padded = np.full(sizes.sum() + context + 1, self.token_of_id[-1])
        run_lengths = np.column_stack(
            [np.full(len(ids), left_pad), ids.lengths, sizes - left_pad - ids.lengths]
        )
        is_text = np.repeat(
            np.tile([False, True, False], len(ids)), run_lengths.ravel()
        )
        padded[: len(is_text)][is_text] = self.token_of_id.take(ids.values)
        text_idx = np.repeat(np.arange(len(ids)), counts)
        offsets = ranges(np.zeros_like(counts), counts) * stride
        tokens = sliding_window_view(padded, context + 1)[starts[text_idx] + offsets]
        return Windows(
            tokens, np.minimum(num_targets[text_idx] - offsets, stride), text_idx
        )

    def log10_probabilities(
        self, ids: RaggedArray, batch_windows: int = BATCH_WINDOWS
    ) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text marker."""
        windows = self.windows(ids)
        totals = np.zeros(len(ids))
        for start in range(0, len(windows.text), batch_windows):
            batch = windows.take(slice(start, start + batch_windows))
            np.add.at(totals, batch.text, self.evaluate(batch))
        return totals * np.log10(2)

    def evaluate(
        self,
        windows: Windows,
        gradient: np.ndarray | None = None,
        buffers: AttentionBuffers | None = None,
    ) -> np.ndarray:
        """Return each window's log2 probability, adding the gradient of their negated sum to ``gradient`` if given.

        Attention makes many passes over its scores, so windows are processed in blocks that fit the CPU cache.
        Reductions over windows use the whole batch, so the block size does not affect rounding. The backward pass
        needs every window's activations; reuse ``buffers`` across batches to avoid reallocating memory for them.
        """
        width, context, stride, _ = self.shape
        params = self.parts(self.weights)
        num_windows = len(windows.text)
        grads = None if gradient is None else self.parts(gradient)
        buffers = buffers or AttentionBuffers.empty(
            num_windows if grads else WINDOWS_PER_BLOCK, self.shape, self.weights.dtype
        )
        distance_bias = params.distance_bias[self._distances].clip(
            -SCORE_LIMIT, SCORE_LIMIT
        )
        distance_weights = np.exp2(distance_bias) * (self._distances >= 0)
        hidden = _empty_aligned((num_windows, stride, width), self.weights.dtype)
        for block in _block_slices(num_windows, WINDOWS_PER_BLOCK):
            inputs = windows.tokens[block, :-1]
            activations = buffers.take(block if grads else slice(len(inputs)))
            self._attend(inputs, params, distance_weights, activations)
            states = np.matmul(
                _flatten_windows(activations.attended),
                params.value,
                out=_flatten_windows(hidden[block]),
            )
            states += _flatten_windows(activations.own)
            states[:, -1] = 1

        log_probs, d_hidden = self._predict(
            _flatten_windows(hidden), windows, params, grads
        )
        if grads is not None:
            d_hidden_by_window = d_hidden.reshape(hidden.shape)
            for block in _block_slices(num_windows, WINDOWS_PER_BLOCK):
                self._carry_back(
                    windows.tokens[block, :-1],
                    d_hidden_by_window[block],
                    params,
                    grads,
                    buffers.take(block),
                )
            residual, d_queries, d_scores, attended = buffers.take(slice(num_windows))
            grads.value[:] += _flatten_windows(attended).T @ d_hidden
            grads.query[:] += _flatten_windows(residual).T @ _flatten_windows(d_queries)
            grads.distance_bias[:] += np.bincount(
                self._distances.ravel() % context, d_scores.sum(axis=0).ravel()
            )
        return log_probs.reshape(num_windows, stride) @ np.ones(stride)

    def _attend(
        self,
        inputs: np.ndarray,
        params: ParameterViews,
        distance_weights: np.ndarray,
        buffers: AttentionBuffers,
    ) -> None:
        """Run the attention forward pass for a block of windows, writing the activations to ``buffers``."""
        _, context, stride, _ = self.shape
        residual, queries, attention, attended = buffers
        embeddings, embeddings_t = _lookup_embeddings(inputs, params)
        residual[:] = embeddings[:, -stride:]
        np.matmul(
            _flatten_windows(residual), params.query, out=_flatten_windows(queries)
        )
        scores = np.matmul(queries, embeddings_t, out=attention)
        np.exp2(scores.clip(-SCORE_LIMIT, SCORE_LIMIT, out=scores), out=attention)
        attention *= distance_weights
        attention *= 1 / (
            _flatten_windows(attention) @ np.ones(context, attention.dtype)
        ).reshape(-1, stride, 1)
        np.matmul(attention, embeddings, out=attended)

    def _carry_back(
        self,
        inputs: np.ndarray,
        d_hidden: np.ndarray,
        params: ParameterViews,
        grads: ParameterViews,
        buffers: AttentionBuffers,
    ) -> None:
        """Backpropagate through attention for a block of windows and accumulate the embedding gradients.

        The query and score gradients overwrite the queries and attention weights in ``buffers``.
        """
        width, _, stride, _ = self.shape
        _, queries, attention, attended = buffers
        embeddings, embeddings_t = _lookup_embeddings(inputs, params)
        d_hidden[..., -1] = 0
        d_attended = _matmul_aligned(
            _flatten_windows(d_hidden), params.value.T.copy()
        ).reshape(d_hidden.shape)
        d_embeddings = _matmul_aligned(attention.transpose(0, 2, 1), d_attended)
        d_scaled = np.multiply(d_attended, math.log(2), out=d_attended)
        d_attention = _matmul_aligned(d_scaled, embeddings_t)
        d_scaled *= attended
        d_attention -= (
            _flatten_windows(d_scaled) @ np.ones(width, d_scaled.dtype)
        ).reshape(-1, stride, 1)
        d_scores = np.multiply(d_attention, attention, out=attention)
        d_embeddings += np.matmul(
            d_scores.transpose(0, 2, 1),
            queries,
            out=embeddings_t.reshape(embeddings.shape),
        )
        d_queries = np.matmul(d_scores, embeddings, out=queries)
        d_residual = np.matmul(
            _flatten_windows(d_queries),
            params.query.T.copy(),
            out=_flatten_windows(d_scaled),
        ).reshape(d_hidden.shape)
        d_residual += d_hidden
        d_embeddings[:, -stride:] += d_residual
        np.add.at(
            _view_as_complex(grads.embeddings),
            self._pair_cells.take(inputs, axis=0).ravel(),
            _view_as_complex(d_embeddings),
        )

    def _predict(
        self,
        hidden: np.ndarray,
        windows: Windows,
        params: ParameterViews,
        grads: ParameterViews | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Apply the hierarchical softmax. Targets are sorted by class so each class needs one matrix product.

        If ``grads`` is given, ``hidden`` is overwritten with its gradient, which is also returned.
        """
        targets = windows.tokens[:, -self.shape.stride :].ravel()
        valid_idx = np.flatnonzero(
            np.arange(self.shape.stride) < windows.filled[:, None]
        )
        valid_idx = valid_idx[
            np.argsort(self._class_of.take(targets[valid_idx]), kind="stable")
        ]
        targets = targets[valid_idx]
        hidden_t = _gather_transposed(hidden, valid_idx)
        classes = self._class_of.take(targets)
        class_slices = [(slice(0, len(params.class_outputs)), slice(0, len(valid_idx)))]
        row_bounds = np.searchsorted(
            classes, np.arange(len(self.class_bounds), dtype=classes.dtype)
        )
        token_slices = zip(
            *(
                starmap(slice, pairwise(bounds.tolist()))
                for bounds in (self.class_bounds, row_bounds)
            )
        )
        d_classes, d_tokens = (
            (grads.class_outputs, grads.token_outputs) if grads else (None, None)
        )
        class_log_probs, class_mean = _softmax(
            params.class_outputs, hidden_t, classes, class_slices, d_classes
        )
        token_log_probs, token_mean = _softmax(
            params.token_outputs, hidden_t, targets, list(token_slices), d_tokens
        )
        log_probs = np.zeros(len(hidden))
        log_probs[valid_idx] = (
            class_log_probs + token_log_probs - self._log_ids_per_token.take(targets)
        )
        if not grads:
            return log_probs, None
        d_states = _empty_aligned((len(valid_idx) + 1, self.shape.width), hidden.dtype)
        d_states[-1] = 0
        combined_outputs = params.token_outputs + params.class_outputs.take(
            self._class_of, axis=0
        )
        for block in _block_slices(len(valid_idx), STATES_PER_BLOCK):
            d_states[block] = (class_mean[:, block] + token_mean[:, block]).T
            d_states[block] -= combined_outputs.take(targets[block], axis=0)
        gather_idx = np.full(len(hidden), len(valid_idx))
        gather_idx[valid_idx] = np.arange(len(valid_idx))
        return log_probs, d_states.take(gather_idx, axis=0, out=hidden, mode="clip")

    @cached_property
    def _distances(self) -> np.ndarray:
        """Distance from each query position back to each key position. Future positions are negative and masked."""
        positions = np.arange(self.shape.context)
        return positions[-self.shape.stride :, None] - positions

    @cached_property
    def _class_of(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.class_bounds) - 1, dtype=np.int16),
            np.diff(self.class_bounds),
        )

    @cached_property
    def _log_ids_per_token(self) -> np.ndarray:
        return np.log2(np.bincount(self.token_of_id)).astype(self.weights.dtype)

    @cached_property
    def _pair_cells(self) -> np.ndarray:
        return np.arange(self.class_bounds[-1] * self.shape.width // 2).reshape(
            self.class_bounds[-1], -1
        )


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that SIMD accesses do not span two cache lines."""
    buffer = np.empty(math.prod(shape) * dtype.itemsize + CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)


def _matmul_aligned(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.matmul(
        left, right, out=_empty_aligned((*left.shape[:-1], right.shape[-1]), left.dtype)
    )


def _block_slices(count: int, block_size: int) -> list[slice]:
    return [
        slice(start, min(start + block_size, count))
        for start in range(0, count, block_size)
    ]


def _flatten_windows(array: np.ndarray) -> np.ndarray:
    """Return a 2D view with one row per prediction."""
    return array.reshape(-1, array.shape[-1])


def _lookup_embeddings(
    inputs: np.ndarray, params: ParameterViews
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's embeddings and their transpose. Repeating the lookup is cheaper than caching a batch."""
    (num_windows, context), width = inputs.shape, params.embeddings.shape[1]
    embeddings, embeddings_t = _empty_aligned(
        (2, num_windows, context, width), params.embeddings.dtype
    )
    embeddings_t = embeddings_t.reshape(num_windows, width, context)
    # All tokens are in range; mode="clip" just avoids the extra copy made by the default mode.
    embeddings_t[:] = params.embeddings.take(
        inputs, axis=0, out=embeddings, mode="clip"
    ).transpose(0, 2, 1)
    return embeddings, embeddings_t


def _gather_transposed(matrix: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Gather and transpose the given rows, in blocks so that each row is read from memory only once."""
    transposed = np.empty((matrix.shape[1], len(row_idx)), matrix.dtype)
    for block in _block_slices(len(row_idx), STATES_PER_BLOCK):
        transposed[:, block] = matrix.take(row_idx[block], axis=0).T
    return transposed


def _view_as_complex(matrix: np.ndarray) -> np.ndarray:
    """View pairs of adjacent floats as complex numbers, which halves the number of scatter-add operations."""
    return matrix.reshape(-1).view(np.result_type(matrix, np.complex64))


def _logits(outputs: np.ndarray, states: np.ndarray, buffer: np.ndarray) -> np.ndarray:
    """Compute ``outputs @ states`` into ``buffer``. Large products are split in half to avoid BLAS repacking."""
    num_states = states.shape[1]
    logits = buffer[: len(outputs) * num_states].reshape(-1, num_states)
    for block in _block_slices(
        num_states,
        -(-num_states // 2) if 2 * logits.size > LOGITS_PER_BLOCK else num_states,
    ):
        np.matmul(outputs, states[:, block], out=logits[:, block])
    return logits


@np.errstate(all="ignore")
def _softmax(
    outputs: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    choices: list[tuple[slice, slice]],
    d_outputs: np.ndarray | None,
    centred: bool = False,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the log2 probability of the target for each column of ``states``.

    ``choices`` pairs each slice of candidate outputs with the slice of columns it applies to. If ``d_outputs`` is
    given, the gradient is accumulated into it and each column's expected output vector is also returned. If a
    normalizer falls outside ``SAFE_ODDS``, the call is retried with ``centred`` set, which subtracts the max logit.
    """
    needs_grad, targets, col_idx = (
        d_outputs is not None,
        targets.astype(np.intp),
        np.arange(len(targets)),
    )
    # Replace the biases with ones so that one product gives both the normalizer and the weighted sum of outputs.
    outputs_t = outputs.T.copy() if needs_grad else outputs.T[-1:].copy()
    outputs_t[-1] = 1
    sums = np.empty((len(outputs_t), len(targets)), states.dtype)
    numerators = np.empty(len(targets), states.dtype)
    normalizers = sums[-1]
    grad = np.zeros_like(outputs)
    buffer = _empty_aligned((max(LOGITS_PER_BLOCK, len(outputs)),), states.dtype)
    for output_slice, state_slice in choices:
        candidates = outputs[output_slice]
        step = max(LOGITS_PER_BLOCK // len(candidates), 1)
        for start in range(state_slice.start, state_slice.stop, step):
            size = min(step, state_slice.stop - start)
            block = slice(start, start + size)
            scores = _logits(candidates, states[:, block], buffer)
            if centred:
                scores -= scores.max(axis=0)
            np.matmul(
                outputs_t[:, output_slice],
                np.exp2(scores, out=scores),
                out=sums[:, block],
            )
            target_idx = (targets[block] - output_slice.start) * size + col_idx[:size]
            numerators[block] = target_scores = scores.take(target_idx)
            if needs_grad:
                scores.ravel()[target_idx] = target_scores - normalizers[block]
                grad[output_slice] += scores @ (states[:, block] / normalizers[block]).T
    if not (
        centred or SAFE_ODDS[0] < normalizers.min() <= normalizers.max() < SAFE_ODDS[1]
    ):
        return _softmax(outputs, states, targets, choices, d_outputs, centred=True)
    if needs_grad:
        d_outputs += grad
    log_probs = np.log2(np.maximum(numerators / normalizers, np.finfo(np.float32).tiny))
    return log_probs, (
        np.divide(sums, normalizers.copy(), out=sums) if needs_grad else None
    )


class Trainer:
    """Trains a copy of a model with RMSProp, making a single pass over the input.

    The batch size grows with each step (Smith et al. 2018), so small datasets still get many updates and large ones
    are processed efficiently.
    """

    def __init__(self, model: AttentionModel, learning_rate: float):
        self.model = replace(model, weights=model.weights.copy())
        self.tokens_seen = 0
        self._learning_rate = learning_rate
        self._batch_windows = FIRST_BATCH_WINDOWS
        self._mean_square = np.zeros_like(model.weights)
        self._room = AttentionBuffers.empty(
            BATCH_WINDOWS, model.shape, model.weights.dtype
        )
        self._steps = 0
        self._shuffler = np.random.default_rng(0)

    def learn(self, ids: RaggedArray) -> None:
        windows = self.model.windows(ids)
        remaining_idx = self._shuffler.permutation(len(windows.text))
        while len(remaining_idx):
            batch_idx, remaining_idx = np.split(remaining_idx, [self._batch_windows])
            self._batch_windows = min(
                math.ceil(self._batch_windows * BATCH_GROWTH), BATCH_WINDOWS
            )
            gradient = np.zeros_like(self.model.weights)
            self.model.evaluate(windows.take(batch_idx), gradient, self._room)
            self._steps += 1
            self._mean_square += (gradient**2 - self._mean_square) / min(
                self._steps, 50
            )
            # The large epsilon keeps the sparse gradients of rare tokens from being scaled up to full-size updates.
            self.model.weights[:] -= (
                self._learning_rate * gradient / np.sqrt(self._mean_square + 0.1)
            )
        self.tokens_seen += int(windows.filled.sum())
