"""A small causal self-attention network over subword ids, with manual backpropagation.

The network has one layer. Its heads share the token embeddings as keys and values, and learn a
relative position bias. The output is a hierarchical softmax, first over frequency classes and then
over the subwords of one class (Goodman, 2001), which costs about sqrt(vocabulary size) per token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, prod
from types import SimpleNamespace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm.batches import lengths_to_offsets, ranges_to_indices

# Logits are base 2 and bounded by this limit, so softmax is stable without subtracting the maximum.
LOGIT_LIMIT = 110
# One hidden unit is fixed at this value, so its weights act as the output biases.
BIAS_UNIT = 8
# Tiles of this many tokens fit in a core's cache and use the fast small-matrix kernels.
TILE_TOKENS = 2048


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. Sliding windows of `window` tokens advance by `stride` tokens."""

    width: int = 16
    hidden: int = 16
    heads: int = 1
    window: int = 24
    stride: int = 16

    def __post_init__(self) -> None:
        if self.width % 2 or not 0 < self.stride <= self.window:
            raise ValueError("width must be even, and stride from 1 to window")

    @property
    def overlap(self) -> int:
        return self.window - self.stride


@dataclass(frozen=True)
class Windows:
    """Each window's `inputs`, `targets` for its last positions, and text index (`owners`)."""

    inputs: np.ndarray
    targets: np.ndarray
    owners: np.ndarray

    def batches(
        self, batch_size: int, order: np.ndarray | None = None
    ) -> Iterator[Windows]:
        arrays = (self.inputs, self.targets, self.owners)
        for batch_slice in _tile_slices(len(self.owners), batch_size):
            if order is None:
                yield Windows(*(array[batch_slice] for array in arrays))
            else:
                yield Windows(
                    *(array.take(order[batch_slice], axis=0) for array in arrays)
                )


class Network:
    """A network layout built from subword `counts`, whose last entry is the end-of-text count.

    Each observed subword gets a row, in descending frequency order. Unseen subwords share one extra
    row and split its probability. Parameters are stored in a flat vector owned by the caller.
    """

    def __init__(self, counts: np.ndarray, config: NetworkConfig):
        self.shape = config
        seen_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        self.unknown = len(seen_ids)
        self.padding = len(seen_ids) + 1
        self.row_of = np.full(len(counts), self.unknown, np.int32)
        self.row_of[seen_ids] = np.arange(len(seen_ids))
        self.unknown_share = 1 / max(len(counts) - len(seen_ids), 1)
        self.shares = np.append(counts[seen_ids], 1) / (counts.sum() + 1)
        _, classes = np.unique(
            np.floor(np.cumsum(np.sqrt(self.shares))), return_inverse=True
        )
        self.class_rows = lengths_to_offsets(np.bincount(classes))
        self.class_of = np.append(classes, classes[-1] + 1).astype(np.uint16)
        self.sizes = {
            "embedding": (len(self.shares), config.width),
            "query": (config.width, config.heads * config.width),
            "distance": (config.heads, config.window),
            "from_token": (config.width, config.hidden),
            "from_context": (config.heads * config.width, config.hidden),
            "to_class": (classes[-1] + 1, config.hidden),
            "to_subword": (len(self.shares), config.hidden),
        }
        query, head = np.divmod(np.arange(config.stride * config.heads), config.heads)
        distance = config.overlap + query - np.arange(config.window)[:, None]
        self._causal = distance >= 0
        self._bias_at = head * config.window + np.maximum(distance, 0)

    def initial_parameters(self) -> np.ndarray:
        """Initialize random weights so that the network predicts the unigram distribution."""
        n_params = sum(map(prod, self.sizes.values()))
        parameters = (
            np.random.default_rng(0).normal(0, 0.2, n_params).astype(np.float32)
        )
        weights = self._named(parameters)
        slopes = np.linspace(1, 0, self.shape.heads)
        weights.distance[:] = -np.outer(
            slopes, np.abs(np.arange(self.shape.window) - 1)
        )
        weights.to_class[:], weights.to_subword[:] = 0, 0
        class_probs = np.add.reduceat(self.shares, self.class_rows[:-1])
        weights.to_class[:, -1] = np.log2(class_probs) / BIAS_UNIT
        conditional_probs = self.shares / class_probs[self.class_of[:-1]]
        weights.to_subword[:, -1] = np.log2(conditional_probs) / BIAS_UNIT
        return self.bounded(parameters)

    def paces(self) -> np.ndarray:
        """Return learning rate multipliers, lower for parameters that every token updates."""
        lr_scales = np.ones(sum(map(prod, self.sizes.values())), np.float32)
        views = self._named(lr_scales)
        views.query[:] = views.from_token[:] = views.from_context[:] = 0.25
        views.to_class[:, -1] = views.to_subword[:, -1] = 1 / BIAS_UNIT
        return lr_scales

    def bounded(self, parameters: np.ndarray) -> np.ndarray:
        """Clip parameters in place, so that no output logit can exceed `LOGIT_LIMIT`."""
        limit = LOGIT_LIMIT / (self.shape.hidden - 1 + BIAS_UNIT)
        return parameters.clip(-limit, limit, out=parameters)

    def windows(self, ids: np.ndarray, offsets: np.ndarray) -> Windows:
        """Build sliding windows where each token, including end-of-text, is a target exactly once."""
        stride, eos = self.shape.stride, self.row_of[-1]
        lengths = np.diff(offsets)
        counts = lengths // stride + 1
        prefix_len = self.shape.overlap + 1
        text_starts = lengths_to_offsets(counts * stride + prefix_len)
        stream = np.full(text_starts[-1], self.padding, np.int32)
        stream[
            ranges_to_indices(text_starts[:-1], np.full_like(lengths, prefix_len))
        ] = eos
        stream[ranges_to_indices(text_starts[:-1] + prefix_len, lengths)] = (
            self.row_of.take(ids)
        )
        stream[text_starts[:-1] + prefix_len + lengths] = eos
        starts = (
            np.repeat(text_starts[:-1], counts)
            + ranges_to_indices(np.zeros_like(counts), counts) * stride
        )
        spans = sliding_window_view(stream, self.shape.window + 1)[starts]
        inputs = np.minimum(spans[:, :-1], self.unknown)
        return Windows(
            inputs,
            spans[:, prefix_len:].copy(),
            np.repeat(np.arange(len(counts)), counts),
        )

    def log_probabilities(self, parameters: np.ndarray, batch: Windows) -> np.ndarray:
        """Return the natural log probability of each target, or 0 for padding."""
        weights = self._named(parameters)
        order, targets = self._by_class(batch.targets)
        tiles = [state.hidden for state in self._forward(weights, batch.inputs)]
        hidden = np.concatenate(tiles).take(order, axis=0)
        probs = np.where(targets == self.unknown, self.unknown_share, 1.0)
        for name, rows, tokens, target_indices in self._choices(targets):
            exp_logits = _exp2(getattr(weights, name)[rows] @ hidden[tokens].T)
            probs[tokens] *= exp_logits.take(target_indices)
            probs[tokens] /= np.add.reduce(exp_logits)
        log_probs = np.zeros(batch.targets.size)
        log_probs[order] = np.log(probs)
        return log_probs.reshape(batch.targets.shape)

    def gradient(self, parameters: np.ndarray, batch: Windows) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood, summed over the batch."""
        gradient = np.zeros_like(parameters)
        weights = self._named(parameters)
        grads = self._named(gradient)
        states = list(self._forward(weights, batch.inputs))
        order, targets = self._by_class(batch.targets)
        hidden = np.concatenate([state.hidden for state in states]).take(order, axis=0)
        d_hidden = np.zeros((len(order) + 1, self.shape.hidden), parameters.dtype)
        for name, rows, tokens, target_indices in self._choices(targets):
            output_weights = getattr(weights, name)[rows]
            activations = hidden[tokens]
            d_logits = _exp2(output_weights @ activations.T)
            d_logits *= np.reciprocal(np.add.reduce(d_logits))
            d_logits.ravel()[target_indices] -= 1
            getattr(grads, name)[rows] += d_logits @ activations
            d_hidden[tokens] += d_logits.T @ output_weights
        inverse_order = np.full(batch.targets.size, len(order))
        inverse_order[order] = np.arange(len(order))
        for state in reversed(states):
            indices = inverse_order.reshape(batch.targets.shape)[state.tile].ravel()
            self._backward(weights, grads, state, d_hidden.take(indices, axis=0))
        gradient *= log(2)
        return gradient

    def _forward(
        self, weights: SimpleNamespace, inputs: np.ndarray
    ) -> Iterator[SimpleNamespace]:
        """Yield activations for each tile of windows. `attention` has axes (window, key, query)."""
        width = self.shape.width
        bias = np.exp2(weights.distance).take(self._bias_at) * self._causal
        for tile in _tile_slices(len(inputs), max(1, TILE_TOKENS // self.shape.stride)):
            state = SimpleNamespace(tile=tile, inputs=inputs[tile])
            state.tokens = weights.embedding.take(state.inputs, axis=0)
            state.current = state.tokens[:, self.shape.overlap :].reshape(-1, width)
            state.queries = (state.current @ weights.query).reshape(
                len(state.inputs), -1, width
            )
            scores = state.tokens @ _transpose(state.queries)
            state.attention = _exp2(
                scores.clip(-LOGIT_LIMIT / 2, LOGIT_LIMIT / 2, out=scores)
            )
            state.attention *= bias
            state.totals = state.attention.mT @ np.ones(
                (self.shape.window, width), scores.dtype
            )
            state.context = state.attention.mT @ state.tokens
            state.context /= state.totals
            hidden = state.current @ weights.from_token
            hidden += state.context.reshape(len(hidden), -1) @ weights.from_context
            state.hidden = np.tanh(hidden, out=hidden)
            state.hidden[:, -1] = BIAS_UNIT
            yield state

    def _backward(
        self,
        weights: SimpleNamespace,
        grads: SimpleNamespace,
        state: SimpleNamespace,
        d_hidden: np.ndarray,
    ) -> None:
        width = self.shape.width
        d_hidden *= 1 - np.square(state.hidden)
        d_hidden[:, -1] = 0
        grads.from_token += state.current.T @ d_hidden
        grads.from_context += state.context.reshape(len(d_hidden), -1).T @ d_hidden
        d_context = (d_hidden @ _transpose(weights.from_context)).reshape(
            state.context.shape
        )
        d_context /= state.totals
        mean = (d_context * state.context).reshape(-1, width) @ np.ones(
            width, d_hidden.dtype
        )
        d_scores = state.tokens @ _transpose(d_context)
        d_scores -= mean.reshape(len(d_scores), 1, -1).repeat(self.shape.window, axis=1)
        d_scores *= state.attention
        d_scores *= log(2)
        np.add.at(
            grads.distance.ravel(),
            self._bias_at.ravel(),
            np.add.reduce(d_scores).ravel(),
        )
        d_queries = (d_scores.mT @ state.tokens).reshape(len(d_hidden), -1)
        grads.query += state.current.T @ d_queries
        d_current = d_hidden @ _transpose(weights.from_token)
        d_current += d_queries @ _transpose(weights.query)
        d_tokens = state.attention @ d_context
        d_tokens += d_scores @ state.queries
        d_tokens[:, self.shape.overlap :] += d_current.reshape(len(d_tokens), -1, width)
        _scatter_add_rows(grads.embedding, state.inputs.ravel(), d_tokens)

    def _by_class(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat indices and values of the non-padding targets, sorted by class."""
        targets = targets.ravel()
        order = np.argsort(self.class_of.take(targets), kind="stable")
        order = order[: np.count_nonzero(targets != self.padding)]
        return order, targets.take(order)

    def _choices(
        self, targets: np.ndarray
    ) -> Iterator[tuple[str, slice, slice, np.ndarray]]:
        """Yield (weight name, row slice, token slice, flat target logit indices) per softmax."""
        classes = self.class_of.take(targets).astype(np.int64)
        positions = np.arange(len(targets))
        sizes = np.bincount(classes)
        for tile in _tile_slices(len(targets), TILE_TOKENS):
            size = tile.stop - tile.start
            yield "to_class", slice(None), tile, classes[tile] * size + positions[:size]
        offsets = lengths_to_offsets(sizes)
        indices = (
            (targets - self.class_rows[classes]) * sizes[classes]
            + positions
            - offsets[classes]
        )
        rows = self.class_rows.tolist()
        offsets = offsets.tolist()
        for class_id in np.flatnonzero(sizes).tolist():
            tokens = slice(offsets[class_id], offsets[class_id + 1])
            yield "to_subword", slice(
                rows[class_id], rows[class_id + 1]
            ), tokens, indices[tokens]

    def _named(self, vector: np.ndarray) -> SimpleNamespace:
        """Return named matrix views into a flat parameter vector."""
        matrices, start = {}, 0
        for name, shape in self.sizes.items():
            matrices[name] = vector[start : start + prod(shape)].reshape(shape)
            start += prod(shape)
        return SimpleNamespace(**matrices)


def _tile_slices(stop: int, size: int) -> Iterator[slice]:
    return (slice(start, min(start + size, stop)) for start in range(0, stop, size))


def _exp2(logits: np.ndarray) -> np.ndarray:
    return np.exp2(logits, out=logits)


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrices.mT)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply `np.add.at` to whole rows. It is fastest on flat arrays, here viewed as float pairs."""
    pairs = table.view(np.result_type(table, np.complex64))
    indices = np.arange(pairs.size).reshape(pairs.shape).take(rows, axis=0)
    np.add.at(pairs.ravel(), indices.ravel(), values.view(pairs.dtype).ravel())
