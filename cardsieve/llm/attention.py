"""A small causal self-attention language model over subword ids.

One attention head and one feed-forward layer predict the *class* of the next subword. The subword's
probability within its class comes from corpus counts (Goodman, "Classes for fast maximum entropy training", 2001).
The product is a proper distribution over the whole vocabulary, at a thousandth of the cost of a full
softmax, which makes it feasible to train on every document. Classes are alphabetical ranges of
roughly equal frequency, so predicting a class amounts to predicting the prefix of the next subword.

With a single head, the query and key projections are fused into one matrix, and the value projection is
absorbed into the feed-forward layer.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cardsieve.llm.arrays import Ragged, expand_group_indices
from cardsieve.llm.learning import Adam, Weights, random_weights, sum_gradients_by_row

_MAX_ATTENTION_LOGIT = 30
_LN_2 = math.log(2)
_TILE_ROWS = 256


@dataclass(frozen=True)
class AttentionSettings:
    """Hyperparameters for the attention model.

    Each window predicts its last ``stride`` subwords; the first ``context - stride`` overlap the previous window.
    The ``embedded`` most frequent subwords get their own embeddings, and the rest share their class embedding.
    """

    context: int = 16
    stride: int = 12
    width: int = 16
    classes: int = 48
    embedded: int = 4096
    batch_windows: int = 512
    learning_rate: float = 0.02
    seed: int = 42

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.context:
            raise ValueError(
                "stride must be from 1 to context, so that every subword is predicted"
            )


@dataclass(frozen=True)
class AttentionModel:
    """Model weights and lookup arrays indexed by subword id. The last id is both the EOS token and left padding."""

    settings: AttentionSettings
    embedding_row: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    weights: Weights

    @classmethod
    def untrained(
        cls, counts: np.ndarray, alpha_order: np.ndarray, settings: AttentionSettings
    ) -> "AttentionModel":
        """Initialize a model to the smoothed unigram distribution of the subword ``counts``."""
        smoothed = counts + 0.5 * min(1, settings.embedded / len(counts))
        class_of = np.empty(len(counts), np.int64)
        class_of[alpha_order] = _equal_frequency_bins(
            smoothed[alpha_order], settings.classes
        )
        class_counts = np.bincount(class_of, smoothed)
        num_classes = len(class_counts)
        width = settings.width
        frequent_ids = np.argsort(-counts, kind="stable")[
            : min(settings.embedded, np.count_nonzero(counts))
        ]
        embedding_row = class_of.copy()
        embedding_row[frequent_ids] = num_classes + np.arange(len(frequent_ids))
        rng = np.random.default_rng(settings.seed)
        weights = {
            "embedding": random_weights(
                rng, 0.1, num_classes + len(frequent_ids), width
            ),
            "position": random_weights(rng, 0.3, settings.context, width),
            "query": random_weights(rng, width**-0.5, width, width),
            "from_own": random_weights(rng, width**-0.5, width, width),
            "from_context": random_weights(rng, 0.3 * width**-0.5, width, width),
            "output": np.zeros((num_classes, width), np.float32),
            "output_bias": np.log(class_counts / class_counts.sum()).astype(np.float32)[
                :, None
            ],
        }
        return cls(
            settings,
            embedding_row,
            class_of,
            np.log(smoothed / class_counts[class_of]),
            weights,
        )

    def log_probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the natural log probability of each text, including its EOS token."""
        totals = (
            texts.holding(self.log_share[texts.values]).reduced(np.add)
            + self.log_share[-1]
        )
        for text_idx, ids, mask in self.batches(texts):
            window_totals = (
                self.forward(ids)["log_class"].reshape(mask.shape) * mask
            ).sum(axis=1, dtype=np.float64)
            np.add.at(totals, text_idx, window_totals)
        return totals

    def learn(
        self,
        texts: Ragged,
        optimiser: Adam,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Train for one epoch over the shuffled windows of the texts."""
        for _, ids, mask in self.batches(texts, rng):
            gradients, rows = self.gradients(ids, mask)
            optimiser.step(gradients, learning_rate, {"embedding": rows})

    def batches(
        self, texts: Ragged, rng: np.random.Generator | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of windows as (text indices, context ids plus the next id, mask of non-padding targets)."""
        context = self.settings.context
        stride = self.settings.stride
        lengths = texts.lengths
        # Pad each text with enough EOS ids that no window spans two texts.
        padded = np.insert(
            texts.values, np.repeat(texts.offsets, context + 1), len(self.class_of) - 1
        )
        windows = np.lib.stride_tricks.sliding_window_view(padded, context + 1)
        text_indices, window_indices = expand_group_indices(lengths // stride + 1)
        order = (
            rng.permutation(len(text_indices)) if rng else np.arange(len(text_indices))
        )
        for start in range(0, len(order), self.settings.batch_windows):
            batch = order[start : start + self.settings.batch_windows]
            text_idx = text_indices[batch]
            target_start = window_indices[batch] * stride
            ids = windows[
                texts.offsets[text_idx]
                + text_idx * (context + 1)
                + target_start
                + stride
            ]
            yield text_idx, ids, np.arange(stride) <= (
                lengths[text_idx] - target_start
            )[:, None]

    def forward(self, ids: np.ndarray) -> dict[str, np.ndarray]:
        """Return the activations for a batch of windows. ``log_class`` is the log probability of each target class."""
        weights = self.weights
        context = self.settings.context
        stride = self.settings.stride
        width = self.settings.width
        rows = self.embedding_row.take(ids[:, :-1])
        inputs = weights["embedding"].take(rows, axis=0)
        inputs += weights["position"]
        query_inputs = inputs[:, -stride:].reshape(-1, width)
        queries = _tiled_matmul(query_inputs, weights["query"]).reshape(
            -1, stride, width
        )

        keys = np.ascontiguousarray(inputs.mT)
        attention = queries @ keys
        np.exp(
            attention.clip(-_MAX_ATTENTION_LOGIT, _MAX_ATTENTION_LOGIT, out=attention),
            out=attention,
        )
        attention *= np.tri(stride, context, context - stride, inputs.dtype)
        attention /= _broadcast_row_sums(attention)
        attn_output = (attention @ inputs).reshape(-1, width)

        hidden = _tiled_matmul(query_inputs, weights["from_own"])
        hidden += _tiled_matmul(attn_output, weights["from_context"])
        np.tanh(hidden, out=hidden)
        scores = _tiled_matmul(hidden, weights["output"].T / _LN_2)
        # Apply the bias as a per-class factor in the softmax denominator to avoid extra passes over the scores.
        prior = np.exp(weights["output_bias"])
        target_classes = self.class_of.take(ids[:, -stride:]).ravel()
        target_indices = np.arange(0, scores.size, len(prior)) + target_classes
        target_logits = scores.take(target_indices) * _LN_2 + weights[
            "output_bias"
        ].take(target_classes)
        normalizers = np.exp2(scores, out=scores) @ prior[:, 0]
        return {
            "rows": rows,
            "seen": inputs,
            "own": query_inputs,
            "keys": keys,
            "queries": queries,
            "attention": attention,
            "gathered": attn_output,
            "hidden": hidden,
            "odds": scores,
            "totals": normalizers,
            "prior": prior,
            "classes": target_classes,
            "truth": target_indices,
            "log_class": target_logits - np.log(normalizers),
        }

    def gradients(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean loss over targets selected by ``mask``, and the embedding rows to update."""
        weights, cache = self.weights, self.forward(ids)
        inputs, query_inputs, attention, hidden = (
            cache[name] for name in ("seen", "own", "attention", "hidden")
        )
        # The logit gradient is ``errors`` multiplied by ``prior`` per class and by ``scale`` per prediction.
        errors, prior = cache["odds"], cache["prior"]
        errors.ravel()[cache["truth"]] -= cache["totals"] / prior.take(cache["classes"])
        scale = (mask.ravel() / (int(mask.sum()) * cache["totals"]))[:, None]
        scaled = hidden * scale
        d_output = prior * _tiled_transpose_matmul(errors, scaled)
        d_output_bias = prior * (errors.T @ scale)

        d_hidden = _tiled_matmul(errors, prior * weights["output"])
        scaled *= hidden
        d_hidden *= np.subtract(scale, scaled, out=scaled)
        d_attn_output = _tiled_matmul(d_hidden, weights["from_context"].T).reshape(
            cache["queries"].shape
        )
        d_attn_logits = d_attn_output @ cache["keys"]
        d_attn_logits -= _broadcast_row_sums(d_attn_logits * attention)
        d_attn_logits *= attention
        d_queries = (d_attn_logits @ inputs).reshape(query_inputs.shape)
        d_inputs = attention.mT @ d_attn_output
        d_inputs += d_attn_logits.mT @ cache["queries"]
        d_query_inputs = _tiled_matmul(d_hidden, weights["from_own"].T)
        d_query_inputs += _tiled_matmul(d_queries, weights["query"].T)
        d_inputs[:, -self.settings.stride :] += d_query_inputs.reshape(
            d_attn_output.shape
        )

        rows, d_embedding = sum_gradients_by_row(
            cache["rows"].ravel(), d_inputs.reshape(-1, self.settings.width)
        )
        gradients = {
            "embedding": d_embedding,
            "position": d_inputs.sum(axis=0),
            "query": _tiled_transpose_matmul(query_inputs, d_queries),
            "from_own": _tiled_transpose_matmul(query_inputs, d_hidden),
            "from_context": _tiled_transpose_matmul(cache["gathered"], d_hidden),
            "output": d_output,
            "output_bias": d_output_bias,
        }
        return gradients, rows


def _tiled_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` in tiles."""
    return (_split_into_tiles(rows) @ np.ascontiguousarray(matrix)).reshape(
        len(rows), -1
    )


def _tiled_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in tiles."""
    return (_split_into_tiles(left).mT @ _split_into_tiles(right)).sum(axis=0)


def _split_into_tiles(rows: np.ndarray) -> np.ndarray:
    """Split rows into tiles small enough for BLAS to multiply without copying.

    BLAS copies large matrices first, which for narrow rows costs as much as the multiplication.
    """
    return rows.reshape(-1, math.gcd(len(rows), _TILE_ROWS), rows.shape[1])


def _broadcast_row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis and broadcast to the input shape. A matrix product is fastest for short rows."""
    length = values.shape[-1]
    return _tiled_matmul(
        values.reshape(-1, length), np.ones((length, length), values.dtype)
    ).reshape(values.shape)


def _equal_frequency_bins(counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Assign consecutive entries to at most ``max_bins`` bins with roughly equal total counts."""
    capped = np.minimum(counts, counts.sum() / max_bins)
    midpoints = (np.cumsum(capped) - capped / 2) / capped.sum()
    return np.unique((midpoints * max_bins).astype(int), return_inverse=True)[1]
