"""The toxicity classifier: word embeddings, sliding windows and training.

Each word is represented by its own embedding concatenated with the sum of its character n-gram
embeddings, so the model generalizes to unseen forms of a known stem. A text's score is its maximum window score.

Labels apply to whole documents, in which only a few words may matter. Training therefore alternates between
finding each document's top-scoring window and fitting on those windows (multiple-instance learning).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsieve.llm import recurrent
from cardsieve.llm.arrays import Ragged, expand_group_indices, split_words
from cardsieve.llm.learning import (
    Adam,
    Weights,
    random_weights,
    sigmoid,
    sum_gradients_by_row,
)

_GRAM_BYTES = (3, 4, 5)
_WINDOW_BATCH_SIZE = 384
_WORD_BATCH_SIZE = 16_384

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"

# A feature's counts are smoothed towards the overall toxic fraction with this pseudocount, and the resulting
# log odds must exceed the margin. Spurious associations are therefore initialized to zero.
_SMOOTHING_PSEUDOCOUNT = 12
_SIGNIFICANCE_MARGIN = 1.0

# With fewer toxic examples than this, the embedding learning rate is scaled down to avoid overfitting to rare words.
_MIN_EXAMPLES_FOR_FULL_LR = 400
_EMBEDDING_NOISE = 0.02


@dataclass(frozen=True)
class NetworkSettings:
    """Network and training hyperparameters. The two vocabulary limits bound the model size."""

    window_words: int = 256
    stride_words: int = 224
    embedding_size: int = 6
    units: int = 8
    max_words: int = 50_000
    max_grams: int = 100_000
    rounds: int = 4
    steps_per_round: int = 60
    batch_windows: int = 48
    learning_rate: float = 0.02
    embedding_rate: float = 0.003
    seed: int = 42

    def __post_init__(self) -> None:
        if not 1 <= self.stride_words <= self.window_words:
            raise ValueError(
                "stride_words must be from 1 to window_words, so that every word is read"
            )


@dataclass(frozen=True)
class Windows:
    """Overlapping sliding windows that cover every word in a batch of texts."""

    vocabulary: pa.Array
    words: Ragged
    starts: Ragged
    stops: np.ndarray
    width: int

    @classmethod
    def of(cls, texts: pa.Array, settings: NetworkSettings) -> "Windows":
        content = Ragged.of_bytes(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
            )
        )
        vocabulary, words = split_words(content, _IS_WORD_BYTE[content.values])
        width = settings.window_words
        stride = settings.stride_words
        last_start = np.maximum(words.lengths - width, 0)
        counts = np.where(words.lengths > 0, -(-last_start // stride) + 1, 0)
        text_idx, window_idx = expand_group_indices(counts)
        starts = words.offsets[text_idx] + np.minimum(
            window_idx * stride, last_start[text_idx]
        )
        return cls(
            vocabulary,
            words,
            Ragged.of_lengths(starts, counts),
            words.offsets[text_idx + 1],
            width,
        )

    def select(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return vocabulary indices and a mask that is False for padding, both indexed by (position, window)."""
        positions = self.starts.values[indices] + np.arange(self.width)[:, None]
        return (
            self.words.values.take(positions, mode="clip"),
            positions < self.stops[indices],
        )


@dataclass(frozen=True)
class ToxicityModel:
    settings: NetworkSettings
    words: pa.Array
    grams: pa.Array
    embeddings: Weights
    network: Weights

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxicity probability and its top window's word offset. Both are 0 if it has no words."""
        windows = Windows.of(texts, self.settings)
        logits = self.logits(windows, self.inputs(windows.vocabulary))
        top_windows = _top_scoring_windows(windows, logits)
        has_words = windows.words.lengths > 0
        scores = np.zeros(len(texts))
        window_starts = np.zeros(len(texts), np.int64)
        scores[has_words] = sigmoid(logits[top_windows].astype(np.float64))
        window_starts[has_words] = (
            windows.starts.values[top_windows] - windows.words.offsets[:-1][has_words]
        )
        return scores, window_starts

    def inputs(self, vocabulary: pa.Array) -> dict[str, Ragged]:
        """Return, for each embedding table, the row indices to sum for each word."""
        word_rows = Ragged.of_lengths(
            np.arange(len(vocabulary)), np.ones(len(vocabulary), np.int64)
        )
        ngram_batches = (
            _char_ngrams(vocabulary[batch])
            for batch in _batch_slices(len(vocabulary), _WORD_BATCH_SIZE)
        )
        return {
            "word": _drop_out_of_vocabulary(
                word_rows, pc.index_in(vocabulary, self.words)
            ),
            "gram": Ragged.stacked(
                [
                    _drop_out_of_vocabulary(
                        ngrams, pc.index_in(ngrams.values, self.grams)
                    )
                    for ngrams in ngram_batches
                ]
            ),
        }

    def vectors(self, inputs: dict[str, Ragged]) -> np.ndarray:
        embedded = (
            rows.holding(self.embeddings[table].take(rows.values, axis=0))
            for table, rows in inputs.items()
        )
        return np.hstack([rows.reduced(np.add) for rows in embedded])

    def logits(self, windows: Windows, inputs: dict[str, Ragged]) -> np.ndarray:
        """Return the log odds of every window."""
        vocab_ids = np.arange(len(windows.vocabulary))
        input_batches = (
            _select_word_inputs(inputs, vocab_ids[batch])
            for batch in _batch_slices(len(vocab_ids), _WORD_BATCH_SIZE)
        )
        vectors = np.vstack(
            [self.vectors(batch_inputs) for batch_inputs in input_batches]
        )
        logits = np.empty(len(windows.stops), np.float32)
        for batch in _batch_slices(len(logits), _WINDOW_BATCH_SIZE):
            word_ids, mask = windows.select(batch)
            embedded = vectors.take(word_ids, axis=0)
            embedded[~mask] = 0
            logits[batch] = recurrent.forward(self.network, embedded, mask).logits
        return logits


def fit(
    texts: pa.Array, toxic: np.ndarray, toxic_fraction: float, settings: NetworkSettings
) -> ToxicityModel:
    """Train a model on labelled texts. ``toxic_fraction`` is the toxic class prior in the source population."""
    rng = np.random.default_rng(settings.seed)
    windows = Windows.of(texts, settings)
    model = _init_model(rng, windows, toxic, settings)
    toxic = toxic[windows.words.lengths > 0]
    if toxic.all() or not toxic.any():
        prior = np.clip(toxic_fraction, 1e-6, 1 - 1e-6)
        model.network["output"][:] = 0
        model.network["output_bias"][:] = np.log(prior / (1 - prior))
        return model

    inputs = model.inputs(windows.vocabulary)
    clean_windows = np.flatnonzero(
        ~np.repeat(toxic, windows.starts.lengths[windows.words.lengths > 0])
    )
    per_pool = settings.batch_windows // 3
    targets = np.repeat(np.float32([1, 0, 0]), per_pool)
    sample_weights = (
        np.repeat(
            np.float32([toxic_fraction, 1 - toxic_fraction, 1 - toxic_fraction]),
            per_pool,
        )
        / per_pool
    )
    network_optimizer = Adam(model.network)
    embedding_optimizer = Adam(model.embeddings)
    embedding_scale = min(toxic.sum() / _MIN_EXAMPLES_FOR_FULL_LR, 1)
    for table in model.embeddings.values():
        table[:, 1:] = random_weights(
            rng, embedding_scale * _EMBEDDING_NOISE, *table[:, 1:].shape
        )
    for round_idx in range(settings.rounds):
        window_scores = (
            model.logits(windows, inputs)
            if round_idx
            else _initial_window_scores(model, windows, inputs)
        )
        top_windows = _top_scoring_windows(windows, window_scores)
        pools, lr_decay = (
            top_windows[toxic],
            top_windows[~toxic],
            clean_windows,
        ), 1 - round_idx / settings.rounds
        for _ in range(settings.steps_per_round):
            word_ids, mask = windows.select(
                np.concatenate([rng.choice(pool, per_pool) for pool in pools])
            )
            distinct_ids, inverse = np.unique(word_ids, return_inverse=True)
            batch_inputs = _select_word_inputs(inputs, distinct_ids)
            outputs = recurrent.forward(
                model.network,
                model.vectors(batch_inputs)[inverse] * mask[..., None],
                mask,
                True,
            )
            gradients, d_embedded = recurrent.backward(
                model.network,
                outputs,
                sample_weights * (sigmoid(outputs.logits) - targets),
            )
            network_optimizer.step(gradients, settings.learning_rate * lr_decay)
            _, d_vectors = sum_gradients_by_row(
                inverse.ravel(),
                (d_embedded * mask[..., None]).reshape(inverse.size, -1),
            )
            _update_embeddings(
                embedding_optimizer,
                batch_inputs,
                d_vectors,
                embedding_scale * settings.embedding_rate * lr_decay,
            )
    return model


def _update_embeddings(
    optimizer: Adam,
    inputs: dict[str, Ragged],
    d_vectors: np.ndarray,
    learning_rate: float,
) -> None:
    rows, gradients = {}, {}
    for (table, indices), d_sums in zip(
        inputs.items(), np.hsplit(d_vectors, len(inputs))
    ):
        rows[table], gradients[table] = sum_gradients_by_row(
            indices.values, d_sums[indices.row_of_value]
        )
    optimizer.step(gradients, learning_rate, rows)


def _init_model(
    rng: np.random.Generator,
    windows: Windows,
    toxic: np.ndarray,
    settings: NetworkSettings,
) -> ToxicityModel:
    """Create a model whose embeddings are initialized from each word's and n-gram's smoothed toxicity log odds."""
    doc_freqs = np.zeros((2, len(windows.vocabulary)))
    for text_idx, label in enumerate(toxic.astype(int)):
        doc_freqs[label, windows.words[text_idx]] += 1

    partial_counts = []
    for batch in _batch_slices(doc_freqs.shape[1], _WORD_BATCH_SIZE):
        batch_ngrams = _char_ngrams(windows.vocabulary[batch])
        clean_counts, toxic_counts = np.repeat(
            doc_freqs[:, batch], batch_ngrams.lengths, axis=1
        )
        partial_counts.append(
            _sum_class_counts(
                pa.table(
                    {
                        "key": batch_ngrams.values,
                        "clean": clean_counts,
                        "toxic": toxic_counts,
                    }
                )
            )
        )
    word_counts = pa.table(
        {"key": windows.vocabulary, "clean": doc_freqs[0], "toxic": doc_freqs[1]}
    )
    words, word_table = _build_embedding_table(
        word_counts, settings.max_words, settings.embedding_size
    )
    ngram_counts = _sum_class_counts(pa.concat_tables(partial_counts))
    ngrams, ngram_table = _build_embedding_table(
        ngram_counts, settings.max_grams, settings.embedding_size
    )
    network = recurrent.init_weights(rng, 2 * settings.embedding_size, settings.units)
    return ToxicityModel(
        settings,
        words,
        ngrams,
        {"word": word_table, "gram": ngram_table / len(_GRAM_BYTES)},
        network,
    )


def _sum_class_counts(counts: pa.Table) -> pa.Table:
    sums = counts.group_by("key", use_threads=False).aggregate(
        [("clean", "sum"), ("toxic", "sum")]
    )
    return sums.rename_columns({"clean_sum": "clean", "toxic_sum": "toxic"})


def _build_embedding_table(
    counts: pa.Table, max_features: int, embedding_size: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the top features, ranked by toxicity weight and then frequency, and their initial embeddings."""
    clean = counts["clean"].to_numpy()
    toxic = counts["toxic"].to_numpy()
    prior = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    log_odds = np.log1p(toxic / (_SMOOTHING_PSEUDOCOUNT * prior)) - np.log1p(
        clean / (_SMOOTHING_PSEUDOCOUNT * (1 - prior))
    )
    weights = np.maximum(log_odds - _SIGNIFICANCE_MARGIN, 0)
    ranked = np.lexsort((-clean - toxic, -weights))
    selected = ranked[(clean + toxic)[ranked] > 1][:max_features]
    table = np.zeros((len(selected), embedding_size), np.float32)
    table[:, 0] = weights[selected]
    return counts["key"].take(selected).combine_chunks(), table


def _initial_window_scores(
    model: ToxicityModel, windows: Windows, inputs: dict[str, Ragged]
) -> np.ndarray:
    """Score each window by the sum of its words' squared toxicity weights, for use before the network is trained."""
    feature_weights = (
        rows.holding(model.embeddings[table][rows.values, 0])
        for table, rows in inputs.items()
    )
    word_weights = sum(rows.reduced(np.add) for rows in feature_weights)
    prefix_sums = np.append(
        0, np.cumsum((word_weights**2)[windows.words.values], dtype=np.float64)
    )
    return (
        prefix_sums[np.minimum(windows.starts.values + windows.width, windows.stops)]
        - prefix_sums[windows.starts.values]
    )


def _top_scoring_windows(windows: Windows, scores: np.ndarray) -> np.ndarray:
    """Return the index of the top-scoring window of each text that has words."""
    ranked = np.lexsort((-scores, windows.starts.row_of_value))
    return ranked[windows.starts.offsets[:-1][windows.starts.lengths > 0]]


def _char_ngrams(words: pa.Array) -> Ragged:
    """Return the byte n-grams of each word padded with a space on both sides, each packed into one integer."""
    space, empty = (pa.scalar(text, pa.large_binary()) for text in (b" ", b""))
    padded = Ragged.of_bytes(pc.binary_join_element_wise(space, words, space, empty))
    remaining = padded.offsets[1:][padded.row_of_value] - np.arange(len(padded.values))
    lookahead = np.ndarray(
        len(remaining), ">u8", np.pad(padded.values, (0, 8)), strides=1
    ).astype(np.uint64)
    sizes = np.array(_GRAM_BYTES)
    ngrams = lookahead[:, None] >> (64 - 8 * sizes).astype(np.uint64)
    return Ragged.of_lengths(
        ngrams[remaining[:, None] >= sizes],
        (padded.lengths[:, None] - sizes + 1).clip(0).sum(axis=1),
    )


def _drop_out_of_vocabulary(rows: Ragged, vocab_ids: pa.Array) -> Ragged:
    match_counts = rows.holding(np.asarray(vocab_ids.is_valid())).reduced(
        np.add, dtype=np.int64
    )
    return Ragged.of_lengths(vocab_ids.drop_null().to_numpy(), match_counts)


def _select_word_inputs(
    inputs: dict[str, Ragged], word_ids: np.ndarray
) -> dict[str, Ragged]:
    return {table: rows.take(word_ids) for table, rows in inputs.items()}


def _batch_slices(count: int, batch_size: int) -> list[slice]:
    return [
        slice(start, start + batch_size)
        for start in range(0, max(count, 1), batch_size)
    ]
