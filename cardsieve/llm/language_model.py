"""Score documents with a self-attention language model trained on the corpus itself.

Texts are lowercased (A-Z only) and split on ASCII whitespace. They are tokenized once and stored as
dictionary-encoded *blocks* of a few megabytes: each block holds its distinct words with their subword IDs,
and its documents as indices into that vocabulary. All later stages read these blocks.

- **Training** runs for one epoch. A hash of each document's ID and text determines its round, its shard and
  its order within the shard, so the model is independent of input partitioning. In each round, all shards
  start from the same weights, and their results are averaged by tree aggregation.
- **The unigram baseline** uses exact word counts, which are kept in a DataFrame; see ``word_counts``.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import named_exprs
from cardsieve.llm.arrays import (
    Ragged,
    serialize_columns,
    deserialize_columns,
    is_ascii_space,
    split_words,
)
from cardsieve.llm.attention import AttentionModel, AttentionSettings
from cardsieve.llm.corpus import select_texts
from cardsieve.llm.learning import Adam, Weights
from cardsieve.llm.tokenizing import SharedTokenizer
from cardsieve.llm.word_counts import (
    WordCounts,
    repartition_by_block,
    vocabulary_counts,
)
from cardsieve.llm.workers import (
    Columns,
    map_slices,
    map_partitions,
    short_lived_shuffles,
    tree_sum_vectors,
)
from cardsieve.sources.scratch import materialize

BLOCK_BYTES = 8 * 1024 * 1024

# Round boundaries as fractions of the hash range. Early rounds are short so that the shards
# converge on a shared representation before training independently for longer.
_ROUND_BOUNDS = (0, 1 / 16, 3 / 16, 1 / 2, 1)

# Target number of subwords per shard in each round, which bounds the work per task.
SUBWORDS_PER_SHARD = 3_000_000

_BLOCK_SCHEMA = """
    doc_ids array<bigint>, held_out array<boolean>, draws array<bigint>, subwords array<int>,
    subword_counts array<bigint>, n_words int, vocabulary binary, documents binary, spellings binary
"""
_SCORE_SCHEMA = """
    doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double, n_subwords bigint
"""


@dataclass(frozen=True)
class EncodedCorpus:
    blocks: DataFrame
    tokenizer: SharedTokenizer


@dataclass(frozen=True)
class LanguageModel:
    """A ``network`` trained on one tokenizer's IDs, plus the word and document counts for the unigram baseline."""

    network: AttentionModel
    word_counts: WordCounts
    documents: int
    tokenizer_digest: str


def encode_corpus(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    held_out: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> EncodedCorpus:
    """Tokenize the documents and materialize them as blocks. Rows where ``held_out`` is true are excluded from training.

    Null, empty and blank texts contain only the end-of-document token, and a very long text gets its own block.
    Null IDs and duplicate rows are preserved, other columns are ignored, and the input may be empty.
    """

    def encode_block(batch: pa.RecordBatch) -> Columns:
        text_bytes = Ragged.of_bytes(pc.ascii_lower(batch["text"]))
        words, documents = split_words(text_bytes, ~is_ascii_space(text_bytes.values))
        word_subword_ids = tokenizer.encoder().encode(
            pc.binary_replace_slice(words, 0, 0, b" ")
        )
        train_mask = np.repeat(~np.asarray(batch["held_out"]), documents.lengths)
        word_counts = np.bincount(documents.values[train_mask], minlength=len(words))
        subword_counts = np.bincount(
            word_subword_ids.values, np.repeat(word_counts, word_subword_ids.lengths)
        ).astype(np.int64)
        subwords = np.flatnonzero(subword_counts)
        array_columns = {
            "doc_ids": batch["doc_id"],
            "held_out": batch["held_out"],
            "draws": batch["draw"],
            "subwords": subwords,
            "subword_counts": subword_counts[subwords],
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in array_columns.items()
        }
        return row | {
            "n_words": [len(words)],
            "vocabulary": [
                serialize_columns(
                    word=words.cast(pa.binary()), uses=word_counts.astype(np.int32)
                )
            ],
            "documents": [serialize_columns(rows=documents.to_arrow())],
            "spellings": [
                serialize_columns(
                    rows=word_subword_ids.to_arrow().cast(pa.list_(pa.int32()))
                )
            ],
        }

    flagged_docs = select_texts(
        docs,
        (F.lit(False) if held_out is None else held_out.eqNullSafe(True)).alias(
            "held_out"
        ),
    )
    hashed_docs = flagged_docs.selectExpr(
        "*", "shiftrightunsigned(xxhash64(doc_id, text), 2) AS draw"
    )
    blocks = map_slices(hashed_docs, encode_block, _BLOCK_SCHEMA, block_bytes)
    return EncodedCorpus(
        materialize(blocks.withColumn("block", F.monotonically_increasing_id())),
        tokenizer,
    )


def train_language_model(
    corpus: EncodedCorpus, settings: AttentionSettings = AttentionSettings()
) -> LanguageModel:
    """Train on all documents that are not held out. With no training data, the model is uniform over subwords."""
    blocks = corpus.blocks
    count_exprs = (
        "coalesce(sum(size(array_remove(held_out, true))), 0)",
        "coalesce(sum(n_words), 0)",
    )
    num_train_docs, num_vocab_entries = blocks.selectExpr(*count_exprs).first()

    token_counts = np.append(_count_subwords(corpus), num_train_docs)
    alphabetical_ids = np.append(
        corpus.tokenizer.alphabetical_ids(), corpus.tokenizer.size
    )
    network = AttentionModel.untrained(token_counts, alphabetical_ids, settings)
    with short_lived_shuffles(blocks.sparkSession):
        for start, stop in pairwise(_ROUND_BOUNDS):
            num_shards = max(
                math.ceil(token_counts.sum() * (stop - start) / SUBWORDS_PER_SHARD), 1
            )
            network = _train_round(corpus, network, num_shards, start, stop)
        return LanguageModel(
            network,
            WordCounts.of(blocks, num_vocab_entries),
            num_train_docs,
            corpus.tokenizer.digest,
        )


def score_documents(corpus: EncodedCorpus, model: LanguageModel) -> DataFrame:
    """Score any corpus, returning one row per document. Raises ``ValueError`` if its tokenizer differs from the model's.

    ``score`` is the network's log10 probability of the text's ``n_subwords``, including the end-of-document token.
    ``base_score`` sums ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over its ``n_tokens`` (words plus the end token), where
    ``N`` is the training token count (``train_tokens``), ``V`` the vocabulary size and ``c`` the token's training count.
    ``n_known`` is the number of tokens with ``c > 0``.
    """
    if corpus.tokenizer.digest != model.tokenizer_digest:
        raise ValueError(
            "The corpus must be encoded with the tokenizer that the model was trained with"
        )
    network = model.network
    eos_count = model.documents
    train_tokens = model.word_counts.total + model.documents
    log_total = math.log10(
        train_tokens + 0.5 * (model.word_counts.distinct + (eos_count > 0) + 1)
    )

    def compute_network_scores(batch: pa.RecordBatch) -> Columns:
        ids_by_block = [
            _to_subword_ids(
                _deserialize_ragged(block["documents"]),
                _deserialize_ragged(block["spellings"]),
            )
            for block in _iter_blocks([batch])
        ]
        return {
            "scores": [
                network.log_probabilities(ids) / math.log(10) for ids in ids_by_block
            ],
            "n_subwords": [ids.lengths + 1 for ids in ids_by_block],
        }

    def add_baseline_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _iter_blocks(batches):
            documents = _deserialize_ragged(block["documents"])
            counts = vocabulary_counts(block["known"], block["n_words"].as_py())
            log_counts = documents.holding(
                np.log10(counts + 0.5).take(documents.values)
            ).reduced(np.add)
            num_known = documents.holding((counts > 0).take(documents.values)).reduced(
                np.add, dtype=np.int64
            )
            yield {
                "doc_id": block["doc_ids"].values,
                "held_out": block["held_out"].values,
                "n_tokens": documents.lengths + 1,
                "n_known": num_known + (eos_count > 0),
                "train_tokens": np.full(len(documents), train_tokens),
                "base_score": log_counts
                + math.log10(eos_count + 0.5)
                - (documents.lengths + 1) * log_total,
                "score": block["scores"].values,
                "n_subwords": block["n_subwords"].values,
            }

    blocks = corpus.blocks.select(
        "block", "doc_ids", "held_out", "n_words", "documents", "spellings"
    )
    scored_schema = (
        blocks.drop("spellings")
        .selectExpr("*", "array(0D) AS scores", "array(0L) AS n_subwords")
        .schema
    )
    scored = map_slices(blocks, compute_network_scores, scored_schema.toNullable())
    num_blocks = corpus.blocks.count()
    block_word_counts = model.word_counts.for_blocks(corpus.blocks, num_blocks).hint(
        "merge"
    )
    return map_partitions(
        repartition_by_block(scored, num_blocks).join(
            block_word_counts, "block", "left"
        ),
        add_baseline_scores,
        _SCORE_SCHEMA,
    )


def _count_subwords(corpus: EncodedCorpus) -> np.ndarray:
    """Count each subword in the training data. The result collected to the driver is bounded by the vocabulary size."""
    block_counts = corpus.blocks.selectExpr(
        "inline(arrays_zip(subwords, subword_counts)) AS (subword, uses)"
    )
    totals = (
        block_counts.groupBy("subword").agg(*named_exprs(uses="sum(uses)")).toArrow()
    )
    counts = np.zeros(corpus.tokenizer.size, np.int64)
    counts[totals["subword"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _train_round(
    corpus: EncodedCorpus,
    network: AttentionModel,
    num_shards: int,
    start: float,
    stop: float,
) -> AttentionModel:
    """Train on the documents in hash range ``[start, stop)`` and average the shard models, weighted by subword count."""
    learning_rate = network.settings.learning_rate * (1 - start) ** 2
    id_dtype = np.min_scalar_type(corpus.tokenizer.size)

    def select_round_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _iter_blocks(batches):
            doc_hashes = block["draws"].values.to_numpy()
            held_out = np.asarray(block["held_out"].values)
            indices = np.flatnonzero(
                (doc_hashes >= int(start * 2**62))
                & (doc_hashes < int(stop * 2**62))
                & ~held_out
            )
            ids = _to_subword_ids(
                _deserialize_ragged(block["documents"]).take(indices),
                _deserialize_ragged(block["spellings"]),
            )
            yield {
                "draw": doc_hashes[indices],
                "ids": ids.holding(ids.values.astype(id_dtype)).to_binary(),
            }

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_network = replace(
            network,
            weights={name: values.copy() for name, values in network.weights.items()},
        )
        optimizer = Adam(local_network.weights)
        rng = np.random.default_rng(network.settings.seed)
        num_subwords = 0
        for batch in batches:
            ids = Ragged.of_packed(batch["ids"], id_dtype)
            local_network.learn(
                ids.holding(ids.values.astype(np.int32)), optimizer, learning_rate, rng
            )
            num_subwords += len(ids.values) + len(ids)
        yield {
            "vector": [
                (
                    num_subwords * np.append(_flatten_weights(local_network.weights), 1)
                ).tobytes()
            ]
        }

    blocks = corpus.blocks.select("draws", "held_out", "documents", "spellings")
    sharded_docs = map_partitions(
        blocks, select_round_documents, "draw bigint, ids binary"
    ).repartitionById(num_shards, F.expr(f"int(draw % {num_shards})"))
    shard_weights = map_partitions(
        sharded_docs.sortWithinPartitions("draw"), train_shard, "vector binary"
    )
    weighted_sum = tree_sum_vectors(
        shard_weights, num_shards, np.zeros(len(_flatten_weights(network.weights)) + 1)
    )
    return (
        replace(
            network,
            weights=_unflatten_weights(
                network.weights, weighted_sum[:-1] / weighted_sum[-1]
            ),
        )
        if weighted_sum[-1]
        else network
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (block for batch in batches for block in batch.to_struct_array())


def _to_subword_ids(documents: Ragged, word_subword_ids: Ragged) -> Ragged:
    return word_subword_ids.take(documents.values).joined(documents.offsets)


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate(
        [values.ravel() for values in weights.values()], dtype=np.float64
    )


def _unflatten_weights(weights: Weights, flat_weights: np.ndarray) -> Weights:
    parts = np.split(
        flat_weights.astype(np.float32),
        np.cumsum([values.size for values in weights.values()])[:-1],
    )
    return {
        name: part.reshape(values.shape)
        for (name, values), part in zip(weights.items(), parts)
    }


def _deserialize_ragged(serialized: pa.BinaryScalar) -> Ragged:
    return Ragged.of_arrow(deserialize_columns(serialized)["rows"])
