"""Compute and look up exact corpus word counts for vocabularies of any size.

The input has one row per ``block`` of documents, with its ``vocabulary``: a serialized table of each distinct
``word`` and its count, ``uses``. A word therefore appears once per block, regardless of its frequency. Words are
hash-partitioned into buckets of bounded size and shuffled as one row per block and bucket: ``words`` holds the
space-terminated words, and ``numbers`` holds one packed integer per word.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import named_exprs
from cardsieve.llm.arrays import Ragged, deserialize_columns, lengths_to_offsets
from cardsieve.llm.workers import Columns, map_partitions
from cardsieve.settings import get_shuffle_partitions
from cardsieve.sources.layouts import union_by_name
from cardsieve.sources.scratch import materialize

ENTRIES_PER_BUCKET = 200_000
BUCKETS_PER_TASK = 4
BLOCKS_PER_TASK = 4

_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class WordCounts:
    """Bucketed word counts. ``table`` has one row per ``bucket``, with its ``words`` and their ``counts``."""

    table: DataFrame
    buckets: int
    total: int
    distinct: int

    @classmethod
    def of(cls, blocks: DataFrame, num_entries: int) -> "WordCounts":
        """Aggregate word counts across the block vocabularies, whose combined size is ``num_entries``."""

        def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            totals = []
            for batch in batches:
                batch_counts = pa.table(
                    {
                        "word": _unpack_words(batch),
                        "uses": _unpack_numbers(batch).values.astype(np.int64),
                    }
                )
                by_word = pa.concat_tables([*totals, batch_counts]).group_by(
                    "word", use_threads=False
                )
                totals = [
                    by_word.aggregate([("uses", "sum")]).rename_columns(
                        {"uses_sum": "uses"}
                    )
                ]
            words, counts = (column.combine_chunks() for column in totals[0].columns)
            yield {
                "bucket": batch["bucket"][:1],
                "words": _pack_words(words, [len(words)]),
                "counts": [counts.to_numpy()],
            }

        num_buckets = max(math.ceil(num_entries / ENTRIES_PER_BUCKET), 1)
        bucketed_df = _split_into_buckets(
            blocks,
            num_buckets,
            lambda vocabulary: vocabulary.filter(pc.greater(vocabulary["uses"], 0)),
        )
        counts_df = materialize(
            _map_buckets(
                bucketed_df,
                num_buckets,
                sum_counts,
                "bucket bigint, words binary, counts array<bigint>",
            )
        )
        stats_df = counts_df.selectExpr("explode(counts) AS uses").selectExpr(
            "coalesce(sum(uses), 0)", "count(*)"
        )
        return cls(counts_df, num_buckets, *stats_df.first())

    def rows(self) -> DataFrame:
        """Return one row per ``word`` with its ``count``."""
        return self.table.selectExpr(
            "inline(arrays_zip(split(rtrim(string(words)), ' '), counts)) AS (word, count)"
        )

    def for_blocks(self, blocks: DataFrame, block_count: int) -> DataFrame:
        """Look up the corpus counts of each block's words as ``known``, which ``vocabulary_counts`` unpacks.

        The result is partitioned with ``repartition_by_block``. Some blocks may have no row.
        """

        def with_word_indexes(vocabulary: pa.RecordBatch) -> pa.RecordBatch:
            return vocabulary.set_column(
                1, "place", pa.array(np.arange(len(vocabulary)))
            )

        def lookup_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            counts_row = None
            for batch in batches:
                if batch["block"].null_count:
                    counts_row, batch = batch[:1], batch[1:]
                if counts_row is not None:
                    flat_counts = (
                        counts_row["counts"]
                        .flatten()
                        .take(
                            pc.index_in(_unpack_words(batch), _unpack_words(counts_row))
                        )
                        .fill_null(0)
                    )
                    counts = _unpack_numbers(batch).holding(
                        flat_counts.to_numpy().astype("<i8")
                    )
                    yield {
                        "block": batch["block"],
                        "places": batch["numbers"],
                        "counts": counts.to_binary(),
                    }

        # A bucket's counts row has a null block, so it sorts before the rows that are looked up against it.
        combined_df = union_by_name(
            [_split_into_buckets(blocks, self.buckets, with_word_indexes), self.table]
        )
        counts_df = _map_buckets(
            combined_df,
            self.buckets,
            lookup_counts,
            "block bigint, places binary, counts binary",
        )
        return (
            repartition_by_block(counts_df, block_count)
            .groupBy("block")
            .agg(*named_exprs(known="collect_list(struct(places, counts))"))
        )


def repartition_by_block(df: DataFrame, block_count: int) -> DataFrame:
    """Repartition by ``block``. The partition count scales with the corpus to keep partition size bounded."""
    return df.repartition(_num_partitions(df, block_count, BLOCKS_PER_TASK), "block")


def vocabulary_counts(packed_counts: pa.ListScalar, vocabulary_size: int) -> np.ndarray:
    """Unpack the corpus count of each word in a block's vocabulary."""
    counts = np.zeros(vocabulary_size, np.int64)
    if packed_counts.is_valid:
        index_bytes, count_bytes = (
            Ragged.of_bytes(field).values for field in packed_counts.values.flatten()
        )
        counts[index_bytes.view("<i4")] = count_bytes.view("<i8")
    return counts


def _split_into_buckets(
    blocks: DataFrame,
    num_buckets: int,
    select: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> DataFrame:
    """Hash-partition the ``words`` and ``numbers`` returned by ``select`` into one row per ``block`` and ``bucket``."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block, vocabulary in (
            row for batch in batches for row in zip(batch["block"], batch["vocabulary"])
        ):
            words, numbers = select(deserialize_columns(vocabulary)).columns
            bucket_ids = _hash_words(words) % num_buckets
            order, (nonempty_buckets, sizes) = np.argsort(bucket_ids), np.unique(
                bucket_ids, return_counts=True
            )
            yield {
                "block": np.full(len(nonempty_buckets), block.as_py()),
                "bucket": nonempty_buckets,
                "words": _pack_words(words.take(order), sizes),
                "numbers": Ragged.of_lengths(
                    numbers.to_numpy().astype("<i4")[order], sizes
                ).to_binary(),
            }

    schema = "block bigint, bucket bigint, words binary, numbers binary"
    return map_partitions(blocks.select("block", "vocabulary"), assign_buckets, schema)


def _map_buckets(
    df: DataFrame,
    num_buckets: int,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per bucket with an iterator over its record batches, sorted by block."""

    def split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.flatnonzero(np.diff(batch["bucket"], prepend=-1, append=-1))
            yield from (batch[start:stop] for start, stop in pairwise(bounds))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, bucket_batches in groupby(
            split_by_bucket(batches), lambda batch: batch["bucket"][0]
        ):
            yield from func(bucket_batches)

    num_partitions = _num_partitions(df, num_buckets, BUCKETS_PER_TASK)
    partitioned_df = df.repartitionById(
        num_partitions, F.expr(f"int(bucket % {num_partitions})")
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions("bucket", "block"),
        process_partition,
        schema,
    )


def _num_partitions(df: DataFrame, num_units: int, units_per_task: int) -> int:
    return max(
        min(num_units, get_shuffle_partitions(df.sparkSession)),
        num_units // units_per_task,
        1,
    )


def _pack_words(words: pa.Array, sizes: Sequence[int]) -> pa.Array:
    return (
        Ragged.of_bytes(words)
        .ended_with(ord(" "))
        .joined(lengths_to_offsets(sizes))
        .to_binary()
    )


def _unpack_words(batch: pa.RecordBatch) -> pa.Array:
    return pc.split_pattern(pc.binary_slice(batch["words"], 0, -1), " ").flatten()


def _unpack_numbers(batch: pa.RecordBatch) -> Ragged:
    packed = Ragged.of_bytes(batch["numbers"])
    return Ragged(packed.values.view("<i4"), packed.offsets // 4)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a polynomial hash per word, vectorised over all bytes and then normalized by each word's start offset."""
    word_bytes = Ragged.of_bytes(words)
    powers, inverses = (
        np.cumprod(np.full(len(word_bytes.values), factor, np.uint32), dtype=np.uint32)
        for factor in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 2**32))
    )
    hashes = (
        word_bytes.holding(word_bytes.values * powers).reduced(np.add)
        * inverses[word_bytes.offsets[:-1]]
    )
    return (hashes ^ hashes >> 15) * _HASH_MULTIPLIER >> 4
