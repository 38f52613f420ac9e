"""Pack documents into as few training sequences as possible, splitting only those longer than one sequence.

Pieces that fill a sequence are placed directly. The rest are hash-partitioned into *pools* of bounded
size, so every pool has the same length distribution and packs almost as well as the whole corpus would. Each
pool is optimized by an island-model genetic algorithm (see ``bin_evolution``), whose islands are separate rows
in separate tasks. Between epochs, a shuffle migrates each island's best packing to the next island in the ring.
The optimization uses only lengths; token ids are shuffled once, when the sequences are assembled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.sql import named_exprs
from cardsieve.llm.arrays import Ragged, expand_group_indices
from cardsieve.llm.bin_evolution import Island
from cardsieve.llm.corpus import select_texts
from cardsieve.llm.tokenizing import SharedTokenizer, pack_token_ids
from cardsieve.llm.workers import Columns, map_slices, map_partitions
from cardsieve.settings import get_shuffle_partitions
from cardsieve.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

_PACKING_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class EvolutionSettings:
    """``pool_pieces`` bounds the memory used per island. The other settings trade runtime for tighter packings."""

    pool_pieces: int = 8192
    islands: int = 4
    epochs: int = 3
    generations: int = 6
    population: int = 6
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.pool_pieces, self.islands, self.epochs, self.population) < 1:
            raise ValueError(
                "pool_pieces, islands, epochs and population must be positive"
            )


def split_into_pieces(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian unsigned 32-bit integers.
    Null and empty texts produce a piece containing only the end id. Null document ids are kept, duplicate rows
    produce duplicate pieces, other columns are ignored, and an empty input produces no pieces.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids = tokenizer.encoder().encode(batch["text"]).ended_with(end_id)
        doc_index, piece_index = expand_group_indices(-(-ids.lengths // capacity))
        pieces = Ragged(
            ids.values,
            np.append(ids.offsets[doc_index] + piece_index * capacity, len(ids.values)),
        )
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": piece_index * capacity,
            "length": pieces.lengths,
            "ids": pack_token_ids(pieces),
        }

    return map_slices(
        select_texts(docs),
        split_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    settings: EvolutionSettings = EvolutionSettings(),
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Offsets are contiguous from 0.

    Every row, including duplicates, is placed exactly once, and no pool uses more sequences than best-fit
    decreasing would. Only ``length`` is read; a null or a value outside 1 to ``capacity`` raises ``ValueError``.
    The added columns overwrite existing columns of the same names. Pieces of equal length are interchangeable, so
    which of them share a sequence, and that sequence's id, depend on row order and partitioning.
    """
    keyed_df = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS row",
        "int(length) AS length",
        "monotonically_increasing_id() AS key",
    )
    materialized_df = materialize(keyed_df)
    short_count, invalid_count = materialized_df.selectExpr(
        f"count_if(length < {capacity})",
        f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {capacity})",
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")

    placements_df = _optimize_placements(
        materialized_df.filter(f"length < {capacity}"), short_count, capacity, settings
    )
    return materialized_df.join(placements_df, "key", "left").selectExpr(
        "row.*",
        "coalesce(sequence_id, key) AS sequence_id",
        "coalesce(offset, 0) AS offset",
    )


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its packed ``ids`` and the ``doc_ids`` and ``offsets`` for attention masking."""
    aggregations = named_exprs(
        pieces="array_sort(collect_list(struct(offset, doc_id, ids)))",
        n_tokens="sum(length)",
    )
    return (
        placed_df.groupBy("sequence_id")
        .agg(*aggregations)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        )
    )


def _optimize_placements(
    pieces: DataFrame, piece_count: int, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Return each piece's ``key``, ``sequence_id`` and ``offset`` in the best packing found for its pool."""
    pool_id = F.expr(
        f"pmod(xxhash64(key), {max(math.ceil(piece_count / settings.pool_pieces), 1)}) AS pool"
    )
    pools_df = materialize(
        pieces.groupBy(pool_id).agg(
            *named_exprs(pieces="array_sort(collect_list(struct(key, length)))")
        )
    )
    populations_df = pools_df.selectExpr(
        "pool",
        f"explode(sequence(0, {settings.islands - 1})) AS island",
        "pieces.length AS lengths",
        "X'' AS packings",
    )
    for epoch in range(settings.epochs):
        islands_df = _run_epoch(populations_df, epoch, capacity, settings)
        migration_sql = f"stack(2, island, population, (island + 1) % {settings.islands}, elite) AS (target, packings)"
        populations_df = islands_df.selectExpr(
            "pool", "lengths", migration_sql
        ).withColumnRenamed("target", "island")

    best_df = islands_df.groupBy("pool").agg(
        *named_exprs(bins="min_by(bins, struct(cost, island))")
    )
    binned_df = pools_df.join(best_df, "pool").selectExpr(
        "pool", "inline(arrays_zip(pieces, bins)) AS (piece, bin)"
    )
    bin_window = Window.partitionBy("pool", "bin").orderBy("piece.key")
    return binned_df.select(
        "piece.key",
        F.min("piece.key").over(bin_window).alias("sequence_id"),
        (F.sum("piece.length").over(bin_window) - F.col("piece.length")).alias(
            "offset"
        ),
    )


def _run_epoch(
    populations_df: DataFrame, epoch: int, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Evolve each island from its incoming ``packings``, or from a new population if it has none."""

    def evolve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            pool_id = row["pool"].as_py()
            island_id = row["island"].as_py()
            lengths = row["lengths"].values.to_numpy()
            island = Island(
                lengths,
                capacity,
                np.random.default_rng([settings.seed, pool_id, island_id, epoch]),
            )
            incoming = list(
                np.frombuffer(
                    b"".join(row["packings"].as_py()), _PACKING_DTYPE
                ).reshape(-1, len(lengths))
            )
            population = incoming or island.first_population(settings.population)
            survivors = np.array(
                island.evolve(population, settings.population, settings.generations),
                _PACKING_DTYPE,
            )
            yield {
                "pool": [pool_id],
                "island": [island_id],
                "lengths": [lengths],
                "population": [survivors.tobytes()],
                "elite": [survivors[0].tobytes()],
                "bins": [survivors[0]],
                "cost": [island.cost(survivors[0])],
            }

    repartitioned_df = populations_df.repartition(
        get_shuffle_partitions(populations_df.sparkSession), "pool", "island"
    )
    grouped_df = repartitioned_df.groupBy("pool", "island").agg(
        *named_exprs(
            lengths="any_value(lengths)", packings="array_sort(collect_list(packings))"
        )
    )
    schema = """
        pool bigint, island int, lengths array<int>,
        population binary, elite binary, bins array<int>, cost array<bigint>
    """
    return map_partitions(grouped_df, evolve_partition, schema)
