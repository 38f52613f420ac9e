"""Near-duplicate detection with SimHash fingerprints and bit-sliced comparison.

1. Fingerprints are computed map-side, so document text is never shuffled.
2. Identical fingerprints are deduplicated before the shuffle, so any number of exact copies becomes one row.
3. The 64 bits are split into more blocks than the maximum Hamming distance. Similar fingerprints match on
   the remaining blocks, so they share at least one bucket (Manku, Jain and Das Sarma, 2007).
4. Large buckets are split into tiles, and each pair of tiles forms a cell. Any other bucket is a single cell.
5. Tasks compare fingerprints within cells (see ``bit_slices``) and emit a spanning forest instead of all edges.
6. The connected components of these forests are the near-duplicate groups.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardsieve.functions.sql import array_sql, named_exprs
from cardsieve.llm.bit_slices import find_pairs_within_radius
from cardsieve.llm.corpus import (
    document_key,
    join_documents,
    select_texts,
    exclude_documents,
)
from cardsieve.llm.workers import Columns, map_slices, map_partitions
from cardsieve.operators.components import connected_components
from cardsieve.operators.ordering import top_n_per_group
from cardsieve.operators.skew import HotKeys, size_aware_join
from cardsieve.sources.scratch import materialize, materialize_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
FINGERPRINTS_PER_TILE = 4096

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_fingerprints: int = FINGERPRINTS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, the hexadecimal ``fingerprint`` and the ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest
    id in the connected component. ``tile_fingerprints`` bounds the work per task and does not affect the
    result. All shingles contribute to the fingerprint; long texts are not truncated.

    Null, empty and blank texts get a zero fingerprint and are linked like any other. Rows with a null id
    are still grouped, and ``component_id`` is null only if every id in the group is null. Duplicate rows
    are preserved, other columns are ignored, and empty input gives an empty result.
    """
    return _with_group_representative(
        docs, shingle_words, max_distance, tile_fingerprints
    ).select(
        "doc_id",
        *named_exprs(
            fingerprint="format_string('%016x', simhash)",
            component_id="if(first.unnamed, NULL, first.doc_id)",
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, in each ``find_near_duplicate_groups`` group.

    Ties between equal ids are broken by hashes of the text and the row. Only one copy of a duplicate row is kept.
    """
    grouped = _with_group_representative(
        docs, shingle_words, max_distance, FINGERPRINTS_PER_TILE
    )
    key_counts = grouped.groupBy(
        "identity", F.expr("identity = first AS stays")
    ).count()
    # Join only on documents that have rows to drop. As long as there are few of them, no text is shuffled.
    affected = materialize(key_counts.filter("count > 1 OR NOT stays"))
    unaffected = exclude_documents(docs, affected)
    duplicate_keys = affected.filter("stays")
    if duplicate_keys.isEmpty():
        return unaffected
    duplicates = join_documents(docs, duplicate_keys, "left_semi").withColumn(
        "tie_break", F.expr("xxhash64(string(row))")
    )
    return unaffected.union(
        top_n_per_group(duplicates, ["identity"], ["tie_break"], 1, "copy").select(
            "row.*"
        )
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the 64-bit SimHash fingerprint of a text.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting duplicates.
    Only A-Z are lowercased, and words are split on ASCII whitespace only. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*(words[i:] for i in range(width)))),
        repeat(_HASH_SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, num_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(
            hashes, ">u8", min(_SHINGLES_PER_BATCH, num_shingles - offset)
        )
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes())


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``identity`` and ``simhash``, with its group's smallest ``identity`` as ``first``."""
    if shingle_words < 1 or tile_size < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "shingle_words and tile_fingerprints must be positive, and max_distance from 0 to 31"
        )

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        fingerprints = [
            simhash(text, shingle_words)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        return {"simhash": np.array(fingerprints, np.uint64).view(np.int64)}

    source = select_texts(docs, document_key())
    schema = source.selectExpr("doc_id", "identity", "0L AS simhash").schema
    rows, row_count = materialize_with_count(
        map_slices(source, compute_fingerprints, schema)
    )
    distinct, distinct_count = materialize_with_count(
        rows.groupBy("simhash").agg(*named_exprs(first="min(identity)"))
    )

    components = connected_components(
        _build_forest_edges(
            _assign_cells(distinct, distinct_count, max_distance, tile_size),
            max_distance,
        )
    )
    joined = distinct.join(
        components.withColumnRenamed("node", "simhash"), "simhash", "left"
    )
    members = materialize(
        joined.withColumn("component", F.coalesce("component", "simhash"))
    )
    representatives = members.groupBy("component").agg(*named_exprs(first="min(first)"))
    labels = HotKeys.of(members, "component", distinct_count).join(
        members.drop("first"), representatives, "inner", spread="simhash"
    )
    salted = rows.withColumn("salt", F.xxhash64("identity", F.spark_partition_id()))
    return HotKeys.of(rows, "simhash", row_count - distinct_count + 1).join(
        salted, labels, "inner", spread="salt"
    )


def _assign_cells(
    fingerprints: DataFrame, num_fingerprints: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Assign each ``simhash`` to cells of at most about two tiles, so that every near-duplicate pair shares a ``cell``."""
    masks = _bucket_masks(num_fingerprints, max_distance, tile_size)
    buckets_sql = array_sql(
        f"xxhash64({table}, simhash & {mask}L)" for table, mask in enumerate(masks)
    )
    entries = fingerprints.selectExpr("simhash", f"explode({buckets_sql}) AS bucket")
    large_buckets = materialize(
        entries.groupBy("bucket")
        .agg(*named_exprs(tiles=f"ceil(count(*) / {tile_size})"))
        .filter("tiles > 2")
    )
    tiled = size_aware_join(
        entries, large_buckets, "bucket", "left", spread="simhash"
    ).selectExpr("simhash", "bucket", "tiles", "pmod(xxhash64(simhash), tiles) AS own")
    tile_pairs = tiled.selectExpr(
        "*", "explode_outer(array_remove(sequence(0, tiles - 1), own)) AS other"
    )
    return tile_pairs.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS cell", "simhash"
    )


def _bucket_masks(
    num_fingerprints: int, max_distance: int, tile_size: int
) -> list[int]:
    """Return each hash table's bucket bitmask, using the fewest tables that keep the average bucket within a tile."""
    required_bits = math.log2(max(num_fingerprints / tile_size, 1))
    matching_blocks = next(
        (n for n in (1, 2) if 64 * n / (n + max_distance) >= required_bits), 3
    )
    block_masks = [
        sum(1 << bit for bit in range(i, 64, matching_blocks + max_distance))
        for i in range(matching_blocks + max_distance)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, matching_blocks)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _build_forest_edges(cells: DataFrame, max_distance: int) -> DataFrame:
    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cell_ids = fingerprints = np.empty(0, np.int64)
        for batch in batches:
            cell_ids = np.append(cell_ids, batch["cell"])
            fingerprints = np.append(fingerprints, batch["simhash"])
            last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
            yield _spanning_forest(
                cell_ids[:last_cell_start], fingerprints[:last_cell_start], max_distance
            )
            cell_ids = cell_ids[last_cell_start:]
            fingerprints = fingerprints[last_cell_start:]
        yield _spanning_forest(cell_ids, fingerprints, max_distance)

    return map_partitions(
        cells.repartition("cell").sortWithinPartitions("cell"),
        generate_edges,
        "node bigint, neighbour bigint",
    )


def _spanning_forest(
    cell_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Columns:
    """Link each fingerprint to the first one in its connected component within the cell, using union-find."""
    roots = np.arange(len(fingerprints))
    for left, right in find_pairs_within_radius(
        fingerprints.view(np.uint64),
        np.searchsorted(cell_ids, cell_ids, side="right"),
        max_distance,
    ):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    is_non_root = fingerprints[roots] != fingerprints
    return {
        "node": fingerprints[is_non_root],
        "neighbour": fingerprints[roots[is_non_root]],
    }
