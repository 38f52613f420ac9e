"""Compress vectors to one byte per subvector with integer product quantisation (Jégou, Douze and Schmid, 2011).

Components are scaled and floored, so each dimension has far fewer distinct values than there are vectors. Each block
of vectors is dictionary-encoded per dimension. A pass builds a lookup table of the squared differences between those
values and the centroids once, so all subvector distances reduce to gathers and adds over the dictionary codes.

Dictionaries are local to blocks of bounded size, so they need no shuffle or broadcast, and their codes fit in two
bytes. All sums are exact integers, so results do not depend on row order or partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import named_exprs
from cardsieve.llm.arrays import Ragged, lengths_to_offsets
from cardsieve.llm.corpus import with_struct_fields, flatten_row_structs
from cardsieve.llm.workers import Columns, apply_arrow_udf, ship_library
from cardsieve.operators.skew import size_aware_join
from cardsieve.sources.array_tables import ArrayTable, ArrayBundle
from cardsieve.sources.scratch import materialize

_ALL_FINITE_SQL = "forall(embedding, x -> (abs(x) < double('inf')) <=> true)"


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids in units of 1 / ``scale``. ``entries`` has shape (subspace, centroid, component)."""

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def nearest(self, block: "_Dictionaries") -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid and its squared distance per subspace and vector. The lowest index wins ties."""
        indexes, errors = [], []
        for subspace, centroids in enumerate(self.entries):
            distances = np.zeros((block.codes.shape[1], len(centroids)), np.int64)
            for dimension, components in enumerate(
                centroids.T, subspace * centroids.shape[1]
            ):
                squared_differences = (
                    block.values_of(dimension)[:, None] - components
                ) ** 2
                distances += squared_differences.take(block.codes[dimension], axis=0)
            indexes.append(distances.argmin(axis=1))
            errors.append(
                np.take_along_axis(distances, indexes[-1][:, None], axis=1)[:, 0]
            )
        return np.array(indexes), np.array(errors)

    def member_sums(self, block: "_Dictionaries") -> np.ndarray:
        """Sum the subvectors assigned to each centroid in each subspace, appending their count as the last element."""
        num_subspaces, num_centroids, subspace_dim = self.entries.shape
        sums = np.zeros((num_subspaces, subspace_dim + 1, num_centroids), np.int64)
        for subspace, indexes in enumerate(self.nearest(block)[0]):
            for position, dimension in enumerate(
                range(subspace * subspace_dim, (subspace + 1) * subspace_dim)
            ):
                np.add.at(
                    sums[subspace, position],
                    indexes,
                    block.values_of(dimension)[block.codes[dimension]],
                )
            sums[subspace, subspace_dim] = np.bincount(indexes, minlength=num_centroids)
        return sums.transpose(0, 2, 1)


@dataclass(frozen=True)
class _Dictionaries:
    """A dictionary-encoded block of integer vectors: per-dimension ``values``, and ``codes`` by (dimension, vector)."""

    values: np.ndarray
    starts: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, embeddings: pa.Array, scale: int) -> "_Dictionaries":
        columns = [
            pa.array(column).dictionary_encode()
            for column in _quantize(embeddings, scale).T.copy()
        ]
        values = [column.dictionary.to_numpy() for column in columns]
        codes = np.array(
            [column.indices.to_numpy() for column in columns],
            np.min_scalar_type(len(embeddings)),
        )
        return cls(
            np.concatenate(values), lengths_to_offsets(list(map(len, values))), codes
        )

    def values_of(self, dimension: int) -> np.ndarray:
        return self.values[self.starts[dimension] : self.starts[dimension + 1]].astype(
            np.int64
        )


def train_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Train one k-means codebook per subspace on all rows of a DataFrame with ``vec_id`` and ``embedding``.

    Vectors are split into ``parts`` subvectors, and each component ``x`` is quantised to ``floor(scale * x)``, clipped
    at ``max_scaled_component``. Centroids are initialised from the vectors with the smallest ids. Each round makes one
    pass and updates them to the floored mean of their assigned subvectors; centroids of empty clusters are unchanged.

    Vectors are skipped if they are null, contain a null or non-finite value, or do not have the most frequent length
    divisible by ``parts`` (the shorter length wins ties). Null ids sort last, duplicate ids sort by vector, and rows
    are not deduplicated. With fewer vectors than ``entries`` there is one centroid per vector, so empty input yields
    empty codebooks. Other columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError(
            "A code has one byte per part, so a codebook has 1 to 256 entries"
        )
    length_counts = (
        vectors.filter(_ALL_FINITE_SQL)
        .groupBy(*named_exprs(length="size(embedding)"))
        .count()
    )
    most_common = (
        length_counts.filter(f"length > 0 AND length % {parts} = 0")
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return Codebooks(np.empty((parts, 0, 0), np.int64), scale)
    valid_df = _filter_valid_vectors(vectors, most_common.length)
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .select("embedding")
        .toArrow()
    )
    initial_centroids = _quantize(seeds["embedding"].combine_chunks(), scale).reshape(
        len(seeds), parts, -1
    )
    codebooks = Codebooks(initial_centroids.transpose(1, 0, 2).astype(np.int64), scale)

    ship_library(vectors.sparkSession)
    blocks = ArrayTable.of(
        valid_df.select("embedding"),
        lambda batch: vars(_Dictionaries.of(batch["embedding"], scale)),
    )
    for _ in range(rounds):
        codebooks = _update_codebooks(codebooks, blocks)
    blocks.discard()
    return codebooks


def compress_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (one centroid index byte per subspace) and ``error`` (the squared distance in scaled units).

    Rows are dropped if the vector is null, contains a null or non-finite value, or does not match the codebook
    dimensions. Each remaining row is encoded independently. Existing columns with the same names are replaced.
    """

    def encode(batch: pa.RecordBatch) -> Columns:
        indexes, errors = codebooks.nearest(
            _Dictionaries.of(batch["embedding"], codebooks.scale)
        )
        codes = Ragged.of_lengths(
            indexes.T.astype(np.uint8).ravel(), np.full(len(batch), len(indexes))
        )
        return {"code": codes.to_binary(), "error": errors.sum(axis=0)}

    encoded_col = apply_arrow_udf(
        vectors.sparkSession, F.struct("embedding"), encode, "code binary, error bigint"
    )
    return with_struct_fields(
        _filter_valid_vectors(vectors, codebooks.dimensions), encoded_col
    )


def decompress_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``restored``, the vector reconstructed from ``code``, or null if the code is null."""
    subspaces = np.arange(len(codebooks.entries))

    def decode(batch: pa.RecordBatch) -> Columns:
        indexes = Ragged.of_bytes(batch["code"].drop_null()).values.reshape(
            -1, len(subspaces)
        )
        is_valid = np.asarray(batch["code"].is_valid())
        components = pa.array(
            codebooks.entries[subspaces, indexes].ravel() / codebooks.scale
        )
        offsets = lengths_to_offsets(is_valid * codebooks.dimensions)
        return {
            "restored": pa.LargeListArray.from_arrays(
                offsets, components, mask=pa.array(~is_valid)
            )
        }

    return with_struct_fields(
        encoded_df,
        apply_arrow_udf(
            encoded_df.sparkSession, F.struct("code"), decode, "restored array<double>"
        ),
    )


def with_group_error(
    encoded_df: DataFrame, group_col: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``error`` over each row's group. Null keys form one group, and 64-bit overflow yields null."""
    key = F.struct(group_col.alias("value")).alias("key")
    keyed_df = materialize(
        encoded_df.select(
            F.struct("*").alias("row"),
            key,
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    totals = keyed_df.groupBy("key").agg(
        F.struct(F.try_sum("row.error").alias(output_col)).alias("added")
    )
    return flatten_row_structs(
        size_aware_join(keyed_df, totals, "key", spread="row_no")
    )


def max_scaled_component(dimensions: int) -> int:
    """Return the absolute clipping bound for scaled components, which keeps squared distances within 64 bits."""
    return math.isqrt(2**61 // dimensions) - 1


def _update_codebooks(codebooks: Codebooks, blocks: ArrayTable) -> Codebooks:
    """Run one k-means iteration. Tasks emit, and the driver collects, only per-centroid sums and counts."""
    num_subspaces, num_centroids, subspace_dim = codebooks.entries.shape

    def sum_partition(bundles: Iterator[ArrayBundle]) -> Iterator[Columns]:
        totals = np.zeros(num_subspaces * num_centroids * (subspace_dim + 1), np.int64)
        for bundle in bundles:
            totals += codebooks.member_sums(_Dictionaries(**bundle)).ravel()
        yield {"place": np.arange(len(totals)), "total": totals}

    totals_df = (
        blocks.scan(sum_partition, "place bigint, total bigint")
        .groupBy("place")
        .agg(*named_exprs(total="sum(total)"))
    )
    totals = (
        totals_df.toArrow()
        .sort_by("place")["total"]
        .to_numpy()
        .reshape(num_subspaces, num_centroids, subspace_dim + 1)
    )
    sums = totals[..., :subspace_dim]
    counts = totals[..., subspace_dim:]
    return Codebooks(
        np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
        codebooks.scale,
    )


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    return vectors.filter(
        f"size(embedding) = {dimensions} AND {dimensions} > 0 AND {_ALL_FINITE_SQL}"
    )


def _quantize(embeddings: pa.Array, scale: int) -> np.ndarray:
    components = (
        embeddings.flatten().cast(pa.float64()).to_numpy().reshape(len(embeddings), -1)
    )
    bound = max_scaled_component(components.shape[1]) / scale
    return np.floor(components.clip(-bound, bound) * scale).astype(np.int32)
