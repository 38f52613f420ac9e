"""Handle data skew: detect hot keys with too many rows for one task and keep their rows distributed.

A card-testing bot can account for a large share of a payment log. Classifying a key as hot only
affects how its rows are processed; it never changes a result.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import named_exprs, quoted
from cardsieve.settings import get_hot_key_rows, get_shuffle_partitions
from cardsieve.sources.scratch import materialize_with_count

# Caps the number of hot keys collected and broadcast. A key beyond the cap holds less than
# 1 / MAX_HOT_KEYS of all rows and takes the regular path, with the same result.
MAX_HOT_KEYS = 100_000

# Keep shards much smaller than a task's share of rows, so that hash partitioning balances them evenly.
_SHARDS_PER_TASK = 8

# Maximum size of a broadcast lookup table, measured as JSON.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Maximum row count for broadcasting a whole table of mostly rare keys. A broadcast is built in
# driver memory, where even a short row takes about 150 bytes.
MAX_LONG_TAIL_ROWS = 50_000

Transform = Callable[[DataFrame], DataFrame]
SaltColumn = Column | str


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key column, stored as 64-bit hashes with a shard count for each."""

    key: str
    key_hash: str
    shards: DataFrame | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, key: str = "id_user", at_most: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by counting rows per key, reading only the key column.

        ``at_most`` is a known upper bound on rows per key. If it is within the hot-key threshold, the count is skipped.
        """
        spark = rows.sparkSession
        # Cast before hashing: hashes depend on the data type, which may differ in tables joined later.
        key_hash = f"xxhash64(CAST({key} AS {dict(rows.dtypes)[key]}))"
        min_threshold = get_hot_key_rows(spark)
        if at_most is not None and at_most <= min_threshold:
            return cls(key, key_hash)

        # Keys within the threshold are grouped under a null hash, so that the same pass gives the total row count.
        counts = rows.filter(f"{key} IS NOT NULL").groupBy(key).count()
        sizes = counts.groupBy(
            *named_exprs(hashed=f"if(count > {min_threshold}, {key_hash}, NULL)")
        ).agg(*named_exprs(size="sum(count)"))
        top_sizes = dict(
            sizes.orderBy(F.isnotnull("hashed"), F.desc("size"))
            .limit(MAX_HOT_KEYS + 1)
            .collect()
        )
        rows_per_task = get_hot_key_rows(spark, sum(top_sizes.values()))
        num_partitions = get_shuffle_partitions(spark)
        shard_counts = {
            hashed: _SHARDS_PER_TASK
            * min(math.ceil(size / rows_per_task), num_partitions)
            for hashed, size in top_sizes.items()
            if hashed is not None and size > rows_per_task
        }
        if not shard_counts:
            return cls(key, key_hash)
        table = pa.table(
            {"_key_hash": list(shard_counts), "_shards": list(shard_counts.values())}
        )
        return cls(key, key_hash, F.broadcast(spark.createDataFrame(table)))

    def __bool__(self) -> bool:
        return self.shards is not None

    def route(
        self, rows: DataFrame, regular_fn: Transform, hot_fn: Transform
    ) -> DataFrame:
        """Apply ``hot_fn`` to hot-key rows and ``regular_fn`` to the rest, then union the results."""
        if not self:
            return regular_fn(rows)
        return regular_fn(self._match(rows, "left_anti")).unionByName(
            hot_fn(self._match(rows, "left_semi"))
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "left",
        spread: SaltColumn = "tx_seq",
    ) -> DataFrame:
        """Join a lookup table with at most one row per key, salting hot keys by a hash of ``spread``."""
        if not self:
            return rows.join(lookup, self.key, how)
        num_shards = F.coalesce(F.col("_shards"), F.lit(1))
        salted = self._with_salt(rows, F.pmod(F.xxhash64(spread), num_shards))
        replicated_lookup = self._with_salt(
            lookup, F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        return salted.join(replicated_lookup, [self.key, "_salt"], how).drop("_salt")

    def join_sized(
        self, rows: DataFrame, lookup: DataFrame, lookup_bytes: int, spread: SaltColumn
    ) -> DataFrame:
        """Inner-join a table from ``materialize_with_size``, broadcasting it if small to avoid shuffling ``rows``."""
        if lookup_bytes <= MAX_BROADCAST_BYTES:
            return rows.join(F.broadcast(lookup), self.key)
        return self.join(rows, lookup, "inner", spread)

    def join_in_place(
        self, hot_rows: DataFrame, lookup: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join hot-key rows without shuffling them, by broadcasting at most ``MAX_HOT_KEYS`` lookup rows."""
        return hot_rows.join(
            F.broadcast(self._match(lookup, "left_semi")), self.key, how
        )

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self.shards, F.expr(f"{self.key_hash} = _key_hash"), how)

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        return (
            self._match(rows, "left")
            .withColumn("_salt", salt)
            .drop("_key_hash", "_shards")
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str = "id_user",
    how: str = "left",
    spread: SaltColumn = "tx_seq",
) -> DataFrame:
    """Join a lookup table with at most one row per key to rows whose join key may be heavily skewed."""
    return HotKeys.of(rows, key).join(rows, lookup, how, spread)


def fits_broadcast(lookup: DataFrame) -> bool:
    return lookup.selectExpr(_json_size_sql(lookup)).first()[0] <= MAX_BROADCAST_BYTES


def materialize_with_size(lookup: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a table and return it with its size in bytes, measured during the write (0 only if empty)."""
    return materialize_with_count(lookup, _json_size_sql(lookup))


def size_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str = "id_user",
    how: str = "inner",
    spread: SaltColumn = "tx_seq",
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough, otherwise fall back to ``lookup_join``."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return lookup_join(rows, lookup, key, how, spread)


def join_long_tail(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key, covering a few frequent keys and any number of rare ones.

    A small table is broadcast whole. Otherwise only its hot-key rows are broadcast and the rest use a sort-merge join.
    """
    lookup_rows, lookup_bytes = lookup.selectExpr(
        "count(*)", _json_size_sql(lookup)
    ).first()
    if lookup_rows <= MAX_LONG_TAIL_ROWS and lookup_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), key, how)
    hot_keys = HotKeys.of(rows, key)

    def join_rare_keys(df: DataFrame) -> DataFrame:
        # Spark estimates a stored table's size from its compressed files, and would broadcast it without this hint.
        return df.join(lookup.hint("merge"), key, how)

    return hot_keys.route(
        rows, join_rare_keys, lambda df: hot_keys.join_in_place(df, lookup, how)
    )


def filter_to_users(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Filter log rows to the given users, who must be unique. A small cohort is broadcast to avoid a shuffle."""
    return size_aware_join(lines, users.select("id_user"), how="left_semi")


def _json_size_sql(rows: DataFrame) -> str:
    return f"coalesce(sum(octet_length(to_json(struct({', '.join(map(quoted, rows.columns))})))), 0)"
