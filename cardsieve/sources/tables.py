"""Partitioned Parquet tables that are updated atomically under a shared commit marker.

A ``KeyedTable`` is copy-on-write: an update rewrites the affected partitions into the commit's folder in a single
shuffle, and all other partitions keep their files. An ``AppendOnlyTable`` only supports appends. Each commit's manifest
records which folder holds each partition, so readers see a consistent snapshot of all tables.

The partition count scales with the row count. With ``n`` partitions, IDs range from ``n`` to ``2n - 1``,
so that commits with different partition counts can be pruned by the same filter.
"""

import json
import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.operators.skew import size_aware_join
from cardsieve.settings import get_partition_rows, get_shuffle_partitions
from cardsieve.sources.commits import commit_number, list_committed_names, publishing
from cardsieve.sources.filesystem import OwnedFolder, SharedPath
from cardsieve.sources.layouts import union_by_name

# Limits the size of the commit manifest. Larger tables store multiple files per partition.
MAX_PARTITIONS = 2**16

# Retention: a process deletes a partition it wrote once this many of its later commits no longer reference it.
KEPT_COMMITS = 20

# Writes to only a few partitions are still parallelized, but with at least this many rows per task.
_MIN_ROWS_PER_TASK = 25_000

_OLD, _NEW, _GONE = range(3)


class TableStore:
    """A folder of tables that share a commit log. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.open_commit: str | None = None
        self._names = []
        self._committed = {}
        self._pending = {}
        self._made: dict[tuple[str, str, str], OwnedFolder] = {}
        self._superseded: deque[dict] = deque()

    @property
    def version(self) -> int:
        """The latest commit number, or 0 if the store has no commits."""
        self._catch_up()
        return commit_number(self._names[-1]) if self._names else 0

    @property
    def tables(self) -> dict[str, dict]:
        """Metadata for each table, including pending changes from the open commit."""
        self._catch_up()
        return self._pending if self.open_commit else self._committed

    @property
    def commits(self) -> list[str]:
        """The commit names as of the last metadata refresh, including the open commit."""
        return [*self._names, self.open_commit] if self.open_commit else self._names

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[None]:
        """Atomically commit all changes made in the block on exit. Nested blocks join the outer transaction."""
        if self.open_commit:
            yield
            return
        self._pending = deepcopy(self.tables)
        try:
            with publishing(
                self.spark, self.path, version or self.version + 1
            ) as self.open_commit:
                yield
                self._note(self.open_commit).create_file(
                    json.dumps(self._pending).encode()
                )
            self._names, self._committed = self.commits, self._pending
        finally:
            self.open_commit = None
        self._remove_superseded()

    def remember_own(
        self, table: str, folder: OwnedFolder, partitions: Iterable[str]
    ) -> None:
        self._made |= {
            (table, partition, self.open_commit): folder for partition in partitions
        }

    def _remove_superseded(self) -> None:
        stale_keys = [
            key
            for key in self._made
            if self._committed[key[0]]["commit_of"].get(key[1]) != key[2]
        ]
        self._superseded.append({key: self._made.pop(key) for key in stale_keys})
        if len(self._superseded) >= KEPT_COMMITS:
            for (_, partition, _), folder in self._superseded.popleft().items():
                folder.remove_child(f"_partition={partition}")

    def _catch_up(self) -> None:
        # The commit log is append-only, so an unchanged count means the cached metadata is current.
        if not self.open_commit and SharedPath(
            self.spark, f"{self.path}/_commits"
        ).child_count() != len(self._names):
            self._names = list_committed_names(self.spark, self.path)
            self._committed = json.loads(self._note(self._names[-1]).read_file())

    def _note(self, commit_name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_notes/{commit_name}")


class _PartitionedTable:
    """Base class for tables partitioned by the integer SQL expression ``place``, modulo the partition count."""

    def __init__(self, store: TableStore, name: str, order: Sequence[str], place: str):
        self.store = store
        self.name = name
        self.path = f"{store.path}/{name}"
        self._order, self._place = list(order), place

    def exists(self) -> bool:
        return self.name in self.store.tables

    def read(self) -> DataFrame:
        """Return a snapshot of the current version. Later commits do not change the result."""
        return self._scan(None)

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows in ``keys_df`` map to."""
        return self._scan(self._partitions_of(keys_df))

    def lookup(self, keys_df: DataFrame, key: str = "id_user") -> DataFrame:
        """Return the current rows whose ``key`` appears in ``keys_df``. The key must determine the partition."""
        return size_aware_join(
            self.near(keys_df),
            keys_df.select(key).distinct(),
            key,
            "left_semi",
            F.struct(*self._order),
        )

    def _scan(self, partitions: set[str] | None) -> DataFrame:
        raise NotImplementedError

    def _state(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet")
        return self.store.tables[self.name]

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the rows' partition IDs for the table's largest partition count and every smaller power of two."""
        max_partitions = self._state()["partitions"]
        buckets = (
            rows.selectExpr(self._remainder(max_partitions)).distinct().collect()
            if max_partitions > 1
            else [(0,)]
        )
        return {
            str(2**power + bucket % 2**power)
            for (bucket,) in buckets
            for power in range(max_partitions.bit_length())
        }

    def _remainder(self, partitions: int) -> str:
        return f"int(pmod(coalesce({self._place}, 0), {partitions}))"

    def _files_for(self, rows: int) -> int:
        return max(math.ceil(rows / get_partition_rows(self.store.spark)), 1)

    def _partitions_for(self, rows: int) -> int:
        return min(1 << self._files_for(rows).bit_length() - 1, MAX_PARTITIONS)

    def _arranged(self, rows: DataFrame, at_most: int, partitions: int) -> DataFrame:
        """Add ``_partition`` and repartition by range, so that a skewed partition is spread across many tasks."""
        tagged_df = rows.selectExpr(
            "*", f"{partitions} + {self._remainder(partitions)} AS _partition"
        )
        num_tasks = min(
            at_most // _MIN_ROWS_PER_TASK, get_shuffle_partitions(self.store.spark)
        )
        return tagged_df.repartitionByRange(
            max(num_tasks, self._files_for(at_most)), "_partition", *self._order
        )

    def _write(self, partitioned_df: DataFrame) -> tuple[OwnedFolder, int]:
        """Write to the open commit's folder and return that folder and the number of rows written."""
        folder = OwnedFolder(
            self.store.spark, f"{self.path}/_commit={self.store.open_commit}"
        )
        observation = Observation()
        sorted_df = partitioned_df.sortWithinPartitions("_partition", *self._order)
        sorted_df.observe(observation, F.count("*").alias("rows")).write.parquet(
            folder.path, "append", "_partition"
        )
        return folder, observation.get["rows"]


class KeyedTable(_PartitionedTable):
    """A table with one row per key, hash-partitioned on the key columns by default."""

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        place: str | None = None,
    ):
        super().__init__(store, name, keys, place or f"hash({', '.join(keys)})")
        self.keys = list(keys)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with the given rows."""
        with self.store.commit():
            self.store.tables.pop(self.name, None)
            self.upsert(rows)

    def upsert(self, rows: DataFrame, deleted: DataFrame | None = None) -> None:
        """Insert or update ``rows`` by key and delete the keys in ``deleted``. Call at most once per commit.

        Both inputs are evaluated more than once, so materialize them if they are expensive. A table that outgrows its
        partition count is fully rewritten with at least twice as many partitions.
        """
        input_count = rows.count()
        changed_keys_df = (
            rows.select(self.keys)
            if deleted is None
            else rows.select(self.keys).union(deleted.select(self.keys))
        )
        with self.store.commit():
            initial_state = {
                "schema": rows.schema.jsonValue(),
                "rows": 0,
                "partitions": 1,
                "commit_of": {},
            }
            state = self.store.tables.setdefault(self.name, initial_state)
            num_partitions = max(
                self._partitions_for(state["rows"] + input_count), state["partitions"]
            )
            same_partitioning = (
                state["commit_of"] and num_partitions == state["partitions"]
            )
            affected_ids = (
                self._partitions_of(changed_keys_df)
                if same_partitioning
                else set(state["commit_of"])
            )
            unaffected = {
                part_id: commit
                for part_id, commit in state["commit_of"].items()
                if part_id not in affected_ids
            }
            existing_df = self._scan(affected_ids)
            existing_count = existing_df.count() if unaffected else state["rows"]
            if existing_count:
                merged_df = self._replacing(
                    existing_df,
                    changed_keys_df,
                    rows,
                    existing_count + input_count,
                    num_partitions,
                )
            else:
                merged_df = self._arranged(
                    union_by_name([existing_df, rows]), input_count, num_partitions
                )
            folder, written_count = self._write(merged_df)

            written_ids = [
                name.removeprefix("_partition=")
                for name in folder.children()
                if name.startswith("_partition=")
            ]
            self.store.remember_own(self.name, folder, written_ids)
            state |= {
                "schema": merged_df.drop("_partition").schema.jsonValue(),
                "rows": state["rows"] - existing_count + written_count,
                "partitions": num_partitions,
                "commit_of": unaffected
                | dict.fromkeys(written_ids, self.store.open_commit),
            }

    def _replacing(
        self,
        existing_df: DataFrame,
        keys_df: DataFrame,
        new_df: DataFrame,
        at_most: int,
        partitions: int,
    ) -> DataFrame:
        """Return the new rows plus the existing rows whose keys are not in ``keys_df``, repartitioned for writing.

        The keys are shuffled with the rows as tombstones. An anti-join would shuffle the existing rows a second time.
        """
        tombstones_df = keys_df.filter(
            " AND ".join(f"{key} IS NOT NULL" for key in self.keys)
        )
        tagged_df = union_by_name(
            df.withColumn("_role", F.lit(role))
            for df, role in (
                (existing_df, _OLD),
                (new_df, _NEW),
                (tombstones_df, _GONE),
            )
        )
        has_tombstone = (
            F.max("_role").over(Window.partitionBy("_partition", *self.keys)) == _GONE
        )
        flagged_df = self._arranged(tagged_df, at_most, partitions).withColumn(
            "_is_gone", has_tombstone
        )
        return flagged_df.filter(f"_role = {_NEW} OR NOT _is_gone").drop(
            "_role", "_is_gone"
        )

    def _scan(self, partitions: set[str] | None) -> DataFrame:
        state = self._state()
        part_ids = (
            state["commit_of"].keys()
            if partitions is None
            else state["commit_of"].keys() & partitions
        )
        paths = [
            f"{self.path}/_commit={state['commit_of'][part_id]}/_partition={part_id}"
            for part_id in part_ids
        ]
        return self.store.spark.read.schema(
            StructType.fromJson(state["schema"])
        ).parquet(*paths)


class AppendOnlyTable(_PartitionedTable):
    """An append-only table. Files are sorted by the ``order`` columns, which together should be nearly unique."""

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, at most once per commit. Materialize them first, as they are evaluated more than once."""
        input_count = rows.count()
        num_partitions = self._partitions_for(input_count)
        with self.store.commit():
            self._write(self._arranged(rows, input_count, num_partitions))
            max_partitions = (
                max(num_partitions, self._state()["partitions"])
                if self.exists()
                else num_partitions
            )
            self.store.tables[self.name] = {
                "schema": rows.schema.jsonValue(),
                "partitions": max_partitions,
            }

    def _scan(self, partitions: set[str] | None) -> DataFrame:
        schema = (
            StructType.fromJson(self._state()["schema"])
            .add("_commit", "string")
            .add("_partition", "integer")
        )
        df = self.store.spark.read.schema(schema).parquet(self.path)
        if partitions is not None:
            df = df.filter(f"_partition IN ({', '.join(['NULL', *partitions])})")
        return df.filter(
            f"_commit IN ({', '.join(map(repr, self.store.commits))})"
        ).drop("_commit", "_partition")
