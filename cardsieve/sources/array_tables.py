"""Scratch tables that store one bundle of NumPy arrays per row, for jobs that scan the same users repeatedly.

Each bundle holds thousands of users, so Spark's per-user overhead is negligible. The tables are persisted to shared
storage, so after an executor is lost its tasks only need to re-read their bundles.
"""

import io
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.sources.filesystem import OwnedFolder
from cardsieve.sources.scratch import new_scratch_path

# Pickle this module's functions by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BUNDLE = 2**15

# Parquet readers and writers buffer hundreds of rows regardless of row size. Capping rows per file bounds that memory.
_BUNDLES_PER_FILE = 4

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 2**20

ArrayBundle = dict[str, np.ndarray]


class ArrayTable:
    def __init__(self, bundles_df: DataFrame):
        spark = bundles_df.sparkSession
        self._folder = OwnedFolder(spark, new_scratch_path(spark, "arrays"))
        bundles_df.write.option("maxRecordsPerFile", _BUNDLES_PER_FILE).parquet(
            f"{self._folder.path}/bundles"
        )
        self._rows = spark.read.schema(bundles_df.schema).parquet(
            f"{self._folder.path}/bundles"
        )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        bundle: Callable[[pa.RecordBatch], ArrayBundle],
        condense: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
    ) -> "ArrayTable":
        """Create a table by applying ``bundle`` to every ``ROWS_PER_BUNDLE`` rows (fewer at the end of a partition).

        ``condense`` is applied to each incoming batch first, so only its output is buffered while a bundle fills.
        """
        batch_size = ROWS_PER_BUNDLE

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            return (
                {"arrays": [to_bytes(bundle(batch))]}
                for batch in _rebatch(map(condense, batches), batch_size)
            )

        return cls(map_arrow_batches(df, serialize, "arrays binary"))

    def scan(
        self,
        func: Callable[[Iterator[ArrayBundle]], Iterable[dict]],
        schema: str,
        coalesce: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each partition's bundles. ``coalesce`` uses a single partition, for small tables only."""
        return _map_bundles(
            self._rows.coalesce(1) if coalesce else self._rows, func, schema
        )

    def scan_in_step(
        self,
        shard_func: Callable[[ArrayBundle], Iterable[ArrayBundle]],
        num_tasks: int,
        func: Callable[[Iterator[ArrayBundle]], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        """Run ``func`` as a barrier stage of ``num_tasks`` concurrent tasks. Each gets one shard of every bundle."""

        def assign_shards(bundles: Iterator[ArrayBundle]) -> Iterator[dict]:
            return (
                {
                    "task": range(num_tasks),
                    "arrays": [*map(to_bytes, shard_func(bundle))],
                }
                for bundle in bundles
            )

        shards_df = self.scan(assign_shards, "task int, arrays binary").repartitionById(
            num_tasks, "task"
        )
        # Add a final shuffle because Spark only retries a barrier stage that is not the last stage of its job.
        return _map_bundles(shards_df, func, schema, barrier=True).repartition(
            num_tasks
        )

    def changed(self, func: Callable[[ArrayBundle], ArrayBundle]) -> "ArrayTable":
        """Return a new table with ``func`` applied to every bundle."""
        return ArrayTable(
            self.scan(
                lambda bundles: ({"arrays": [to_bytes(func(b))]} for b in bundles),
                "arrays binary",
            )
        )

    def discard(self) -> None:
        self._folder.remove()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about one bundle. The default assumes small rows and sends dozens at once."""
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_KEY)
    spark.conf.set(_MAX_BATCH_BYTES_KEY, _SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, previous_limit)


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
    barrier: bool = False,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns, converting them to the types in ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        ),
        spark_schema,
        barrier,
    )


def to_bytes(bundle: ArrayBundle) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **bundle)
    return buffer.getvalue()


def from_bytes(content: bytes) -> ArrayBundle:
    with np.load(io.BytesIO(content)) as archive:
        return dict(archive)


def _map_bundles(
    df: DataFrame,
    func: Callable[[Iterator[ArrayBundle]], Iterable[dict]],
    schema: str,
    barrier: bool = False,
) -> DataFrame:
    def deserialize_and_apply(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        return func(
            from_bytes(row.as_buffer()) for batch in batches for row in batch["arrays"]
        )

    return map_arrow_batches(df, deserialize_and_apply, schema, barrier)


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        while buffered.num_rows >= batch_size:
            yield buffered.slice(0, batch_size)
            buffered = buffered.slice(batch_size)
    if buffered is not None and buffered.num_rows:
        yield buffered
