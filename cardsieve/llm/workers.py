"""Run vectorised Python functions in Spark tasks on Arrow batch slices of bounded size."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.llm.arrays import Ragged
from cardsieve.sources.filesystem import SharedPath
from cardsieve.sources.scratch import new_app_scratch_path

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 3 * 1024 * 1024

# Fan-in of the tree aggregation: the approximate maximum number of vectors summed per task.
VECTORS_PER_SUM = 32

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = dict[str, pa.Array | np.ndarray | list]

_shipped_app_ids: set[str] = set()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Call ``func`` once per partition with an iterator of slices. It must yield output batches as dicts of columns.

    Slices are never empty and exceed ``slice_bytes`` only if a single row does.
    """
    output_schema, to_batch = _prepare_output_schema(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(
            to_batch,
            func(
                batch_slice
                for batch in batches
                for batch_slice in _split_batch(batch, slice_bytes)
            ),
        )
        _release_memory()

    return df.mapInArrow(process_partition, output_schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Call ``func`` on every slice. Columns in ``schema`` that it does not return are passed through from the input."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield dict(zip(batch.column_names, batch.columns)) | func(batch)

    return map_partitions(df, process_partition, schema, slice_bytes)


def apply_arrow_udf(
    spark: SparkSession,
    input_struct: Column,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``input_struct`` as an Arrow UDF that returns a struct. Other columns stay in the JVM."""
    output_schema, to_batch = _prepare_output_schema(spark, schema)

    @F.arrow_udf(output_schema)
    def compute(rows: pa.Array) -> pa.Array:
        batches = _split_batch(pa.RecordBatch.from_struct_array(rows), slice_bytes)
        results = pa.concat_arrays(
            [to_batch(func(batch)).to_struct_array() for batch in batches]
        )
        _release_memory()
        return results

    # The UDF is deterministic, but marking it nondeterministic stops Spark from duplicating it in every filter on it.
    return compute.asNondeterministic()(input_struct)


def tree_sum_vectors(
    vectors: DataFrame, num_vectors: int, zeros: np.ndarray
) -> np.ndarray:
    """Sum the packed ``vector`` column with a tree aggregation, collecting only the total.

    ``num_vectors`` is the approximate row count. Each vector has the same shape and dtype as ``zeros``.
    """

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        arrays = (
            Ragged.of_packed(batch["vector"], zeros.dtype).values for batch in batches
        )
        return sum(
            (array.reshape(-1, len(zeros)).sum(axis=0) for array in arrays), zeros
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield {"vector": [sum_batches(batches).tobytes()]}

    while num_vectors > 1:
        num_vectors = math.ceil(num_vectors / VECTORS_PER_SUM)
        vectors = map_partitions(
            vectors.repartition(num_vectors), sum_partition, "vector binary"
        )
    return sum_batches(vectors.toArrow().to_batches())


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup at the end of each query. Otherwise files stay on disk until garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _prepare_output_schema(
    spark: SparkSession, schema: str | StructType
) -> tuple[StructType, Callable[[Columns], pa.RecordBatch]]:
    """Return the parsed schema and a function that orders and casts columns into a matching record batch."""
    ship_library(spark)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def to_batch(columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ],
            schema=arrow_schema,
        )

    return spark_schema, to_batch


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        rows_per_slice = -(-batch.num_rows // (batch.nbytes * 9 // (max_bytes * 8) + 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield from _split_batch(batch.slice(start, rows_per_slice), max_bytes)
    elif batch.num_rows:
        yield batch


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Spark keeps idle workers alive, so they would otherwise retain their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def ship_library(spark: SparkSession) -> None:
    """Ship this library's sources to the executors once per application, so it need not be installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_path = SharedPath(
        spark, f"{new_app_scratch_path(spark, package_dir.name)}.zip"
    )
    archive_path.create_file(buffer.getvalue())
    sc.addPyFile(archive_path.uri)
    _shipped_app_ids.add(sc.applicationId)
