"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are reused, or whose row placement must stay stable, are written there as Parquet.
Unlike caching, this survives executor loss, truncates the lineage and allows column pruning.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardsieve.sources.filesystem import OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_folder_by_root: dict[str, OwnedFolder] = {}
_current_scope: ContextVar[OwnedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is cleaned up when the enclosing scope or the application ends."""
    folder = _current_scope.get() or _get_application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


def new_app_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is kept until the application ends, even if requested inside a scope."""
    return f"{_get_application_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, **write_options: str) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and return a DataFrame backed by the written files."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.options(**write_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(
    df: DataFrame, metric_expr: str = "count(1)"
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count, or another ``metric_expr``, observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, F.expr(f"{metric_expr} AS size"))),
        observation.get["size"],
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in the block. Long-running streams need this to free storage."""
    folder = OwnedFolder(spark, new_scratch_path(spark, "scope"))
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def _get_application_folder(spark: SparkSession) -> OwnedFolder:
    root = _get_scratch_root(spark)
    if root not in _folder_by_root:
        folder = OwnedFolder(spark, f"{root.rstrip('/')}/cardsieve-{uuid.uuid4().hex}")
        folder.remove_at_exit()
        _folder_by_root[root] = folder
    return _folder_by_root[root]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsieve-"))
    return sc.getCheckpointDir()
