"""Library settings, read from the Spark session config so they can be overridden with ``--conf``."""

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.cardsieve.hotKeyRows"
PARTITION_ROWS = "spark.cardsieve.partitionRows"
USERS_PER_FIT = "spark.cardsieve.usersPerFit"
USERS_PER_CORE = "spark.cardsieve.usersPerCore"
USER_ID_TYPE = "spark.cardsieve.userIdType"
LOG_TIME_FORMAT = "spark.cardsieve.logTimeFormat"
USER_TIME_FORMAT = "spark.cardsieve.userTimeFormat"

# Below the lower bound, splitting a hot key costs more than it saves. The upper bound limits task memory.
_HOT_KEY_ROWS_RANGE = (50_000, 500_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_rows(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the hot key threshold: the maximum number of rows per key that a single task should process.

    Defaults to ``total_rows`` divided by the number of shuffle partitions (at least 8),
    clamped to ``_HOT_KEY_ROWS_RANGE``.
    """
    configured = spark.conf.get(HOT_KEY_ROWS, None)
    if configured is None:
        min_rows, max_rows = _HOT_KEY_ROWS_RANGE
        return min(
            max(total_rows // max(get_shuffle_partitions(spark), 8), min_rows), max_rows
        )
    if int(configured) < 1:
        raise ValueError(f"{HOT_KEY_ROWS} must be at least 1, not {configured}")
    return int(configured)


def get_partition_rows(spark: SparkSession) -> int:
    """Return the target row count per partition of a merged or streamed table. Updates rewrite whole partitions."""
    return int(spark.conf.get(PARTITION_ROWS, "1000000"))


def get_users_per_fit(spark: SparkSession) -> int:
    """Return the maximum number of users for single-task training, which needs about 400 bytes per user."""
    return int(spark.conf.get(USERS_PER_FIT, "500000"))


def get_users_per_core(spark: SparkSession) -> int:
    """Return the maximum number of users each task holds in memory when training is distributed across all cores."""
    return int(spark.conf.get(USERS_PER_CORE, "1250000"))


def get_user_id_type(spark: SparkSession) -> str:
    """Return the SQL type that ``id_user`` is read as: ``bigint``, or ``string`` for IDs such as UUIDs."""
    id_type = spark.conf.get(USER_ID_TYPE, "bigint")
    if id_type not in ("bigint", "string"):
        raise ValueError(f"{USER_ID_TYPE} must be bigint or string, not {id_type}")
    return id_type
