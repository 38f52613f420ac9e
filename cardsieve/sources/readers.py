"""Read transaction logs and user files from CSV with headers or from Parquet, matching columns by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.sql import named_exprs, quoted
from cardsieve.functions.text import nullify_null_markers
from cardsieve.operators.ordering import with_cumulative_sums
from cardsieve.operators.skew import size_aware_join
from cardsieve.sources.csv_files import ORIGIN_COLUMNS, read_csv
from cardsieve.sources.layouts import (
    LABELLED_USERS,
    TRANSACTION_FILES,
    TRANSACTIONS,
    USERS,
    Layout,
)
from cardsieve.sources.parquet_files import read_parquet
from cardsieve.sources.scratch import materialize


def read_transactions(
    spark: SparkSession,
    path: str,
    numbered: bool = False,
    time_format: str | None = None,
) -> DataFrame:
    """Read a raw transaction log from a file, a folder or a glob.

    ``tx_seq`` is the tiebreaker for equal timestamps. If missing, it is generated as the 1-based row number
    across all files in name order. Set ``numbered`` to require it in the input, e.g. when it is used as a key.
    See ``Layout.with_iso_times`` for ``time_format``.
    """
    layout = TRANSACTIONS if numbered else TRANSACTION_FILES
    if _is_parquet(spark, path):
        df = read_parquet(spark, path, layout)
        if "tx_seq" not in df.columns:
            origin_exprs = named_exprs(
                _split="_metadata.file_path", _record="_metadata.row_index"
            )
            df = _assign_tx_seq(df.select("*", *origin_exprs))
    else:
        # Jobs scan the log several times, and parsing CSV costs far more than materializing it.
        df = materialize(
            _nullify_null_tokens(read_csv(spark, path, layout)), compression="zstd"
        )
        df = df.drop(*ORIGIN_COLUMNS) if "tx_seq" in df.columns else _assign_tx_seq(df)
    return TRANSACTIONS.conform(layout.with_iso_times(df, time_format))


def read_users(
    spark: SparkSession,
    path: str,
    labelled: bool = False,
    time_format: str | None = None,
) -> DataFrame:
    """Read a raw user file. Set ``labelled`` to require the ``is_fraud`` column."""
    layout = LABELLED_USERS if labelled else USERS
    if _is_parquet(spark, path):
        users_df = read_parquet(spark, path, layout)
    else:
        users_df = _nullify_null_tokens(read_csv(spark, path, layout)).drop(
            *ORIGIN_COLUMNS
        )
    return layout.conform(layout.with_iso_times(users_df, time_format))


def read_raw(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read values unchanged, including null tokens and malformed numbers. Missing columns are filled with nulls."""
    df = (
        read_parquet(spark, path, layout)
        if _is_parquet(spark, path)
        else read_csv(spark, path, layout)
    )
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in layout.columns
        if name not in df.columns
    }
    return df.drop(*ORIGIN_COLUMNS).withColumns(missing_columns)


def _is_parquet(spark: SparkSession, path: str) -> bool:
    if path.rstrip("/").endswith(".parquet"):
        return True
    return any(file.endswith(".parquet") for file in spark.read.text(path).inputFiles())


def _nullify_null_tokens(df: DataFrame) -> DataFrame:
    data_columns = [name for name in df.columns if name not in ORIGIN_COLUMNS]
    return df.withColumns(
        {name: nullify_null_markers(F.col(quoted(name))) for name in data_columns}
    )


def _assign_tx_seq(df: DataFrame) -> DataFrame:
    """Replace ``_split`` and ``_record`` with a consecutive ``tx_seq``. Only one row per input split is sorted."""
    splits_df = materialize(
        df.groupBy("_split").agg(*named_exprs(records="count(*)", first="min(_record)"))
    )
    cumulative_df = with_cumulative_sums(splits_df, ["records"], ["_split"])
    offsets_df = cumulative_df.selectExpr(
        "_split", "records_so_far - records - first + 1 AS _shift"
    )
    joined_df = size_aware_join(df, offsets_df, "_split", spread="_record")
    return joined_df.withColumn("tx_seq", F.col("_record") + F.col("_shift")).drop(
        *ORIGIN_COLUMNS, "_shift"
    )
