"""Write results to an output directory.

Each result has a fixed name in that directory and is written in Spark's overwrite mode, so
a rerun replaces only that result. A ``_SUCCESS`` marker indicates that the write is complete.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.times import TIMESTAMP_FORMAT
from cardsieve.settings import get_user_id_type
from cardsieve.sources.filesystem import SharedPath
from cardsieve.sources.layouts import CSV_DIALECT
from cardsieve.sources.scratch import materialize

# Preserve leading and trailing whitespace, and write timestamps in UTC.
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": TIMESTAMP_FORMAT,
}

PREDICTIONS_DIR = "predictions"
IMPORTANCE_DIR = "feature_importance"
AUDIT_TRAIL_DIR = "false_alarm_audit"
CASES_DIR = "cases"
SNAPSHOTS_DIR = "feature_snapshots"


def write_table(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write the rows as a Parquet table and return a DataFrame backed by the written files."""
    path = f"{out_dir}/{name}"
    _overwrite(rows, path, "parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json(spark: SparkSession, record: Mapping, out_dir: str, name: str) -> None:
    """Write one small record, such as a run summary, as a single line of JSON."""
    _overwrite(
        spark.sql("SELECT ? AS value", [json.dumps(record)]),
        f"{out_dir}/{name}",
        "text",
    )


def write_snapshots(
    snapshots_df: DataFrame, out_dir: str, months: Sequence[date] | None = None
) -> DataFrame:
    """Write snapshots partitioned by ``snapshot_month`` and return the full table.

    Overwrite the partitions for ``months``, even those that are now empty, or the whole table if ``months`` is None.
    """
    path = f"{out_dir}/{SNAPSHOTS_DIR}"
    if months is None:
        _overwrite(
            snapshots_df,
            path,
            "parquet",
            partitionBy="snapshot_month",
            partitionOverwriteMode="static",
        )
    else:
        materialized_df = materialize(snapshots_df)
        for month in {month.replace(day=1) for month in months}:
            month_df = materialized_df.filter(F.col("snapshot_month") == month).drop(
                "snapshot_month"
            )
            _overwrite(month_df, f"{path}/snapshot_month={month}", "parquet")
    return snapshots_df.sparkSession.read.schema(snapshots_df.schema).parquet(path)


def write_predictions(
    predictions_df: DataFrame, out_dir: str, separator: str = ","
) -> None:
    """Write ``id_user`` and ``is_fraud`` for every scored user as CSV with a header."""
    _write_csv(
        predictions_df.select("id_user", "is_fraud"),
        f"{out_dir}/{PREDICTIONS_DIR}",
        separator,
    )


def write_importance(importance_df: DataFrame, out_dir: str) -> None:
    """Write feature importances as a single CSV file with a header and one row per feature, highest gain first."""
    sorted_df = importance_df.coalesce(1).sortWithinPartitions("importance_rank")
    _write_csv(
        sorted_df.select("feature", "gain_importance"), f"{out_dir}/{IMPORTANCE_DIR}"
    )


def write_audit_trail(audit_df: DataFrame, out_dir: str) -> None:
    """Write the audit trail as CSV files with headers, sorted by ``line_no`` when read in file name order."""
    _write_csv(audit_df.orderBy("line_no"), f"{out_dir}/{AUDIT_TRAIL_DIR}")


def write_case_batches(cases_df: DataFrame, out_dir: str) -> None:
    """Write each batch as a single JSON Lines file in its own ``batch=N`` partition."""
    sorted_df = (
        cases_df.repartition("batch")
        .sortWithinPartitions("batch", "line_no")
        .select("batch", "case_json")
    )
    _overwrite(
        sorted_df,
        f"{out_dir}/{CASES_DIR}",
        "text",
        partitionBy="batch",
        partitionOverwriteMode="static",
    )


def read_case_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read exported cases with their ``batch`` and their ``line_no`` within the batch file."""
    files_df = spark.read.text(
        f"{out_dir}/{CASES_DIR}", wholetext=True, recursiveFileLookup=True
    )
    lines_df = files_df.select(
        F.regexp_extract("_metadata.file_path", r"/batch=([0-9]+)/[^/]+$", 1)
        .cast("bigint")
        .alias("batch"),
        F.posexplode(F.split("value", "\n")).alias("index", "case_json"),
    )
    return lines_df.filter("case_json != ''").selectExpr(
        f"{get_user_id_type(spark)}(get_json_object(case_json, '$.id_user')) AS id_user",
        "batch",
        "index + 1 AS line_no",
        "case_json",
    )


def _write_csv(rows: DataFrame, path: str, separator: str = ",") -> None:
    _overwrite(rows, path, "csv", sep=separator, **CSV_WRITE_OPTIONS)


def _overwrite(rows: DataFrame, path: str, file_format: str, **options: object) -> None:
    """Overwrite ``path``, raising if it contains input files, since Spark deletes the target before reading."""
    if SharedPath(rows.sparkSession, path).holds_any(rows.inputFiles()):
        raise ValueError(
            f"{path} is an input of this job; choose another output folder"
        )
    rows.write.save(path, file_format, mode="overwrite", **options)
