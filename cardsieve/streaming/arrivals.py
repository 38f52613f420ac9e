"""Stream incoming Parquet files with explicit schemas. A file missing a required column fails the query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.sources.layouts import TRANSACTIONS, USERS, Layout
from cardsieve.sources.parquet_files import build_missing_column_check


def arriving_transactions(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw transactions from files added to ``inbox``. Every row must have a non-null ``tx_seq``."""
    validated_tx_seq = F.coalesce(
        "tx_seq", F.raise_error(f"Every line that arrives in {inbox} needs a tx_seq")
    )
    return _read_file_stream(spark, inbox, TRANSACTIONS, files_per_batch).withColumn(
        "tx_seq", validated_tx_seq
    )


def arriving_users(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw user records from files added to ``inbox``."""
    return _read_file_stream(spark, inbox, USERS, files_per_batch)


def _read_file_stream(
    spark: SparkSession, inbox: str, layout: Layout, files_per_batch: int | None
) -> DataFrame:
    schema, missing_predicate = build_missing_column_check(
        StructType.fromDDL(layout.schema(spark)), layout.required
    )
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    error_message = F.concat(
        "_metadata.file_path",
        F.lit(f" lacks one of the columns {', '.join(layout.required)}"),
    )
    # Attach the check to id_user, which every job reads, so that column pruning cannot remove it.
    validated_id = F.when(
        F.expr(missing_predicate), F.raise_error(error_message)
    ).otherwise(F.col("id_user"))
    df = reader.parquet(inbox).withColumn("id_user", validated_id)
    for name in layout.required:
        df = df.withMetadata(name, {})
    return layout.with_iso_times(df)
