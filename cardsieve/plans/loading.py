"""Load raw exports into Parquet tables, so that downstream jobs do not have to parse CSV again."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.sources.layouts import union_by_name
from cardsieve.sources.readers import read_transactions, read_users
from cardsieve.sources.sinks import write_table


def load_transactions(spark: SparkSession, log_path: str, out_dir: str) -> DataFrame:
    """Store a payment log in ``out_dir/transactions``, with ``tx_seq`` keeping the order of its lines."""
    return write_table(read_transactions(spark, log_path), out_dir, "transactions")


def load_users(
    spark: SparkSession, paths_by_side: Mapping[str, str], out_dir: str
) -> DataFrame:
    """Union labelled or unlabelled user files into ``out_dir/users``, with ``side`` identifying each row's source."""
    user_dfs = [
        read_users(spark, path).select(F.lit(side).alias("side"), "*")
        for side, path in paths_by_side.items()
    ]
    return write_table(union_by_name(user_dfs), out_dir, "users")
