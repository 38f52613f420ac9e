"""Data quality checks on the raw inputs, for issues that cleaning would mask or that would distort the features."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions import text
from cardsieve.functions.numbers import parse_decimal
from cardsieve.functions.sql import named_exprs, quoted
from cardsieve.functions.times import parse_utc
from cardsieve.sources.layouts import TRANSACTIONS, USERS, union_by_name
from cardsieve.sources.scratch import materialize

_DEFECT_TYPES = ("null_values", "null_words", "blank_values", "unreadable_values")
_PASSTHROUGH_COLUMNS = ("tx_seq", "device")


def input_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values that cleaning would replace or drop, by raw table, column and defect type."""
    unpivoted_dfs, column_records = [], []
    for table_name, df in tables.items():
        column_names = [name for name in df.columns if name not in _PASSTHROUGH_COLUMNS]
        boolean_casts = {
            name: F.col(quoted(name)).cast("int")
            for name, sql_type in df.dtypes
            if sql_type == "boolean"
        }
        string_df = df.withColumns(boolean_casts).selectExpr(
            *[f"string({quoted(name)}) AS {quoted(name)}" for name in column_names]
        )
        unpivoted_dfs.append(
            string_df.unpivot([], None, "column_name", "field").withColumn(
                "table_name", F.lit(table_name)
            )
        )
        column_records += [
            {"table_name": table_name, "column_name": name} for name in column_names
        ]
    classified_df = (
        union_by_name(unpivoted_dfs)
        .withColumn("trimmed", text.trim_whitespace(F.col("field")))
        .select(
            "table_name",
            "column_name",
            _classify_defect(unpivoted_dfs[0].sparkSession).alias("defect"),
        )
    )
    all_columns_df = classified_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(column_records)
    )
    agg_exprs = named_exprs(
        total_rows="count(defect)",
        **{name: f"count_if(defect = '{name}')" for name in _DEFECT_TYPES},
    )
    return (
        union_by_name([classified_df, all_columns_df])
        .groupBy("table_name", "column_name")
        .agg(*agg_exprs)
    )


def check_user_keys(raw_transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return user IDs that are unknown, have conflicting or duplicate rows, or have no attempts and so no prediction."""
    distinct_users_df = users.groupBy(*map(quoted, users.columns)).agg(
        *named_exprs(_copies="count(*)")
    )
    user_ids_df = distinct_users_df.select("id_user", "_copies").unionByName(
        raw_transactions.selectExpr("id_user", "0L AS _copies")
    )
    agg_exprs = named_exprs(
        user_rows="sum(_copies)",
        distinct_rows="count_if(_copies > 0)",
        attempts="count_if(_copies = 0)",
    )
    problem_sql = """CASE
        WHEN user_rows = 0 THEN 'unknown_user'
        WHEN distinct_rows > 1 THEN 'conflicting_rows'
        WHEN user_rows > 1 THEN 'repeated_rows'
        WHEN attempts = 0 THEN 'no_attempts'
    END AS problem"""
    per_user_df = (
        user_ids_df.filter("id_user IS NOT NULL").groupBy("id_user").agg(*agg_exprs)
    )
    return per_user_df.selectExpr("*", problem_sql).filter("problem IS NOT NULL")


def decline_classes(raw_transactions: DataFrame) -> DataFrame:
    """Return each normalized decline message in the raw transactions with its error class and attempt count."""
    decline_text = text.normalize_text(F.col("error_group")).alias("decline_text")
    counts_df = (
        raw_transactions.filter("id_user IS NOT NULL")
        .groupBy(decline_text)
        .agg(*named_exprs(attempts="count(*)"))
    )
    return counts_df.select(
        "decline_text",
        text.classify_error(F.col("decline_text")).alias("error_group"),
        "attempts",
    )


def holder_name_variants(attempts: DataFrame) -> DataFrame:
    """Count attempts, distinct spellings and distinct users per normalized cardholder name."""
    counts_df = attempts.groupBy("card_holder", "id_user").count()
    return counts_df.groupBy(
        text.normalize_holder(F.col("card_holder")).alias("card_holder_norm")
    ).agg(
        *named_exprs(
            attempts="sum(count)",
            spellings="count(DISTINCT card_holder)",
            users="count(DISTINCT id_user)",
        )
    )


def country_spelling_mismatches(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each payment country's most frequent card country, flagging spellings found in no other country column."""
    pair_counts_df = materialize(
        attempts.groupBy("payment_country", "card_country").count()
    )
    agg_exprs = named_exprs(
        attempts="sum(count)",
        matching_attempts="sum(if(card_country = payment_country, count, 0))",
        usual_card_country="min(struct(-count, card_country)).card_country",
    )
    countries_df = (
        pair_counts_df.filter(text.has_value(F.col("payment_country")))
        .groupBy("payment_country")
        .agg(*agg_exprs)
    )
    spellings_df = (
        pair_counts_df.selectExpr("card_country AS spelling")
        .union(profiles.select("reg_country"))
        .distinct()
    )
    joined_df = countries_df.join(
        spellings_df, F.expr("payment_country = spelling"), "left"
    )
    return joined_df.selectExpr(
        *countries_df.columns, "spelling IS NULL AS never_matches"
    )


def _classify_defect(spark: SparkSession) -> Column:
    """Return the first of ``_DEFECT_TYPES`` that applies to ``field``, given its ``column_name`` and ``trimmed`` text."""
    column_name = F.col("column_name")
    field = F.col("field")
    trimmed = F.col("trimmed")
    is_unparseable = F.when(column_name == "amount", parse_decimal(trimmed).isNull())
    is_unparseable = is_unparseable.when(
        column_name == "is_fraud", ~trimmed.rlike(r"\A[01](?:\.0+)?\z")
    )
    for layout in (TRANSACTIONS, USERS):
        timestamp = parse_utc(trimmed, spark.conf.get(layout.time_format_setting, None))
        is_unparseable = is_unparseable.when(
            column_name == layout.time_column, timestamp.isNull()
        )
    return (
        F.when(field.isNull(), "null_values")
        .when(text.is_null_marker(field), "null_words")
        .when(trimmed == "", "blank_values")
        .when(is_unparseable, "unreadable_values")
        .otherwise("none")
    )
