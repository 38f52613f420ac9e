"""Shared conventions and helpers for corpus operators.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. IDs should be unique, but this is
not required: filtering operators key each document on its ID and a hash of its text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.skew import size_aware_join

TEXT_SQL = "make_valid_utf8(coalesce(string(text), ''))"

# Non-null composite key that sorts by doc_id, nulls last.
DOCUMENT_KEY_SQL = f"struct(doc_id IS NULL AS unnamed, coalesce(bigint(doc_id), 0) AS doc_id, xxhash64({TEXT_SQL}) AS text_hash)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Null text becomes empty and invalid UTF-8 becomes U+FFFD."""
    return docs.select(
        F.expr("bigint(doc_id) AS doc_id"), F.expr(f"{TEXT_SQL} AS text"), *extra_cols
    )


def document_key() -> Column:
    """Return the ``identity`` key, which distinguishes documents even when their IDs are null or duplicated."""
    return F.expr(DOCUMENT_KEY_SQL).alias("identity")


def doc_id_bucket(num_buckets: int) -> Column:
    """Return a stable, uniform hash bucket: CRC-32 of the ID string modulo ``num_buckets``. Null IDs map to 0."""
    return F.expr(f"crc32(coalesce(string(doc_id), '')) % {num_buckets}")


def join_documents(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Pack each document into a ``row`` struct and join to ``doc_keys``, which must be unique on ``identity``."""
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        document_key(),
        F.spark_partition_id().alias("origin"),
    )
    return size_aware_join(
        keyed_docs, doc_keys.select("identity"), "identity", how, spread="origin"
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_keys`` on ``identity``, preserving all document columns."""
    return join_documents(docs, excluded_keys, "left_anti").select("row.*")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing existing columns of the same name."""
    return flatten_row_structs(
        df.select(F.struct("*").alias("row"), struct_col.alias("added"))
    )


def flatten_row_structs(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``added`` structs into columns. ``added`` takes precedence on name conflicts."""
    row_fields, added_fields = (
        df.schema[name].dataType.names for name in ("row", "added")
    )
    retained_cols = [
        F.col("row")[name].alias(name)
        for name in row_fields
        if name.lower() not in added_fields
    ]
    return df.select(*retained_cols, "added.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]
