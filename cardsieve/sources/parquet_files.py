"""Read Parquet files whose schemas may differ, and detect files that are missing a required column.

Spark fills a missing column with that column's default value. Using a sentinel as the default
distinguishes a missing column from one that only contains nulls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from cardsieve.sources.filesystem import to_glob_escaped_path
from cardsieve.sources.layouts import Layout

# Use each type's extreme value so that min/max statistics can skip row groups without reading their data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775808L",
    "int": "-2147483648",
    "string": "'\U0010ffff'",
    "timestamp": "TIMESTAMP '9999-12-31 23:59:59Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59'",
    "date": "DATE '9999-12-31'",
}


def read_parquet(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read all files with schema merging. If a file is missing a required column, raise an error naming the file."""
    df = spark.read.parquet(path, mergeSchema=True)
    layout = layout.as_found_in(df.columns)
    layout.check(df.columns, path)
    if len(df.inputFiles()) > 1:
        schema, missing_predicate = build_missing_column_check(
            df.schema, layout.required
        )
        flagged_df = spark.read.schema(schema).parquet(path).filter(missing_predicate)
        for (file,) in (
            flagged_df.select("_metadata.file_path").distinct().toLocalIterator()
        ):
            layout.check(spark.read.parquet(to_glob_escaped_path(file)).columns, file)
    return df


def build_missing_column_check(
    schema: StructType, required_columns: Sequence[str]
) -> tuple[StructType, str]:
    """Return a schema with sentinel defaults and a SQL predicate matching rows from files missing a required column."""
    types = {name: schema[name].dataType.simpleString() for name in required_columns}
    sentinels = {
        name: _MISSING_COLUMN_SENTINELS.get(sql_type, f"CAST(-9 AS {sql_type})")
        for name, sql_type in types.items()
    }
    fields = [
        (
            StructField(
                field.name,
                field.dataType,
                True,
                {"EXISTS_DEFAULT": sentinels[field.name]},
            )
            if field.name in sentinels
            else field
        )
        for field in schema
    ]
    return StructType(fields), " OR ".join(
        f"{name} = {sentinel}" for name, sentinel in sentinels.items()
    )
