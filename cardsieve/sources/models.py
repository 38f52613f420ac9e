"""Save and load models.

A model consists of two Parquet tables and optional settings. ``save_model`` commits them atomically, so an
interrupted save leaves the previous model, if any, intact. A plain folder containing the tables can also be loaded.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.model import COLUMNS_SCHEMA, TREES_SCHEMA, FraudModel
from cardsieve.sources.commits import get_latest_content_path, publishing
from cardsieve.sources.filesystem import SharedPath
from cardsieve.sources.sinks import write_json, write_table

COLUMNS_FILE = "model_columns.parquet"
TREES_FILE = "model_trees.parquet"
SETTINGS_FILE = "model_settings.json"


def save_model(model: FraudModel, folder: str) -> None:
    """Atomically commit the model's columns, trees and settings, superseding any previous model."""
    spark = model.trees.sparkSession
    metadata = {
        "service_fold": model.service_fold,
        "tuned_threshold": model.tuned_threshold,
        "settings": model.settings,
    }
    with publishing(spark, folder) as commit_name:
        save_columns(model.columns, f"{folder}/{commit_name}")
        write_table(model.trees.coalesce(1), f"{folder}/{commit_name}", TREES_FILE)
        write_json(spark, metadata, f"{folder}/{commit_name}", SETTINGS_FILE)


def load_model(spark: SparkSession, folder: str) -> FraudModel:
    """Load the latest complete model in a folder. Without saved settings, the serving fold defaults to the fifth."""
    model_dir = _resolve_model_dir(spark, folder)
    if not all(
        SharedPath(spark, f"{model_dir}/{table}").exists()
        for table in (COLUMNS_FILE, TREES_FILE)
    ):
        raise FileNotFoundError(f"{folder} holds no completely saved model")
    trees_df = spark.read.schema(TREES_SCHEMA).parquet(f"{model_dir}/{TREES_FILE}")
    settings_path = f"{model_dir}/{SETTINGS_FILE}"
    metadata = (
        json.loads(spark.read.text(settings_path).first().value)
        if SharedPath(spark, settings_path).exists()
        else {}
    )
    return FraudModel(load_columns(spark, model_dir), trees_df, **metadata)


def save_columns(columns_df: DataFrame, folder: str) -> DataFrame:
    """Write the list of model input columns and return a DataFrame backed by the written files."""
    return write_table(columns_df, folder, COLUMNS_FILE)


def load_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``column_name`` and ``column_pos`` from a saved model or a saved list of input columns."""
    return spark.read.schema(COLUMNS_SCHEMA).parquet(
        f"{_resolve_model_dir(spark, folder)}/{COLUMNS_FILE}"
    )


def _resolve_model_dir(spark: SparkSession, folder: str) -> str:
    return get_latest_content_path(spark, folder) or folder
