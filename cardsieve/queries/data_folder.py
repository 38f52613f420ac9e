"""Access to a directory of payment tables that follow the standard naming convention."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.cleaning import (
    clean_transactions,
    clean_users,
    registration_times,
)
from cardsieve.operators.features.families import categorical_features
from cardsieve.operators.features.table import labelled_features, user_features
from cardsieve.operators.model import FraudModel
from cardsieve.sources.filesystem import SharedPath
from cardsieve.sources.layouts import Layout
from cardsieve.sources.models import load_model
from cardsieve.sources.readers import read_transactions, read_users, read_raw
from cardsieve.sources.scratch import new_scratch_path

TRAIN = "train"
TEST = "test"
NEW = "new"


@dataclass(frozen=True)
class DataFolder:
    """A directory with ``<split>_transactions`` and ``<split>_users`` (``.parquet`` or ``.csv``) and a saved model.

    The ``train`` split is labelled, ``test`` is to be scored, and ``new`` is the next incremental batch for ``test``.
    """

    spark: SparkSession
    path: str

    def table_path(self, name: str) -> str:
        parquet_path = f"{self.path}/{name}.parquet"
        csv_path = f"{self.path}/{name}.csv"
        return csv_path if SharedPath(self.spark, csv_path).exists() else parquet_path

    def paths(self, split: str) -> tuple[str, str]:
        """Return the paths of a split's transaction log and user file."""
        return self.table_path(f"{split}_transactions"), self.table_path(
            f"{split}_users"
        )

    def verbatim(self, name: str, layout: Layout) -> DataFrame:
        return read_raw(self.spark, self.table_path(name), layout)

    def lines(self, split: str = TRAIN) -> DataFrame:
        return read_transactions(self.spark, self.table_path(f"{split}_transactions"))

    def users(self, split: str = TRAIN, labelled: bool = False) -> DataFrame:
        return read_users(self.spark, self.table_path(f"{split}_users"), labelled)

    def attempts(self, split: str = TRAIN) -> DataFrame:
        return clean_transactions(self.lines(split))

    def profiles(self, split: str = TRAIN) -> DataFrame:
        return clean_users(self.users(split))

    def registrations(self, split: str = TRAIN) -> DataFrame:
        return registration_times(self.users(split))

    def features(self, split: str = TRAIN) -> DataFrame:
        return user_features(self.lines(split), self.users(split))

    def labelled_features(self) -> DataFrame:
        return labelled_features(self.lines(), self.users(labelled=True))

    def categories(self, split: str = TRAIN) -> DataFrame:
        return categorical_features(self.attempts(split), self.profiles(split))

    def labelled_categories(self) -> DataFrame:
        profiles = clean_users(self.users(labelled=True))
        return categorical_features(self.attempts(), profiles, ["is_fraud"]).filter(
            "is_fraud IS NOT NULL"
        )

    def model(self) -> FraudModel:
        return load_model(self.spark, self.path)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, falling back to a scratch directory for callers that only need the returned rows."""
    return out_dir or new_scratch_path(spark, "output")
