"""Incrementally update the stored transaction log, feature table and predictions as new batches arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.cleaning import clean_transactions, clean_users
from cardsieve.operators.deliveries import (
    affected_users,
    changed_lines,
    diff_delivery,
    flag_transitions,
    reassigned_lines,
)
from cardsieve.operators.features.table import FEATURE_SOURCE_COLUMNS, feature_table
from cardsieve.operators.model import FraudModel
from cardsieve.operators.scoring import predict
from cardsieve.operators.skew import size_aware_join
from cardsieve.sources.layouts import TRANSACTIONS, USERS
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import AppendOnlyTable, TableStore, KeyedTable

# The log is partitioned by tx_seq ranges of this size, so new rows touch only a few partitions.
LINES_PER_RANGE = 2**18


@dataclass(frozen=True)
class DeliveryReport:
    """A batch's rows with their ``merge_action``, the affected users and, if a model is set, flag transitions."""

    lines: DataFrame
    affected: DataFrame
    transitions: DataFrame | None = None


class IncrementalStore:
    """Incrementally updated tables in one directory. Features require ``users``; predictions also need ``model``.

    The raw ``log`` is partitioned by ``tx_seq`` range and the cleaned ``attempts`` by user, so a batch rewrites
    only the partitions containing its rows and users. All tables are updated in one atomic commit, so an
    interrupted batch leaves them unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        users: DataFrame | None = None,
        model: FraudModel | None = None,
    ):
        if model is not None and users is None:
            raise ValueError("Predictions need the user file as well as the model")
        self.users = users
        self.model = model
        self.store = store = TableStore(spark, base_dir)
        self.log = KeyedTable(
            store, "transactions", ["tx_seq"], place=f"tx_seq DIV {LINES_PER_RANGE}"
        )
        self.attempts = KeyedTable(
            store, "attempts", ["id_user", "tx_seq"], place="hash(id_user)"
        )
        self.features = KeyedTable(store, "user_features", ["id_user"])
        self.predictions = KeyedTable(store, "predictions", ["id_user"])
        self.transitions = AppendOnlyTable(
            store, "flag_transitions", ["id_user"], place="hash(id_user)"
        )

    def start(self, transactions: DataFrame) -> None:
        """Run the initial load of the transaction log and all derived tables."""
        with self.store.commit():
            self.log.replace(TRANSACTIONS.conform(transactions))
            if self.users is not None:
                self.attempts.replace(_clean_and_materialize(self.log.read()))
                self.features.replace(
                    materialize(
                        feature_table(self.attempts.read(), clean_users(self.users))
                    )
                )
            if self.model is not None:
                self.predictions.replace(self._predict(self.features.read()))

    def apply(self, batch: DataFrame) -> DeliveryReport:
        """Upsert a batch on ``tx_seq`` and recompute the affected users from their full history."""
        self._check_nothing_goes_stale()
        batch = TRANSACTIONS.conform(batch)
        diff = materialize(diff_delivery(self.log.lookup(batch, "tx_seq"), batch))
        affected_ids = materialize(affected_users(diff))
        with self.store.commit():
            self.log.upsert(changed_lines(diff))
            transitions = (
                None if self.users is None else self._refresh(diff, affected_ids)
            )
        return DeliveryReport(diff, affected_ids, transitions)

    def _refresh(self, diff: DataFrame, affected_ids: DataFrame) -> DataFrame | None:
        self.attempts.upsert(
            _clean_and_materialize(changed_lines(diff)), deleted=reassigned_lines(diff)
        )
        histories = materialize(self.attempts.lookup(affected_ids))
        users = size_aware_join(
            USERS.conform(self.users),
            affected_ids,
            how="left_semi",
            spread="timestamp_reg",
        )
        features = materialize(feature_table(histories, clean_users(users)))
        users_without_attempts = affected_ids.join(features, "id_user", "left_anti")
        self.features.upsert(features, deleted=users_without_attempts)
        if self.model is None:
            return None
        rescored = self._predict(features)
        transitions = materialize(
            flag_transitions(
                affected_ids, self.predictions.lookup(affected_ids), rescored
            )
        )
        self.transitions.append(
            transitions.selectExpr(f"{self.store.version + 1}L AS delivery", "*")
        )
        self.predictions.upsert(rescored, deleted=users_without_attempts)
        return transitions

    def _predict(self, features: DataFrame) -> DataFrame:
        return materialize(
            predict(features, self.model).select("id_user", "fraud_proba", "is_fraud")
        )

    def _check_nothing_goes_stale(self) -> None:
        for table, source, name in (
            (self.features, self.users, "user file"),
            (self.predictions, self.model, "model"),
        ):
            if table.exists() and source is None:
                raise ValueError(f"{table.path} exists, so a delivery needs the {name}")
            if source is not None and not table.exists():
                raise ValueError(
                    f"The ledger was started without the {name}, so it has no {table.name} to update"
                )


def _clean_and_materialize(transactions: DataFrame) -> DataFrame:
    """Clean and materialize transactions, since table writes read their input repeatedly and cleaning is costly."""
    return materialize(
        clean_transactions(transactions).select(*FEATURE_SOURCE_COLUMNS),
        compression="zstd",
    )
