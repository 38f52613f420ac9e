"""Build small inputs. Every name, card, address and country here is made up for the tests."""

import random
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.operators.model import COLUMNS_SCHEMA, TREES_SCHEMA, FraudModel
from cardsieve.sources.layouts import TRANSACTIONS, USERS

START = datetime(2025, 1, 1, tzinfo=UTC)


def timestamp_at(seconds: float) -> str:
    """Return the timestamp ``seconds`` after ``START`` as an ISO 8601 string, as in the raw exports."""
    return (START + timedelta(seconds=seconds)).isoformat()


def make_arrow_table(rows: Sequence[Mapping | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Sequence[Mapping | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def log(spark: SparkSession, transactions: Sequence[Mapping]) -> DataFrame:
    """Build a raw transactions DataFrame. Omitted fields are null, and ``tx_seq`` defaults to the row number."""
    return make_df(
        spark,
        [{"tx_seq": seq, **tx} for seq, tx in enumerate(transactions, 1)],
        TRANSACTIONS.schema(spark),
    )


def make_users_df(spark: SparkSession, users: Sequence[Mapping]) -> DataFrame:
    return make_df(spark, users, USERS.schema(spark))


def collect_by_key(df: DataFrame, key: str = "id_user") -> dict:
    """Collect rows as dictionaries indexed by the ``key`` column, which must be unique."""
    records = df.toArrow().to_pylist()
    records_by_key = {record.pop(key): record for record in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls last."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(record.values()) for record in records),
        key=lambda row: [(v is None, v) for v in row],
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def random_transactions(seed: int, count: int = 400, users: int = 30) -> list[dict]:
    """Generate dirty transactions with tied timestamps and gaps at window boundaries. About a third belong to user 1."""
    rng = random.Random(seed)

    def random_timestamp() -> str | None:
        if rng.random() < 0.08:
            return rng.choice([None, "soon", "2025-02-30"])
        hours = rng.choice([0, 1, 2, 6, 7, 24, 25, 30, 48, 24 * 31, 24 * 32, 24 * 70])
        return timestamp_at(
            3600 * hours
            + rng.choice([-1, 0, 0, 1, rng.randrange(3600)])
            + rng.choice([0, 0, 0.1, 0.9])
        )

    return [
        {
            "tx_seq": 3 * seq,
            "id_user": (
                1
                if rng.random() < 1 / 3
                else rng.choice([None, *range(2, rng.randint(3, users))])
            ),
            "timestamp_tr": random_timestamp(),
            "amount": rng.choice(["4.99", "19.99", "-3", "1.5e2", "12,50", None]),
            "status": rng.choice(["fail", " FAIL\t", "success", "pending", None]),
            "error_group": rng.choice(
                ["Antifraud", "3ds fraud", "invalid CVV", "dnh", "expired", " ", None]
            ),
            "card_mask_hash": rng.choice(
                ["c1", "C1 ", "c2", f"c{rng.randrange(40)}", " ", None]
            ),
            "card_holder": rng.choice(
                ["Mr. Olo Q. Brin", "OLO BRIN", "Ysa Tarn", "Ґарн", None]
            ),
            "transaction_type": rng.choice(["first", "repeat", "wallet", "N/A"]),
            "card_country": rng.choice(["Arland", "Borland", "Éland", None]),
            "payment_country": rng.choice(["arland", "Borland", " ", None]),
            "device": rng.choice(["phone", None]),
        }
        for seq in rng.sample(range(count), count)
    ]


def random_users(seed: int, users: int = 30) -> list[dict]:
    """Generate dirty user records. Some ids are missing, null or duplicated with conflicting values."""
    rng = random.Random(seed)
    return [
        {
            "id_user": id_user,
            "timestamp_reg": rng.choice(
                [
                    timestamp_at(0),
                    timestamp_at(0),
                    timestamp_at(3600),
                    timestamp_at(-86400),
                    "never",
                    None,
                ]
            ),
            "traffic_type": rng.choice([" Organic ", "ads", None]),
            "gender": rng.choice(["female", "male", " "]),
            "reg_country": rng.choice(["ARLAND", "Borland", None]),
            "email": rng.choice(
                ["olo@Post.example", "a@b@mail.example", "no-sign", "cut@", None]
            ),
            "device": rng.choice(["desk", None]),
            "is_fraud": rng.choice([0, 0, 1, 7, None]),
        }
        for id_user in [1, None, *rng.choices(range(1, users + 3), k=users)]
    ]


def write_data_folder(spark: SparkSession, data_dir: Path) -> None:
    """Write dirty train and test tables in which most transactions of fraud-labelled users are fraud declines."""
    for seed, split_name in enumerate(["train", "test"]):
        rng = random.Random(seed)
        transactions = random_transactions(seed, count=6000, users=400)
        users = random_users(seed, users=400)
        fraud_ids = set(rng.sample(range(400), 100))
        for tx in transactions:
            if tx["id_user"] in fraud_ids and rng.random() < 0.8:
                tx |= {"status": "fail", "error_group": "Suspected fraud"}
        for user in users:
            if user["is_fraud"] in (0, 1):
                user["is_fraud"] = int(user["id_user"] in fraud_ids)
        pq.write_table(
            make_arrow_table(transactions, TRANSACTIONS.schema(spark)),
            data_dir / f"{split_name}_transactions.parquet",
        )
        users_table = make_arrow_table(users, USERS.schema(spark))
        pq.write_table(
            (
                users_table
                if split_name == "train"
                else users_table.drop_columns("is_fraud")
            ),
            data_dir / f"{split_name}_users.parquet",
        )


def leaf(value: float) -> dict:
    return {"node_value": value}


def split(
    feature: str,
    threshold: float,
    left: int = 1,
    right: int = 2,
    value: float = 0.0,
    gain: float = 1.0,
) -> dict:
    return {
        "feature": feature,
        "threshold": threshold,
        "left_child": left,
        "right_child": right,
        "gain": gain,
        "node_value": value,
    }


def make_model(
    spark: SparkSession, trees_by_fold: Mapping[int, Sequence[Sequence[dict]]]
) -> FraudModel:
    """Build a model whose column list contains exactly the features used by its trees."""
    trees = [
        (1000 * fold + round_no, fold, round_no, nodes)
        for fold, fold_trees in trees_by_fold.items()
        for round_no, nodes in enumerate(fold_trees, 1)
    ]
    feature_names = sorted(
        {node["feature"] for *_, nodes in trees for node in nodes if "feature" in node}
    )
    columns = [(name, position) for position, name in enumerate(feature_names)]
    return FraudModel(
        make_df(spark, columns, COLUMNS_SCHEMA),
        make_df(spark, trees[::-1], TREES_SCHEMA),
    )


def make_fail_rate_model(spark: SparkSession) -> FraudModel:
    """Build a model that flags a user if and only if ``fail_rate`` is at least 0.5."""
    return make_model(spark, {5: [[split("fail_rate", 0.5), leaf(-3.0), leaf(3.0)]]})
