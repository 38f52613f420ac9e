from cardsieve.sources.readers import read_transactions
from tests.plans import get_query_plan
from tests.rows import collect_tuples
from tests.test_readers import write_csv


def test_csv_with_tx_seq_is_not_shuffled_or_reparsed_downstream(spark, tmp_path):
    # The multiline field is synthetic test data.
    records = [(7, 1, "two\nlines"), (9, 2, "one")]
    transactions_df = read_transactions(
        spark,
        write_csv(
            tmp_path / "log.csv", ["tx_seq", "id_user", "timestamp_tr"], *records
        ),
    )
    assert (
        collect_tuples(transactions_df, "tx_seq", "id_user", "timestamp_tr") == records
    )
    assert "Exchange" not in get_query_plan(
        transactions_df
    ) and "regexp_extract" not in get_query_plan(transactions_df)
