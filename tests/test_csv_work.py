"""Test the cost of reading CSV files with multiline fields, using synthetic records."""

import pyarrow.parquet as pq
import pytest

from cardsieve.sources.csv_files import read_csv
from cardsieve.sources.layouts import TRANSACTION_FILES
from cardsieve.sources.readers import read_transactions
from tests.plans import capture_write_plans
from tests.rows import session_settings, collect_tuples
from tests.test_readers import write_csv

RECORDS = [(seq, "two\nlines" if seq % 20 == 0 else 'one 5"') for seq in range(1, 101)]


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_records_are_numbered_without_window_over_raw_lines(
    spark, tmp_path, monkeypatch, batch_rows
):
    path = write_csv(tmp_path / "log.csv", ["id_user", "timestamp_tr"], *RECORDS)
    plans = capture_write_plans(monkeypatch)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert (
            collect_tuples(read_transactions(spark, path), "tx_seq", "timestamp_tr")
            == RECORDS
        )
    raw_line_plans = [plan for plan in plans if "value#" in plan]
    assert raw_line_plans and not any("Window" in plan for plan in raw_line_plans)


def test_scratch_files_use_zstd_compression(spark, tmp_path):
    path = write_csv(
        tmp_path / "log.csv", ["tx_seq", "timestamp_tr", "id_user"], *RECORDS
    )
    files = (
        read_csv(spark, path, TRANSACTION_FILES).inputFiles()
        + read_transactions(spark, path).inputFiles()
    )
    footers = [pq.read_metadata(file.removeprefix("file://")) for file in files]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
