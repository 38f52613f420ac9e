"""Tests for the file readers. Synthetic field values exercise edge cases of the CSV dialect."""

import csv
import gzip
import io
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cardsieve.functions.text import NULL_MARKERS
from cardsieve.plans.loading import load_transactions, load_users
from cardsieve.queries.inputs import input_quality_report
from cardsieve.settings import USER_ID_TYPE, USER_TIME_FORMAT
from cardsieve.sources.csv_files import ORIGIN_COLUMNS, read_csv
from cardsieve.sources.layouts import (
    TRANSACTION_FILES,
    MalformedInputError,
    MissingColumnError,
)
from cardsieve.sources.readers import read_transactions, read_users
from cardsieve.sources.sinks import CSV_WRITE_OPTIONS
from tests.rows import make_arrow_table, log, session_settings, collect_tuples

EDGE_CASE_VALUES = [
    " padded\t",
    " ",
    "a,b",
    'say "no"',
    '"',
    '""',
    ' "late quote"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nbreaks",
    "\n",
    "#hash",
    "Ґарн é",
    " N/A",
]


def write_csv(path, *rows, encoding="utf-8", line_end="\n"):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_text_and_converts_null_markers_to_null(spark, tmp_path, line_end):
    values = [*EDGE_CASE_VALUES, *NULL_MARKERS]
    records = [[value, 1, "", value] for value in values]
    path = write_csv(
        tmp_path / "log.csv",
        ["status", "id_user", "timestamp_tr", "device"],
        *records,
        line_end=line_end,
    )
    expected = [
        (seq, value, value)
        for seq, value in enumerate(EDGE_CASE_VALUES + [None] * len(NULL_MARKERS), 1)
    ]
    assert (
        collect_tuples(read_transactions(spark, path), "tx_seq", "status", "device")
        == expected
    )


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    transactions_df = log(
        spark,
        [
            {"id_user": 1, "card_holder": value, "device": value}
            for value in EDGE_CASE_VALUES
        ]
        + [{}],
    )
    transactions_df.write.options(**CSV_WRITE_OPTIONS).csv(f"{tmp_path}/export")
    assert collect_tuples(
        read_transactions(spark, f"{tmp_path}/export")
    ) == collect_tuples(transactions_df)


@pytest.mark.parametrize("breaks", ["", "\r\n"])
def test_csv_round_trip_preserves_random_text(spark, tmp_path, breaks):
    rng = random.Random(3)
    alphabet = (
        "ab ,\"'\\#\t\0é\N{LINE SEPARATOR}\N{NEXT LINE}\N{BYTE ORDER MARK}" + breaks
    )
    columns = ["timestamp_tr", "card_holder", "device"]
    rows = [
        {name: "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for name in columns}
        for _ in range(3000)
    ]
    transactions_df = log(spark, rows)
    transactions_df.select("id_user", *columns).write.options(**CSV_WRITE_OPTIONS).csv(
        f"{tmp_path}/export"
    )
    assert collect_tuples(
        read_transactions(spark, f"{tmp_path}/export")
    ) == collect_tuples(transactions_df)


def test_assigns_tx_seq_across_files_with_different_schemas(spark, tmp_path):
    write_csv(
        tmp_path / "b [1].csv",
        ["timestamp_tr", "shop", "id_user"],
        ["t3", "web", 30],
        ["t4", "app", ""],
    )
    write_csv(
        tmp_path / "a.csv",
        ["id_user", "timestamp_tr"],
        [10, "t1"],
        [20, "t2"],
        encoding="utf-8-sig",
    )
    write_csv(tmp_path / "c.csv", ["id_user", "timestamp_tr"])
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b"id_user,timestamp_tr\n50.0,t5"))
    assert collect_tuples(
        read_transactions(spark, str(tmp_path)),
        "tx_seq",
        "id_user",
        "timestamp_tr",
        "shop",
        "status",
    ) == [
        (1, 10, "t1", None, None),
        (2, 20, "t2", None, None),
        (3, 30, "t3", "web", None),
        (4, None, "t4", "app", None),
        (5, 50, "t5", None, None),
    ]


@pytest.mark.parametrize("note", ["plain", 'quoted, "twice"', "first\n7,second"])
def test_preserves_row_order_across_input_splits(spark, tmp_path, note):
    path = write_csv(
        tmp_path / "log.csv",
        ["id_user", "timestamp_tr"],
        *[[seq, note] for seq in range(1, 501)],
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        transactions_df = read_transactions(spark, path)
    assert collect_tuples(transactions_df, "tx_seq", "id_user", "timestamp_tr") == [
        (seq, seq, note) for seq in range(1, 501)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_csv_in_multiple_splits(spark, tmp_path, line_end):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices('ab,"\n\r', k=rng.choice([1, 3, 9, 9, 900])))
        for _ in range(400)
    ]
    records = [(seq, texts[seq], texts[-seq]) for seq in range(1, 400)]
    path = write_csv(
        tmp_path / "log.csv",
        ["id_user", "timestamp_tr", "device"],
        *records,
        line_end=line_end,
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.maxPartitionNum": "8",
        },
    ):
        assert (
            read_csv(spark, path, TRANSACTION_FILES).select("_split").distinct().count()
            > 50
        )
        assert (
            collect_tuples(
                read_transactions(spark, path), "tx_seq", "timestamp_tr", "device"
            )
            == records
        )


def test_tolerates_unescaped_quotes_blank_lines_and_short_records(spark, tmp_path):
    records = '1,t,5" disk\n\n2,7",x\n3,"two\n\nlines"\n4,t,end"'
    (tmp_path / "log.csv").write_text(f"\nid_user,timestamp_tr,device\n{records}")
    expected = [
        (1, "t", '5" disk'),
        (2, '7"', "x"),
        (3, "two\n\nlines", None),
        (4, "t", 'end"'),
    ]
    assert (
        collect_tuples(
            read_transactions(spark, f"{tmp_path}/log.csv"),
            "tx_seq",
            "timestamp_tr",
            "device",
        )
        == expected
    )


@pytest.mark.parametrize(
    "records, fault",
    [
        ("1,t,12,50,fail\n", "more fields"),
        ('1,t,"a\nb",ok\n2,t,12,50,\n', "more fields"),
        ('1,t,"12,fail\n2,t,3,fail\n', "never closed"),
    ],
)
def test_rejects_records_with_extra_fields_or_unclosed_quotes(
    spark, tmp_path, records, fault
):
    (tmp_path / "bad.csv").write_text(f"id_user,timestamp_tr,amount,status\n{records}")
    with pytest.raises(
        (MalformedInputError, PySparkException), match=rf"bad\.csv .*{fault}"
    ):
        read_transactions(spark, str(tmp_path)).collect()


def test_reads_carriage_return_line_endings(spark, tmp_path):
    path = write_csv(
        tmp_path / "log.csv",
        ["id_user", "timestamp_tr"],
        [1, "t"],
        [2, "u"],
        line_end="\r",
    )
    assert collect_tuples(
        read_transactions(spark, path), "tx_seq", "id_user", "timestamp_tr"
    ) == [(1, 1, "t"), (2, 2, "u")]


def test_rejects_multiline_header_and_renames_duplicate_columns(spark, tmp_path):
    with pytest.raises(MalformedInputError, match="header of one short line"):
        read_transactions(
            spark,
            write_csv(
                tmp_path / "a.csv", ["id_user", "timestamp_tr", "two\nlines"], [1, "t"]
            ),
        )
    path = write_csv(
        tmp_path / "b.csv",
        ["id_user", "timestamp_tr", "status", "Status"],
        [1, "t", "a", "b"],
    )
    assert collect_tuples(read_transactions(spark, path), "status", "`Status.1`") == [
        ("a", "b")
    ]


@pytest.mark.parametrize(
    "record, email, gender",
    [
        ('5" screen,"one\n7,two",6" pad', "one\n7,two", '6" pad'),
        ('5" screen,"one\ntwo",x', "one\ntwo", "x"),
    ],
)
def test_unescaped_quote_next_to_multiline_field_does_not_split_record(
    spark, tmp_path, record, email, gender
):
    (tmp_path / "users.csv").write_text(
        f"id_user,timestamp_reg,device,email,gender\n1,2025-01-01,{record}\n"
    )
    users_df = read_users(spark, str(tmp_path))
    assert collect_tuples(users_df, "id_user", "device", "email", "gender") == [
        (1, '5" screen', email, gender)
    ]


def reference_csv_records(text):
    """Parse text with Python's csv module, skipping blank lines. Return None if it ends inside a quoted field."""
    lines = io.StringIO(text + "\nlast", newline="").readlines()
    reader, records = csv.reader(lines), []
    for fields in reader:
        if lines[reader.line_num - 1].strip(" \t\r\n"):
            records.append(fields)
    return records[:-1] if records[-1] == ["last"] else None


@pytest.mark.parametrize("split_bytes", [23, 160, 10**6])
def test_csv_parsing_matches_standard_library(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    header = ["id_user", "timestamp_tr", *"abcd"]
    expected = []
    tokens = [*'aé""",, \t\\\0#', '""', ',"', '",', "\n", "\r", "\r\n"]
    for file_index in range(24):
        text = ",".join(header)
        while len(text) < 40 + 25 * file_index:
            chunk = "".join(rng.choices(tokens, k=rng.randint(0, 14)))
            records = reference_csv_records(chunk)
            if records is not None and all(
                len(fields) <= len(header) for fields in records
            ):
                text += rng.choice(["\n", "\r", "\r\n"]) + chunk
        prefix = rng.choice(["", "\N{BYTE ORDER MARK}", " \n" * 30])
        (tmp_path / f"{file_index:02d}.csv").write_bytes((prefix + text).encode())
        expected += [
            fields + [""] * (len(header) - len(fields))
            for fields in reference_csv_records(text)[1:]
        ]
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }
    with session_settings(spark, split_conf):
        records = read_csv(spark, str(tmp_path), TRANSACTION_FILES)
    sorted_rows = sorted(records.select(*ORIGIN_COLUMNS, *header).collect())
    assert [[field or "" for field in row[2:]] for row in sorted_rows] == expected


def test_well_formed_lines_with_unescaped_quotes_skip_second_pass(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices('a"", \t\\#é', k=rng.randint(0, 4))) for _ in range(6000)
    ]
    fields = [
        '"' + text.replace('"', '""') + '"' if text[:1] == '"' or "," in text else text
        for text in texts
    ]
    lines = [
        f"{seq},{fields[seq]},{fields[-seq]}" + rng.choice(["\n", "\r", "\r\n"])
        for seq in range(3000)
    ]
    (tmp_path / "log.csv").write_bytes(
        ("id_user,timestamp_tr,device\n" + "".join(lines)).encode()
    )
    records_df = read_csv(spark, str(tmp_path), TRANSACTION_FILES).fillna("")
    assert [file.endswith("log.csv") for file in records_df.inputFiles()] == [True]
    assert collect_tuples(
        records_df.selectExpr("int(id_user)", "timestamp_tr", "device")
    ) == [(seq, texts[seq], texts[-seq]) for seq in range(3000)]


def test_merges_parquet_schemas_and_reports_file_missing_required_column(
    spark, tmp_path
):
    pq.write_table(
        make_arrow_table(
            [(1, "t"), (None, None)], "id_user bigint, timestamp_tr string"
        ),
        tmp_path / "a.parquet",
    )
    wider_table = make_arrow_table(
        [("fail", "t", 2)], "status string, timestamp_tr string, id_user bigint"
    )
    pq.write_table(wider_table, tmp_path / "b.parquet")
    assert collect_tuples(
        read_transactions(spark, str(tmp_path)), "tx_seq", "status"
    ) == [(1, None), (2, None), (3, "fail")]
    pq.write_table(
        make_arrow_table([("t",)], "timestamp_tr string"), tmp_path / "c.parquet"
    )
    with pytest.raises(MissingColumnError, match=r"id_user.*c\.parquet"):
        read_transactions(spark, str(tmp_path))


def test_parses_custom_time_format_strictly_in_utc(spark, tmp_path):
    timestamps = [
        " 01/31/2025 22:30\t",
        "1/31/2025 22:30",
        "02/30/2025 10:00",
        "01/31/2025 22:30:59",
        "2025-01-31",
        "N/A",
    ]
    path = write_csv(
        tmp_path / "log.csv", ["id_user", "timestamp_tr"], *enumerate(timestamps)
    )
    expected = list(enumerate(["2025-01-31 22:30:00"] + [None] * 5))
    assert (
        collect_tuples(
            read_transactions(spark, path, time_format="MM/dd/yyyy HH:mm"),
            "id_user",
            "timestamp_tr",
        )
        == expected
    )
    path = write_csv(
        tmp_path / "users.csv",
        ["id_user", "timestamp_reg"],
        [1, "31.01.2025 23:30 +0100"],
    )
    with session_settings(spark, {USER_TIME_FORMAT: "dd.MM.yyyy HH:mm Z"}):
        assert collect_tuples(read_users(spark, path), "timestamp_reg") == [
            ("2025-01-31 22:30:00",)
        ]


def test_quality_report_uses_raw_csv_values(spark, tmp_path):
    for dataset in ("train", "test"):
        (tmp_path / f"{dataset}_transactions.csv").write_text(
            'id_user,timestamp_tr\n1,N/A\n2,\n3,""\n4, \nnull,soon\n'
        )
        (tmp_path / f"{dataset}_users.csv").write_text(
            "id_user,timestamp_reg,is_fraud\n1,,yes\n2,,1\n3,,2\n4,,NaN\n"
        )
    report = {
        row[:2]: row[2:]
        for row in collect_tuples(input_quality_report(spark, str(tmp_path)))
    }
    assert report["train_transactions", "timestamp_tr"] == (5, 1, 2, 1, 1)
    assert report["train_transactions", "id_user"] == (5, 0, 1, 0, 0)
    assert report["train_users", "is_fraud"] == (4, 0, 1, 0, 2)


def test_assigns_missing_parquet_tx_seq_from_file_order(spark, tmp_path):
    transactions_df = spark.range(1, 41, numPartitions=4).selectExpr(
        "id AS id_user", "'t' AS timestamp_tr"
    )
    transactions_df.write.parquet(f"{tmp_path}/log")
    assert collect_tuples(
        read_transactions(spark, f"{tmp_path}/log"), "tx_seq", "id_user"
    ) == [(n, n) for n in range(1, 41)]


def test_missing_column_error_includes_file_name(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ["id_user", "timestamp_tr"], [1, "t"])
    write_csv(tmp_path / "b.csv", ["id_user", "time"], [1, "t"])
    with pytest.raises(MissingColumnError, match=r"timestamp_tr.*b\.csv"):
        read_transactions(spark, str(tmp_path))
    with pytest.raises(MissingColumnError, match="tx_seq"):
        read_transactions(spark, f"{tmp_path}/a.csv", numbered=True)


def test_label_is_required_only_for_training(spark, tmp_path):
    path = write_csv(tmp_path / "users.csv", ["id_user", "timestamp_reg"], [1, "t"])
    assert collect_tuples(read_users(spark, path), "id_user", "is_fraud") == [(1, None)]
    with pytest.raises(MissingColumnError, match="is_fraud"):
        read_users(spark, path, labelled=True)


def test_rejects_string_user_ids_unless_configured(spark, tmp_path):
    path = write_csv(
        tmp_path / "users.csv",
        ["id_user", "timestamp_reg", "is_fraud"],
        ["u-1", "t", "maybe"],
    )
    with pytest.raises(PySparkException, match=USER_ID_TYPE):
        read_users(spark, path).collect()
    with session_settings(spark, {USER_ID_TYPE: "string"}):
        assert collect_tuples(read_users(spark, path), "id_user", "is_fraud") == [
            ("u-1", None)
        ]


def test_loads_user_files_into_one_table(spark, tmp_path):
    paths = {
        "train": write_csv(
            tmp_path / "train.csv",
            ["is_fraud", "id_user", "timestamp_reg"],
            [1, 5, "t"],
            [1, 5, "t"],
        ),
        "test": write_csv(
            tmp_path / "test.csv",
            ["id_user", "timestamp_reg", "plan"],
            [6, "t", "gold"],
        ),
    }
    assert collect_tuples(
        load_users(spark, paths, f"{tmp_path}/out"),
        "side",
        "id_user",
        "is_fraud",
        "plan",
    ) == [
        ("test", 6, None, "gold"),
        ("train", 5, 1, None),
        ("train", 5, 1, None),
    ]


def test_reload_overwrites_only_previous_output(spark, tmp_path):
    for id_user in (1, 2):
        path = write_csv(
            tmp_path / f"{id_user}.csv", ["id_user", "timestamp_tr"], [id_user, "t"]
        )
        loaded_df = load_transactions(spark, path, str(tmp_path))
    assert collect_tuples(loaded_df, "id_user") == [(2,)]
    assert (tmp_path / "1.csv").exists()
    with pytest.raises(ValueError, match="is an input of this job"):
        load_transactions(spark, f"{tmp_path}/transactions", str(tmp_path))
    assert collect_tuples(loaded_df, "id_user") == [(2,)]
