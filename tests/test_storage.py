from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cardsieve.settings import PARTITION_ROWS
from cardsieve.sources import scratch, tables
from cardsieve.sources.filesystem import OwnedFolder, SharedPath
from cardsieve.sources.tables import AppendOnlyTable, TableStore, KeyedTable
from tests.rows import make_df, session_settings, collect_tuples


def rows(spark, *pairs):
    return make_df(spark, pairs, "key int, value string")


def make_keyed_table(spark, store_dir, **options):
    return KeyedTable(TableStore(spark, str(store_dir)), "table", ["key"], **options)


def interrupt(*_):
    raise InterruptedError


def make_key_value_df(spark, start, stop):
    return spark.range(start, stop).selectExpr("int(id) AS key", "string(id) AS value")


@pytest.fixture(params=["1", "1000"])
def any_partition_size(spark, request):
    with session_settings(spark, {PARTITION_ROWS: request.param}):
        yield


def test_applies_latest_change_per_key(spark, tmp_path, any_partition_size):
    table = make_keyed_table(spark, tmp_path)
    table.upsert(rows(spark, (1, "a"), (2, "b"), (3, "c")))
    first_snapshot_df = table.read()
    table.upsert(rows(spark, (2, None), (4, "d")), deleted=rows(spark, (3, "")))
    assert collect_tuples(table.read()) == [(1, "a"), (2, None), (4, "d")]
    table.upsert(rows(spark, (3, "back")), deleted=rows(spark, (4, ""), (9, "")))
    table.upsert(rows(spark))
    assert collect_tuples(table.read()) == [(1, "a"), (2, None), (3, "back")]
    assert collect_tuples(
        table.lookup(rows(spark, (3, "x"), (3, "y"), (4, "z")), "key")
    ) == [(3, "back")]
    assert collect_tuples(first_snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]
    table.replace(rows(spark, (7, "only")))
    assert (collect_tuples(table.read()), table.store.version) == ([(7, "only")], 5)


def test_uncommitted_changes_are_not_visible(spark, tmp_path, monkeypatch):
    table = make_keyed_table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(spark, (1, "old")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "create_file", interrupt)
        table.upsert(rows(spark, (1, "lost")))
    assert collect_tuples(table.read()) == [(1, "old")]
    table.upsert(rows(spark, (1, "new")))
    assert collect_tuples(table.read()) == [(1, "new")]


def test_reader_sees_latest_commit(spark, tmp_path):
    writer, reader = (make_keyed_table(spark, tmp_path) for _ in range(2))
    for value in ("a", "b"):
        writer.upsert(rows(spark, (1, value)))
        assert collect_tuples(reader.read()) == [(1, value)]


def test_multi_table_commit_is_atomic(spark, tmp_path):
    keyed_table = make_keyed_table(spark, tmp_path)
    reader_store = TableStore(spark, str(tmp_path))
    append_table = AppendOnlyTable(keyed_table.store, "growing", ["key"], place="key")
    for value in ("a", "b"):
        with keyed_table.store.commit():
            keyed_table.upsert(rows(spark, (1, value)))
            append_table.append(rows(spark, (1, value)))
            assert reader_store.version == "ab".index(value)
    with pytest.raises(InterruptedError), keyed_table.store.commit():
        append_table.append(rows(spark, (2, "lost")))
        interrupt()
    assert (
        collect_tuples(keyed_table.read()),
        collect_tuples(append_table.read()),
        reader_store.version,
    ) == ([(1, "b")], [(1, "a"), (1, "b")], 2)
    append_table.append(rows(spark, (3, "c")))
    assert collect_tuples(append_table.read()) == [(1, "a"), (1, "b"), (3, "c")]


def test_upsert_keeps_unchanged_partition_files_and_drops_empty_partitions(
    spark, tmp_path, small_partitions
):
    table = make_keyed_table(spark, tmp_path, place="key")
    table.replace(make_key_value_df(spark, 0, 80))
    files_before = set(table.read().inputFiles())
    table.upsert(
        rows(spark, (1, "changed"), (81, "new")),
        deleted=make_key_value_df(spark, 0, 80).filter("key % 8 = 2"),
    )
    files_after = set(table.read().inputFiles())
    assert files_before & files_after == {
        file for file in files_before if "=9/" not in file and "=10/" not in file
    }
    assert all("_partition=9/" in file for file in files_after - files_before)
    remaining_rows = {key: str(key) for key in range(80) if key % 8 != 2}
    assert dict(collect_tuples(table.read())) == remaining_rows | {
        1: "changed",
        81: "new",
    }


def test_partition_count_scales_with_rows_and_skewed_partition_is_written_in_parallel(
    spark, tmp_path, small_partitions
):
    table = make_keyed_table(spark, tmp_path, place="if(key < 100, key, 0)")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for start, stop, expected_partitions in [(0, 5, 1), (5, 25, 2), (25, 200, 16)]:
            table.upsert(make_key_value_df(spark, start, stop))
            assert (
                len({Path(file).parent.name for file in table.read().inputFiles()})
                == expected_partitions
            )
    assert collect_tuples(table.read()) == collect_tuples(
        make_key_value_df(spark, 0, 200)
    )
    assert sum("_partition=16/" in file for file in table.read().inputFiles()) >= 8


def test_prunes_partitions_across_appends_of_different_sizes(
    spark, tmp_path, small_partitions
):
    history = AppendOnlyTable(
        TableStore(spark, str(tmp_path)), "history", ["key"], place="key"
    )
    for stop in (80, 20, 0, 4):
        history.append(make_key_value_df(spark, 0, stop))
    assert collect_tuples(history.lookup(rows(spark, (3, "")), "key")) == [(3, "3")] * 3
    assert history.near(rows(spark, (3, ""))).count() == 80 // 8 + 20 // 2 + 4
    assert history.near(rows(spark)).count() == 0


def test_writer_deletes_only_its_own_superseded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "KEPT_COMMITS", 2)
    make_keyed_table(spark, tmp_path).upsert(rows(spark, (1, "of an earlier run")))
    table = make_keyed_table(spark, tmp_path)
    for value in "abcd":
        table.upsert(rows(spark, (1, value)))
    assert collect_tuples(spark.read.parquet(table.path), "value") == [
        ("c",),
        ("d",),
        ("of an earlier run",),
    ]


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(scratch.materialize(rows(spark, (1, "a"))))
    with scratch.scratch_scope(spark):
        materialized_df, count = scratch.materialize_with_count(
            rows(spark, (1, "a"), (2, "b"))
        )
        inner_file = get_first_input_file(materialized_df)
        assert count == 2 and inner_file.exists()
        assert scratch.materialize_with_count(materialized_df.filter("false"))[1] == 0
    assert outer_file.exists() and not inner_file.exists()


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "table"
        )
