from tests.plans import capture_write_plans
from tests.rows import session_settings, collect_tuples
from tests.test_storage import make_keyed_table, rows


def test_upsert_uses_one_shuffle_and_does_not_match_null_keys(
    spark, tmp_path, monkeypatch
):
    table = make_keyed_table(spark, tmp_path)
    table.replace(rows(spark, (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")))
    plans = capture_write_plans(monkeypatch)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.upsert(
            rows(spark, (2, "f"), (4, "g"), (4, "h"), (None, "i")),
            deleted=rows(spark, (3, ""), (4, "")),
        )
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert collect_tuples(table.read(), "value", "key") == [
        ("a", 1),
        ("e", None),
        ("f", 2),
        ("g", 4),
        ("h", 4),
        ("i", None),
    ]
