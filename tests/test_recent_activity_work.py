from cardsieve.streaming.histories import RecentActivity
from tests.plans import get_query_plan, capture_write_plans
from tests.rows import log, random_transactions


def test_batch_is_shuffled_by_user_only_once(spark, tmp_path, monkeypatch):
    job = RecentActivity(spark, str(tmp_path))
    batch_df = job.prepare(log(spark, random_transactions(seed=2, count=40)))
    job.table.upsert(job.changed_rows(batch_df))
    plans = capture_write_plans(monkeypatch)
    plans.append(get_query_plan(job.changed_rows(batch_df)))
    assert sum(plan.count("Window [row_number()") for plan in plans) == 1
