"""The users' history, folded together from deliveries in any order."""

import pytest

from tests.compare import assert_same_rows
from tidewater.plans import history
from tidewater.sources.tables import user_events


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_deliveries_in_any_order_give_the_whole_history(spark, request, scratch, which):
    data_dir = request.getfixturevalue(which)
    events = user_events(spark, data_dir)
    part = "coalesce(pmod(hash(page, timestamp), 3), 0)"
    names = [f"history_{which}_{k}" for k in range(3)]
    history.start_history(events.where(f"{part} = 0"), names[0], f"{scratch}/0", buckets=8)
    for k in (1, 2):
        history.fold_in_events(spark, names[k - 1], events.where(f"{part} = {k}"), names[k], f"{scratch}/{k}", buckets=8)
    assert_same_rows(spark.table(names[2]), data_dir, history.USER_HISTORY_SQL)
    for name in names:
        spark.sql(f"DROP TABLE {name}")


def test_stored_history_is_not_shuffled(spark, sf001, scratch):
    events = user_events(spark, sf001)
    stored = history.start_history(events, "history_plan", f"{scratch}/plan", buckets=12)
    merged = history.merged_history(stored, events.where("page = 'cart'"), buckets=12)
    merged.collect()
    plan = merged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    scan = next(k for k, line in enumerate(plan.splitlines()) if "first_time" in line and "FileScan" in line)
    above = plan.splitlines()[:scan]
    join = max(k for k, line in enumerate(above) if "Join" in line)
    assert "Bucketed: true" in plan and not any("Exchange" in line for line in above[join:])
    files = [f for f in stored.inputFiles() if f.endswith(".parquet")]
    assert len(files) <= 12
    spark.sql("DROP TABLE history_plan")


def test_history_needs_a_new_name(spark, sf001):
    with pytest.raises(ValueError):
        history.fold_in_events(spark, "same", user_events(spark, sf001), "same", "unused")
