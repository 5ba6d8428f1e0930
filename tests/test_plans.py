"""Physical plans: pruned scans, pushed filters, no Python in the hot path."""

from tidewater.plans import reports as R
from tidewater.sources.tables import sales_records, user_events


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_scan_reads_four_columns(spark, sf001):
    plan = _plan(R.daily_sales_exact(sales_records(spark, sf001)))
    assert "ReadSchema: struct<date:date,region:string,quantity:int,price:decimal(18,6)>" in plan


def test_device_scan_reads_four_columns(spark, sf001):
    plan = _plan(R.device_analysis_unsorted(user_events(spark, sf001)))
    assert "product" not in plan and "timestamp" not in plan and "page" not in plan


def test_preview_is_a_top_k(spark, sf001):
    from tidewater.operators import preview
    plan = _plan(preview(R.publish_daily(R.daily_sales_exact(sales_records(spark, sf001))), 20,
                         R.DAILY_KEYS))
    assert "TakeOrderedAndProject" in plan


def test_cached_aggregate_is_reused(spark, sf001):
    from tidewater.operators import cached
    with cached(R.device_analysis_unsorted(user_events(spark, sf001))) as device:
        device.count()
        assert "InMemoryTableScan" in _plan(R.event_totals(device))


def test_distinct_counts_pre_aggregate_on_key_and_value(spark, sf001):
    from tidewater.plans import rollups as U
    plan = _plan(U.user_activity_counts(user_events(spark, sf001)))
    lines = [line.strip() for line in plan.splitlines()]
    expand = next(i for i, line in enumerate(lines) if "Expand" in line)
    # Above the expansion: a partial aggregate keyed by user and the distinct
    # value, then the first shuffle on those keys, so a hot user spreads.
    above = lines[:expand]
    partial = [line for line in above if line.lstrip("+- :").startswith("HashAggregate")
               and "session_id" in line and "device_type" in line]
    assert partial
    assert any("Exchange hashpartitioning(user_id" in line and "session_id" in line
               for line in above)


def _shuffles(df):
    return [line for line in _plan(df).splitlines() if "Exchange hashpartitioning" in line]


def test_rows_are_not_grouped_in_memory_before_their_shuffle(spark, sf001):
    from tidewater.operators import repeat_profile
    from tidewater.plans import rollups as U
    for df in (U.page_event_analysis(user_events(spark, sf001)), repeat_profile(user_events(spark, sf001))):
        lines = _plan(df).splitlines()
        scans = [i for i, line in enumerate(lines) if "Scan parquet" in line]
        assert scans
        for scan in scans:
            below = lines[max(i for i in range(scan) if "Exchange" in lines[i]):scan]
            assert "REPARTITION_BY_NUM" in below[0] and not any("HashAggregate" in line for line in below)


def test_events_are_shuffled_once_for_visits_and_moves(spark, sf001):
    from tidewater.plans import trends, visits
    for df, keys in ((visits.inferred_sessions(user_events(spark, sf001)), ("user_id", "hour")),
                     (trends.page_moves(user_events(spark, sf001)), ("session_id", "day"))):
        by_rows = [line for line in _shuffles(df) if "REPARTITION_BY_NUM" in line]
        assert by_rows and all(k in line for line in by_rows for k in keys)
        # The same step again for the second reader of the events, and one shuffle of what was found in them each.
        assert len(_shuffles(df)) <= 2 * len(by_rows) + 1


def test_partitions_follow_the_number_of_rows():
    from tidewater.operators.spread import partitions_for
    assert [partitions_for(n) for n in (0, 50_001, 20_000_000, 400_000_000, 1_000_000_000)] == [1, 2, 200, 200, 500]
