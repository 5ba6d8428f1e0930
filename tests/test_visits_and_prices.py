"""Carts left behind, price quartiles, run comparison, reopened tables and input previews."""

import datetime
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tidewater.cli import main
from tidewater.jobs import cuts, reports
from tidewater.plans import visits
from tidewater.plans.cleaning import clean_sales
from tidewater.plans.comparison import compare_groups, compare_runs
from tidewater.plans.pipeline import run_reports
from tidewater.plans.prices import price_quantiles, store_price_summaries
from tidewater.plans.trends import session_funnel
from tidewater.plans.warehouse import describe_tables, reopen
from tidewater.schemas import EVENTS_SCHEMA
from tidewater.sources.tables import sales_records, user_events
from tidewater.streaming.carts import unfinished_orders

AT = datetime.datetime(2024, 3, 9, 23, 50)


def event(user, minutes, kind="view", page="home", session="s", device="mobile"):
    return (user, kind, AT + datetime.timedelta(minutes=minutes), page, session, device)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_unfinished_orders_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(visits.unfinished_orders(visits.cart_steps(user_events(spark, data_dir))), data_dir, visits.UNFINISHED_ORDERS_SQL)


def test_click_of_an_earlier_day_and_equal_times(spark):
    rows = [event("a", 0, "click", "x"), event("a", 0, "CLICK ", "b"), event("a", 900, "order"), event("a", 900, "click", "later"),
            event("a", 0, "order"), event(None, 5, "order"), event("a", 2, "click", None)]
    got = visits.order_attribution(spark.createDataFrame(rows, EVENTS_SCHEMA)).collect()
    assert sorted((str(r["order_time"]), r["click_page"]) for r in got if r["user_id"]) == [
        (str(AT), None), (str(AT + datetime.timedelta(minutes=900)), "b")]
    assert [(r["click_time"], r["click_page"]) for r in got if r["user_id"] is None] == [(None, None)]


def test_visits_split_after_more_than_thirty_minutes(spark):
    rows = [event("a", m, session=s) for m, s in ((0, None), (30, "s"), (60, "t"), (60, "t"), (90.1, None), (91, None))]
    got = visits.inferred_sessions(spark.createDataFrame(rows, EVENTS_SCHEMA)).collect()
    assert sorted(tuple(r)[3:] for r in got) == [(2, 2, 0), (4, 1, 2)]


def test_sessionless_device_is_a_row_of_zeros_and_never_in_the_window(spark):
    rows = [event("a", 0, session=None, device="tv"), event("a", 0, device=None)]
    funnel = session_funnel(spark.createDataFrame(rows, EVENTS_SCHEMA))
    assert {tuple(r) for r in funnel.collect()} == {("tv", 0, 0, 0, 0), (None, 1, 1, 0, 0)}
    plan = funnel._jdf.queryExecution().optimizedPlan().toString()
    assert "isnotnull(session_id" in plan[plan.index("Window"):]


def test_price_quartiles_are_within_one_percent(spark, sf001, scratch):
    sales = sales_records(spark, sf001)
    store_price_summaries(sales, scratch + "/summaries")
    for first, last in ((None, None), (datetime.date(2024, 2, 1), datetime.date(2024, 4, 3)), (None, datetime.date(2024, 1, 9))):
        prices = defaultdict(list)
        for r in sales.select("date", "product", "price").collect():
            if first is last is None or r["date"] and (first or r["date"]) <= r["date"] <= (last or r["date"]):
                prices[r["product"]] += [] if r["price"] is None else [float(r["price"])]
        got = price_quantiles(spark, scratch + "/summaries", first, last).collect()
        assert {r["product"]: r["price_count"] for r in got} == {p: len(x) for p, x in prices.items()}
        for product, n, *quartiles in got:
            own = prices[product]
            assert quartiles == [None] * 3 if not n else quartiles == sorted(quartiles)
            for share, price in zip((0.25, 0.5, 0.75), quartiles if n else []):
                assert price in own and sum(x < price for x in own) <= (share + 0.01) * n and sum(x <= price for x in own) >= (share - 0.01) * n


def test_compared_runs(spark, sf001, odd, scratch):
    keys = ("a", "b")
    first = spark.createDataFrame([(1, None, 5), (None, None, 6), (2, "x", None), (3, "y", 7)], "a int, b string, n int")
    second = spark.createDataFrame([(1, None, 5), (None, None, 7), (2, "x", None), (4, "y", 7)], "a int, b string, n int")
    states = {(r["a"], r["b"]): r["state"] for r in compare_groups(first, second, keys).collect()}
    assert states == {(1, None): "same", (None, None): "changed", (2, "x"): "same", (3, "y"): "only_first", (4, "y"): "only_second"}
    for name, folder in (("one", sf001), ("two", sf001), ("other", odd)):
        run_reports(spark, f"{folder}/sales_records.parquet", f"{folder}/user_events.parquet", f"{scratch}/{name}")
    same = compare_runs(spark, f"{scratch}/one", f"{scratch}/two", f"{scratch}/d1").collect()
    assert [r["report"] for r in same] == ["daily_sales_summary", "device_analysis", "summary_report"]
    assert all(r["same_groups"] > 0 and tuple(r)[2:] == (0, 0, 0) for r in same)
    other = compare_runs(spark, f"{scratch}/one", f"{scratch}/other", f"{scratch}/d2").collect()
    for r in other:
        written = spark.read.parquet(f"{scratch}/d2/{r['report']}").groupBy("state").count().collect()
        assert sum(x["count"] for x in written) == sum(tuple(r)[2:]) > 0


def test_tables_are_found_again_by_their_files(spark, sf001, capsys):
    location = reports.publish_reports(spark, sf001, 7)
    names = ["daily_sales_summary", "device_analysis", "summary_report"]
    before = {n: sorted(map(str, spark.table(n).collect())) for n in names}
    for n in names:
        spark.sql(f"DROP TABLE {n}")
    for _ in range(2):
        assert reopen(spark, location) == names
        assert {n: sorted(map(str, spark.table(n).collect())) for n in names} == before
    assert main(["reopen", "--location", location]) == 0
    assert "total_revenue" in capsys.readouterr().out
    described = describe_tables(spark, names).where("table_name = 'summary_report'").orderBy("position").collect()
    assert [tuple(r) for r in described] == [("summary_report", 1, "metric", "string", 5), ("summary_report", 2, "value", "string", 5)]
    with pytest.raises(ValueError):
        reopen(spark, _elsewhere(spark, location))


def _elsewhere(spark, location):
    """A copy of one table in another folder."""
    other = f"{location}-{random.randrange(10**9)}"
    spark.table("summary_report").write.parquet(f"{other}/summary_report")
    return other


def test_input_previews_follow_row_order(spark, sf001):
    for job, table in ((reports.sales_input_preview, "sales_records"), (reports.events_input_preview, "user_events")):
        first = pq.ParquetFile(f"{sf001}/{table}.parquet").read().slice(0, 5).to_pylist()
        assert [r.asDict() for r in job(spark, sf001).collect()] == first


def test_cleaning_twice_changes_nothing(spark, odd):
    once = cuts.clean_sales_table(spark, odd)
    again = clean_sales(once.selectExpr("*", "explode(sequence(1, raw_rows)) AS k").drop("raw_rows", "k"))
    assert again.exceptAll(once).count() == 0 == once.exceptAll(again).count()


def test_visits_go_on_over_hours_and_midnight_and_start_anew_within_an_hour(spark):
    # AT plus these minutes: one visit over three hours, one that starts later in the last of them, one over midnight.
    minutes = [0, 29, 58, 88, 118, 149, 150, 1410, 1439, 1441, 1470]
    got = visits.inferred_sessions(spark.createDataFrame([event("a", m) for m in minutes], EVENTS_SCHEMA)).collect()
    at = lambda m: AT + datetime.timedelta(minutes=m)
    assert sorted(tuple(r)[1:4] for r in got) == [(at(0), at(118), 5), (at(149), at(150), 2), (at(1410), at(1470), 4)]
