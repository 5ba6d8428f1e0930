"""Arrival lateness against a plain-Python walk over the rows in order."""

import datetime

import pytest

from tidewater.operators.arrival import with_arrival_order
from tidewater.plans.rollups import event_arrival_lateness
from tidewater.schemas import EVENTS_SCHEMA


def brute(times):
    out = {}
    latest = None
    for t in times:
        behind = 0 if latest is None else max(0, int((latest - t).total_seconds() // 1))
        if latest is None or latest <= t:
            bucket = "in_order"
        elif behind < 3600:
            bucket = "minutes"
        elif behind < 86400:
            bucket = "hours"
        else:
            bucket = "days"
        n, m = out.get(bucket, (0, 0))
        out[bucket] = (n + 1, max(m, behind))
        latest = t if latest is None else max(latest, t)
    return out


def _times():
    base = datetime.datetime(2024, 1, 10)
    steps = [0, 60, 30, 3600 * 5, 100, -86400 * 2, 3600 * 6, 3600 * 6 + 1, 10, -59, 7200]
    return [base + datetime.timedelta(seconds=s, microseconds=i) for i, s in enumerate(steps)]


@pytest.mark.parametrize("block", [1, 2, 4, 1 << 20])
def test_small_table_matches_walk(spark, scratch, block):
    times = _times()
    rows = [("u", "view", t, "p", "s", "d") for t in times]
    spark.createDataFrame(rows, EVENTS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/e")
    events = with_arrival_order(spark.read.schema(EVENTS_SCHEMA).parquet(f"{scratch}/e"))
    got = {r[0]: (r[1], r[2]) for r in event_arrival_lateness(events, block).collect()}
    assert got == brute(times)


def test_landed_events_match_walk(spark, sf001):
    from tidewater.jobs.cuts import event_arrival_lateness as job
    times = [r[0] for r in spark.read.parquet(f"{sf001}/user_events.parquet")
             .select("timestamp", "_metadata.row_index").orderBy("row_index").collect()]
    got = {r[0]: (r[1], r[2]) for r in job(spark, sf001).collect()}
    assert got == brute(times)


def brute_sales(dates):
    out = {}
    latest = None
    for d in dates:
        if d is None:
            bucket, behind = "no_date", None
        else:
            behind = 0 if latest is None else max(0, (latest - d).days)
            bucket = ("in_order" if behind == 0 else "1_7_days" if behind <= 7
                      else "8_30_days" if behind <= 30 else "over_30_days")
            latest = d if latest is None else max(latest, d)
        n, m = out.get(bucket, (0, None))
        m = behind if m is None else (m if behind is None else max(m, behind))
        out[bucket] = (n + 1, m)
    return out


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_sales_lateness_small_table(spark, scratch, block):
    from tidewater.plans.rollups import sales_arrival_lateness
    from tidewater.schemas import SALES_SCHEMA
    day = datetime.date(2024, 3, 1)
    offsets = [0, 1, -1, None, 5, -3, -40, 60, 29, None, 61, 20]
    dates = [None if o is None else day + datetime.timedelta(days=o) for o in offsets]
    rows = [(d, "r", "p", 1, None, "s") for d in dates]
    spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/s")
    sales = with_arrival_order(spark.read.schema(SALES_SCHEMA).parquet(f"{scratch}/s"))
    got = {r[0]: (r[1], r[2]) for r in sales_arrival_lateness(sales, block).collect()}
    assert got == brute_sales(dates)


def test_sales_lateness_on_table(spark, sf001):
    from tidewater.jobs.cuts import sales_arrival_lateness as job
    dates = [r[0] for r in spark.read.parquet(f"{sf001}/sales_records.parquet")
             .select("date", "_metadata.row_index").orderBy("row_index").collect()]
    got = {r[0]: (r[1], r[2]) for r in job(spark, sf001).collect()}
    assert got == brute_sales(dates)
