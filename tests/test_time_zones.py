"""Event-time results follow the written wall-clock time in any session zone."""

import datetime

import pytest
from tidewater.operators.arrival import with_arrival_order
from tidewater.plans import rollups as U
from tidewater.schemas import EVENTS_SCHEMA


@pytest.fixture()
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


ROWS = [("u", "view", datetime.datetime(2024, 3, 10, 2, 30), "p", "s", "d"),
        ("u", "view", datetime.datetime(2024, 3, 10, 1, 59), "p", "s", "d"),
        ("u", "view", datetime.datetime(2024, 1, 2, 0, 0, 0, 1), "p", "s", "d")]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"], indirect=True)
def test_lateness_does_not_depend_on_zone(spark, scratch, zone):
    spark.createDataFrame(ROWS, EVENTS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/e")
    events = with_arrival_order(spark.read.schema(EVENTS_SCHEMA).parquet(f"{scratch}/e"))
    got = {r[0]: (r[1], r[2]) for r in U.event_arrival_lateness(events).collect()}
    assert got == {"in_order": (1, 0), "minutes": (1, 31 * 60), "days": (1, 5884199)}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"], indirect=True)
def test_event_dates_do_not_depend_on_zone(spark, zone):
    df = spark.createDataFrame(ROWS, EVENTS_SCHEMA)
    got = sorted(r[0] for r in U.daily_active_users(df).collect())
    assert got == [datetime.date(2024, 1, 2), datetime.date(2024, 3, 10)]
