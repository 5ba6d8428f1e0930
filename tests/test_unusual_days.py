"""Days of unusual revenue: where judging starts, and what counts as far."""

import datetime
import decimal

from tidewater.plans.unusual import unusual_sales_days

DAILY = "date date, region string, total_revenue decimal(38,2)"


def days(region, *revenues):
    return [(datetime.date(2024, 1, 1) + datetime.timedelta(days=k), region, None if r is None else decimal.Decimal(r))
            for k, r in enumerate(revenues)]


def found(spark, rows):
    return {(r["region"], r["date"].day, r["usual_revenue"], r["usual_gap"]) for r in unusual_sales_days(spark.createDataFrame(rows, DAILY)).collect()}


def test_only_days_beyond_the_limit_are_listed(spark):
    week = ["10", "11", "12", "13", "14", "15", "16"]  # median 13, median distance 2
    assert found(spark, days("edge", *week, "23") + days("over", *week, "23.01") + days("under", *week, "2.99")) == {
        ("over", 8, 13.0, 2.0), ("under", 8, 13.0, 2.0)}


def test_short_histories_gaps_and_missing_regions(spark):
    rows = days("new", *["1"] * 6, "900") + days(None, *["5"] * 7, None, "5", "5.01") + [(None, "new", decimal.Decimal("7"))] * 9
    assert found(spark, rows) == {(None, 10, 5.0, 0.0)}
    assert found(spark, []) == set()
