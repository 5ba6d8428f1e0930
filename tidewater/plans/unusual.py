"""Days on which a region sold far more or less than usual, often a sign of a missed or repeated delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import to_double

EARLIER_DAYS = 28
LEAST_DAYS = 7
#: In units of the usual gap.  Of normally spread revenues, about 1 in 1,300 lies further out.
FAR = 5


def unusual_sales_days(daily: DataFrame, far: int = FAR) -> DataFrame:
    """Days whose revenue is more than ``far`` usual gaps away from the region's usual revenue.

    Usual is the median of the region's last 28 days with sales, and the usual
    gap is the median distance of those days from it, so that earlier unusual
    days hardly count.  A region's first seven days are not judged.  ``daily``
    is the exact daily aggregate; sales without a date are left out.
    """
    earlier = Window.partitionBy("region").orderBy("date").rowsBetween(-EARLIER_DAYS, -1)
    # Whole cents, and sums of two middle values instead of their mean, keep every comparison exact.
    days = (daily.where("date IS NOT NULL AND total_revenue IS NOT NULL")
            .withColumn("cents", (F.col("total_revenue") * 100).cast("long"))
            .withColumn("earlier", F.array_sort(F.collect_list("cents").over(earlier)))
            .where(F.size("earlier") >= LEAST_DAYS)
            .withColumn("usual", _middle_two("earlier"))
            .withColumn("gaps", F.array_sort(F.transform("earlier", lambda c: F.abs(2 * c - F.col("usual")))))
            .withColumn("gap", _middle_two("gaps")))
    return days.where(2 * F.abs(2 * F.col("cents") - F.col("usual")) > far * F.col("gap")).select(
        "date", "region", to_double("total_revenue").alias("total_revenue"),
        (F.col("usual") / 200).alias("usual_revenue"), (F.col("gap") / 400).alias("usual_gap"))


def _middle_two(values: str) -> Column:
    """Twice the median of a sorted array."""
    size = F.size(values)
    return F.get(values, F.floor(size / 2).cast("int")) + F.get(values, F.floor((size - 1) / 2).cast("int"))


# The same result in SQL, for checking the plan against an independent engine.
UNUSUAL_SALES_DAYS_SQL = """
WITH daily AS (
  SELECT date, region, CAST(ROUND(SUM(quantity * price), 2) AS DOUBLE) AS r FROM sales_records
  WHERE date IS NOT NULL GROUP BY date, region
), judged AS (
  SELECT *, COUNT(*) OVER w AS days, MEDIAN(r) OVER w AS usual, MAD(r) OVER w AS gap FROM daily WHERE r IS NOT NULL
  WINDOW w AS (PARTITION BY region ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT date, region, r AS total_revenue, usual AS usual_revenue, gap AS usual_gap
FROM judged WHERE days >= 7 AND ABS(r - usual) > 5 * gap
"""
