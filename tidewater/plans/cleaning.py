"""Cleaning the sales table: one spelling per region, no exact repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_sales(sales: DataFrame) -> DataFrame:
    """Distinct sale lines with uniform region names, and ``raw_rows``, the delivered rows behind each.

    Names that differ only in case or outer spaces are one region, which takes
    its most frequent spelling; ties go to the first in code-point order.
    """
    spelling, key = F.trim("region"), F.lower(F.trim("region"))
    spellings = sales.where(F.col("region").isNotNull()).groupBy(key.alias("key"), spelling.alias("name")).agg(F.count("*").alias("n"))
    names = spellings.groupBy("key").agg(F.min(F.struct(-F.col("n"), "name")).alias("best")).select("key", "best.name")
    named = sales.join(names, key == F.col("key"), "left").withColumn("region", F.col("name"))
    return named.groupBy(*sales.columns).agg(F.count("*").alias("raw_rows"))


CLEAN_SALES_SQL = """
WITH s AS (
  SELECT lower(trim(region, ' ')) AS k, trim(region, ' ') AS name, COUNT(*) AS n FROM sales_records WHERE region IS NOT NULL GROUP BY 1, 2
), best AS (SELECT k, name FROM s QUALIFY ROW_NUMBER() OVER (PARTITION BY k ORDER BY n DESC, name) = 1)
SELECT date, best.name AS region, product, quantity, price, sales_rep, COUNT(*) AS raw_rows
FROM sales_records LEFT JOIN best ON k = lower(trim(region, ' ')) GROUP BY ALL
"""
