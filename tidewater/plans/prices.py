"""Price quartiles of any period, from small summaries that are stored once a day."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of a summary: ranks are off by well under half a percent.
ACCURACY = 1000
QUARTILES = {"lower_quartile": 0.25, "median_price": 0.5, "upper_quartile": 0.75}


def store_price_summaries(sales: DataFrame, folder: str) -> None:
    """Write one mergeable summary of the prices per date and product, replacing earlier ones."""
    price = F.col("price").cast("double")
    (sales.groupBy("date", "product")
     .agg(F.count("price").alias("price_count"), F.kll_sketch_agg_double(price, ACCURACY).alias("prices"))
     .write.mode("overwrite").parquet(folder))


def price_quantiles(spark: SparkSession, folder: str, first_day: datetime.date | None = None,
                    last_day: datetime.date | None = None) -> DataFrame:
    """Price quartiles per product from the summaries in ``folder``.

    Both days belong to the period.  Lines without a date count only if
    neither is given.
    """
    days = spark.read.parquet(folder)
    if first_day is not None:
        days = days.where(F.col("date") >= F.lit(first_day))
    if last_day is not None:
        days = days.where(F.col("date") <= F.lit(last_day))
    merged = days.groupBy("product").agg(
        F.sum("price_count").alias("price_count"),
        F.kll_merge_agg_double(F.when(F.col("price_count") > 0, F.col("prices")), ACCURACY).alias("prices"))
    return merged.select("product", "price_count", *(
        F.when(F.col("price_count") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(share))).alias(name)
        for name, share in QUARTILES.items()))
