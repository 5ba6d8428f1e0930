"""A daily sales report that newly landed files are folded into.

A store folder holds numbered versions of the report's groups with their
exact revenue sums, and the files counted in each version.  An update adds
up the new files alone and merges the sums, so neither the earlier sales
nor the earlier files are read again.  A version counts once its groups
are written completely; an update that stops before that is done over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import line_revenue, round_money
from tidewater.operators import aggregate, rows, sum_long
from tidewater.plans.ingest import ingest_landed
from tidewater.plans.landing import files_of
from tidewater.plans.pipeline import write_daily
from tidewater.plans.reports import DAILY_KEYS
from tidewater.schemas import DAILY_SALES_FOLDER
from tidewater.sources.fs import refuse_overlap
from tidewater.streaming.snapshots import batch_folder, latest_batch

_FILES = T.StructType([T.StructField("file_path", T.StringType())])


def _sums(sales: DataFrame) -> DataFrame:
    return aggregate(sales, DAILY_KEYS, total_quantity=sum_long("quantity"),
                     revenue=F.sum(line_revenue("quantity", "price")).cast("decimal(38,6)"), transaction_count=rows())


def _publish(groups: DataFrame, store: str, version: int) -> DataFrame:
    """Write a version, replace the published report with it, and return it with revenue in cents."""
    path = batch_folder(f"{store}/groups", version)
    groups.write.mode("overwrite").parquet(path)
    exact = groups.sparkSession.read.parquet(path).select(
        *DAILY_KEYS, "total_quantity", round_money("revenue").alias("total_revenue"), "transaction_count", "change")
    write_daily(exact.drop("change"), f"{store}/{DAILY_SALES_FOLDER}")
    return exact


def start_report(sales: DataFrame, store: str) -> DataFrame:
    """Publish the report of ``sales`` as the first version in ``store``, which must have none."""
    if latest_batch(sales.sparkSession, f"{store}/groups") is not None:
        raise ValueError(f"{store!r} already holds a report")
    return _publish(_sums(sales).withColumn("change", F.lit("added")), store, 0)


def fold_in(spark: SparkSession, lines: DataFrame, store: str, landing_area: str | None = None) -> DataFrame:
    """Add the sales files of ``lines`` that no earlier update counted; return the new report.

    ``change`` tells whether a group was ``added``, ``updated`` or left
    ``unchanged`` by this update.  Rejected records go to a quarantine in
    ``store``.  A file is known by its path, so it must not be changed
    after it was counted.
    """
    refuse_overlap(spark, landing_area, store)
    current = latest_batch(spark, f"{store}/groups")
    if current is None:
        raise ValueError(f"{store!r} holds no report to update")
    version = current + 1
    counted = spark.createDataFrame([], _FILES)
    if current:
        counted = spark.read.schema(_FILES).parquet(*(batch_folder(f"{store}/files", n) for n in range(1, version)))
    files = batch_folder(f"{store}/files", version)
    (files_of(lines, "sales").select("file_path").distinct().join(counted, "file_path", "left_anti")
     .write.mode("overwrite").parquet(files))
    new_lines = lines.join(spark.read.schema(_FILES).parquet(files), "file_path", "left_semi")
    landed = ingest_landed(spark, new_lines, "sales", batch_folder(f"{store}/sales", version),
                           batch_folder(f"{store}/rejected", version))
    published = spark.read.parquet(batch_folder(f"{store}/groups", current)).drop("change")
    both = published.withColumn("new", F.lit(False)).unionByName(_sums(landed).withColumn("new", F.lit(True)))
    return _publish(both.groupBy(*DAILY_KEYS).agg(
        F.sum("total_quantity").alias("total_quantity"), F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
        F.sum("transaction_count").alias("transaction_count"), _change(F.col("new")).alias("change")), store, version)


def _change(new: Column) -> Column:
    return F.when(F.every(new), "added").when(F.some(new), "updated").otherwise("unchanged")
