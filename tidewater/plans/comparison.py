"""Comparing the published reports of two runs, group by group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.pipeline import DAILY_WRITTEN_SCHEMA
from tidewater.plans.reports import DAILY_KEYS, DEVICE_KEYS
from tidewater.schemas import DAILY_SALES_FOLDER, DEVICE_ANALYSIS_FOLDER, DEVICE_ANALYSIS_SCHEMA, SUMMARY_FOLDER, SUMMARY_SCHEMA
from tidewater.sources.csv import read_report
from tidewater.sources.fs import refuse_overlap

REPORTS = {
    DAILY_SALES_FOLDER: (DAILY_WRITTEN_SCHEMA, DAILY_KEYS),
    DEVICE_ANALYSIS_FOLDER: (DEVICE_ANALYSIS_SCHEMA, DEVICE_KEYS),
    SUMMARY_FOLDER: (SUMMARY_SCHEMA, ("metric",)),
}


def compare_groups(first: DataFrame, second: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Every group of either frame: its keys, the values of both as structs, and its ``state``.

    The state is ``same``, ``changed``, ``only_first`` or ``only_second``.
    Nulls are equal to each other, in keys and in values.
    """
    values = [c for c in first.columns if c not in keys]
    packed = lambda df, side: df.select(F.struct(*keys).alias(f"{side}_key"), F.struct(*values).alias(side))
    a, b = packed(first, "first"), packed(second, "second")
    match = reduce(lambda x, y: x & y, (a["first_key"][k].eqNullSafe(b["second_key"][k]) for k in keys))
    state = (F.when(F.col("second_key").isNull(), "only_first").when(F.col("first_key").isNull(), "only_second")
             .when(F.col("first").eqNullSafe(F.col("second")), "same").otherwise("changed"))
    return a.join(b, match, "full").select(
        F.coalesce("first_key", "second_key").alias("key"), "first", "second", state.alias("state")).select(
        "key.*", "first", "second", "state")


def compare_runs(spark: SparkSession, first: str, second: str, differences: str) -> DataFrame:
    """Count the groups that two runs' published reports share, changed, or have alone.

    ``first`` and ``second`` are the runs' output folders.  The groups that
    differ are written below ``differences``, one folder a report.  The run
    time in the summary is not compared.
    """
    refuse_overlap(spark, first, second, differences)
    counts = []
    for name, (schema, keys) in REPORTS.items():
        read = lambda run: read_report(spark, f"{run.rstrip('/')}/{name}", schema)
        compared = compare_groups(*(read(run).where("metric <> 'processing_timestamp'") if name == SUMMARY_FOLDER else read(run)
                                    for run in (first, second)), keys)
        compared.where("state <> 'same'").write.mode("overwrite").parquet(f"{differences.rstrip('/')}/{name}")
        counts.append(compared.agg(*(
            F.count_if(F.col("state") == state).alias(column) for state, column in (
                ("same", "same_groups"), ("changed", "changed_groups"), ("only_first", "only_first"), ("only_second", "only_second"))
        )).select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.union, counts)
