"""The latest earlier value within a group, however large the group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def wall_clock_hour(time: str) -> Column:
    """The hour of a time without a zone, as a block that follows the order of time."""
    return F.struct(F.to_date(time), F.hour(time))


def latest_earlier(rows: DataFrame, group: list[str], block: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """``rows`` with the column ``name``: the last non-null ``value`` before each row of its group.

    ``order`` puts the rows of a group in order, and ``block`` grows with it.
    Only the rows of one block are sorted together; what a block leaves behind
    is carried over the later blocks, one row each.  So a group that holds much
    of the table is spread over many tasks.
    """
    within = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    blocked = rows.withColumn("_block", block)
    blocked = blocked.withColumn("_within", F.last(value, ignorenulls=True).over(within))
    ends = blocked.groupBy(*group, "_block").agg(
        F.max_by(value, F.when(value.isNotNull(), F.struct(*order))).alias("_end"))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*group, "_block", F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    return (blocked.join(carried, [*group, "_block"]).withColumn(name, F.coalesce("_within", "_carried"))
            .drop("_block", "_within", "_carried"))


def running_sums(rows: DataFrame, group: list[str], block: Column, order: list[str], values: list[str]) -> DataFrame:
    """``rows`` with each of ``values`` added up over its group, from the first row to the row itself.

    As in ``latest_earlier``, only the rows of one ``block`` are sorted
    together, and each block hands one row of sums to the later ones.
    """
    within = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocked = rows.withColumn("_block", block)
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocked.groupBy(*group, "_block").agg(*(F.sum(v).alias(f"_sum_{v}") for v in values))
               .select(*group, "_block", *(F.coalesce(F.sum(f"_sum_{v}").over(before), F.lit(0)).alias(f"_carried_{v}") for v in values)))
    summed = blocked.withColumns({v: F.sum(v).over(within) for v in values}).join(carried, [*group, "_block"])
    return summed.withColumns({v: F.col(v) + F.col(f"_carried_{v}") for v in values}).select(*rows.columns)
