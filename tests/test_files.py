"""Files: order, single part file, header, replacement, round trips, manifests."""

import datetime
import os
from decimal import Decimal

from tidewater.plans import reports as R
from tidewater.plans.files import ingest, manifest
from tidewater.plans.pipeline import write_daily
from tidewater.schemas import DAILY_SALES_SCHEMA, EVENTS_SCHEMA, SALES_SCHEMA
from tidewater.sources.csv import read_csv, read_report, write_csv

# Made-up text values: outer spaces, commas, quotes, line breaks, empty
# strings, non-ASCII letters and long names.
ODD_TEXT = [" lead", "trail ", "a,b", 'say "hi"', "two\nlines", "", None, "Søderland", "x" * 400,
            "back\\slash", '"', "\\N", "null"]


def _sales(spark):
    rows = [(datetime.date(2024, 1, 1 + i % 3), t, t, i - 3, Decimal(f"{i}.{i:06d}"), t)
            for i, t in enumerate(ODD_TEXT)]
    rows.append((None, None, None, None, None, None))
    return spark.createDataFrame(rows, SALES_SCHEMA)


def _part_files(folder):
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def test_sales_round_trip_keeps_every_value(spark, scratch):
    df = _sales(spark)
    write_csv(df, f"{scratch}/s", single_file=False)
    back = read_csv(spark, f"{scratch}/s", SALES_SCHEMA)
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_event_round_trip_keeps_microseconds_and_nulls(spark, scratch):
    rows = [(t, t, datetime.datetime(2024, 3, 5, 1, 2, 3, 7 + i), t, t, t)
            for i, t in enumerate(ODD_TEXT)]
    df = spark.createDataFrame(rows, EVENTS_SCHEMA)
    write_csv(df, f"{scratch}/e", single_file=False)
    back = read_csv(spark, f"{scratch}/e", EVENTS_SCHEMA)
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_a_parallel_write_cuts_large_partitions_into_several_files(spark, scratch, monkeypatch):
    monkeypatch.setattr("tidewater.sources.csv.FILE_ROWS", 4)
    df = _sales(spark).coalesce(1)
    write_csv(df, f"{scratch}/s", single_file=False)
    assert len(_part_files(f"{scratch}/s")) == -(-df.count() // 4)
    back = read_csv(spark, f"{scratch}/s", SALES_SCHEMA)
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_report_is_one_sorted_headered_file_and_replaced(spark, scratch):
    sales = _sales(spark).repartition(4)
    folder = f"{scratch}/daily_sales_summary"
    write_daily(R.daily_sales_exact(sales), folder)
    write_daily(R.daily_sales_exact(sales), folder)
    parts = _part_files(folder)
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == "date,region,total_quantity,total_revenue,transaction_count"
    back = read_report(spark, folder, DAILY_SALES_SCHEMA).collect()
    keys = [(r["date"] is not None, r["date"], r["region"] is not None, r["region"] or "")
            for r in back]
    assert keys == sorted(keys)
    assert len(back) == R.daily_sales(sales).count()
    assert back[0]["date"] is None


def test_ingest_twice_replaces(spark, scratch):
    df = _sales(spark)
    write_csv(df, f"{scratch}/src", single_file=False)
    ingest(spark, f"{scratch}/src", f"{scratch}/dst", SALES_SCHEMA)
    out = ingest(spark, f"{scratch}/src", f"{scratch}/dst", SALES_SCHEMA)
    assert out.count() == df.count()


def test_manifest_counts_rows_per_file(spark, scratch):
    df = _sales(spark)
    write_csv(df.repartition(3), f"{scratch}/m", single_file=False)
    write_csv(df.limit(0), f"{scratch}/m/empty", single_file=True)
    got = manifest(spark, f"{scratch}/m", SALES_SCHEMA).collect()
    assert sum(r["rows"] for r in got) == df.count()
    assert any(r["rows"] == 0 for r in got)
    assert all(r["bytes"] > 0 for r in got)


def test_declared_schema_rejects_swapped_columns(spark, scratch):
    import pytest
    df = _sales(spark).select("region", "date", "product", "quantity", "price", "sales_rep")
    write_csv(df, f"{scratch}/swap", single_file=False)
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/swap", SALES_SCHEMA).collect()


def test_published_table_is_replaced_and_readable_from_a_later_session(spark, scratch):
    from tidewater.plans.warehouse import publish, table_row_counts
    df = _sales(spark)
    publish(df, "sales_copy", f"{scratch}/wh/sales_copy")
    publish(df, "sales_copy", f"{scratch}/wh/sales_copy")
    later = spark.newSession()
    assert later.sql("SELECT COUNT(*) FROM sales_copy").collect()[0][0] == df.count()
    assert table_row_counts(later, ["sales_copy"]).collect()[0]["row_count"] == df.count()


def test_staged_files_read_back_in_many_splits(spark, scratch, sf001):
    from tidewater.sources.files import read_staged_lines, stage_lines
    from tidewater.sources.tables import landing_lines
    lines = landing_lines(spark, sf001)
    stage_lines(lines, f"{scratch}/landing", partitions=40)
    folders = [d for d in os.listdir(f"{scratch}/landing") if d.startswith("file_path=")]
    parts = [len([f for f in os.listdir(f"{scratch}/landing/{d}") if f.startswith("part-")])
             for d in folders]
    assert len(folders) == lines.select("file_path").distinct().count() and max(parts) > 1
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(k) for k in keys]
    try:
        for k in keys:
            spark.conf.set(k, "700")
        back = read_staged_lines(spark, f"{scratch}/landing")
        assert back.rdd.getNumPartitions() > 20
        got = sorted(tuple(r) for r in back.collect())
    finally:
        for k, v in zip(keys, before):
            spark.conf.set(k, v)
    # The text reader drops a byte-order mark at the start of a file.
    want = sorted((p, n, line[1:] if n == 1 and line.startswith("\ufeff") else line)
                  for p, n, line in lines.collect())
    assert got == want


def test_single_line_reading_splits_large_files(spark, scratch):
    df = _sales(spark).where("product IS NULL OR product NOT LIKE '%\\n%'")
    write_csv(df.coalesce(1), f"{scratch}/one", single_file=False)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "256")
        split = read_csv(spark, f"{scratch}/one", SALES_SCHEMA, multi_line=False)
        assert split.rdd.getNumPartitions() > 1
        assert split.exceptAll(df).count() == 0 and df.exceptAll(split).count() == 0
        assert read_csv(spark, f"{scratch}/one", SALES_SCHEMA).rdd.getNumPartitions() == 1
    finally:
        spark.conf.set(key, before)
