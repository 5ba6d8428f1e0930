"""Landed files folded into the daily report, loaded into the warehouse, and watched in one folder."""

import os

import pytest

from tidewater.cli import main
from tidewater.plans import daily_update
from tidewater.sources.tables import landing_lines, sales_records
from tidewater.streaming import ingest as SI

SALES_HEADER = "date,region,product,quantity,price,sales_rep\n"
EVENTS_HEADER = "user_id,event_type,timestamp,page,session_id,device_type\n"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _land(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    return path


def test_report_store_is_started_once(spark, scratch, sf001):
    with pytest.raises(ValueError, match="no report"):
        daily_update.fold_in(spark, landing_lines(spark, sf001), scratch)
    daily_update.start_report(sales_records(spark, sf001).limit(3), scratch)
    with pytest.raises(ValueError, match="already"):
        daily_update.start_report(sales_records(spark, sf001), scratch)


def test_warehouse_command(spark, scratch):
    _land(scratch, "in/sales/a.csv", SALES_HEADER + "2024-01-01,N,p,2,1.5,r\n2024-01-01,N,p,2,1.5,r\nnever,N,p,1,1,r\n")
    command = ["warehouse", "--landing", f"{scratch}/in", "--location", f"{scratch}/tables", "--at", "1700000000"]
    assert main(command) == 1  # no event file
    assert not os.path.exists(f"{scratch}/tables")
    _land(scratch, "in/events/b.csv", EVENTS_HEADER + "u1,view,2024-01-01T00:00:01,home,s1,tv\nu2,view\n")
    for _ in range(2):  # loading again replaces the tables
        assert main(command) == 0
        counts = {n: spark.table(n).count() for n in (
            "sales_data", "user_events", "rejected_records", "daily_sales_summary", "device_analysis", "summary_report")}
        assert list(counts.values()) == [2, 1, 2, 1, 1, 5]
    assert spark.table("daily_sales_summary").first()["total_revenue"] == 6.0


def test_one_folder_of_both_kinds_is_logged_file_by_file(spark, scratch):
    def run():
        SI.start_folder_ingest(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck").awaitTermination()

    _land(scratch, "in/sales/new.csv", SALES_HEADER + '2024-01-01,N,Pipe 5" wide,2,1.5,r\nnever,N,p,1,1,r\n')
    _land(scratch, "in/events/header-only.csv", EVENTS_HEADER)
    run()
    old = _land(scratch, "in/events/old.txt", EVENTS_HEADER + 'u1,view,2024-01-01T00:00:01,"two\nlines",s1,tv\n')
    os.utime(old, (1_000_000_000, 1_000_000_000))
    _land(scratch, "in/readme.txt", "neither sales nor events\n")
    run()
    run()
    assert _rows(SI.ingest_log(spark, f"{scratch}/out")) == [
        ("events/header-only.csv", "events", 0, 0), ("events/old.txt", "events", 1, 0),
        ("readme.txt", None, 0, 0), ("sales/new.csv", "sales", 1, 1)]
    assert SI.ingested_table(spark, "sales", f"{scratch}/out/sales").first()["product"] == 'Pipe 5" wide'
    assert SI.ingested_table(spark, "events", f"{scratch}/out/events").count() == 1
