"""The command line: success, failure exit code, and no later report after a failure."""

import os

from tidewater.cli import main


def test_reports_command(spark, sf001, scratch):
    code = main(["reports", "--sales", f"{sf001}/sales_records.parquet",
                 "--events", f"{sf001}/user_events.parquet", "--output", scratch,
                 "--at", "1700000000"])
    assert code == 0
    for name in ("daily_sales_summary", "device_analysis", "summary_report"):
        assert os.path.exists(os.path.join(scratch, name, "_SUCCESS"))


def test_failed_step_exits_one_and_writes_nothing_later(spark, sf001, scratch):
    code = main(["reports", "--sales", f"{sf001}/sales_records.parquet",
                 "--events", f"{scratch}/missing", "--output", f"{scratch}/out"])
    assert code == 1
    assert os.path.exists(f"{scratch}/out/daily_sales_summary/_SUCCESS")
    assert not os.path.exists(f"{scratch}/out/summary_report")


def test_ingest_command(spark, scratch):
    os.makedirs(f"{scratch}/in/landing/events/dt=2024-01-01")
    with open(f"{scratch}/in/landing/events/dt=2024-01-01/a.csv", "w", encoding="utf-8") as fh:
        fh.write("user_id,event_type,timestamp,page,session_id,device_type\n"
                 "u1,view,2024-01-01T00:00:01,home,s1,tv\nu2,view,bad,home,s2,tv\n")
    assert main(["ingest", "--landing", f"{scratch}/in", "--kind", "events",
                 "--destination", f"{scratch}/t", "--quarantine", f"{scratch}/q"]) == 0
    assert spark.read.parquet(f"{scratch}/t").count() == 1
    assert spark.read.parquet(f"{scratch}/q").count() == 1
    assert main(["ingest", "--landing", f"{scratch}/in", "--kind", "events",
                 "--destination", f"{scratch}/in/t", "--quarantine", f"{scratch}/q"]) == 1
