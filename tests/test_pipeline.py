"""The report run: outputs, stop at first error, resume after a stop."""

import os

import pytest

from tidewater.plans.pipeline import run_reports
from tidewater.sources.fs import is_complete


def _paths(data_dir):
    return f"{data_dir}/sales_records.parquet", f"{data_dir}/user_events.parquet"


def _snapshot(root):
    out = {}
    for name in ("daily_sales_summary", "device_analysis", "summary_report"):
        folder = os.path.join(root, name)
        parts = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert len(parts) == 1
        with open(os.path.join(folder, parts[0]), encoding="utf-8") as fh:
            out[name] = fh.read()
    return out


def test_clean_run_writes_three_reports(spark, sf001, scratch):
    sales, events = _paths(sf001)
    result = run_reports(spark, sales, events, scratch, at=1700000000)
    rows = [tuple(r) for r in result["summary_report"].collect()]
    assert [m for m, _ in rows][-1] == "processing_timestamp" and rows[-1][1] == "1700000000"
    assert set(_snapshot(scratch)) == {"daily_sales_summary", "device_analysis", "summary_report"}


def test_stops_at_first_error(spark, sf001, scratch):
    sales, _ = _paths(sf001)
    with pytest.raises(Exception):
        run_reports(spark, sales, f"{scratch}/missing.parquet", f"{scratch}/out", at=1)
    assert is_complete(spark, f"{scratch}/out/daily_sales_summary")
    assert not os.path.exists(f"{scratch}/out/summary_report")


def test_resume_reuses_complete_reports_and_matches_clean_run(spark, sf001, scratch):
    sales, events = _paths(sf001)
    clean = f"{scratch}/clean"
    run_reports(spark, sales, events, clean, at=1700000000)
    with pytest.raises(Exception):
        run_reports(spark, sales, f"{scratch}/missing.parquet", f"{scratch}/res", at=1700000000,
                    run_id="r1")
    daily_folder = f"{scratch}/res/run=r1/daily_sales_summary"
    before = {f: os.path.getmtime(os.path.join(daily_folder, f)) for f in os.listdir(daily_folder)}
    run_reports(spark, sales, events, f"{scratch}/res", at=1700000000, run_id="r1", resume=True)
    after = {f: os.path.getmtime(os.path.join(daily_folder, f)) for f in os.listdir(daily_folder)}
    assert before == after
    assert _snapshot(f"{scratch}/res/run=r1") == _snapshot(clean)


def test_header_only_csv_inputs_give_empty_reports_and_null_metrics(spark, scratch):
    os.makedirs(f"{scratch}/sales")
    os.makedirs(f"{scratch}/events")
    with open(f"{scratch}/sales/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("date,region,product,quantity,price,sales_rep\n")
    with open(f"{scratch}/events/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("user_id,event_type,timestamp,page,session_id,device_type\n")
    result = run_reports(spark, f"{scratch}/sales", f"{scratch}/events", f"{scratch}/out",
                         at=42, input_format="csv")
    assert result["daily_sales_summary"].count() == 0
    assert result["device_analysis"].count() == 0
    rows = [tuple(r) for r in result["summary_report"].collect()]
    assert rows == [("total_sales_quantity", None), ("total_sales_revenue", None),
                    ("total_user_events", None), ("total_unique_users", None),
                    ("processing_timestamp", "42")]


def test_non_numeric_quantity_fails_the_run(spark, scratch):
    os.makedirs(f"{scratch}/sales")
    with open(f"{scratch}/sales/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("date,region,product,quantity,price,sales_rep\n2024-01-01,N,p,lots,1.5,r\n")
    with pytest.raises(Exception):
        run_reports(spark, f"{scratch}/sales", f"{scratch}/none", f"{scratch}/out", at=1,
                    input_format="csv")
    assert not os.path.exists(f"{scratch}/out/daily_sales_summary/_SUCCESS")


def test_frames_give_the_same_reports_as_their_files(spark, sf001, scratch):
    sales, events = _paths(sf001)
    run_reports(spark, sales, events, f"{scratch}/paths", at=1)
    run_reports(spark, spark.read.parquet(sales), spark.read.parquet(events), f"{scratch}/frames", at=1)
    assert _snapshot(f"{scratch}/frames") == _snapshot(f"{scratch}/paths")
