"""Landed CSV files: records, validation, ingest and manifest."""

import os

import pytest

from tests.landing_brute import manifest
from tidewater.plans.files import ingest
from tidewater.plans.manifest import landing_manifest
from tidewater.schemas import LANDING_LINES_SCHEMA
from tidewater.sources.tables import landing_lines
from tidewater.streaming.ingest import ingested_table, start_landed_ingest


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


# Made-up landed files covering quoting across lines, blank lines, CRLF,
# a byte-order mark, reordered and bad headers, and bad values.
SMALL = [
    ("landing/sales/dt=2024-01-01/a.csv", 1, "\ufeffdate,region,product,quantity,price,sales_rep\r"),
    ("landing/sales/dt=2024-01-01/a.csv", 2, '2024-01-01,North,"Bolt, ""big""",3,1.5,Ann-Lee\r'),
    ("landing/sales/dt=2024-01-01/a.csv", 3, "\r"),
    ("landing/sales/dt=2024-01-01/a.csv", 4, '2024-01-02, North ,"two'),
    ("landing/sales/dt=2024-01-01/a.csv", 5, ""),
    ("landing/sales/dt=2024-01-01/a.csv", 6, 'line",-4,0.000001,'),
    ("landing/sales/dt=2024-01-01/a.csv", 7, "2024-02-30,South,x,1,1,r"),
    ("landing/sales/dt=2024-01-01/a.csv", 8, "2024-02-03,South,x,12a,1,r"),
    ("landing/sales/dt=2024-01-01/a.csv", 9, "2024-02-03,South,x,1,$1,r"),
    ("landing/sales/dt=2024-01-01/a.csv", 10, "2024-02-03,South,x,99999999999,1,r"),
    ("landing/sales/dt=2024-01-01/a.csv", 11, "2024-02-03,South,x,1,1"),
    ("landing/sales/dt=2024-01-01/a.csv", 12, ",,,,,"),
    ("landing/sales/dt=2024-01-02/b.csv", 1, "QUANTITY, price,date,region,product,sales_rep"),
    ("landing/sales/dt=2024-01-02/b.csv", 2, "7,2.25,2024-01-05,East,nut,Bo-Li"),
    ("landing/sales/dt=2024-01-03/c.csv", 1, "2024-01-03,East,nut,1,1,Bo-Li"),
    ("landing/sales/dt=2024-01-03/c.csv", 2, "2024-01-03,East,nut,2,1,Bo-Li"),
    ("landing/sales/dt=2024-01-04/d.csv", 1, "date,region,product,quantity,price,sales_rep"),
    ("landing/events/dt=2024-01-01/e.csv", 1, "user_id,event_type,timestamp,page,session_id,device_type"),
    ("landing/events/dt=2024-01-01/e.csv", 2, "u1,view,2024-01-01T10:00:00,home,s1,mobile"),
    ("landing/events/dt=2024-01-01/e.csv", 3, "u1,view,2024-01-01T10:00:00.5,home,s1,mobile"),
    ("landing/events/dt=2024-01-01/e.csv", 4, "u1,view,2024-01-01 10:00:00,home,s1,mobile"),
    ("landing/events/dt=2024-01-01/e.csv", 5, "u1,view,2024-01-01T10:00:00Z,home,s1,mobile"),
    ("landing/events/dt=2024-01-01/e.csv", 6, 'u2,click,2024-01-01T25:00:00,"search?q=a,b",s2,'),
    ("landing/events/dt=2024-01-01/e.csv", 7, ',click,2024-01-01T23:59:59.123456,"search?q=""x""",,tablet'),
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, LANDING_LINES_SCHEMA)


def test_manifest_matches_brute_force(spark, small, scratch):
    got = landing_manifest(spark, small, f"{scratch}/landing", block_lines=2)
    assert _rows(got) == manifest(SMALL)


def test_manifest_on_landed_table(spark, sf001, scratch):
    lines_df = landing_lines(spark, sf001)
    got = landing_manifest(spark, lines_df, f"{scratch}/landing")
    assert _rows(got) == manifest([tuple(r) for r in lines_df.collect()])


def _land(folder, name="drop-1.csv"):
    """A made-up sales drop file of one record in a real folder."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("date,region,product,quantity,price,sales_rep\n2024-01-01,North,nut,1,2.5,Ann-Lee\n")
    return folder / name


def test_stream_takes_files_of_any_name_and_age(spark, tmp_path):
    old = _land(tmp_path / "in/sales", "drop-00-00001.csv")
    os.utime(old, (0, old.stat().st_mtime - 10 * 86400))
    places = [f"{tmp_path}/{x}" for x in ("in", "table", "bad", "ck")]
    _land(tmp_path / "in/sales", "drop-00-00002.csv")
    start_landed_ingest(spark, "sales", *places, files_per_batch=1).awaitTermination()
    older = _land(tmp_path / "in/sales/late", "any name")
    os.utime(older, (0, older.stat().st_mtime - 30 * 86400))
    start_landed_ingest(spark, "sales", *places).awaitTermination()
    got = ingested_table(spark, "sales", places[1]).select("file_path", "line_no").collect()
    assert sorted(map(tuple, got)) == [(f"sales/{n}", 2) for n in ("drop-00-00001.csv", "drop-00-00002.csv", "late/any name")]
