"""Command line: run the reports, ingest landed files, load them into the warehouse, or reopen its tables.

    python -m tidewater.cli reports --sales S --events E --output OUT [--run-id ID --resume]
    python -m tidewater.cli ingest --landing DIR --kind sales --destination T --quarantine Q
    python -m tidewater.cli warehouse --landing DIR --location TABLES
    python -m tidewater.cli reopen --location TABLES

On a cluster, ship the package (``--py-files tidewater.zip``) and submit
this file: ``spark-submit --py-files tidewater.zip tidewater/cli.py reports ...``.

The exit code is 0 on success and 1 when a step fails; a failing report
run writes no later report.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidewater.plans.ingest import ingest_landed
from tidewater.plans.pipeline import run_reports
from tidewater.plans.warehouse import describe_tables, reopen, table_row_counts
from tidewater.plans.warehouse_load import load_warehouse
from tidewater.schemas import SUMMARY_FOLDER
from tidewater.session import build_session
from tidewater.sources.files import read_landed_files


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("reports", help="build and publish the three reports")
    rep.add_argument("--sales", required=True, help="sales table location")
    rep.add_argument("--events", required=True, help="user events table location")
    rep.add_argument("--output", required=True, help="output root")
    rep.add_argument("--input-format", default="parquet")
    rep.add_argument("--run-id", help="write under a folder for this run")
    rep.add_argument("--resume", action="store_true", help="reuse complete reports of the run")
    rep.add_argument("--at", type=int, help="pin the processing timestamp (epoch seconds)")
    rep.add_argument("--single-line-csv", action="store_true",
                     help="CSV inputs have no line breaks in values: read large files in splits")
    ing = sub.add_parser("ingest", help="ingest landed CSV files into a typed table")
    ing.add_argument("--landing", required=True, help="landing folder")
    ing.add_argument("--kind", required=True, choices=["sales", "events"])
    ing.add_argument("--destination", required=True)
    ing.add_argument("--quarantine", required=True)
    load = sub.add_parser("warehouse", help="load landed CSV files and their reports as named tables")
    load.add_argument("--landing", required=True, help="landing folder")
    load.add_argument("--location", required=True, help="folder for the tables' files")
    load.add_argument("--at", type=int, help="pin the processing timestamp (epoch seconds)")
    again = sub.add_parser("reopen", help="make the tables of a warehouse folder readable by name again")
    again.add_argument("--location", required=True, help="folder with the tables' files")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    owned = SparkSession.getActiveSession() is None
    spark = build_session("tidewater")
    try:
        if args.command == "reports":
            result = run_reports(spark, args.sales, args.events, args.output, at=args.at,
                                 run_id=args.run_id, resume=args.resume,
                                 input_format=args.input_format,
                                 multi_line=not args.single_line_csv)
            result[SUMMARY_FOLDER].show(truncate=False)
        elif args.command == "warehouse":
            lines = read_landed_files(spark, args.landing)
            names = load_warehouse(spark, lines, args.location, landing_area=args.landing, at=args.at)
            table_row_counts(spark, names).show(truncate=False)
        elif args.command == "reopen":
            describe_tables(spark, reopen(spark, args.location)).show(1000, truncate=False)
        else:
            lines = read_landed_files(spark, args.landing)
            table = ingest_landed(spark, lines, args.kind, args.destination, args.quarantine,
                                  landing_area=args.landing)
            print(f"ingested {table.count()} {args.kind} records into {args.destination}")
        return 0
    except Exception as exc:
        print(f"tidewater: {args.command} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if owned:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
