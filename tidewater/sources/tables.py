"""Reading the job's input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.schemas import EVENTS_SCHEMA, LANDING_LINES_SCHEMA, SALES_SCHEMA
from tidewater.sources.csv import read_csv


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Read a table, typed as declared when ``schema`` is given.

    With Parquet, filters and column pruning reach the scan.  CSV is read
    as headered files with the lossless options of ``tidewater.sources.csv``
    and fails on a value that does not fit its declared type; see
    ``read_csv`` for ``multi_line``.
    """
    if fmt == "csv":
        return read_csv(spark, path, schema, multi_line=multi_line)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def sales_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "sales_records"), SALES_SCHEMA)


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "user_events"), EVENTS_SCHEMA)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "landing_lines"), LANDING_LINES_SCHEMA)
