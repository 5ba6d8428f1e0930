"""Manifests: what landed, and what a report run published."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.csv import read_csv
from tidewater.sources.files import list_files, stage_lines
from tidewater.sources.landing import BLOCK_LINES, clean_lines, records


def landing_manifest(spark: SparkSession, lines: DataFrame, landing_folder: str,
                     block_lines: int = BLOCK_LINES) -> DataFrame:
    """Stage the landed files and list each with its size and counts.

    One row per file: ``file_path``, ``kind`` (the folder after
    ``landing/``), ``bytes`` as listed for the staged file, ``line_count``
    and ``record_count``, the CSV records after line 1 whether valid or
    not (a header-only file gives 0).
    """
    stage_lines(lines, landing_folder)
    staged = (list_files(spark, landing_folder)
              .groupBy("file_path").agg(F.sum("bytes").cast("bigint").alias("bytes")))
    line_counts = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("line_count"))
    record_counts = (records(clean_lines(lines), block_lines, checkpoint=True)
                     .groupBy("file_path").agg(F.count(F.lit(1)).alias("record_count")))
    kind = F.regexp_extract("file_path", r"^landing/([^/]+)/", 1)
    return (staged.join(line_counts, "file_path", "left")
            .join(record_counts, "file_path", "left")
            .select("file_path", kind.alias("kind"), "bytes",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count")))


def output_manifest(spark: SparkSession, root: str,
                    folders: Mapping[str, T.StructType]) -> DataFrame:
    """One row per report folder: CSV data files and data rows (headers excluded).

    ``folders`` maps each folder name to the schema its files are read with,
    so records are counted by a real CSV parse (values may span lines).
    """
    parts = []
    for name, schema in folders.items():
        folder = f"{root.rstrip('/')}/{name}"
        files = list_files(spark, folder, "part-*.csv").agg(
            F.count(F.lit(1)).alias("data_files"))
        rows_read = read_csv(spark, folder, schema, pathGlobFilter="part-*.csv")
        data_rows = rows_read.agg(F.count(F.lit(1)).alias("row_count"))
        both = (files.select(F.lit(name).alias("report"), "data_files",
                             F.lit(None).cast("bigint").alias("row_count"))
                .unionByName(data_rows.select(F.lit(name).alias("report"),
                                              F.lit(None).cast("bigint").alias("data_files"),
                                              "row_count")))
        parts.append(both.groupBy("report").agg(F.max("data_files").alias("data_files"),
                                                F.max("row_count").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
