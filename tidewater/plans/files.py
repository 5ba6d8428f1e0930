"""File-level jobs: ingest of delimited drops and file manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sources.csv import read_csv
from tidewater.sources.fs import refuse_overlap


def ingest(spark: SparkSession, src: str, dst: str, schema: StructType,
           fmt: str = "parquet") -> DataFrame:
    """Read headered CSV under ``src`` in parallel as declared, replace ``dst``.

    ``dst`` and ``src`` must not overlap: the overwrite would delete the
    files being read.  Returns the destination as written.
    """
    refuse_overlap(spark, src, dst)
    read_csv(spark, src, schema).write.format(fmt).mode("overwrite").save(dst)
    return spark.read.format(fmt).schema(schema).load(dst)


def manifest(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every CSV data file under ``path``: ``file``, ``bytes`` and data ``rows``.

    Files are listed without reading their contents and joined to per-file
    row counts on the file path both reads report in the same spelling.
    A header-only file has 0 rows.
    """
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
              .option("recursiveFileLookup", "true").load(path)
              .select(F.col("_metadata.file_path").alias("file"), F.col("length").alias("bytes")))
    counted = (read_csv(spark, path, schema, pathGlobFilter="*.csv", recursiveFileLookup="true")
               .select(F.col("_metadata.file_path").alias("file"))
               .groupBy("file").agg(F.count(F.lit(1)).alias("rows")))
    return (listed.join(counted, "file", "left")
            .select("file", "bytes", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
