"""Publishing reports as named warehouse tables for SQL by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.fs import hadoop_fs, is_complete, is_within, qualified


def publish(df: DataFrame, name: str, path: str | None = None, bucket_by: str | None = None,
            buckets: int = 64) -> DataFrame:
    """Create or replace table ``name`` with the rows of ``df``; return the table.

    ``path`` places the table's files explicitly (an external table), which
    keeps them where every executor and later sessions can read them.
    Publishing again replaces the table and never appends.  With ``bucket_by``
    the table is cut into ``buckets`` by that column, so later joins on it
    need no shuffle of the table.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def table_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per table: ``table_name`` and the rows a query of that name returns."""
    parts = [f"SELECT '{n}' AS table_name, COUNT(*) AS row_count FROM `{n}`" for n in names]
    return spark.sql(" UNION ALL ".join(parts))


def reopen(spark: SparkSession, location: str) -> list[str]:
    """Make every table below ``location`` readable by name, from its files alone; return the names.

    A table is a folder with a complete Parquet write.  Its files are neither
    changed nor copied.  A name that already stands for a table in another
    place is an error.
    """
    fs, folder = hadoop_fs(spark, location)
    found = sorted((status.getPath() for status in fs.listStatus(folder) if status.isDirectory()), key=lambda p: p.getName())
    names = []
    for path in found:
        name, place = path.getName(), qualified(spark, path.toString())
        if name.startswith((".", "_")) or not is_complete(spark, place):
            continue
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path=place, source="parquet")
        elif not any(is_within(spark, place, r[1]) for r in spark.sql(f"DESCRIBE EXTENDED `{name}`").where("col_name = 'Location'").collect()):
            raise ValueError(f"{name!r} is already a table in another place")
        spark.catalog.refreshTable(name)
        names.append(name)
    return names


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of each table, with the table's number of rows."""
    columns = [(n, k + 1, f.name, f.dataType.simpleString()) for n in names for k, f in enumerate(spark.table(n).schema)]
    listed = spark.createDataFrame(columns, "table_name string, position int, column_name string, column_type string")
    return listed.join(table_row_counts(spark, names), "table_name") if names else listed.selectExpr("*", "0L AS row_count")
