"""Staging line tables as files, and listing files with their sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.fs import qualified


def stage_lines(lines: DataFrame, folder: str, mode: str = "overwrite", whole_files: bool = False,
                partitions: int | None = None) -> None:
    """Write each file of a ``(file_path, line_no, line)`` table as real files.

    Each file becomes the folder ``folder/file_path=<escaped path>/`` whose
    part files, in part-number order, hold its lines in order, each
    followed by ``\\n``.  By default rows are range partitioned on
    (file, line): Spark samples the keys and cuts them into ranges of
    similar size, so a very large file is written by several tasks as
    consecutive parts while small files share a task.  ``partitions`` fixes
    the number of ranges.  With ``whole_files`` every file is written by one
    task as one part, for readers that take whole files at a time.
    ``mode="append"`` adds files to a folder that already holds some.
    """
    if whole_files:
        spread = lines.repartition("file_path")
    elif partitions:
        spread = lines.repartitionByRange(partitions, "file_path", "line_no")
    else:
        spread = lines.repartitionByRange("file_path", "line_no")
    (spread.sortWithinPartitions("file_path", "line_no")
     .select("file_path", "line")
     .write.mode(mode).partitionBy("file_path").text(folder))


def list_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Files under ``folder`` with ``path`` and ``bytes``; contents are not read.

    Partition folders (``name=value``) come back as columns.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listed = reader.load(folder)
    keep = [c for c in listed.columns if c not in ("content", "modificationTime", "length")]
    return listed.select(*keep, F.col("length").alias("bytes"))


def staged_path(path_col: str = "path") -> Column:
    """The landed file path of a file written by ``stage_lines``.

    ``path_col`` is a file URI such as ``_metadata.file_path``: the folder
    name is escaped once as a partition value and once more as a URI, so
    it is decoded twice.  A ``+`` is kept as it is, not read as a space.
    """
    segment = F.regexp_extract(F.col(path_col), r"/file_path=([^/]*)/[^/]*$", 1)
    for _ in range(2):
        segment = F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
    return segment


def split_lines(reader_output: DataFrame) -> DataFrame:
    """Text rows of files read as ``(path, start, line)`` from a splittable read.

    ``reader_output`` is a text read (one row per ``\\n``-terminated line).
    ``path`` is the file and ``start`` the byte offset of the split that
    read the line (a line belongs to the split it starts in).
    """
    return reader_output.select(F.col("_metadata.file_path").alias("path"),
                                F.col("_metadata.file_block_start").alias("start"),
                                F.col("value").alias("line"))


def part_number(path_col: str = "path") -> Column:
    """The task number in a Spark part file name (``part-00007-...``)."""
    return F.regexp_extract(F.col(path_col), r"/part-(\d+)[^/]*$", 1).try_cast("bigint")


def number_lines(split: DataFrame, file: Column, part: Column) -> DataFrame:
    """Number the lines of ``split_lines`` output within each logical file, from 1.

    ``file`` names the logical file a physical file belongs to and ``part``
    orders its physical files.  A split's lines come in file order in one
    task, so ``monotonically_increasing_id`` is consecutive inside it.
    Counting each split's lines (one row per split) and summing the counts
    of the logical file's earlier splits gives every split its offset; the
    lines meet only that small table.  Both uses of the input scan the same
    files with the same splits, so the ids agree.  Returns
    ``(file_path, line_no, line)``.
    """
    seq = split.select("*", file.alias("file_path"), part.alias("part"),
                       F.monotonically_increasing_id().alias("seq"))
    per_split = seq.groupBy("file_path", "part", "path", "start").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first"))
    earlier = Window.partitionBy("file_path").orderBy("part", "start").rowsBetween(
        Window.unboundedPreceding, -1)
    per_split = per_split.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    line_no = (F.col("offset") + F.col("seq") - F.col("first") + 1).cast("int")
    joined = seq.join(per_split.select("path", "start", "first", "offset"), ["path", "start"])
    return joined.select("file_path", line_no.alias("line_no"), "line")


def number_staged_lines(split: DataFrame) -> DataFrame:
    """``number_lines`` for files written by ``stage_lines``."""
    return number_lines(split, staged_path("path"), part_number("path"))


def read_staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read files written by ``stage_lines`` back as ``(file_path, line_no, line)``.

    Files are read in splits, so a large file is read by many tasks.
    """
    text = (spark.read.format("text").option("lineSep", "\n")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*")
            .load(folder))
    return number_staged_lines(split_lines(text))


def landed_path(spark: SparkSession, root: str, path_col: str = "path") -> Column:
    """A landed file's path relative to ``root``, or the one it was staged for by ``stage_lines``."""
    base = qualified(spark, root).rstrip("/") + "/"
    decoded = F.url_decode(F.replace(F.col(path_col), F.lit("+"), F.lit("%2B")))
    start = F.locate(base.removeprefix("file:"), decoded)
    relative = F.when(start > 0, F.substr(decoded, start + len(base.removeprefix("file:"))))
    return F.when(F.col(path_col).contains("/file_path="), staged_path(path_col)).otherwise(F.coalesce(relative, decoded))


def read_landed_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Read every file under ``root`` as ``(file_path, line_no, line)`` rows.

    ``file_path`` is the file's path relative to ``root`` (for example
    ``landing/sales/dt=2024-01-05/drop-00-00003.csv``), or its whole path if
    ``root`` is a pattern.  ``line_no`` counts from 1 and ``line`` is the text
    without its ``\\n``.  Files are read in splits, so a large file is read
    by many tasks; ``glob`` filters file names.  This is the shape the
    landed-file ingest reads.
    """
    reader = (spark.read.format("text").option("lineSep", "\n")
              .option("recursiveFileLookup", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return number_lines(split_lines(reader.load(root)), landed_path(spark, root), F.coalesce(part_number(), F.lit(0)))
