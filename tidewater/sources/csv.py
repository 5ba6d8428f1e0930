"""CSV sources and sinks.

Spark's CSV defaults lose data on a round trip: the writer trims outer
spaces, an empty string and a null both read back as null, quotes are
escaped with a backslash and times are cut to milliseconds.  The options
here keep every value: no trimming, RFC 4180 quote doubling, an unquoted
empty field for null and a quoted one for the empty string, and
microsecond times without a zone.  Readers use ``multiLine`` because
values may hold line breaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Marker the reader treats as null.  The writer never produces it: nulls
# are written as an unquoted empty field, which the reader's parser turns
# into this marker, while a quoted empty field stays an empty string.
_NULL_MARK = "\u0000\u0001null\u0001\u0000"

#: Most rows in one file of a parallel write, since a reader with ``multiLine`` takes each file in one task.
FILE_ROWS = 500_000

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NULL_MARK,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multi_line: bool = True, **options: str) -> DataFrame:
    """Read headered CSV.  With ``schema`` the columns are typed as declared
    and the header is checked against it; without, types are inferred
    (an extra pass over the data).

    ``multi_line`` lets quoted values hold line breaks, but then each file
    is read whole by one task.  Inputs known to have no line breaks in
    values can turn it off, so large files are read in splits.
    """
    reader = (spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
              .options(**options))
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a published report from its CSV data files only, typed as declared."""
    return read_csv(spark, path, schema, pathGlobFilter="part-*.csv")


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = (), single_file: bool = True,
              drop: Sequence[str] = ()) -> None:
    """Write ``df`` as headered CSV into ``path``, replacing what was there.

    ``single_file`` collapses the data to one partition and sorts it there
    by ``order_by`` (nulls first), giving one ordered part file; meant for
    reports, whose size is the number of groups.  Otherwise every task
    writes its own part files in parallel, of ``FILE_ROWS`` rows at most.
    ``drop`` removes helper columns after sorting.
    """
    if single_file:
        df = df.repartition(1)
        if order_by:
            df = df.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_by])
    if drop:
        df = df.drop(*drop)
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS)
    if not single_file:
        writer = writer.option("maxRecordsPerFile", FILE_ROWS)
    writer.csv(path)
