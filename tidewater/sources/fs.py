"""Small file-system checks through Hadoop's FileSystem API.

Paths may be any Hadoop-compatible URI (local, HDFS, object stores), so
these run on the JVM side of the session rather than with ``os``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and absolute location)."""
    fs, jpath = hadoop_fs(spark, path)
    return str(fs.makeQualified(jpath).toString())


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """True when ``path`` is ``folder`` or lies inside it."""
    inner = qualified(spark, path).rstrip("/")
    outer = qualified(spark, folder).rstrip("/")
    return inner == outer or inner.startswith(outer + "/")


def remembered(spark: SparkSession, path: str, value: str, again: bool) -> str:
    """Write ``value`` to a small file, or with ``again`` return what an earlier call wrote there."""
    fs, jpath = hadoop_fs(spark, path)
    if again and fs.exists(jpath):
        return spark.read.text(path, wholetext=True).first()[0]
    stream = fs.create(jpath, True)
    stream.write(value.encode())
    stream.close()
    return value


def refuse_overlap(spark: SparkSession, *folders: str | None) -> None:
    """Raise when any two of the folders are the same or one lies inside the other.

    Replacing or deleting one would then destroy the other.
    """
    given = [f for f in folders if f is not None]
    for k, a in enumerate(given):
        for b in given[k + 1:]:
            if is_within(spark, a, b) or is_within(spark, b, a):
                raise ValueError(f"folders overlap: {a!r} and {b!r}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never one given by a caller)."""
    fs, jpath = hadoop_fs(spark, path)
    fs.delete(jpath, True)
