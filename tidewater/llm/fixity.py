"""Finding damaged records between two replicas of web-archive files.

Each replica is hashed into one tree per file.  Leaves are records; above
them stand ranges of byte offsets that widen by a constant factor up to the
whole file.  Equal roots prove equal files.  Where roots differ, only the
children of differing nodes are compared, level by level, down to the
records.

Defined results: a record without content differs from an empty one.  A
record without an offset counts as lying before all others.  Records that
repeat an offset are compared as one, together.  Files or records that only
one replica has are reported as missing or extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_dir

RANGE_BYTES = 1 << 20
FAN_OUT = 16
FILE_PAGES = 1000


def archive_records(pages: DataFrame, file_pages: int = FILE_PAGES) -> DataFrame:
    """Web pages laid out as archive files: ``(file, offset, content)``, about ``file_pages`` to a file."""
    files = pages.count() // file_pages + 1
    body = F.coalesce("html", F.lit(""))
    content = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    number = F.pmod(F.xxhash64("page_id", F.when(F.col("page_id").isNull(), content)), F.lit(files))
    placed = pages.select(F.format_string("pages-%08d.warc", number).alias("file"), "page_id", content.alias("content"))
    earlier = Window.partitionBy("file").orderBy("page_id", F.xxhash64("content")).rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("file", F.coalesce(F.sum(F.octet_length("content")).over(earlier), F.lit(0)).alias("offset"), "content")


def _combined(*parts: str) -> Column:
    """One hash of all rows of a group, in a fixed order."""
    return F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct(*parts)))), 256).alias("hash")


def _unordered(digest: str) -> Column:
    """One hash of all digests of a group in any order: their sums, which take no memory for a large group."""
    quarters = [F.sum(F.conv(F.substring(digest, k, 15), 16, 10).cast("decimal(38,0)")) for k in (1, 16, 31, 46)]
    parts = [F.count("*"), F.count(digest), *quarters]
    return F.sha2(F.to_json(F.array(*(c.cast("string") for c in parts))), 256).alias("hash")


def hash_tree(records: DataFrame, levels: int, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT) -> list[DataFrame]:
    """The levels of the files' trees, records first: ``(file, node, hash)``, and ``length`` for records."""
    leaves = records.select("file", F.coalesce("offset", F.lit(-1)).cast("long").alias("node"),
                            F.octet_length("content").alias("length"), F.sha2(F.col("content").cast("binary"), 256).alias("digest"))
    shared_dir(records.sparkSession)
    tree = [leaves.groupBy("file", "node").agg(F.sum("length").alias("length"), _unordered("digest")).checkpoint()]
    for level in range(1, levels + 1):
        width = range_bytes if level == 1 else fan_out
        tree.append(tree[-1].groupBy("file", F.expr(f"greatest(node, 0L) div {width}L").alias("parent"))
                    .agg(_combined("node", "hash")).withColumnRenamed("parent", "node").checkpoint())
    return tree


def audit(first: DataFrame, second: DataFrame, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """``(file, offset, length, other_length, problem)`` for every record that differs between the replicas.

    ``problem`` is ``changed``, ``missing`` (from the second) or ``extra``
    (only there).
    """
    last = first.select("offset").union(second.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels, span = 1, range_bytes
    while span <= last:
        levels, span = levels + 1, span * fan_out
    trees = [hash_tree(r, levels, range_bytes, fan_out) for r in (first, second)]
    wrong = None
    for level in range(levels, -1, -1):
        width = range_bytes if level == 0 else fan_out
        sides = []
        for tree, name in zip(trees, "ab"):
            nodes = tree[level]
            if wrong is not None:
                parent = F.expr(f"greatest(node, 0L) div {width}L")
                nodes = nodes.join(wrong, nodes["file"].eqNullSafe(wrong["wrong_file"]) & (parent == wrong["wrong_node"]), "left_semi")
            sides.append(nodes.select(*(F.col(c).alias(f"{name}_{c}") for c in nodes.columns)))
        both = sides[0].join(sides[1], F.col("a_file").eqNullSafe(F.col("b_file")) & (F.col("a_node") == F.col("b_node")), "full")
        different = both.where(~F.col("a_hash").eqNullSafe(F.col("b_hash")))
        if level:
            file = F.when(F.col("a_hash").isNull(), F.col("b_file")).otherwise(F.col("a_file"))
            wrong = different.select(file.alias("wrong_file"), F.coalesce("a_node", "b_node").alias("wrong_node")).checkpoint()
    problem = F.when(F.col("b_hash").isNull(), "missing").when(F.col("a_hash").isNull(), "extra").otherwise("changed")
    return different.select(F.coalesce("a_file", "b_file").alias("file"), F.coalesce("a_node", "b_node").alias("offset"),
                            F.col("a_length").alias("length"), F.col("b_length").alias("other_length"), problem.alias("problem"))
