"""Hard negatives for contrastive training, found exactly with cover trees.

For an anchor and one of its nearest rows of the same label (a positive), a
hard negative is a row of another label that scores nearly as high: within a
window of the positive's score, high enough to be hard and low enough not to
be a mislabelled positive.  Scores are inner products of scaled integer
vectors, so they are exact and ties are real.

Rows are dealt over many cover trees.  One more component gives all vectors of
a tree the same length, which turns inner products into angles.  Every level
of a tree groups points within a smaller covering angle; a node's centre and
angle bound the scores of all points below it.  A search descends from the
most promising node on, skips nodes whose bounds lie outside every window,
and computes the scores of the leaves' points that remain.  Each tree answers
all anchors, a block at a time, and the best answers of all trees are kept.

Defined results: rows without an id or a label, without a vector, or with a
null or non-finite component take no part.  Of rows that repeat an id, the one
with the smallest label, then vector, counts.  Shorter vectors are filled up
with zeros.  Components are held to +-16384, which keeps scores exact for
vectors of up to 512 components.  An anchor without positives or without rows
in its windows gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_dir

SCALE = 256
LARGEST = 1 << 22
#: Rows of one tree, and anchors that one task looks up in it, on average.
TREE_ROWS, BLOCK_ANCHORS = 200_000, 100_000
LEAF_ROWS = 256
#: Groups that a node is split into at most; what is left over stays a leaf.
FAN_OUT = 128
SHRINK = 0.7
#: Nodes that a search opens at once.
BEAM = 32


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of numbers as rows, cut or filled up with zeros to ``width`` (by default the longest)."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    full = np.zeros((len(sizes), int(sizes.max(initial=0))))
    full[np.arange(full.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    width = full.shape[1] if width is None else width
    return np.pad(full[:, :width], ((0, 0), (0, max(0, width - full.shape[1]))))


class CoverTree:
    """Points on a sphere in nested groups, each with a centre and the largest angle to it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> None:
        self.ids, self.labels, self.points = ids, labels, points
        squares = (points ** 2).sum(axis=1)
        self.length = max(1.0, float(np.sqrt(squares.max(initial=0))))
        last = np.sqrt(np.maximum(self.length ** 2 - squares, 0))
        self._sphere = np.column_stack([points, last]) / self.length
        self._members: list[np.ndarray | None] = []
        self._children: list[np.ndarray | None] = []
        self._angles: list[float] = []
        self._centres: list[int] = []
        if len(ids):
            everything = np.arange(len(ids))
            todo = [self._add(everything, 0, self._angle(everything, 0))]
            while todo:
                todo += self._split(todo.pop())
        self._directions = self._sphere[self._centres, :-1]
        self._reach = np.array(self._angles)

    def _angle(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.arccos(np.clip(self._sphere[rows] @ self._sphere[centre], -1, 1))

    def _add(self, rows: np.ndarray, centre: int, angles: np.ndarray) -> int:
        self._members.append(rows)
        self._children.append(None)
        self._angles.append(float(angles.max()))
        self._centres.append(centre)
        return len(self._members) - 1

    def _split(self, node: int) -> list[int]:
        """Group a node's points within a smaller angle, its own centre first; the groups to split further."""
        rest, centre, reach = self._members[node], self._centres[node], self._angles[node] * SHRINK
        if len(rest) <= LEAF_ROWS or reach < 1e-6:
            return []
        groups: list[int] = []
        while len(rest) and len(groups) < FAN_OUT:
            angles = self._angle(rest, centre)
            near = (angles <= reach) | (rest == centre)
            groups.append(self._add(rest[near], centre, angles[near]))
            rest = rest[~near]
            centre = int(rest[0]) if len(rest) else centre
        left = [self._add(rest, centre, self._angle(rest, centre))] if len(rest) else []
        self._children[node], self._members[node] = np.array(groups + left), None
        return groups

    def search(self, query: np.ndarray, label: int, same: bool, own: int, lows: np.ndarray, highs: np.ndarray,
               most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, ids and scores of its best ``most`` points: highest first, then smallest id.

        Only points of the ``same`` label count, or only those of others; ``own`` is left out.
        """
        size = float(np.linalg.norm(query))
        direction, scale = query / max(size, 1.0), size * self.length
        slack = 1e-6 * (scale + 1)
        least = lows.astype(float)  # the score that a point needs to enter each window's answer
        found = [(self.ids[:0], np.zeros(0)) for _ in lows]
        heap = [(-np.inf, 0)] if len(self.ids) else []
        while heap and -heap[0][0] >= least.min():
            nodes = [heappop(heap)[1] for _ in range(min(BEAM, len(heap)))]
            inner = [self._children[n] for n in nodes if self._children[n] is not None]
            leaves = [self._members[n] for n in nodes if self._children[n] is None]
            if inner:
                below = np.concatenate(inner)
                angles = np.arccos(np.clip(self._directions[below] @ direction, -1, 1))
                top = scale * np.cos(np.maximum(angles - self._reach[below], 0)) + slack
                bottom = scale * np.cos(np.minimum(angles + self._reach[below], np.pi)) - slack
                useful = ((top[:, None] >= least) & (bottom[:, None] <= highs)).any(axis=1)
                for bound, node in zip(np.minimum(top, highs.max())[useful].tolist(), below[useful].tolist()):
                    heappush(heap, (-bound, node))
            if leaves:
                rows = np.concatenate(leaves)
                rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != own)]
                scores = self.points[rows] @ query
                for k, (ids, best) in enumerate(found):
                    inside = (scores >= least[k]) & (scores <= highs[k])
                    if inside.any():
                        ids, best = np.append(ids, self.ids[rows[inside]]), np.append(best, scores[inside])
                        order = np.lexsort((ids, -best))[:most]
                        found[k] = ids[order], best[order]
                        if len(order) == most:
                            least[k] = best[order[-1]]
        return found


def _points(rows: DataFrame) -> DataFrame:
    """Usable rows ``(id, label, vector)`` with integer vectors, one for each id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), x.cast("double") * SCALE))).cast("int"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    row = F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"))
    return usable.groupBy(F.col("vec_id").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")


def _search(points: DataFrame, anchors: DataFrame, same: bool, most: int) -> DataFrame:
    """``(anchor_id, window, id, score, rank)``: the best ``most`` points in each window of each anchor.

    ``anchors`` are points with arrays ``lows`` and ``highs``.  A task gets the
    points of one tree, then a block of the anchors, row by row.
    """
    spark = points.sparkSession
    trees = max(int(spark.conf.get("spark.sql.shuffle.partitions")), points.count() // TREE_ROWS + 1)
    blocks = anchors.count() // BLOCK_ANCHORS + 1
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    none = F.lit(None).cast("array<long>")
    stored = points.select("*", none.alias("lows"), none.alias("highs"), dealt(trees).alias("tree"), every(blocks).alias("block"))
    asking = anchors.select("id", "label", "vector", "lows", "highs", every(trees).alias("tree"), dealt(blocks).alias("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tree = [], None
        for batch in batches:
            asks = pc.is_valid(batch["lows"])
            held.append(batch.filter(pc.invert(asks)))
            batch = batch.filter(asks)
            if not batch.num_rows:
                continue
            if tree is None:
                own = pa.Table.from_batches(held).combine_chunks()
                vectors = own["vector"].combine_chunks()
                tree = CoverTree(own["id"].to_numpy(), own["label"].to_numpy(), _matrix(vectors))
            queries = _matrix(batch["vector"], tree.points.shape[1])
            out = []
            for query, anchor, label, lows, highs in zip(queries, *(batch[c].to_pylist() for c in ("id", "label", "lows", "highs"))):
                answers = tree.search(query, label, same, anchor, np.array(lows), np.array(highs), most)
                out += [(anchor, k, i, s) for k, (ids, scores) in enumerate(answers) for i, s in zip(ids.tolist(), scores.tolist())]
            if out:
                columns = [np.array(c, np.int64) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "window", "id", "score"])

    dealt_out = stored.unionByName(asking).repartitionById(trees * blocks, F.col("tree") * blocks + F.col("block"))
    found = (dealt_out.sortWithinPartitions(F.col("lows").isNotNull()).select("id", "label", "vector", "lows", "highs")
             .mapInArrow(run, "anchor_id long, window long, id long, score long"))
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
         high: int = 90) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``rows`` have ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` tells by
    ``vec_id`` which of them ask.  A negative scores ``low`` to ``high`` percent of
    the positive.  Of equal scores, the smaller id comes first.
    """
    shared_dir(rows.sparkSession)
    points = _points(rows).checkpoint()
    anchors = points.withColumn("vec_id", F.col("id")).where(is_anchor).drop("vec_id")
    bounds = [F.array(F.lit(x)).alias(n) for x, n in ((-(2**62), "lows"), (2**62, "highs"))]
    # A positive below zero has an empty window.
    near = _search(points, anchors.select("*", *bounds), True, positives).where("score >= 0").select(
        "anchor_id", F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).alias("p"))
    near = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list("p")).alias("p")).checkpoint()
    share = lambda percent, up: F.expr(f"transform(p.positive_score, s -> (s * {percent} + {up}) div 100)")
    asking = anchors.join(near, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "vector", share(low, 99).alias("lows"), share(high, 0).alias("highs"))
    found = _search(points, asking, False, negatives)
    return found.join(near, "anchor_id").withColumn("p", F.get("p", F.col("window").cast("int"))).select(
        "anchor_id", "p.positive_id", "rank", F.col("id").alias("negative_id"), "p.positive_score",
        F.col("score").alias("negative_score"))
