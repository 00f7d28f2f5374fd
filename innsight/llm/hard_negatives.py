"""Hard negatives for contrastive training, found with a packed R-tree.

For an anchor and one of its positives, a hard negative has another label and
a score within a window below the positive's. Scores are inner products of
whole numbers, so they are exact.

Vectors are packed sort-tile-recursively: sorted into slabs by one coordinate
and, within each, by the next. Spark lays out the first two coordinates as
parts of even size, and each part packs its rows further into leaves. A node
knows the least and greatest value of each coordinate below it, hence an
interval for the inner product with any anchor. A search opens the most
promising node first and passes over those whose interval misses all score
windows or lies strictly below the worst match kept.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.storage import stored

LEAF = 256  # vectors in a leaf
FAN = 8  # nodes below an inner node
PART = 50_000  # vectors in a part
ANCHORS = 20_000  # anchors that meet a part at once

_FOUND = pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def whole_numbers(vectors: pa.ChunkedArray, size: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row per vector, padded with zeros to ``size``."""
    out = np.zeros((len(vectors), size))
    lengths = np.array([len(v) for v in vectors], np.int64)
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(size) < lengths[:, None]] = flat
    out = np.floor(scale * out)
    # Products of small numbers are exact in floats, which multiply faster.
    return out if np.abs(out).max(initial=0) ** 2 * size < 2 ** 53 else out.astype(np.int64)


def packed(values: np.ndarray, dims: np.ndarray, size: int) -> np.ndarray:
    """Row numbers in an order in which every ``size`` neighbours are close, by sorting and tiling along ``dims``."""
    def tile(rows: np.ndarray, dims: np.ndarray) -> np.ndarray:
        rows = rows[np.argsort(values[rows, dims[0]], kind="stable")]
        leaves = math.ceil(len(rows) / size)
        if len(dims) == 1 or leaves <= 1:
            return rows
        slab = size * math.ceil(leaves / math.ceil(leaves ** (1 / len(dims))))
        return np.concatenate([tile(rows[i:i + slab], dims[1:]) for i in range(0, len(rows), slab)])

    return tile(np.arange(len(values)), dims)


class Tree:
    """Leaves of vectors under levels of boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, dims: int = 3):
        spread = np.argsort(-values.astype(float).var(axis=0), kind="stable")[:dims]
        order = packed(values, spread, LEAF)
        self.ids, self.labels, self.values = ids[order], labels[order], values[order]
        starts = np.arange(0, len(ids), LEAF)
        self.levels = [(np.minimum.reduceat(self.values, starts), np.maximum.reduceat(self.values, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FAN)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per level: the least and greatest inner product that each anchor can have below each node."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.levels]

    def search(self, anchor: np.ndarray, bounds: list[tuple[np.ndarray, np.ndarray]],
               allowed: Callable[[np.ndarray, np.ndarray], np.ndarray], windows: list[tuple[int, int]],
               most: int) -> list[list[tuple[int, int]]]:
        """Per window of scores: the ``most`` best allowed vectors as (score, -id), best first."""
        best: list[list[tuple[int, int]]] = [[] for _ in windows]

        def wanted(least: float, greatest: float) -> bool:
            return any(least <= high and greatest >= low and (len(own) < most or greatest >= own[-1][0])
                       for (low, high), own in zip(windows, best))

        top = len(self.levels) - 1
        queue = [(-bounds[top][1][0], top, 0)]
        while queue:
            greatest, level, node = heapq.heappop(queue)
            if not wanted(bounds[level][0][node], -greatest):
                continue
            if level:
                for child in range(node * FAN, min((node + 1) * FAN, len(bounds[level - 1][0]))):
                    if wanted(bounds[level - 1][0][child], bounds[level - 1][1][child]):
                        heapq.heappush(queue, (-bounds[level - 1][1][child], level - 1, child))
                continue
            rows = slice(node * LEAF, (node + 1) * LEAF)
            ids, scores = self.ids[rows], self.values[rows] @ anchor
            fits = allowed(ids, self.labels[rows])
            for i, (low, high) in enumerate(windows):
                least = max(low, best[i][-1][0]) if len(best[i]) == most else low
                hits = np.flatnonzero(fits & (scores >= least) & (scores <= high))
                if len(hits):
                    hits = hits[np.lexsort((ids[hits], -scores[hits]))][:most]
                    both = best[i] + [(int(scores[h]), -int(ids[h])) for h in hits]
                    best[i] = sorted(both, reverse=True)[:most]
        return best


def _parts(rows: DataFrame, size: int, slabs: int) -> DataFrame:
    """``rows`` with ``part``: tiles of even size along the two coordinates that vary most."""
    spread = (rows.select(F.posexplode("vector").alias("dim", "x")).groupBy("dim")
              .agg(F.var_pop(F.col("x").cast("double")).alias("v")).orderBy(F.desc("v"), "dim").limit(2).collect())
    first, second = ([r["dim"] for r in spread] * 2)[:2] if spread else (0, 0)
    x, y = (F.coalesce(F.get("vector", F.lit(d)).cast("double"), F.lit(0.0)) for d in (first, second))
    cuts = rows.agg(F.percentile_approx(x, [i / slabs for i in range(1, slabs)] or [0.5])).first()[0] or []
    slab = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<double>"), lambda c: c < x))
    # Equal vectors are told apart by id, so that no number of copies fills a part.
    ordered = rows.withColumn("slab", slab).withColumn("y", y)
    return ordered.repartitionByRange(size, "slab", "y", "vec_id").withColumn("part", F.spark_partition_id()).drop("slab", "y")


def _matches(index: DataFrame, anchors: DataFrame, parts: int, blocks: int, size: int, scale: int,
             same_label: bool, most: int) -> DataFrame:
    """Each anchor's ``most`` best matches in every window of its column ``windows``.

    Parts and blocks of anchors meet in pairs, which are bounded in size.
    """
    def run(tree_rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if tree_rows.num_rows and asked.num_rows:
            tree = Tree(tree_rows["vec_id"].to_numpy(), tree_rows["label"].to_numpy(),
                        whole_numbers(tree_rows["vector"], size, scale))
            for start in range(0, asked.num_rows, 256):
                some = asked.slice(start, 256)
                anchors = whole_numbers(some["vector"], size, scale)
                bounds = tree.bounds(anchors)
                for row, (own, label, windows) in enumerate(zip(*(some[c].to_pylist() for c in ("vec_id", "label", "windows")))):
                    found = tree.search(
                        anchors[row], [(low[row], high[row]) for low, high in bounds],
                        lambda ids, labels: ((labels == label) == same_label) & (ids != own),
                        [(w["low"], w["high"]) for w in windows], most)
                    out += [(own, i, -vec, score) for i, near in enumerate(found) for score, vec in near]
        columns = list(zip(*out)) or [[], [], [], []]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND)], schema=_FOUND)

    left = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = (anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(
        run, "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10,
         window: tuple[int, int] = (30, 90), scale: int = 256, vector: str = "embedding") -> DataFrame:
    """Hard negatives of each row whose vec_id is divisible by ``every``, for each of its positives.

    The positives are the ``positives`` best other rows with the anchor's
    label; the negatives are the ``negatives`` best rows with another label
    whose score is at least ``window[0]`` and at most ``window[1]`` percent of
    the positive's. Components count as floor(``scale`` * x), higher scores
    come first, and ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. Rows without a vec_id, label or vector,
    or with a null or non-finite component, take no part. Shorter vectors
    count as padded with zeros. Of rows with the same vec_id, one counts.
    Other columns are ignored. Scores must fit 64 bits.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where("vec_id is not null and label is not null").where(values.isNotNull() & finite)
                  .groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col(vector).alias("vector"))).alias("row"))
                  .select("vec_id", "row.*"), "vectors")
    count, size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    parts = max(2 * rows.sparkSession.sparkContext.defaultParallelism, math.ceil(count / PART))
    index = stored(_parts(rows, parts, math.ceil(math.sqrt(parts))), "index")
    anchors = rows.where(F.col("vec_id") % every == 0)
    blocks = math.ceil(max(anchors.count(), 1) / ANCHORS)

    def matches(asked: DataFrame, same_label: bool, most: int) -> DataFrame:
        return stored(_matches(index, asked, parts, blocks, size or 0, scale, same_label, most), "matches")

    any_score = F.array(F.struct(F.lit(-2 ** 63).cast("long").alias("low"), F.lit(2 ** 63 - 1).cast("long").alias("high")))
    near = matches(anchors.withColumn("windows", any_score), True, positives).select(
        "anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    # low is rounded up and high down: scores are whole numbers.
    low, high = (F.expr(f"{sign}floor({sign}cast(positive_score AS decimal(20)) * {percent} / 100)").cast("long")
                 for sign, percent in (("-", window[0]), ("", window[1])))
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct("place", low.alias("low"), high.alias("high")))).alias("windows"))
    asked = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    far = matches(asked, False, negatives)
    return far.join(near.withColumn("window", F.col("place") - 1), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
