"""Merkle manifest of a dataset: one root hash, and a proof for every row.

Rows are leaves of one tree per group; the groups' roots are leaves of a last
tree, whose root stands for the whole dataset. Every run of ``ARITY``
neighbouring nodes is hashed to one node of the next level, until one is left.

Of the levels, only every third is stored. A stored node covers an aligned
subtree of 512 nodes of the stored level below it, which one row holds when
proofs are made: the levels between are hashed again from these, the siblings
on each path are taken, and the rest is dropped. No tree lives in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.llm.storage import stored

ARITY = 8
STEP = 3  # levels from one stored level to the next
BLOCK = ARITY ** STEP

SIBLINGS = "array<struct<left: string, right: string>>"


def encoded(value: Column) -> Column:
    """A value as it enters a leaf: its length in bytes, a colon and the value, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(*values: str | Column) -> Column:
    """The hash of a row over the given columns, in this order."""
    return F.sha2(F.concat(*[encoded(F.col(v) if isinstance(v, str) else v) for v in values]), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` and the siblings on its path lead to."""
    return F.aggregate(siblings, leaf, lambda node, near: F.sha2(F.concat(near["left"], node, near["right"]), 256))


def proof_text(siblings: Column) -> Column:
    """All siblings one after the other, from the leaf's level up."""
    return F.array_join(F.transform(siblings, lambda near: F.concat(near["left"], near["right"])), "")


def _positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``pos``, the rank from 0 within ``tree`` by ``order``, and ``nodes``, the size of the tree.

    Rows are sorted by range over all tasks, so a tree of any size is spread
    over many. Only one row per task and tree is ranked by a window.
    """
    rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("part", F.spark_partition_id())
                  .withColumn("at", F.monotonically_increasing_id()), "sorted")
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    own = Window.partitionBy("tree")
    before = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", "first", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"),
                         F.sum("size").over(own).alias("nodes"))
    return (rows.join(parts, ["tree", "part"])
            .withColumn("pos", F.col("at") - F.col("first") + F.col("before")).drop("part", "at", "first", "before"))


def _blocks(level: DataFrame) -> DataFrame:
    """One row per aligned run of BLOCK nodes: tree, block, nodes and ``rows``, its nodes in order."""
    rest = [c for c in level.columns if c not in ("tree", "pos", "nodes")]
    return (level.groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block"), "nodes")
            .agg(F.sort_array(F.collect_list(F.struct("pos", *rest))).alias("rows")))


def _with_levels(blocks: DataFrame) -> DataFrame:
    """``blocks`` with level0 to level3, the hashes on each level; a tree that is down to one node stays as it is."""
    def above(nodes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(ARITY))
        return F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(nodes, i + 1, F.lit(ARITY)), ""), 256))

    out = blocks.withColumn("level0", F.transform("rows", lambda row: row["hash"]))
    for i in range(STEP):
        below = F.col(f"level{i}")
        out = out.withColumn(f"level{i + 1}", F.when(F.col("nodes") > ARITY ** i, above(below)).otherwise(below))
    return out


def _siblings(place: Column) -> Column:
    """The siblings of the node at ``place`` of a block, on each level that its tree has there."""
    def near(i: int) -> Column:
        at = F.floor(place / ARITY ** i).cast("int")
        start = (at - at % ARITY).cast("int")
        left = F.slice(F.col(f"level{i}"), start + 1, at % ARITY)
        right = F.slice(F.col(f"level{i}"), at + 2, ARITY - 1 - at % ARITY)
        pair = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
        return F.when(F.col("nodes") > ARITY ** i, pair)

    return F.array_compact(F.array(*[near(i) for i in range(STEP)])).cast(SIBLINGS)


class Forest:
    """Trees over rows of (tree, hash, ...), as their stored levels, the leaves first."""

    def __init__(self, rows: DataFrame, order: list[str]):
        self.levels = [stored(_positions(rows, order), "leaves")]
        while (self.levels[-1].agg(F.max("nodes")).first()[0] or 1) > 1:
            tops = _with_levels(_blocks(self.levels[-1].select("tree", "pos", "nodes", "hash")))
            self.levels.append(stored(tops.select(
                "tree", F.col("block").alias("pos"), F.ceil(F.col("nodes") / BLOCK).alias("nodes"),
                F.col(f"level{STEP}")[0].alias("hash")), "level"))

    def roots(self) -> DataFrame:
        """tree and the hash of its root."""
        return self.levels[-1].select("tree", "hash")

    def proofs(self, above: DataFrame) -> DataFrame:
        """The leaves with ``siblings``, all on their path; ``above`` has those that follow each tree's root."""
        paths = above.select("tree", F.lit(0).cast("long").alias("block"), F.col("siblings").alias("upper"))
        for level in reversed(self.levels[:-1]):
            blocks = _with_levels(_blocks(level).join(paths, ["tree", "block"]))
            proved = F.transform("rows", lambda row, place: F.struct(row.alias("row"), _siblings(place).alias("own")))
            found = (blocks.select("tree", "upper", F.inline(proved))
                     .select("tree", "row.*", F.concat("own", "upper").alias("siblings")))
            paths = found.select("tree", F.col("pos").alias("block"), F.col("siblings").alias("upper"))
        # Without levels above the leaves, every tree is a single leaf.
        return found if len(self.levels) > 1 else self.levels[0].join(above.select("tree", "siblings"), "tree")


def prove(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with subroot, root and siblings, the path from each row's ``leaf`` hash to the root.

    Rows with the same ``group`` form a tree, ordered by ``order`` (nulls
    first) and, where that is equal, by leaf. The trees' roots are ordered by
    group, null first. Repeated rows are leaves of their own. Without rows
    there is no root and no result. Columns of the names subroot, root and
    siblings are replaced; all others are kept and move with the rows, so pass few.
    """
    rows = rows.drop("subroot", "root", "siblings")
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("kept")
    # Null is a group of its own and comes first: it has no mark before the name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    hashed = stored(rows.select(tree, F.col(order).alias("by"), F.col(leaf).alias("hash"), kept), "hashed")
    groups = Forest(hashed, ["by", "hash"])
    whole = Forest(groups.roots().select(F.lit("").alias("tree"), F.col("tree").alias("of"), "hash"), ["of"])
    top = whole.roots()
    root = top.first()
    subroots = stored(whole.proofs(top.select("tree", F.array().cast(SIBLINGS).alias("siblings")))
                      .select(F.col("of").alias("tree"), F.col("hash").alias("subroot"),
                              F.lit(root["hash"] if root else None).cast("string").alias("root"), "siblings"), "subroots")
    return (groups.proofs(subroots).join(subroots.select("tree", "subroot", "root"), "tree")
            .select("kept.*", "subroot", "root", "siblings"))


def verified(leaf: Column) -> Column:
    """Whether ``leaf`` leads to the root along a proved row's siblings."""
    return fold(leaf, F.col("siblings")) == F.col("root")
