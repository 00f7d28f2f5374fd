"""Approximate nearest neighbours by cosine, with a neighbour graph.

NN-descent builds the graph: neighbours of neighbours are likely neighbours.
Each round joins every node with its neighbours' vectors, compares them with
each other, and keeps the nearest per node. The first lists come from blocks
of vectors on the same side of random planes. Queries then walk the graph
greedily: the nearest nodes found so far are expanded until none is left to
expand. Equal vectors are one node, so copies neither fill lists nor blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.groups import whole_groups
from innsight.llm.storage import stored

_LISTS = "node long, ids array<bigint>, scores array<float>"


def _column(rows: np.ndarray, of: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """One list per row, of the values whose ``of`` names it; both are ascending."""
    return pa.ListArray.from_arrays(np.append(np.searchsorted(of, rows), len(of)).astype(np.int32), pa.array(values))


def _lists(nodes: np.ndarray, counts: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    """Rows of ``nodes``, each with the next of its ``counts`` ids and scores."""
    rows = np.arange(len(nodes))
    of = np.repeat(rows, counts)
    return pa.RecordBatch.from_arrays([pa.array(nodes), _column(rows, of, ids), _column(rows, of, scores)],
                                      names=["node", "ids", "scores"])


def _entries(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, id and score of all list entries."""
    of = np.repeat(np.arange(rows.num_rows), rows["ids"].value_lengths().to_numpy())
    return of, rows["ids"].flatten().to_numpy(), rows["scores"].flatten().to_numpy()


def _matrix(units: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), np.float32).reshape(len(units), -1)


def _best(nodes: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Positions of each node's ``most`` highest scores, by node and best first; of a repeated id, the first counts."""
    order = np.lexsort((ids, nodes))
    same = (np.diff(nodes[order]) == 0) & (np.diff(ids[order]) == 0)
    order = np.delete(order, np.flatnonzero(same) + 1)
    order = order[np.lexsort((ids[order], -scores[order], nodes[order]))]
    ordered = nodes[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < most]


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows with a direction: no null, infinite or missing component, and not all zero."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(values.isNotNull() & finite & F.exists(values, lambda x: x != 0))


def _units(nodes: DataFrame, size: int) -> DataFrame:
    """node and ``unit``, the vector scaled to length one in 32-bit floats, padded with zeros to ``size``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, size))
            for row, values in zip(out, batch["vector"].to_pylist()):
                row[:len(values)] = values
            out /= np.abs(out).max(axis=1, keepdims=True)
            out /= np.linalg.norm(out, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([row.tobytes() for row in out.astype(np.float32)], pa.binary())],
                names=["node", "unit"])

    return nodes.select("node", "vector").mapInArrow(run, "node long, unit binary")


def _compared(rows: DataFrame, keep: int) -> DataFrame:
    """For each row of (block, node, unit): the ``keep`` nearest others of its block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "block"):
            ids, units = group["node"].to_numpy(), _matrix(group["unit"])
            starts = np.flatnonzero(np.diff(group["block"].to_numpy())) + 1
            near, scores, counts = [], [], []
            for own, vectors in zip(np.split(ids, starts), np.split(units, starts)):
                likeness = vectors @ vectors.T
                np.fill_diagonal(likeness, -np.inf)
                n = min(keep, len(own) - 1)
                best = np.argpartition(likeness, -n, axis=1)[:, len(own) - n:]
                near.append(own[best].ravel())
                scores.append(np.take_along_axis(likeness, best, axis=1).ravel())
                counts.append(np.full(len(own), n))
            yield _lists(ids, *map(np.concatenate, (counts, near, scores)))

    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(run, _LISTS)


def _merged(lists: DataFrame, neighbours: int) -> DataFrame:
    """One list per node, of its nearest in all its lists."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "node"):
            of, ids, scores = _entries(rows)
            every = rows["node"].to_numpy()
            nodes, of = np.unique(every), every[of]
            best = _best(of, ids, scores, neighbours)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes), _column(nodes, of[best], ids[best]), _column(nodes, of[best], scores[best])],
                names=["node", "ids", "scores"])

    return lists.repartition("node").sortWithinPartitions("node").mapInArrow(run, _LISTS)


def _planes(units: DataFrame, count: int, tables: int, block: int) -> DataFrame:
    """``units`` once per table, in blocks of about ``block`` rows on the same side of random planes."""
    bits = max(0, math.ceil(math.log2(max(count, 1) / block)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch["unit"])
            planes = np.random.default_rng(11).standard_normal((values.shape[1], tables * bits), np.float32)
            sides = (values @ planes > 0).reshape(len(values), tables, bits)
            codes = (sides << np.arange(bits)).sum(axis=2, dtype=np.int64) + (np.arange(tables) << 40)
            yield pa.RecordBatch.from_arrays([batch["node"], batch["unit"], pa.array(list(codes), pa.list_(pa.int64()))],
                                             names=["node", "unit", "blocks"])

    rows = stored(units.mapInArrow(run, "node long, unit binary, blocks array<bigint>"), "blocks")
    rows = rows.select("node", "unit", F.explode("blocks").alias("side"))
    # Clustered vectors fill some blocks more; those are dealt into parts.
    parts = rows.groupBy("side").agg(F.ceil(F.count("*") / (2 * block)).alias("parts"))
    return rows.join(parts, "side").select(
        F.xxhash64("side", F.pmod(F.xxhash64("node", "side"), "parts")).alias("block"), "node", "unit")


def neighbour_graph(units: DataFrame, neighbours: int = 24, tables: int = 16, block: int = 400, rounds: int = 2) -> DataFrame:
    """NN-descent over (node, unit): each node's nearest nodes with scores, best first."""
    graph = stored(_merged(_compared(_planes(units, units.count(), tables, block), neighbours), neighbours), "graph")
    for _ in range(rounds):
        links = graph.select("node", F.explode("ids").alias("other"))
        # A popular node takes part in the joins of a random few of those that list it.
        turn = Window.partitionBy("other").orderBy(F.xxhash64("node", "other"))
        back = links.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= neighbours)
        members = (links.select(F.col("node").alias("block"), F.col("other").alias("node"))
                   .unionByName(back.select(F.col("other").alias("block"), "node"))
                   .unionByName(graph.select(F.col("node").alias("block"), "node")).distinct())
        found = _compared(members.join(units, "node").select("block", "node", "unit"), 6)
        graph = stored(_merged(graph.unionByName(found), neighbours), "graph")
    return graph


def _adjacency(graph: DataFrame, units: DataFrame) -> DataFrame:
    """Each node's neighbours with their vectors, which is all that expanding the node needs."""
    links = graph.select("node", F.explode("ids").alias("other"))
    vectors = units.select(F.col("node").alias("other"), "unit")
    return links.join(vectors, "other").groupBy("node").agg(F.collect_list(F.struct("other", "unit")).alias("near"))


def _expanded(frontier: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Scores of the neighbours of (query, target, node) rows, as lists per query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                counts, near = rows["near"].value_lengths().to_numpy(), rows["near"].flatten()
                targets = np.repeat(_matrix(rows["target"]), counts, axis=0)
                yield _lists(rows["query"].to_numpy(), counts, near.field("other").to_numpy(),
                             np.einsum("ij,ij->i", _matrix(near.field("unit")), targets))

    return frontier.join(adjacency, "node").select("query", "target", "near").mapInArrow(run, _LISTS)


def beam_width(count: int) -> int:
    """How many nodes a search among ``count`` keeps.

    Without clusters to follow, as in random 64-dimensional vectors, the same
    recall takes a beam that grows nearly in proportion to the table.
    """
    return max(160, math.ceil(count / 320))


def search(graph: DataFrame, units: DataFrame, queries: DataFrame, beam: int) -> DataFrame:
    """Greedy search from each queried node: columns node, ids and scores of the ``beam`` nearest found.

    Every round expands those of a query's ``beam`` nearest that are not
    expanded yet, until no query has any. That always comes, since what enters a
    full beam is nearer than what leaves it.
    """
    adjacency = stored(_adjacency(graph, units), "adjacency")
    targets = stored(queries.join(units, "node").select(F.col("node").alias("query"), F.col("unit").alias("target")), "targets")
    state = targets.select(F.col("query").alias("node"), F.array("query").alias("ids"),
                           F.array(F.lit(1.0).cast("float")).alias("scores"), F.array("query").alias("open"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "node"):
            of, ids, scores = _entries(rows)
            every = rows["node"].to_numpy()
            # All that a query had before is expanded by now; only rows of found nodes have no ``open``.
            new = rows["open"].is_null().to_numpy(zero_copy_only=False)[of]
            nodes, of = np.unique(every), every[of]
            best = _best(of, ids, scores, beam)
            left = best[new[best]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes), _column(nodes, of[best], ids[best]), _column(nodes, of[best], scores[best]),
                 _column(nodes, of[left], ids[left])], names=["node", "ids", "scores", "open"])

    while True:
        frontier = state.select(F.col("node").alias("query"), F.explode("open").alias("node")).join(targets, "query")
        found = _expanded(frontier, adjacency)
        state = stored(state.unionByName(found, allowMissingColumns=True).repartition("node")
                       .sortWithinPartitions("node", F.col("open").isNull())
                       .mapInArrow(run, _LISTS + ", open array<bigint>"), "search")
        if state.where(F.size("open") > 0).isEmpty():
            return state.select("node", "ids", "scores")


def _cosine(a: str, b: str) -> Column:
    def dot(x, y):
        products = F.zip_with(x, y, lambda p, q: F.coalesce(p.cast("double") * q.cast("double"), F.lit(0.0)))
        return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5, vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of each row whose vec_id is divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and score, the cosine of the
    original vectors in double precision; ties go to the smaller vec_id. A
    row is no candidate for itself, but its copies are. Vectors that are null,
    zero or hold null or non-finite components take no part, shorter vectors
    count as padded with zeros, and other columns are ignored.
    """
    rows = stored(usable(vectors, vector).where("vec_id is not null")
                  .select("vec_id", F.col(vector).alias("vector")).distinct(), "vectors")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    # Of equal vectors, a query can only need the k + 1 smallest ids.
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = rows.withColumn("turn", turn).where(F.col("turn") <= k + 1)
    nodes = stored(copies.groupBy("vector").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("copies")), "nodes")
    units = stored(_units(nodes, size), "units")
    asked = stored(rows.where(F.col("vec_id") % every == 0).join(nodes, "vector")
                   .select(F.col("vec_id").alias("query_id"), "node", F.col("vector").alias("target")), "queries")
    found = search(neighbour_graph(units), units, asked.select("node").distinct(), beam_width(units.count()))

    # The original vectors decide among all that were found.
    near = found.select("node", F.explode("ids").alias("other"))
    exact = (asked.join(near, "node").join(nodes.select(F.col("node").alias("other"), "vector", "copies"), "other")
             .select("query_id", F.explode("copies").alias("vec_id"), _cosine("target", "vector").alias("score"))
             .where("vec_id <> query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return exact.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
