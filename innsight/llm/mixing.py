"""Mixing document sources to target weights.

Documents are added up by membership pattern, the set of sources they belong
to. A minimum-cost flow routes words from patterns to source targets, where
each further repetition of a pattern's documents costs more than the one
before, so documents repeat only when fresh ones run out. Within a pattern,
seeded hashes pick the documents that carry the last partial repetition.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.flow import Network
from innsight.llm.storage import stored

BUCKETS = 4096
WORDS = r"[^\x20\x09-\x0D]+"


def weighted_targets(sizes: dict[str | None, int], total: int, weights: tuple[float, ...] = (5, 2, 1),
                     most: int = 3) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``total``. No target exceeds ``most`` times its source's size; the
    excess is shared again by weight among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    while True:
        open_names = [n for n in names if n not in targets]
        left = total - sum(targets.values())
        scale = sum(weight[n] for n in open_names)
        shares = {n: left * weight[n] / scale for n in open_names}
        full = {n: float(most * sizes[n]) for n in open_names if shares[n] > most * sizes[n]}
        if not full:
            return targets | shares
        targets |= full


def _apart(members: dict[str, list]) -> list[list[str]]:
    """The patterns in groups that have no source in common."""
    patterns_of: dict = {}
    for pattern, sources in members.items():
        for source in sources:
            patterns_of.setdefault(source, []).append(pattern)
    groups, seen = [], set()
    for first in members:
        group, waiting = [], [first]
        while waiting:
            pattern = waiting.pop()
            if pattern not in seen:
                seen.add(pattern)
                group.append(pattern)
                for source in members[pattern]:
                    waiting += patterns_of.pop(source, [])
        if group:
            groups.append(group)
    return groups


def route(sizes: dict[str, int], members: dict[str, list], targets: dict, most: int = 3) -> dict[str, int]:
    """Words to take from each pattern, so that sources meet their targets with few repetitions.

    Patterns without a common source can't take words from each other, so each
    group of overlapping ones has a network of its own. Where every document has
    one source, the time grows with the number of sources.
    """
    words = {}
    for group in _apart(members):
        network = Network()
        edges: dict[str, list[int]] = {}
        for pattern in group:
            edges[pattern] = [network.add("start", ("pattern", pattern), sizes[pattern], n * (n + 1) // 2) for n in range(most)]
            for source in members[pattern]:
                network.add(("pattern", pattern), ("source", source), most * sizes[pattern])
        for source in dict.fromkeys(source for pattern in group for source in members[pattern]):
            network.add(("source", source), "end", round(targets[source]))
        network.send("start", "end")
        words |= {pattern: sum(map(network.flow, own)) for pattern, own in edges.items()}
    return words


@dataclass
class Mixture:
    """``rows``: one row per document with doc_id, size, source_size, target, copies and taken.

    A document of several sources shows the sums over its sources.
    """

    rows: DataFrame
    _cuts: DataFrame
    _picked: DataFrame
    _members: Column
    _seed: int

    def repeat(self, docs: DataFrame) -> DataFrame:
        """``docs`` as the mix takes them: each row as often as its copies, none left out of the mix."""
        marked = docs.withColumns({"_pattern": F.to_json(self._members), "_ticket": _ticket(self._seed)})
        taken = _copies(marked, self._cuts, self._picked).where("_copies > 0")
        return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def _ticket(seed: int) -> Column:
    """A seeded number per document; rows equal in doc_id and text share it."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _bucket() -> Column:
    return F.pmod("_ticket", F.lit(BUCKETS))


def _copies(rows: DataFrame, cuts: DataFrame, picked: DataFrame) -> DataFrame:
    """Add ``_copies``: full repetitions, and one more below the cut or where picked."""
    return (rows.join(cuts, "_pattern").join(picked, ["_pattern", "_ticket"], "left")
            .withColumn("_copies", (F.col("full") + F.when(
                (_bucket() < F.col("low")) | F.col("picked").isNotNull(), 1).otherwise(0)).cast("int")))


def mix_sources(docs: DataFrame, members: Column | None = None, weights: tuple[float, ...] = (5, 2, 1),
                most: int = 3, seed: int = 7, closing: int = 1000) -> Mixture:
    """Choose how often to take each document so that sources meet their target weights.

    ``members`` is an array of a document's sources, by default its ``source``
    alone; null is a source of its own. Sizes are words (runs of anything but
    ASCII white space; null text has none). Documents are taken whole, at most
    ``most`` times. In each pattern the last ``closing`` documents or more, in
    seeded order, are chosen to fit the remaining words. Equal inputs and
    seeds give equal mixes. Rows equal in doc_id and text are taken together.
    """
    spark = docs.sparkSession
    members = F.array("source") if members is None else members
    rows = stored(docs.select(
        "doc_id", F.to_json(members).alias("_pattern"), _ticket(seed).alias("_ticket"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")), "sizes")
    buckets = rows.groupBy("_pattern", _bucket().alias("bucket")).agg(
        F.sum("size").alias("words"), F.count("*").alias("docs"))
    # One row per membership pattern, however many documents there are.
    sizes = {r[0]: r[1] for r in rows.groupBy("_pattern").agg(F.sum("size")).collect()}
    patterns = {p: json.loads(p) for p in sizes}
    by_source: dict = {}
    for pattern, size in sizes.items():
        for source in set(patterns[pattern]):
            by_source[source] = by_source.get(source, 0) + size
    targets = weighted_targets(by_source, sum(sizes.values()), weights, most) if by_source else {}
    words = route(sizes, patterns, targets, most)
    plan = spark.createDataFrame(
        [(p, words[p] // max(size, 1), words[p] % max(size, 1), sum(by_source[s] for s in patterns[p]),
          float(sum(targets[s] for s in patterns[p]))) for p, size in sizes.items()],
        "_pattern string, full long, rest long, source_size long, target double")

    # The bucket in which the partial repetition ends, and as many after it as hold ``closing`` documents.
    order = Window.partitionBy("_pattern").orderBy("bucket")
    ends = (buckets.join(plan, "_pattern")
            .withColumns({"upto": F.sum("words").over(order), "before_docs": F.sum("docs").over(order) - F.col("docs")})
            .withColumn("open", F.col("upto") > F.col("rest"))
            .withColumn("open_docs", F.min(F.when(F.col("open"), F.col("before_docs"))).over(Window.partitionBy("_pattern"))))
    last = F.when(F.col("open") & (F.col("before_docs") < F.col("open_docs") + closing), F.col("bucket"))
    cuts = stored(ends.groupBy("_pattern", "full", "rest", "source_size", "target").agg(
        F.coalesce(F.min(F.when(F.col("open"), F.col("bucket"))), F.lit(BUCKETS)).alias("low"), F.max(last).alias("high"),
        F.coalesce(F.sum(F.when(~F.col("open"), F.col("words"))), F.lit(0)).alias("below")), "cuts")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_ticket")
        left, chosen, spare = int(group["left"].iloc[0]), [], None
        for ticket, size in zip(group["_ticket"], group["size"]):
            if 0 < size <= left:
                chosen.append(ticket)
                left -= size
            elif size > left and (spare is None or size < spare[1]):
                spare = ticket, size
        if spare and spare[1] - left < left:  # one too many is nearer than one too few
            chosen.append(spare[0])
        return pd.DataFrame({"_pattern": group["_pattern"].iloc[0], "_ticket": chosen, "picked": True})

    closing_rows = (rows.join(cuts, "_pattern").where(_bucket().between(F.col("low"), F.col("high")))
                    .groupBy("_pattern", "_ticket").agg(F.sum("size").alias("size"),
                                                        F.first(F.col("rest") - F.col("below")).alias("left")))
    picked = stored(closing_rows.groupBy("_pattern").applyInPandas(
        fit, "_pattern string, _ticket long, picked boolean"), "picked")
    copied = _copies(rows, cuts, picked).select(
        "doc_id", "size", "source_size", "target", F.col("_copies").alias("copies"),
        (F.col("size") * F.col("_copies")).alias("taken"))
    return Mixture(copied, cuts, picked, members, seed)
