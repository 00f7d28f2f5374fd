"""The Merkle manifest against a tree built in plain Python, on small invented rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from innsight.llm import merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, per leaf, the siblings left and right of its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for path, i in zip(paths, range(len(at))):
            run, place = runs[at[i] // 8], at[i] % 8
            path.append(("".join(run[:place]), "".join(run[place + 1:])))
            at[i] //= 8
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for group, order, leaf in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((order, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for _, leaf in groups[g]]) for g in names]
    root, tops = tree([own for own, _ in trees])
    return sorted(((g, order, leaf, own, root, path + top) for g, (own, paths), top in zip(names, trees, tops)
                   for (order, leaf), path in zip(groups[g], paths)), key=str)


@pytest.mark.parametrize("sizes", [{"b": 1}, {"b": 1, None: 1}, {"a": 8, "b": 9, None: 65, "é": 2},
                                   {"a": 513, "b": 512, "": 3} | {f"g{i}": 1 for i in range(9)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(g, i if i else None, digest(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    rows += rows[:2]  # repeated rows are leaves of their own
    df = spark.createDataFrame(rows, "grp string, id long, leaf string").repartition(5)
    got = merkle.prove(df, "grp", "id").withColumn("ok", merkle.verified(F.col("leaf"))).collect()
    assert all(r["ok"] for r in got)
    found = [(r["grp"], r["id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["siblings"]]) for r in got]
    assert sorted(found, key=str) == expected(rows)


def test_changed_rows_miss_the_root(spark):
    df = spark.createDataFrame([(i, "x", f"Text {i}", "own", "clash") for i in range(20)],
                               "id long, grp string, text string, root string, tree string")
    rows = df.select("*", merkle.leaf_hash("id", "text").alias("leaf"), merkle.leaf_hash("id", F.lower("text")).alias("low"))
    got = merkle.prove(rows, "grp", "id").select(merkle.verified(F.col("leaf")), merkle.verified(F.col("low")), "tree").collect()
    assert [tuple(r) for r in got] == [(True, False, "clash")] * 20


def test_null_and_empty_values_differ(spark):
    df = spark.createDataFrame([(None, "é"), ("", "é")], "a string, b string")
    assert [r[0] for r in df.select(merkle.leaf_hash("a", "b")).collect()] == [digest("-2:é"), digest("0:2:é")]


def test_no_rows(spark):
    assert merkle.prove(spark.createDataFrame([], "grp string, id long, leaf string"), "grp", "id").collect() == []
