"""Hard negatives against brute force, on small random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from innsight.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, part string, windows string"


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    usable = {r[0]: r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None
              and all(x is not None and np.isfinite(x) for x in r[1])}
    size = max((len(r[1]) for r in usable.values()), default=0)
    ids, labels = np.array(list(usable)), np.array([r[2] for r in usable.values()])
    x = np.array([np.pad(np.array(r[1], np.float32).astype(float), (0, size - len(r[1]))) for r in usable.values()])
    x = np.floor(256 * x).astype(np.int64)
    out = []
    for a in np.flatnonzero(ids % every == 0):
        score = (x @ x[a]).astype(object)  # hundredfold scores may exceed 64 bits
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(ids[a], ids[p], k, ids[i], score[p], score[i]) for k, i in enumerate(fits[:10], 1)]
    return sorted(tuple(map(int, r)) for r in out)


def rows(seed: int, count: int, dims: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(count, dims)) + 0.3
    found = [(i, list(map(float, v)), int(rng.integers(0, 3)), "clash", "clash") for i, v in enumerate(values)]
    return [*found, *((count + i, *found[5][1:]) for i in range(300))]  # copies, whose scores tie


ODD = [(None, [1.0], 1, None, None), (7000, None, 1, None, None), (7100, [1.0, None], 1, None, None),
       (7200, [float("nan")], 1, None, None), (7300, [float("inf")], 2, None, None), (7400, [1.0], None, None, None),
       (7500, [], 1, None, None), (7600, [0.5], 2, None, None), (7700, [-1.0, -1.0], 2, None, None)]


@pytest.mark.parametrize("seed, dims", [(1, 3), (2, 16)])
def test_equals_brute_force(spark, seed, dims):
    own = rows(seed, 900, dims) + ODD
    got = hard_negatives.mine(spark.createDataFrame([*own, own[100], own[3]], SCHEMA), every=50).collect()
    assert sorted(map(tuple, got)) == brute_force(own, 50)


def test_large_numbers_stay_exact(spark):
    own = [(i, [v * 1e6, 3e6], lab, None, None) for i, (v, lab) in enumerate([(1, 0), (2, 0), (0.7, 1), (-1, 1), (1.1, 1)])]
    assert sorted(map(tuple, hard_negatives.mine(spark.createDataFrame(own, SCHEMA)).collect())) == brute_force(own, 100)


def test_no_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA)).collect() == []


def test_boxes_are_passed_over():
    """A search opens few leaves where boxes are tight."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 3)) * 2000
    values = np.round(np.repeat(centres, 2000, axis=0) + rng.normal(size=(40_000, 3)))
    tree = hard_negatives.Tree(np.arange(40_000), np.zeros(40_000), values)
    opened = []
    anchor = values[:1]
    bounds = tree.bounds(anchor)
    found = tree.search(anchor[0], [(low[0], high[0]) for low, high in bounds],
                        lambda ids, labels: opened.append(len(ids)) or np.ones(len(ids), bool), [(-2 ** 62, 2 ** 62)], 10)[0]
    scores = values @ anchor[0]
    assert [s for s, _ in found] == sorted(scores, reverse=True)[:10]
    assert len(opened) < 40_000 / hard_negatives.LEAF / 5
