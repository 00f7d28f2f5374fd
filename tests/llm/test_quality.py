"""The quality classifier on invented good and junk texts, and on the labelled documents it did not learn from."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from innsight.llm import jobs, quality

SCHEMA = "doc_id long, text string, lang string, quality_score string, label string"


def text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choice("aeionrst") for _ in range(rng.randint(1, 7))) for _ in range(rng.randint(5, 80))]
    return " ".join(words if good else [w.upper() + rng.choice(["!!!", "$$"]) for w in words])


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, i % 4 > 0), "en", "clash", "clash") for i in range(800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs, spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 800, 3)], "doc_id long, quality int")


def test_learns_from_trusted_and_unlabelled_text(spark, corpus):
    docs, labels = corpus
    model = quality.learn(docs, labels.where("quality = 1"))  # no junk is labelled
    assert abs(model.prior - 0.75) < 0.08
    got = quality.score_documents(docs, model).collect()
    wrong = [r for r in got if r["predicted"] != int(r["doc_id"] % 4 > 0)]
    assert len(got) == 800 and len(wrong) <= 8


def test_odd_rows(spark, corpus):
    model = quality.learn(*corpus)
    odd = [(None, "a b", None, None, None), (1, None, None, None, None), (2, "", "en", None, None),
           (3, " \n", None, None, None), (4, "the word " * 200_000, None, None, None), (4, "x퟿🎉", None, None, None)]
    got = quality.score_documents(spark.createDataFrame(odd + odd[:1], SCHEMA), model).collect()
    assert len(got) == 7 and all(0 <= r["score"] <= 1 for r in got)
    score = {r["doc_id"]: r["score"] for r in got}
    assert score[1] == score[2] == score[3]


def test_without_rows_or_labels(spark, corpus):
    docs, labels = corpus
    assert quality.score_documents(docs.limit(0), quality.learn(docs.limit(0), labels)).collect() == []
    unknown = quality.score_documents(docs.limit(3), quality.learn(docs, labels.limit(0))).collect()
    assert [r["score"] for r in unknown] == [0.5] * 3


def test_risk_cannot_fall_below_zero():
    """With few rows and many features, the plain unbiased risk falls without end and marks everything as bad."""
    rng = np.random.default_rng(0)
    good, mixed = rng.normal(1, 1, (20, 60)), np.concatenate([rng.normal(1, 1, (40, 60)), rng.normal(-1, 1, (40, 60))])
    model = quality.fit(good, mixed, 0.5)
    fresh = rng.normal(1, 1, (200, 60))
    assert np.mean(model.score(fresh) > 0.5) > 0.9 and np.mean(model.score(-fresh) < 0.5) > 0.9


def test_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    truth = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    got = [r for r in jobs.document_quality(spark, root).collect() if r["held_out"] and r["doc_id"] in truth]
    assert len(got) > 50
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in got]) >= 0.95
