"""All steps of the corpus pipeline over small invented documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from innsight.llm.storage import stored

# Columns named like those that the operators work with.
CLASH = ["score", "lang_pred", "n_lines", "n_removed", "target", "full", "low", "rest", "high", "below", "size", "node", "_others"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASH)
LETTERS = {"en": "etaoinshr", "xx": "zkwyqjxvu"}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choice(LETTERS[lang]) for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    found = []
    for i in range(60):
        lang = "xx" if i % 3 else "en"
        text = f"{sentence(rng, lang, 60)}\n\tShared Footer \r\n{sentence(rng, lang, 30)}"
        found.append((i, text, lang, f"s{i % 10}", len(text), *CLASH))
    found[7] = (7, found[7][1], "en", *found[7][3:])  # a wrong label
    found += [(100, found[4][1], "xx", "s1", 1, *CLASH), found[5]]  # a copy and a repeated row
    odd = [(200, None, None), (201, "", "en"), (202, " \n ", None), (203, "123 !!", "en"), (None, found[0][1] + " more", None),
           (204, sentence(rng, "en", 60_000), None)]
    return found + [(i, text, lang, None, None, *[None] * len(CLASH)) for i, text, lang in odd]


def test_all_steps(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    columns = docs.columns
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "step")
        results[name] = docs.collect()
        if name != "encode":
            assert docs.columns == columns
            assert all(r[c] in (c, None) for r in results[name] for c in CLASH)
    known, clean, single, mixed, encoded = results.values()
    assert {r["doc_id"] for r in known} == {*range(60), 100, None, 204}
    assert next(r["lang"] for r in known if r["doc_id"] == 7) == "xx"
    assert sum("Shared Footer" in r["text"] for r in clean) == 1
    assert len(clean) == len(known)
    assert len({r["doc_id"] for r in single}) == len(single) == 61 and 100 not in {r["doc_id"] for r in single}
    assert {r["doc_id"] for r in mixed} <= {r["doc_id"] for r in single}
    assert len(encoded) == len(mixed)


def test_documents_without_any_label_stay(spark, rows):
    docs = spark.createDataFrame([(*r[:2], None, *r[3:]) for r in rows], SCHEMA)
    assert corpus_pipeline.identify_language(spark, docs, "").count() == len(rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "step")
    assert docs.isEmpty()
