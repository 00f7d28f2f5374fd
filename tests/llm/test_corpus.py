"""Corpus operators against brute force, round trips and held-out accuracy, on small invented rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from innsight.llm import bpe, direct_codes, fuzzy, language, lines, mixing, near_duplicates, neighbours, repeats
from innsight.llm import token_counts, token_files
from innsight.llm.components import connected_components
from innsight.llm.dart_minhash import signatures
from innsight.llm.jobs import word_tokenizer
from innsight.llm.words import read_spec
from innsight.session import scratch_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, size string"
ODD = ["", None, "  \n ", "a", "<|endoftext|>x <|startoftext|>", "don't I'LL 's''t", "ΑΣ ΣΑΣ. Σ", "a\x1cb \x1c\x85x",
       "日本語 123 ½²", "x" * 3000, "ab" * 1501, "🎉🎉👩‍👧 é"]


def invented(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeionrst") for _ in range(rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented documents: odd texts, copies, near copies, shared passages and a null id."""
    rng = random.Random(4)
    base = [invented(rng, rng.randint(30, 300)) for _ in range(30)]
    passage = invented(rng, 40)
    near = [" ".join([*t.split()[:-1], "changed"]) for t in base[:10]]
    texts = [*base, *base[:5], *near, *(f"{invented(rng, 20)}\n{passage}\n{invented(rng, 9)}" for _ in range(12)), *ODD]
    found = [(i, t, "en", f"s{i % 11}" if i % 13 else None, 1, "clash", "clash") for i, t in enumerate(texts)]
    return [*found, (None, base[0], None, "s1", 1, None, None), found[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(word_tokenizer())


def same(found, expected) -> None:
    assert Counter(map(tuple, found)) == Counter(map(tuple, expected))


def test_codes_give_any_id():
    ids = np.random.default_rng(0).integers(0, 2 ** 32, 3000, dtype=np.uint32) >> np.arange(3000, dtype=np.uint32) % 32
    blob = direct_codes.encode(ids)
    assert (direct_codes.decode(blob) == ids).all()
    assert (direct_codes.access(blob, np.arange(0, 3000, 7)) == ids[::7]).all()
    assert len(direct_codes.decode(direct_codes.encode(ids[:0]))) == 0


def test_token_file(spark, docs, rows, empty, tokenizer):
    path = scratch_dir(spark, "test-tokens")
    token_files.write_token_file(docs, path, word_tokenizer(), segment_tokens=500)
    expected, start, ids = [], 0, []
    for doc_id, text in sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        own = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
        start, ids = start + len(own), ids + own
    same(token_files.read_documents(spark, path).collect(), expected)
    wanted = [0, 1, 777, start - 1, start + 5]
    same(token_files.tokens_at(spark, path, wanted).collect(), [(p, ids[p]) for p in wanted[:-1]])
    nothing = scratch_dir(spark, "test-tokens")
    token_files.write_token_file(empty, nothing, word_tokenizer())
    assert token_files.read_documents(spark, nothing).isEmpty()


@pytest.mark.parametrize("piece", [3, 64])
def test_round_trip_equals_the_tokenizer(docs, rows, empty, tokenizer, piece):
    expected = []
    for row in rows:
        ids = tokenizer.encode(row[1] or "", add_special_tokens=False).ids
        expected.append((row[0], np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)))
    found = bpe.round_trip(docs, word_tokenizer(), piece).collect()
    same([(i, bytes(ids), text) for i, ids, text in found], expected)
    assert bpe.round_trip(empty, word_tokenizer()).isEmpty()


def test_new_words_are_merged_in_one_call(tokenizer, monkeypatch):
    # Made-up words with repeats, accents, marks and odd white space.
    texts = [" Hello, héllo  wörld's end.", None, "", "\u2003hello\u00a0World 42\n", "ÃƒÂ© é Ã©"]
    codec = bpe.Codec(read_spec(word_tokenizer()))
    monkeypatch.setattr(codec.tree, "encode", lambda unit: pytest.fail(f"{unit} was merged by itself"))
    assert [ids.tolist() for ids in codec.encode(texts)] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert codec.encode([]) == []


def test_long_units_are_joined_exactly(tokenizer):
    rng = random.Random(2)
    tree = bpe.TreeEncoder(read_spec(word_tokenizer()), piece=16)
    for letters in ("ab", "a", "thein", "aeionrst"):
        unit = "".join(rng.choice(letters) for _ in range(2000))
        assert tree.encode(unit) == tokenizer.encode(unit, add_special_tokens=False).ids


def test_token_counts(docs, rows, empty, tokenizer):
    expected = []
    for row in rows:
        n = len(tokenizer.encode(row[1] or "", add_special_tokens=False).ids)
        expected.append((row[0], len((row[1] or "").encode()), n, n > 100))
    same(token_counts.count_tokens(docs, word_tokenizer(), 100).collect(), expected)
    assert token_counts.count_tokens(empty, word_tokenizer()).isEmpty()


def test_fingerprints(docs, rows, empty):
    found = fuzzy.fingerprint_documents(docs).collect()
    ordered = sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    edited = [fuzzy.splice(a[1], b[1]) for a, b in zip(ordered, [*ordered[1:], ordered[0]])]
    same([(r.doc_id, r.n_chars, r.edited_sha256, r.fingerprint) for r in found],
         [(i, len(t), hashlib.sha256(e.encode()).hexdigest(), fuzzy.fingerprints([t])[0])
          for (i, t), e in zip(ordered, edited)])
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    long = [r for r in found if r.n_chars > 400 and len(set(r.fingerprint)) > 20]
    assert np.mean([r.near_edited for r in long]) > 2 * np.mean([r.near_next for r in long])
    assert fuzzy.fingerprint_documents(empty).isEmpty()


def test_boilerplate_stays_once(spark, empty):
    common, local = "All rights are reserved here.", "This line stands on one site only."
    docs = spark.createDataFrame(
        [(i, f"own text number {i} of this page\n{common}\n{local if i < 9 else ''}", f"s{i if i >= 9 else 0}") for i in range(20)]
        + [(None, None, None), (99, "", "s1"), (100, common, None)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in lines.remove_boilerplate(docs).collect()}
    assert common in found[0].text and found[0].n_removed == 0
    assert all(common not in found[i].text and f"number {i} " in found[i].text for i in range(1, 20))
    assert all(local in found[i].text for i in range(9))
    assert (found[None].text, found[None].n_lines) == (None, 0) and found[99].text == "" and found[100].text == ""
    assert lines.remove_boilerplate(empty).isEmpty()


def test_short_boilerplate_goes_and_blank_lines_stay(spark):
    docs = spark.createDataFrame([(i, f"own text {i}\n\n \t\r\nMenu\nend {i}", f"s{i}") for i in range(10)],
                                 "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in lines.remove_boilerplate(docs).collect()}
    assert found == {i: f"own text {i}\n\n \t\r\n" + "Menu\n" * (i == 0) + f"end {i}" for i in range(10)}


def test_near_threshold_lines_are_counted_exactly(spark):
    docs = spark.createDataFrame([(i, "a line of enough characters", f"s{i % 7}") for i in range(50)],
                                 "doc_id long, text string, source string")
    judged = lines.split_lines(docs, "source")
    assert lines.boilerplate_lines(judged, 8).isEmpty() and lines.boilerplate_lines(judged, 7).count() == 1


def test_dart_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2 ** 63, 300).astype(np.uint64)
    a, b = rng.uniform(0.1, 3, 300), rng.uniform(0.1, 3, 300)
    found = signatures(np.tile(items, 2), np.concatenate([a, b]), np.repeat([0, 1], 300), 2, 2048)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.05


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 100)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 200: 100}


def test_near_duplicate_classes_equal_brute_force(docs, rows, empty):
    def sets(text):
        w = text.split()
        return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()

    keyed = [(r[0], sets(r[1] or "")) for r in rows]
    group = list(range(len(keyed)))
    for i, (_, a) in enumerate(keyed):
        for j, (_, b) in enumerate(keyed[:i]):
            if a and b and (a & b).total() >= 0.8 * (a | b).total():
                group = [group[j] if g == group[i] else g for g in group]
    expected = [(i, min(k for (k, _), h in zip(keyed, group) if h == g and k is not None)) for (i, _), g in zip(keyed, group)]
    for part in (500_000, 300):  # whole groups, and groups dealt into parts
        found = near_duplicates.near_duplicate_classes(docs, part_shingles=part)
        same(found.select("doc_id", "class_id").collect(), expected)
    kept = near_duplicates.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in expected})
    assert near_duplicates.near_duplicate_classes(empty).isEmpty() and near_duplicates.one_of_each_class(empty).isEmpty()


def test_near_duplicates_weigh_repeated_shingles(spark):
    """The same shingles in other numbers make other documents; chains of similar ones make one class."""
    rng = random.Random(8)
    verse, chorus = invented(rng, 60), invented(rng, 60)
    once, often = f"{verse} {chorus}", f"{verse} {' '.join([chorus] * 9)}"
    words = invented(rng, 400).split()
    chain = [" ".join([*(f"new{i}" for i in range(30 * step)), *words[30 * step:]]) for step in range(8)]
    texts = [once, often, f"{often} end", *chain, *(f"{words[9]} {i} {verse}" for i in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs, part_shingles=3000).collect()}
    assert [found[i] for i in range(3)] == [0, 1, 1]
    assert {found[i] for i in range(3, 11)} == {3} and {found[i] for i in range(11, 211)} == {11}


def test_mix_meets_targets(spark, docs, empty):
    rng = random.Random(3)
    many = spark.createDataFrame([(i, invented(rng, rng.randint(5, 60)), rng.choice(["a", "a", "b", "c", None]))
                                  for i in range(800)], "doc_id long, text string, source string")
    mix = mixing.mix_sources(many)
    rows = mix.rows.join(many.select("doc_id", "source"), "doc_id").collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 40 and own[0].source_size == sum(r.size for r in own)
    assert all(r.taken <= 3 * r.size for r in rows)
    assert Counter(r.doc_id for r in mix.repeat(many).collect()) == Counter({r.doc_id: r.copies for r in rows if r.copies})
    assert mixing.mix_sources(docs).rows.count() == docs.count() and mixing.mix_sources(empty).rows.isEmpty()


def test_targets_share_the_excess():
    found = mixing.weighted_targets({"a": 10, "b": 100, None: 90}, 200)
    assert found == {"a": 30.0, "b": pytest.approx(170 * 2 / 3), None: pytest.approx(170 / 3)}
    # The document of both sources fills what the single ones can't without repetition.
    words = mixing.route({"a": 10, "b": 10, "ab": 20}, {"a": ["a"], "b": ["b"], "ab": ["a", "b"]}, {"a": 25, "b": 15})
    assert words == {"a": 10, "b": 10, "ab": 20}
    many = {str(i): i for i in range(5000)}
    assert mixing.route(many, {p: [p] for p in many}, {p: 2 * n for p, n in many.items()}) == {p: 2 * n for p, n in many.items()}


def test_routes_equal_brute_force():
    rng = random.Random(11)
    for _ in range(40):
        sizes = {p: rng.randint(0, 3) for p in "pqr"}
        members = {p: rng.sample("abcd", rng.randint(1, 2)) for p in sizes}
        targets = {s: rng.randint(0, 5) for s in "abcd"}
        crowds = [c for n in (1, 2, 3) for c in itertools.combinations(sizes, n)]

        def judged(words):
            """Words taken and the cost of repetitions; nothing if the sources have no room for them."""
            if all(sum(words[p] for p in c) <= sum(targets[s] for s in {s for p in c for s in members[p]}) for c in crowds):
                cost = sum(max(0, min(words[p] - n * sizes[p], sizes[p])) * n * (n + 1) // 2 for p in sizes for n in range(3))
                return sum(words.values()), -cost

        ways = itertools.product(*(range(3 * size + 1) for size in sizes.values()))
        best = max(filter(None, (judged(dict(zip(sizes, way))) for way in ways)))
        assert judged(mixing.route(sizes, members, targets)) == best


def test_repeats_equal_brute_force(docs, rows, empty):
    expected, seen = [], {}
    ordered = sorted(((-1 if r[0] is None else r[0], (r[1] or "").encode()) for r in rows), key=lambda r: r[0])
    for i, text in ordered:
        for at in range(len(text) - 49):
            seen.setdefault(text[at:at + 50], i)
    for i, text in ordered:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if seen[text[at:at + 50]] < i:
                gone[at:at + 50] = b"x" * 50
        spans = sum(1 for at, g in enumerate(gone) if g and not (at and gone[at - 1]))
        expected.append((None if i < 0 else i, len(text), len(text) - gone.count(0), spans,
                         bytes(b for b, g in zip(text, gone) if not g)))
    found = repeats.remove_repeats(docs).drop("kept_sha256").collect()
    same([(*r[:4], bytes(r.kept)) for r in found], expected)
    assert repeats.remove_repeats(empty).isEmpty()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((1500, 16)).round(3)
    data[1000:1300] = data[7]  # one vector many times
    bad = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16)]
    frame = spark.createDataFrame([*((i, row.tolist()) for i, row in enumerate(data)), *bad], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(frame).collect()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        scores = (unit @ unit[query]).round(12)
        best = sorted((i for i in range(1500) if i != query), key=lambda i: (-scores[i], i))[:5]
        hits += len({r.vec_id for r in own} & set(best))
        assert len(own) == 5 and all(abs(r.score - unit[query] @ unit[r.vec_id]) < 1e-9 for r in own)
    assert hits >= 0.9 * 5 * 30
    assert {r.query_id for r in found} == set(range(0, 1500, 50))
    assert neighbours.nearest_vectors(frame.where("vec_id = 0")).isEmpty()
    assert neighbours.nearest_vectors(frame.where("vec_id < 0")).isEmpty()
    assert neighbours.nearest_vectors(frame.where("vec_id < 3")).count() == 2


def test_nearest_vectors_among_near_copies(spark):
    rng = np.random.default_rng(6)
    data = rng.standard_normal((1500, 64))
    data[:800] = data[0] * (1 + 0.01 * rng.standard_normal((800, 64)))
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(data)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_vectors(frame).collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    likeness = unit[:800:50] @ unit.T
    likeness[np.arange(16), np.arange(0, 800, 50)] = -1
    best = {(50 * i, j) for i, row in enumerate(likeness) for j in np.argsort(-row)[:5].tolist()}
    assert len(best & found) >= 0.9 * len(best)


def test_search_widens_with_the_table():
    assert neighbours.beam_width(10) == neighbours.beam_width(50_000) == 160
    assert neighbours.beam_width(200_000) >= 600 and neighbours.beam_width(800_000) >= 2400


def test_language_on_held_out_documents(spark, empty):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.train(language.training_rows(docs))
    found = language.identify_languages(docs, model).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97 and all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 -- 3"), (None, "x")], "doc_id long, text string")
    labels = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(odd, model).collect()}
    assert labels[1] == labels[2] == labels[3] == ("und", 0.0) and labels[None][0] in model.languages
    assert language.identify_languages(empty, language.train(language.training_rows(empty))).isEmpty()
    assert {r.lang_pred for r in language.identify_languages(odd, language.train([])).collect()} == {"und"}
    # Two languages in one text are told apart where they change.
    one, two = (docs.where(f"lang = '{x}' and n_chars > 900").first().text[:300] for x in ("en", "de"))
    labels = language.Labeller(model).words([one + " " + two])[0].argmax(axis=1)
    assert model.languages[labels[3]] == "en" and model.languages[labels[-3]] == "de"


def test_search_goes_on_while_nodes_are_open(spark):
    # Each node knows only the next one, so the last is as many rounds away as there are nodes.
    angles = np.arange(16) / 16
    units = spark.createDataFrame([(i, bytearray(np.array([np.cos(a), np.sin(a)], np.float32).tobytes())) for i, a in enumerate(angles)],
                                  "node long, unit binary")
    graph = spark.createDataFrame([(i, [min(i + 1, 15)], [1.0]) for i in range(16)], "node long, ids array<long>, scores array<float>")
    found = neighbours.search(graph, units, units.where("node = 0").select("node"), 16).collect()
    assert [(r.node, r.ids) for r in found] == [(0, list(range(16)))]


def test_stretches_are_numbered_in_order():
    from innsight.llm.words import numbered_stretches
    codes, distinct, ends = numbered_stretches(["b a  b", None, "", "é\x00 \x1cx a"])
    assert [distinct[i] for i in codes if distinct[i]] == ["b", "a", "b", "é\x00", "\x1cx", "a"]
    assert all(type(part) is str for part in distinct) and len(ends) == 4
    assert numbered_stretches([])[1] == []
