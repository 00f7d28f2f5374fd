"""Context-triggered piecewise hashes of documents and their likeness.

A rolling hash of the last seven bytes cuts a text into pieces: at level n a
piece ends where the hash has n trailing zero bits, so pieces average 2^n
bytes and an edit changes only the pieces around it. Each piece becomes one of
64 characters. A fingerprint holds the signatures of three neighbouring
levels, the finest being the first with at most 64 pieces, and two
fingerprints are compared by edit distance at the finest level both have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.storage import stored
from innsight.llm.words import slices

WINDOW, FINEST, LEVELS, PIECES = 7, 2, 3, 64
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D, 0xFD7046C5], np.uint32)
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text, ``level:signature:signature:signature``.

    Equal texts have equal fingerprints. Empty text has empty signatures.
    """
    gap = bytes(WINDOW)  # a rolling hash starts on zeros
    data = [text.encode() for text in texts]
    sizes = np.array([len(x) for x in data], np.int64)
    joined = np.frombuffer(gap + gap.join(data), np.uint8)
    starts = np.cumsum(sizes + WINDOW) - sizes
    rolling = np.zeros(len(joined), np.uint32)
    for back, factor in enumerate(_FACTORS):
        rolling[back:] += joined[:len(joined) - back] * factor
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x2C1B3C6D)
    rolling ^= rolling >> np.uint32(12)
    zeros = np.bitwise_count(~rolling & (rolling - np.uint32(1)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(rolling, dtype=np.uint64)])

    ends = np.flatnonzero(zeros >= FINEST)
    owner = np.searchsorted(starts, ends, side="right") - 1
    inside = (owner >= 0) & (ends < (starts + sizes)[owner] - 1)  # the last piece ends with the text
    ends, owner, level = ends[inside], owner[inside], zeros[ends[inside]].astype(np.int64)
    counts = np.bincount(owner * 33 + level, minlength=33 * len(texts)).reshape(-1, 33)
    at_least = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    finest = FINEST + (at_least[:, FINEST:] >= PIECES).sum(axis=1)

    signatures = []
    full = np.flatnonzero(sizes)
    for step in range(LEVELS):
        cut = level >= finest[owner] + step
        stop = np.concatenate([ends[cut] + 1, (starts + sizes)[full]])
        own = np.concatenate([owner[cut], full])
        order = np.argsort(stop, kind="stable")
        stop, own = stop[order], own[order]
        begin = np.concatenate([[0], stop[:-1]])
        begin = np.maximum(begin, starts[own])
        pieces = (sums[stop] - sums[begin]) * np.uint64(0x9E3779B97F4A7C15)
        letters = _LETTERS[(pieces >> np.uint64(58)).astype(np.int64)].tobytes().decode()
        until = np.cumsum(np.bincount(own, minlength=len(texts)))
        signatures.append([letters[a:b] for a, b in zip([0, *until[:-1]], until)])
    return [":".join([str(n), *own]) for n, *own in zip(finest, *signatures)]


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: one minus edit distance over the longer signature, at the finest common level.

    1 for equal fingerprints, 0 where the levels are too far apart to compare.
    """
    a, b = F.split(a, ":"), F.split(b, ":")
    level_a, level_b = a[0].cast("int"), b[0].cast("int")
    common = F.greatest(level_a, level_b)
    one, two = F.get(a, common - level_a + 1), F.get(b, common - level_b + 1)
    longest = F.greatest(F.length(one), F.length(two))
    return (F.when(one.isNull() | two.isNull(), 0.0).when(longest == 0, 1.0)
            .otherwise(1 - F.levenshtein(one, two) / longest))


def splice(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_FIELDS = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
           ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
           ("next_fingerprint", pa.string())]
_COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, next_fingerprint string")


def _compare(ids: list, texts: list[str]) -> dict[str, list]:
    """Result columns of all texts but the last, each with its successor."""
    edited = list(map(splice, texts, texts[1:]))
    own = fingerprints(texts + edited)
    n = len(edited)
    return {"doc_id": ids[:n], "n_chars": [len(t) for t in texts[:n]],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": own[:n], "edited_fingerprint": own[n + 1:], "next_fingerprint": own[1:n + 1]}


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and the same text spliced with its successor's start.

    The successor is the next row by ascending ``doc_id`` (null ids first,
    equal ids by text); the last row's is the first. Null text counts as
    empty. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, and as 0 to 1 the likeness of the fingerprint to the
    edited text's (near_edited) and the successor's (near_next). Repeated rows
    are kept; other columns are ignored.
    """
    fields = pa.schema([*_FIELDS, ("part", pa.int64()), ("head", pa.string()), ("tail", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        ids: list = []
        texts: list[str] = []
        head = None
        for batch in batches:
            for rows in slices(list(zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()))):
                ids += [i for i, _ in rows]
                texts += [t or "" for _, t in rows]
                if head is None:
                    head = texts[0]
                    yield pa.RecordBatch.from_pylist([{"part": part, "head": head}], schema=fields)
                if len(texts) > 1:
                    found = _compare(ids, texts)
                    none = [None] * (len(texts) - 1)
                    yield pa.RecordBatch.from_pydict(
                        found | {"part": none, "head": none, "tail": none}, schema=fields)
                ids, texts = ids[-1:], texts[-1:]
        if texts:
            yield pa.RecordBatch.from_pylist([{"doc_id": ids[0], "part": part, "tail": texts[0]}], schema=fields)

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    found = stored(ordered.mapInArrow(run, _COLUMNS + ", part long, head string, tail string"), "fingerprints")

    # The last row of each part meets the first row of the next part that has
    # rows. Only part numbers are ordered in one task.
    heads = found.where("head is not null").select("part", F.col("head").alias("following"))
    by_part = Window.orderBy("part")
    first = F.first("part").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    after = heads.select(F.coalesce(F.lead("part").over(by_part), first).alias("next_part"),
                         F.col("part").alias("own_part"))
    tails = (found.where("tail is not null").select("doc_id", "tail", F.col("part").alias("own_part"))
             .join(after, "own_part").join(heads, F.col("next_part") == F.col("part"))
             .select("doc_id", "tail", "following"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, following in zip(*(batch[c].to_pylist() for c in ("doc_id", "tail", "following"))):
                yield pa.RecordBatch.from_pydict(_compare([doc_id, None], [text, following]),
                                                 schema=pa.schema(_FIELDS))

    names = [name for name, _ in _FIELDS]
    rows = found.where("part is null").select(names).unionByName(tails.mapInArrow(finish, _COLUMNS))
    return (rows.withColumn("near_edited", likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
            .withColumn("near_next", likeness(F.col("fingerprint"), F.col("next_fingerprint")))
            .drop("next_fingerprint"))
