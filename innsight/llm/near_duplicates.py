"""Classes of documents whose word shingles largely agree.

A text is a weighted set: a shingle counts as often as it occurs. Equal texts are one node from the start. Weighted MinHash signatures put
nodes into bands; nodes that share a band are linked to the band's first node,
so a band of any size gives one link per node. The components of these links
are groups that hold every candidate pair, and inside each group sets are
compared exactly until all are known to be linked or apart. Large groups are dealt into parts and each pair of parts is
one task's work, so no task holds more than two parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from innsight.llm.components import connected_components
from innsight.llm.dart_minhash import cells, mixed, signatures
from innsight.llm.storage import stored
from innsight.llm.words import StretchCache, held, release, slices


def _word_hashes() -> StretchCache:
    return held(("word hashes",), lambda: StretchCache(lambda words: [xxh3_64_intdigest(w) for w in words], 500_000))


def shingles(texts: list[str | None], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the text each belongs to.

    A shorter text is one shingle; a text without words has none.
    """
    words = _word_hashes().look_up(texts)
    sizes = np.array([len(w) for w in words], np.int64)
    padded = np.maximum(sizes, np.where(sizes > 0, width, 0))
    flat = np.zeros(padded.sum() + width, np.uint64)
    starts = np.cumsum(padded) - padded
    for start, own in zip(starts, words):
        flat[start:start + len(own)] = own
    runs = np.zeros(len(flat) - width, np.uint64)
    for i in range(width):
        runs = mixed(runs + flat[i:len(runs) + i])
    owner = np.repeat(np.arange(len(texts)), padded)
    inside = np.arange(len(runs)) <= np.repeat(starts + padded - width, padded)
    return runs[inside], owner[inside]


def counted(runs: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, the text, and how often it has them."""
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return runs[first], owner[first], np.diff(np.append(first, len(runs)))


def text_key(text: str | Column = "text") -> Column:
    """16 bytes that stand for a text."""
    return F.unhex(F.md5(text))


def _band_keys(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Per document: doc_id, node, and the keys of its bands (null without words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(list(range(batch.num_rows))):
                own = batch.slice(part[0], len(part))
                runs, owner, times = counted(*shingles(own["text"].to_pylist()))
                known, owner = np.unique(owner, return_inverse=True)
                found = signatures(runs, times.astype(float), owner, len(known), bands * rows)
                keys = np.zeros((len(known), bands), np.uint64)
                for column in range(rows):
                    keys = mixed(keys + found.reshape(-1, bands, rows)[:, :, column])
                out: list = [None] * len(part)
                for i, row in zip(known, keys.view(np.int64)):
                    out[i] = row
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], own["node"], pa.array(out, pa.list_(pa.int64()))], names=["doc_id", "node", "bands"])

    return docs.select("doc_id", text_key().alias("node"), "text").mapInArrow(
        run, "doc_id long, node binary, bands array<bigint>")


def _pairs(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.binary()) for i in (0, 1)], names=["a", "b"])


def _block_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that span the similar sets of each (block, node, shingles) group of rows."""
    def links(nodes: list[bytes], sets: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        distinct = sorted(zip(nodes, sets), key=lambda x: len(x[1]))
        distinct = list(dict(distinct).items())
        if len(distinct) < 2:
            return
        parts = [np.frombuffer(s, np.uint64) for _, s in distinct]
        _, ids = np.unique(np.concatenate(parts), return_inverse=True)
        own = np.split(ids, np.cumsum([len(p) for p in parts])[:-1])
        marked = np.zeros(ids.max() + 1, bool)
        # Sets without a link so far, smallest first. Each new one is compared with those left only.
        left, sizes = np.arange(len(parts)), np.array([len(p) for p in parts])
        while len(left):
            seed, reached = left[0], [left[0]]
            left, ids, sizes = left[1:], ids[sizes[0]:], sizes[1:]
            while reached and len(left):
                now = own[reached.pop()]
                low, high = np.searchsorted(sizes, [similarity * len(now) - 1e-9, len(now) / similarity + 1e-9])
                if low == high:
                    continue
                starts = np.cumsum(sizes) - sizes
                marked[now] = True
                common = np.add.reduceat(marked[ids[starts[low]:starts[high - 1] + sizes[high - 1]]],
                                         starts[low:high] - starts[low], dtype=np.int64)
                marked[now] = False
                near = low + np.flatnonzero(common >= similarity * (len(now) + sizes[low:high] - common) - 1e-9)
                if len(near):
                    yield from ((distinct[seed][0], distinct[i][0]) for i in left[near])
                    reached += left[near].tolist()
                    stay = np.ones(len(left), bool)
                    stay[near] = False
                    left, ids, sizes = left[stay], ids[np.repeat(stay, sizes)], sizes[stay]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()  # no words are hashed from here on
        block, nodes, sets, found = None, [], [], []
        for batch in batches:
            for now, node, own in zip(*(batch[c].to_pylist() for c in ("block", "node", "shingles"))):
                if now != block:
                    found += links(nodes, sets)
                    block, nodes, sets = now, [], []
                nodes.append(node)
                sets.append(own)
                if len(found) > 10_000:
                    yield _pairs(found)
                    found = []
        yield _pairs([*found, *links(nodes, sets)])

    return (sets.repartition("block").sortWithinPartitions("block").select("block", "node", "shingles")
            .mapInArrow(run, "a binary, b binary"))


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, bands: int = 24, rows: int = 6,
                           part_shingles: int = 500_000) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, class_id, class_size and node.

    Documents are linked when the weighted Jaccard similarity of their
    five-word shingles is at least ``similarity``; a shingle weighs as much as
    it has occurrences in the text. A class is a connected
    component of links, named by its smallest doc_id. With 24 bands of 6 rows
    a pair at 0.8 is found with a chance above 0.999. Equal texts always share
    a class. Null texts and texts without words are alone, but repeated rows
    stay together. ``node`` identifies the text.
    """
    signed = stored(_band_keys(docs, bands, rows), "signatures")
    texts = signed.where("bands is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"),
                                                                  F.first("bands").alias("bands"))
    members = texts.select("node", F.posexplode("bands").alias("band", "key"))
    first = (members.groupBy("band", "key").agg(F.min("node").alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    candidates = members.join(first, ["band", "key"]).select(F.col("node").alias("a"), F.col("first").alias("b"))
    groups = connected_components(candidates)

    # The texts of the groups once more, as sets, and the parts of large groups.
    wanted = groups.join(texts.select("node", "doc_id"), "node").select(
        F.col("node").alias("_node"), F.col("doc_id").alias("_doc_id"), "root")
    rows_of = docs.select("doc_id", "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (text_key() == F.col("_node")))

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(list(range(batch.num_rows))):
                own = batch.slice(part[0], len(part))
                runs, owner, times = counted(*shingles(own["text"].to_pylist()))
                # Numbered occurrences turn a weighted set into a plain one of the same similarities.
                shingle, number = cells(times)
                runs, owner = mixed(runs[shingle] + mixed(number.astype(np.uint64))), owner[shingle]
                ends = np.cumsum(np.bincount(owner, minlength=len(part)))
                sets = [runs[a:b] for a, b in zip([0, *ends[:-1]], ends)]
                yield pa.RecordBatch.from_arrays(
                    [own["_node"], own["root"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "root", "n", "shingles"])

    sets = stored(rows_of.select("_node", "root", "text").mapInArrow(
        as_sets, "node binary, root binary, n long, shingles binary"), "shingles")
    parts = sets.groupBy("root").agg(F.ceil(F.sum("n") / part_shingles).alias("parts"))
    own, other = F.pmod(F.xxhash64("node"), F.col("parts")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    blocks = (sets.join(parts, "root").select("root", "node", "shingles", own.alias("own"), other.alias("other"))
              .select(F.struct("root", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
                      "node", "shingles")
              .withColumn("block", F.xxhash64("block")))
    classes = connected_components(_block_links(blocks, similarity))

    named = signed.select("doc_id", "node", F.col("bands").isNull().alias("bare")).join(classes, "node", "left").select(
        "doc_id", "node", F.when(F.col("bare"), F.encode(F.concat_ws(" ", F.lit("alone"), "doc_id"), "UTF-8"))
        .otherwise(F.coalesce("root", "node")).alias("root"))
    sizes = named.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return named.join(sizes, "root").select("doc_id", "class_id", "class_size", "node")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest doc_id of each near-duplicate class, all columns as they were."""
    classes = near_duplicate_classes(docs)
    first = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy(
        F.col("doc_id").alias("_doc_id"), F.col("class_id").alias("_class_id")).agg(F.min("node").alias("_node"))
    none = F.encode(F.lit(""), "UTF-8")
    key = F.coalesce(text_key(docs["text"]), none)
    kept = docs.withColumn("_key", key).join(
        first, docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.col("_key") == F.coalesce("_node", none)), "left_semi")
    return kept.dropDuplicates(["doc_id", "_key"]).select(docs.columns)
