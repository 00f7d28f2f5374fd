"""Removal of text that repeats across documents, to the byte.

A byte goes if a window of ``width`` bytes over it also starts in a document
with a smaller doc_id. Three passes find these windows in any corpus without
comparing documents with each other:

1. Every window is named after its smallest hashed 20-byte stretch. Equal
   windows share the name, neighbouring windows mostly do, and names that
   occur once in the corpus are dropped.
2. The remaining runs of windows with one name are cut out as pieces and meet
   the pieces of the same name. Each group is put into a run-length compressed
   index (see :mod:`innsight.llm.run_index`) and streamed through it.
3. The marked windows return to their documents, which lose those bytes.

Documents travel in compressed slices of a few megabytes. A slice hands on one
copy of each piece, so a passage that fills a third of the corpus reaches its
group once per slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.dart_minhash import mixed
from innsight.llm.groups import by_key
from innsight.llm.run_index import RunIndex, WindowHash
from innsight.llm.storage import stored

STRETCH = 20
RUN_WINDOWS = 64
SLICE_BYTES = 1 << 20
GROUP_BYTES = 8 << 20  # of text per group
SHARES = 16  # a group is indexed share by share, which keeps an index small and fast
_SQUEEZE, _EXPAND = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
_NULL_ID = np.iinfo(np.int64).min  # null ids come first


def _pack(*arrays: np.ndarray) -> bytes:
    """Compressed arrays, each with its length in front."""
    parts = [part for a in arrays for part in (np.int64(a.nbytes).tobytes(), a.tobytes())]
    return _SQUEEZE.compress(b"".join(parts))


def _unpack(blob: bytes, *types: type) -> list[np.ndarray]:
    data, at, out = _EXPAND.decompress(blob), 0, []
    for kind in types:
        size = int(np.frombuffer(data, np.int64, 1, at)[0])
        out.append(np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at + 8))
        at += 8 + size
    return out


def _slices(docs: DataFrame) -> DataFrame:
    """Documents packed into rows of about SLICE_BYTES, in ascending doc_id order within each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            held.sort(key=lambda row: row[0])
            blob = _pack(np.array([i for i, _ in held], np.int64), np.array([len(t) for _, t in held], np.int64),
                         np.frombuffer(b"".join(t for _, t in held), np.uint8))
            return pa.RecordBatch.from_pydict({"slice": pa.array([part << 32 | number], pa.int64()), "docs": [blob]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                held.append((_NULL_ID if doc_id is None else doc_id, (text or "").encode()))
                size += len(held[-1][1])
                if size >= SLICE_BYTES:
                    yield close()
                    number, held, size = number + 1, [], 0
        if held:
            yield close()

    return docs.select("doc_id", "text").mapInArrow(run, "slice long, docs binary")


def _named_runs(sizes: np.ndarray, data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one name: first window, one past the last window, name."""
    count, span = len(data) - width + 1, width - STRETCH + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, reach = WindowHash(data).windows(STRETCH), 1
    while reach * 2 <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    names = np.minimum(least[:count], least[span - reach:][:count])
    inside = np.zeros(count + 1, bool)  # windows that end in the document they start in
    ends = np.cumsum(sizes)
    starts, stops = ends - sizes, np.maximum(ends - width + 1, ends - sizes)
    step = np.zeros(len(data) + 2, np.int32)
    np.add.at(step, starts, 1)
    np.add.at(step, stops, -1)
    inside[:count] = np.cumsum(step[:count]) > 0
    change = np.ones(count + 1, bool)
    change[1:count] = (names[1:] != names[:-1]) | (inside[1:count] != inside[:count - 1])
    change[starts[starts < count]] = True
    bounds = np.flatnonzero(change)
    first, last = bounds[:-1], bounds[1:]
    kept = inside[first]
    first, last = first[kept], last[kept]
    # Smallest hashes are small numbers; mixing them again spreads names over all groups.
    # Text that repeats itself can keep one name for long; short runs keep an index shallow.
    parts = -(-(last - first) // RUN_WINDOWS)
    start = np.repeat(first, parts) + RUN_WINDOWS * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    return start, np.minimum(start + RUN_WINDOWS, np.repeat(last, parts)), mixed(names[start])


def _group(names: np.ndarray, groups: int) -> np.ndarray:
    return ((names >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)


def _by_group(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(groups, kind="stable")
    numbers, starts = np.unique(groups[order], return_index=True)
    return zip(numbers.tolist(), np.split(order, starts[1:]))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _repeated_names(slices: DataFrame, groups: int, width: int) -> DataFrame:
    """Per slice: for each group, a bit for every name of the slice that tells if it repeats."""
    def names_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, blob in zip(batch["slice"].to_pylist(), batch["docs"].to_pylist()):
                ids, sizes, data = _unpack(blob, np.int64, np.int64, np.uint8)
                first, _, names = _named_runs(sizes, data, width)
                names, doc, often = _first_docs(names, first, sizes)
                rows = [(group, number, _pack(names[own].astype(np.uint32), often[own]))
                        for group, own in _by_group(_group(names, groups))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                     pa.array([r[2] for r in rows], pa.binary())], names=["group", "slice", "names"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, rows in by_key(batches, "group"):
            parts = [_unpack(row["names"], np.uint32, np.bool_) for row in rows]
            names, often = (np.concatenate(x) for x in zip(*parts))
            _, which, times = np.unique(names, return_inverse=True, return_counts=True)
            bits = np.split(often | (times[which] > 1), np.cumsum([len(p[0]) for p in parts])[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["slice"] for row in rows], pa.int64()), pa.array([group] * len(rows), pa.int64()),
                 pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())], names=["slice", "group", "bits"])

    found = slices.mapInArrow(names_of, "group long, slice long, names binary")
    return (found.repartition("group").sortWithinPartitions("group")
            .mapInArrow(count, "slice long, group long, bits binary")
            .groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("group", "bits"))).alias("repeated")))


def _first_docs(names: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names in order, the document each name is first seen in, and if others of the slice have it."""
    doc = np.searchsorted(np.cumsum(sizes), first, side="right")
    order = np.argsort(names, kind="stable")
    distinct, starts = np.unique(names[order], return_index=True)
    docs = doc[order]
    low, high = (f.reduceat(docs, starts) if len(docs) else docs for f in (np.minimum, np.maximum))
    return distinct, low, low != high


def _windows_seen(slices: DataFrame, repeated: DataFrame, groups: int, width: int) -> DataFrame:
    """Per slice: runs of windows (start, count) that also start in an earlier document."""
    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, sizes, data = _unpack(row["docs"], np.int64, np.int64, np.uint8)
                first, last, names = _named_runs(sizes, data, width)
                distinct = np.unique(names)
                flags = np.zeros(len(distinct), bool)
                own_groups = dict(_by_group(_group(distinct, groups)))
                for found in row["repeated"]:
                    own = own_groups[found["group"]]
                    flags[own] = np.unpackbits(np.frombuffer(found["bits"], np.uint8), count=len(own)).astype(bool)
                kept = flags[np.searchsorted(distinct, names)]
                first, last, names = first[kept], last[kept], names[kept]
                doc = ids[np.searchsorted(np.cumsum(sizes), first, side="right")]
                # Of equal pieces the first document's go on; the others' are seen already.
                content = WindowHash(data).stretches(first, last + width - 1)
                _, start, which = np.unique(content, return_index=True, return_inverse=True)
                later = doc > doc[start[which]] if len(doc) else np.zeros(0, bool)
                rows = [(-1 - row["slice"] % groups, row["slice"], _pack(first[later], (last - first)[later]))]
                fresh = np.flatnonzero(~later)
                for group, own in _by_group(_group(names[fresh], groups)):
                    own = fresh[own]
                    lengths = last[own] - first[own] + width - 1
                    share = (names[own] % np.uint64(SHARES)).astype(np.uint8)
                    rows.append((group, row["slice"], _pack(doc[own], first[own], lengths, share,
                                                            data[_ranges(first[own], lengths)])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                     pa.array([r[2] for r in rows], pa.binary())], names=["group", "slice", "pieces"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, rows in by_key(batches, "group"):
            found = [(r["slice"], r["pieces"]) for r in rows] if group < 0 else list(_matches(rows, width))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in
                                              enumerate((pa.int64(), pa.binary()))], names=["slice", "runs"])

    return (slices.join(repeated, "slice").mapInArrow(pieces_of, "group long, slice long, pieces binary")
            .repartition("group").sortWithinPartitions("group").mapInArrow(match, "slice long, runs binary"))


def _matches(rows: list[dict], width: int) -> Iterator[tuple[int, bytes]]:
    """The windows of one group's pieces that an earlier document has, by slice."""
    parts = [_unpack(row["pieces"], np.int64, np.int64, np.int64, np.uint8, np.uint8) for row in rows]
    source = np.repeat(np.arange(len(rows)), [len(p[0]) for p in parts])
    doc, first, sizes, share, data = (np.concatenate(x) for x in zip(*parts))
    at = np.cumsum(sizes) - sizes
    found = []
    for _, own in _by_group(share):
        piece, start, length = _seen(doc[own], sizes[own], data[_ranges(at[own], sizes[own])], width)
        found.append((source[own[piece]], first[own[piece]] + start, length))
    origin, start, length = (np.concatenate(x) for x in zip(*found))
    for number, own in _by_group(origin):
        yield rows[number]["slice"], _pack(start[own], length[own])


def _seen(doc: np.ndarray, sizes: np.ndarray, data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that a piece of an earlier document has: piece, offset in it, number of windows."""
    ends = np.cumsum(sizes)
    content = WindowHash(data).stretches(ends - sizes, ends)
    order = np.lexsort((doc, content))
    new = np.concatenate([[True], content[order][1:] != content[order][:-1]])
    leader = np.empty(len(doc), np.int64)
    leader[order] = order[new][np.cumsum(new) - 1]  # the earliest document's copy of the same piece
    later = doc > doc[leader]

    distinct = order[new][np.argsort(doc[order[new]], kind="stable")]
    index = RunIndex(data[_ranges((ends - sizes)[distinct], sizes[distinct])], sizes[distinct], doc[distinct], width)
    piece, offset = index.seen_before()
    by_place = np.lexsort((offset, piece))
    piece, offset = piece[by_place], offset[by_place]
    runs = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1)])[:len(piece)])
    lengths = np.diff(np.append(runs, len(piece)))
    piece, offset = piece[runs], offset[runs]

    # Copies in the leader's own document share its runs; later documents' copies are seen whole.
    number = np.zeros(len(doc), np.int64)
    number[distinct] = np.arange(len(distinct))
    counts = np.bincount(piece, minlength=len(distinct))
    same, whole = np.flatnonzero(~later), np.flatnonzero(later)
    own = number[leader[same]]
    shared = _ranges((np.cumsum(counts) - counts)[own], counts[own])
    return (np.concatenate([whole, np.repeat(same, counts[own])]),
            np.concatenate([np.zeros(len(whole), np.int64), offset[shared]]),
            np.concatenate([sizes[whole] - width + 1, lengths[shared]]))


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Cut text that earlier documents have out of later ones.

    Texts are UTF-8 bytes. A byte is removed if it lies in a window of
    ``width`` bytes (more than 20) that also starts in a document with a smaller doc_id;
    windows never span documents and are judged on the input. Returns one row
    per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and ``kept``, the remaining bytes. Null text counts as empty,
    null ids come before all others, rows with equal ids don't affect each
    other, and other columns are ignored.
    """
    slices = stored(_slices(docs), "slices")
    # Groups grow in number with the corpus, so that each fits a task.
    size = slices.agg(F.count("*")).first()[0] * SLICE_BYTES
    groups = max(8, size // GROUP_BYTES)
    seen = _windows_seen(slices, _repeated_names(slices, groups, width), groups, width)
    by_slice = seen.groupBy("slice").agg(F.collect_list("runs").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, sizes, data = _unpack(row["docs"], np.int64, np.int64, np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for blob in row["runs"] or ():
                    starts, lengths = _unpack(blob, np.int64, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + lengths + width - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                ends = np.cumsum(sizes)
                out = []
                for doc_id, start, end in zip(ids.tolist(), ends - sizes, ends):
                    off = gone[start:end]
                    kept = data[start:end][~off].tobytes()
                    out.append({"doc_id": None if doc_id == _NULL_ID else doc_id, "n_bytes": end - start,
                                "n_removed": off.sum(), "n_spans": (off[1:] & ~off[:-1]).sum() + off[:1].sum(),
                                "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                    ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())]))

    return slices.join(by_slice, "slice", "left").select("docs", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
