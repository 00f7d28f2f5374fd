"""Token counts without tokenizing: byte-pair merges on a heap and a linked list.

A unit starts as one symbol per byte. The adjacent pair of lowest merge rank
is popped from a heap and its two symbols become one in a doubly linked list,
until no pair can merge. The count is the number of symbols at the start minus
the number of merges; ids are never looked up.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from innsight.llm.words import Splitter, StretchCache, held, read_spec, slices


class MergeCounter:
    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.suffix = model.get("end_of_word_suffix") or ""

    def count(self, unit: str) -> int:
        """Tokens of one unit of byte symbols."""
        ranks, n = self.ranks, len(unit)
        if n < 2:
            return n
        symbols: list[str | None] = [*unit[:-1], unit[-1] + self.suffix]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        merges = 0
        while heap:
            _, i, a, b = heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue  # one of the two has merged with another symbol since
            symbols[i], symbols[j] = a + b, None
            after[i] = k = after[j]
            merges += 1
            if k < n:
                before[k] = i
                if (rank := ranks.get(pair := (symbols[i], symbols[k]))) is not None:
                    heappush(heap, (rank, i, *pair))
            if (h := before[i]) >= 0 and (rank := ranks.get(pair := (symbols[h], symbols[i]))) is not None:
                heappush(heap, (rank, h, *pair))
        return n - merges


def counter_for(spec: str) -> StretchCache:
    """Token counts per stretch."""
    splitter, merges = Splitter(spec), MergeCounter(spec)
    units = lru_cache(maxsize=1_000_000)(merges.count)
    return StretchCache(lambda parts: [
        sum(units(u) if isinstance(u, str) else 1 for u in splitter.units(p)) for p in parts])


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and whether n_tokens exceeds ``limit``.

    Counts are those of the tokenizer file without begin and end tokens; its
    added tokens count as one where their string stands in a text. Null text
    counts as empty (0 bytes, 0 tokens). Repeated rows are kept, other columns
    ignored.
    """
    spec = read_spec(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = held(("counts", spec), lambda: counter_for(spec))
        for batch in batches:
            for rows in slices(list(zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()))):
                counts = [sum(found) for found in units.look_up([text for _, text in rows])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in rows], pa.int64()),
                     pa.array([len((text or "").encode()) for _, text in rows], pa.int64()),
                     pa.array(counts, pa.int64()), pa.array([c > limit for c in counts])],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
