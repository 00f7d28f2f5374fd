"""Byte-pair encoding by tree concatenation, and decoding.

A stretch of text that a tokenizer does not split is merged as one unit, so a
very long one (a base64 blob, a script without spaces) would be one long
serial merge. Here its pieces are encoded in parallel and joined pairwise up a
tree. At each join a window around the seam is encoded again and grows until
its outer tokens are those of both sides. Byte-pair tokens depend only on
whether neighbours stay apart, so from there on both sides are right as they
are and the joined ids equal those of the whole.

Ordinary words are short, and calling the library costs more than merging
them. So all new words of a batch go through it in one call.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from innsight.llm.words import Splitter, StretchCache, held, numbered_stretches, read_spec, slices


class TreeEncoder:
    """Encodes units of byte symbols with a tokenizer file's merges.

    Units of at most ``piece`` symbols are single leaves of the tree.
    """

    def __init__(self, spec: str, piece: int = 512):
        model = json.loads(spec)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.piece = piece
        # The last symbol of a unit carries the word-end mark, pieces before it don't.
        self.inner = Tokenizer(models.BPE(vocab=model["vocab"], merges=merges))
        self.last = Tokenizer(models.BPE(vocab=model["vocab"], merges=merges,
                                         end_of_word_suffix=model.get("end_of_word_suffix") or ""))
        self.suffix = model.get("end_of_word_suffix") or ""
        self.length = {i: len(t.removesuffix(self.suffix)) for t, i in model["vocab"].items()}

    def encode(self, unit: str) -> list[int]:
        cuts = [*range(0, max(len(unit), 1), self.piece)]
        last = [token.id for token in self.last.model.tokenize(unit[cuts[-1]:])]
        if len(cuts) == 1:
            return last
        # The library encodes a batch on all cores it may use.
        leaves = self.inner.encode_batch_fast([unit[a:a + self.piece] for a in cuts[:-1]])
        nodes = [leaf.ids for leaf in leaves] + [last]
        while len(nodes) > 1:
            joined = [self._join(unit, cuts[i + 1], nodes[i], nodes[i + 1], i + 2 == len(nodes))
                      for i in range(0, len(nodes) - 1, 2)]
            nodes, cuts = joined + nodes[2 * len(joined):], cuts[::2]
        return nodes[0]

    def _join(self, unit: str, seam: int, left: list[int], right: list[int], ends: bool) -> list[int]:
        """The ids of two neighbouring parts of ``unit`` that meet at ``seam``."""
        k = 2
        while True:
            a, b = left[-k:], right[:k]
            whole_left, whole_right = len(a) == len(left), len(b) == len(right)
            model = self.last if ends and whole_right else self.inner
            window = model.encode(unit[seam - sum(map(self.length.__getitem__, a)):
                                       seam + sum(map(self.length.__getitem__, b))]).ids
            if (whole_left or window[0] == a[0]) and (whole_right or window[-1] == b[-1]):
                return left[:-k] + window + right[k:]
            k *= 2


class Codec:
    """Whole-text encoding and decoding, equal to the tokenizer's own."""

    def __init__(self, spec: str, piece: int = 512):
        self.splitter, self.tree = Splitter(spec), TreeEncoder(spec, piece)
        self.cache = StretchCache(self._encode_stretches)
        self.units: dict[str, bytes] = {}  # by their byte symbols
        self.plain: dict[str, bytes] = {}  # as they stand in the text
        self.words = Tokenizer(self.tree.last.model)
        self.words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.lengths = np.zeros(max(self.tree.length) + 1, dtype=np.int64)
        self.lengths[list(self.tree.length)] = list(self.tree.length.values())
        tokenizer = self.splitter.tokenizer
        self.tokens = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=True).items()}

    def _unit(self, unit: str | int) -> bytes:
        if isinstance(unit, int):
            return pack("<I", unit)
        if (found := self.units.get(unit)) is None:
            if len(self.units) > self.cache.limit:
                self.units.clear()
            ids = self.tree.encode(unit)
            self.units[unit] = found = pack(f"<{len(ids)}I", *ids)
        return found

    def _learn(self, units: set[str]) -> None:
        """Merge plain units that are not known yet in one call."""
        if len(self.plain) > self.cache.limit:
            self.plain.clear()
        new = [u for u in units if u not in self.plain]
        if new:
            text = " ".join(new).translate(self.splitter.symbols)
            found = self._cut(np.array(self.words.encode_batch_fast([text])[0].ids, dtype="<u4"), text)
            self.plain.update(zip(new, found))

    def _cut(self, ids: np.ndarray, text: str) -> list[bytes]:
        """The ids of each word in a text of byte symbols; none if no token ends where a word does."""
        # The tokens' lengths tell where a word ends.
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == ord(" "))
        ends = np.append(spaces, len(text)) - np.arange(len(spaces) + 1)
        reached = np.cumsum(self.lengths[ids])
        if not len(ids) or reached[-1] != ends[-1]:
            return []
        last = np.searchsorted(reached, ends)
        if (reached[last] != ends).any():
            return []
        packed, cuts = ids.tobytes(), [0, *(4 * (last + 1)).tolist()]
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def _encode_plain(self, parts: list[str]) -> dict[str, bytes]:
        """The ids of plain stretches, whose new units are merged together."""
        whole = " ".join(parts)
        if not parts or (self.splitter.marks and self.splitter.marks.search(whole)):
            return {}
        units = self.splitter.find(whole.lower())
        self._learn(set(units))
        if not all(map(self.plain.__contains__, units)):
            return {}
        ids = np.frombuffer(b"".join(map(self.plain.__getitem__, units)), dtype="<u4")
        return dict(zip(parts, self._cut(ids, whole.lower().translate(self.splitter.symbols))))

    def _encode_stretches(self, parts: list[str]) -> list[bytes]:
        # A character of a plain stretch is at most two symbols.
        plain = self._encode_plain([p for p in parts if 2 * len(p) <= self.tree.piece and self.splitter.is_plain(p)])
        return [plain[p] if p in plain else b"".join(map(self._unit, self.splitter.units(p))) for p in parts]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        codes, distinct, ends = numbered_stretches(texts)
        found = self.cache.results(distinct)
        ids = np.frombuffer(b"".join(found), dtype="<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, counts = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        reached = np.append(0, np.cumsum(counts))
        ids = ids[np.repeat(starts - reached[:-1], counts) + np.arange(reached[-1])]
        return np.split(ids, reached[ends])[:-1]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, added tokens included."""
        tokens = list(map(self.tokens.__getitem__, ids.tolist()))
        decoder = self.splitter.tokenizer.decoder
        return decoder.decode(tokens) if decoder else " ".join(tokens)


def codec_for(spec: str, piece: int = 512) -> Codec:
    """One codec per worker process, whose caches serve all its tasks."""
    return held(("codec", spec, piece), lambda: Codec(spec, piece))


ENCODED = "doc_id long, ids binary, text string"


def round_trip(docs: DataFrame, tokenizer: str, piece: int = 512) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns one row per input row: doc_id, ``ids`` (little-endian unsigned
    32-bit) and ``text`` as decoded. Null text counts as empty and gives no
    ids; other columns are ignored; repeated rows are kept.
    """
    spec = read_spec(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(spec, piece)
        for batch in batches:
            for rows in slices(list(zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()))):
                ids = codec.encode([text for _, text in rows])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in rows], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary()),
                     pa.array(map(codec.decode, ids), pa.string())], names=["doc_id", "ids", "text"])

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)


def digest(encoded: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of encoded documents, for comparing runs."""
    return encoded.select(
        "doc_id", F.expr("cast(length(ids) / 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
