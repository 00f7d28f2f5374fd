"""Token-id files with random access to every token.

A token file is a Parquet folder that any Spark storage can hold. Each row is
a segment of whole documents in ascending ``doc_id`` order, its ids packed as
directly addressable codes (see :mod:`innsight.llm.direct_codes`). Segments
close at about ``segment_tokens`` ids, so a row's size follows that setting or
the longest document, never the corpus. Positions inside a file part are
stored; the few numbers that place the parts after each other are summed when
reading.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.llm import direct_codes
from innsight.llm.bpe import codec_for
from innsight.llm.words import read_spec, slices

SEGMENTS = ("part long, first long, n_tokens long, doc_ids array<bigint>, "
            "doc_tokens array<bigint>, codes binary")
_SEGMENTS = pa.schema([("part", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64()),
                       ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                       ("codes", pa.binary())])


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                     segment_tokens: int = 1 << 20) -> None:
    """Tokenize ``docs`` (doc_id, text) and write a token file at ``path``.

    ``end_id`` follows each document's ids. Null text counts as empty, null
    ids come first, rows with equal ids are ordered by text, and repeated
    rows are all kept. Other columns are ignored.
    """
    spec = read_spec(tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part, first = codec_for(spec), TaskContext.get().partitionId(), 0
        doc_ids: list = []
        ids: list[bytes] = []

        def segment() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in ids]
            codes = direct_codes.encode(np.frombuffer(b"".join(ids), dtype="<u4"))
            return pa.RecordBatch.from_pylist([{
                "part": part, "first": first, "n_tokens": sum(lengths), "doc_ids": doc_ids,
                "doc_tokens": lengths, "codes": codes}], schema=_SEGMENTS)

        held = 0
        for batch in batches:
            for rows in slices(list(zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()))):
                for (doc_id, _), found in zip(rows, codec.encode([text for _, text in rows])):
                    doc_ids.append(doc_id)
                    ids.append(found.tobytes() + end)
                    held += len(ids[-1]) // 4
                    if held >= segment_tokens:
                        yield segment()
                        first, held, doc_ids, ids = first + held, 0, [], []
        if ids:
            yield segment()

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    # Uncompressed pages keep the codes addressable where they lie.
    ordered.mapInArrow(encode, SEGMENTS).write.option("compression", "none").parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The file's segments with ``start``, the corpus position of each one's first token."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row per file part, so one task orders them at any corpus size.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    return segments.join(starts, "part").withColumn("start", F.col("part_start") + F.col("first"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: doc_id, start, n_tokens and the CRC-32 of its ids."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = direct_codes.decode(batch["codes"][row].as_py())
                lengths = np.array(batch["doc_tokens"][row].as_py(), dtype=np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(ends - lengths + batch["start"][row].as_py()),
                     pa.array(lengths), pa.array(sums, pa.int64())], schema=schema)

    columns = read_segments(spark, path).select("start", "doc_ids", "doc_tokens", "codes")
    return columns.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokens_at(spark: SparkSession, path: str, positions: list[int]) -> DataFrame:
    """The ids at the given corpus positions (position, token_id); unknown positions are left out."""
    wanted = np.array(sorted(set(positions)), dtype=np.int64)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, n = batch["start"][row].as_py(), batch["n_tokens"][row].as_py()
                own = wanted[(wanted >= start) & (wanted < start + n)]
                if len(own):
                    ids = direct_codes.access(batch["codes"][row].as_py(), own - start)
                    yield pa.RecordBatch.from_pydict({"position": own, "token_id": ids.astype(np.int64)})

    columns = read_segments(spark, path).select("start", "n_tokens", "codes")
    return columns.mapInArrow(pick, "position long, token_id long")
