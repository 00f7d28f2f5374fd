"""Corpus jobs over a folder of tables, one function of ``(spark, tables_root)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from innsight.llm import (bpe, fuzzy, language, lines, mixing, near_duplicates, neighbours, quality, repeats, token_counts,
                         token_files)
from innsight.session import scratch_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level byte-pair tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token file and list them as read back from it."""
    path = scratch_dir(spark, "tokens")
    token_files.write_token_file(_table(spark, root, "documents"), path, word_tokenizer())
    return token_files.read_documents(spark, path)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.digest(bpe.round_trip(_table(spark, root, "documents"), word_tokenizer()))


def site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return lines.remove_boilerplate(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    found = near_duplicates.near_duplicate_classes(_table(spark, root, "documents"))
    return found.select("doc_id", "class_id", "class_size")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2048."""
    return token_counts.count_tokens(_table(spark, root, "documents"), word_tokenizer())


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Piecewise fingerprints of all documents and their likeness to edited and neighbouring texts."""
    return fuzzy.fingerprint_documents(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of sources takes."""
    return mixing.mix_sources(_table(spark, root, "documents")).rows.select(
        "doc_id", "size", "source_size", "target", "taken")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the passages that earlier ones have."""
    return repeats.remove_repeats(_table(spark, root, "documents")).drop("kept")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents")
    return language.identify_languages(docs, language.train(language.training_rows(docs)))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest_vectors(_table(spark, root, "embeddings"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from trusted and unlabelled ones outside the held-out fifth."""
    docs = _table(spark, root, "documents")
    return quality.score_documents(docs, quality.learn(docs, _table(spark, root, "labels")))
