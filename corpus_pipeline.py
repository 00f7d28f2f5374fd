"""From raw documents to token ids: label, clean, deduplicate, mix and encode.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_root)``
and returns the documents that go on, with the columns they came with; the
last returns token ids. ``run`` stores every step's result, so a step starts
from a table and not from the work before it.

Null and empty texts have no language and go in the first step. Repeated rows
count as near duplicates of each other, so one stays. Columns beyond those that
the steps use are carried along untouched, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import bpe, language, lines, mixing, near_duplicates
from innsight.llm.jobs import word_tokenizer
from innsight.llm.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# A document stays if at least this share of its words is in its main language.
# Among labelled documents kept from the model, short clean ones go down to 0.39.
LEAST_SHARE = 0.35

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _other_columns_aside(stage: Stage) -> Stage:
    """``stage`` over documents whose other columns are packed into one, so that no name clashes."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        packed = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("_others")
        out = stage(spark, docs.select(*COLUMNS, packed), tables_root)
        return out.select(*[F.col("_others")[c].alias(c) if c in others else F.col(c) for c in docs.columns])
    return run


@_other_columns_aside
def identify_language(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents with a main language among the known ones, which becomes their ``lang``.

    If no document is labelled, there is nothing to learn from and all stay.
    """
    model = language.train(language.training_rows(docs))
    if not model.languages:
        return docs
    found = language.with_language(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.where(F.col("score") >= LEAST_SHARE).withColumn("lang", F.col("lang_pred"))


@_other_columns_aside
def remove_boilerplate(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """All documents, without the lines that many sites share."""
    return lines.remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


@_other_columns_aside
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.one_of_each_class(docs)


@_other_columns_aside
def mix_sources(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Each document as often as the source mix takes it."""
    return mixing.mix_sources(docs).repeat(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.round_trip(docs, word_tokenizer())


STAGES = [
    ("identify language", identify_language),
    ("remove boilerplate lines", remove_boilerplate),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Take ``<tables_root>/documents.parquet`` through all stages."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_root), name.replace(" ", "-"))
    return docs
