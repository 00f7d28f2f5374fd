"""Deduplication operators.

``dedup_by_key`` keeps one arbitrary row per key (Spark's ``dropDuplicates``).
``dedup_rare`` does the same for large tables whose keys seldom repeat.
``keep_first`` / ``keep_latest`` keep the row with the smallest / greatest
order value per key with one aggregation: ``min_by``/``max_by`` over a struct
of the row. Partial aggregation runs before the shuffle, so repeated rows of a
key are collapsed on the map side and a hot key does not pile up in one task.
NULL keys form their own group, as in ``GROUP BY``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One arbitrary row per distinct ``keys`` value."""
    return df.dropDuplicates(keys)


def dedup_rare(df: DataFrame, keys: list[str]) -> DataFrame:
    """One arbitrary row per distinct ``keys`` value, for tables whose keys seldom repeat.

    Hashes of the keys show which ones repeat, and only their rows are grouped.
    All other rows meet just those few hashes, which is far cheaper than
    sorting whole rows by key. ``df`` is read more than once and must give the
    same rows each time.
    """
    key = F.xxhash64(*keys)
    repeated = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_key")
    once = df.join(repeated, key == F.col("_key"), "left_anti")
    # Different keys with equal hashes are told apart here.
    again = df.join(repeated, key == F.col("_key"), "left_semi").dropDuplicates(keys)
    return once.unionByName(again)


def _order_struct(order: list[str | Column]) -> Column:
    return F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])


def _pick(df: DataFrame, keys: list[str], order: list[str | Column], fn) -> DataFrame:
    values = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(fn(F.struct(*[F.col(c) for c in values]), _order_struct(order)).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*df.columns)


def keep_first(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Per key, the row with the smallest ``order`` (compared left to right)."""
    return _pick(df, keys, order, F.min_by)


def keep_latest(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Per key, the row with the greatest ``order`` (compared left to right)."""
    return _pick(df, keys, order, F.max_by)


def stream_dedup(stream: DataFrame, keys: list[str], event_time: str | None = None,
                 delay: str = "1 hour") -> DataFrame:
    """Streaming dedup: the first row *seen* per key passes, later ones never do.

    Spark keeps every key seen in the stream's state store (checkpointed, so
    it survives restarts). The watermark on ``event_time`` is declared as in
    the original pipeline; because it is not part of the key, state is never
    evicted, so no later duplicate slips through. Within one micro-batch the
    surviving row of a key is arbitrary; use
    :class:`innsight.streaming.silver.FirstWinsStream` to keep the earliest.
    """
    if event_time:
        stream = stream.withWatermark(event_time, delay)
    return stream.dropDuplicates(keys)
