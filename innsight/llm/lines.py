"""Removal of boilerplate lines that spread across sites.

A line is boilerplate when it stands on many distinct sites, however often it
stands on each. Distinct sites are estimated with one HyperLogLog sketch per
line, which merge before and after the shuffle, so a line that fills a third
of a corpus costs a few hundred bytes per task. Lines whose estimate lies near
the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Tab to carriage return, the separators, next line, and Unicode's spaces.
SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def split_lines(docs: DataFrame, site: str) -> DataFrame:
    """One row per line: doc_key, doc_id, pos, site and line_key (null for blank lines)."""
    line = F.btrim("line", F.lit(SPACES))
    return (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"),
                        F.xxhash64(site).alias("site"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
            .select("doc_id", "doc_key", "site", "pos",
                    F.when(F.col("line").rlike(r"(?U)\S"), F.struct(F.xxhash64(line), F.length(line))).alias("line_key")))


def boilerplate_lines(lines: DataFrame, min_sites: int, sketch_bits: int = 12, margin: float = 0.1) -> DataFrame:
    """line_key of lines on at least ``min_sites`` sites, with ``first``, their earliest place.

    ``margin`` is the share around ``min_sites`` within which the estimate is
    replaced by an exact count; it spans six standard errors of a 12-bit sketch.
    """
    judged = lines.where("line_key is not null")
    spread = (judged.groupBy("line_key")
              .agg(F.count("*").alias("n"), F.hll_sketch_agg("site", F.lit(sketch_bits)).alias("sites"),
                   F.min(F.struct("doc_id", "doc_key", "pos")).alias("first"))
              .where(F.col("n") >= min_sites)
              .select("line_key", "first", F.hll_sketch_estimate("sites").alias("sites")))
    low, high = min_sites * (1 - margin) - 1, min_sites * (1 + margin) + 1
    near = spread.where(F.col("sites").between(low, high))
    exact = (judged.join(near.select("line_key"), "line_key", "left_semi")
             .groupBy("line_key", "site").agg(F.lit(1))
             .groupBy("line_key").agg(F.count("*").alias("exact")).where(F.col("exact") >= min_sites))
    return (spread.where(F.col("sites") > high).select("line_key", "first")
            .unionByName(near.join(exact, "line_key").select("line_key", "first")))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 8) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, plus n_lines and n_removed.

    Lines are compared without outer white space of any kind. A line of any length that stands
    on ``min_sites`` or more distinct sites stays only at its earliest place
    (lowest doc_id, then position); a null site counts as a site. Blank lines
    stay. All rows and columns stay, a document that loses every line has
    empty text, and null text stays null with 0 lines. Rows equal in doc_id
    and text are treated alike.
    """
    lines = split_lines(docs, site)
    common = boilerplate_lines(lines, min_sites)
    place = F.struct("doc_id", "doc_key", "pos")
    verdicts = lines.join(common, "line_key", "left").select(
        "doc_key", "pos", (F.col("first").isNotNull() & ~F.col("first").eqNullSafe(place)).alias("drop"))
    # All lines of a touched document by position, so that flags and lines pair up.
    flags = (verdicts.groupBy("doc_key", "pos").agg(F.max("drop").alias("drop"))
             .groupBy(F.col("doc_key").alias("_doc_key"))
             .agg(F.max("drop").alias("_touched"), F.sort_array(F.collect_list(F.struct("pos", "drop"))).alias("_flags"))
             .where("_touched"))
    parts, drops = F.split("text", "\n"), F.col("_flags.drop")
    kept = F.filter(F.zip_with(parts, drops, lambda line, drop: F.when(~drop, line)), lambda line: line.isNotNull())
    joined = docs.join(flags, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_doc_key"), "left")
    return joined.select(
        *[F.when(F.col("_touched"), F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text")
          if c == "text" else docs[c] for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(parts)).cast("long").alias("n_lines"),
        F.when(F.col("_touched"), F.size(F.filter(drops, lambda d: d))).otherwise(0).cast("long").alias("n_removed"))
