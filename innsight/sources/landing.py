"""The JSON landing zone: one payload file per hotel-day under key=value folders.

A *landing frame* is a DataFrame with one row per landed file:
``file_path`` (relative to the landing root), ``body`` (the file's text) and
``landed_ts`` (its arrival time). It comes either from a directory of files,
read as whole-file text with Spark's file metadata (batch or stream), or from
a table already holding those columns. Everything downstream (typing,
bronze, silver) works on landing frames, so batch and streaming share code.

A payload of a few hundred bytes takes a folder and a file of its own, which is
many times its size on disk, and the driver keeps every file name of a stream.
So a delivery of many payloads can be *packed*: :func:`pack_payloads` lands it
as a few Parquet files of landing rows below ``_packed``. Reading a landing zone
gives packed and single files alike. When the fan-out lands a hotel-day anew,
:func:`replace_packed` notes its folder, as the packed files in it are gone too.
"""

from __future__ import annotations

import datetime as dt
import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.session import path_exists, small_file_settings

LANDING_COLUMNS = ["file_path", "body", "landed_ts"]

PACKED, REPLACED = "_packed", "_replaced"
PACKED_BATCH = str(256 << 20)  # compressed bytes of packed payloads in a micro-batch
LANDING_SCHEMA = "file_path string, body string, landed_ts timestamp"
# What the binary source reads: it opens a file several times faster than the text source.
BINARY_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Folder keys of the landing layout, outermost first.
PATH_KEYS = ["hotel_id", "year", "month", "day"]


def file_system(root: str) -> tuple[fs.FileSystem, str]:
    """PyArrow's file system for ``root``, for tasks that create files, and the path of ``root`` in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", root.rstrip("/")))


def _normalise_root(root: str) -> str:
    return root.rstrip("/")


def _from_file_metadata(df: DataFrame, root: str) -> DataFrame:
    """Project Spark's file metadata to a landing frame with relative paths."""
    # Spark gives paths as URIs; a plus sign stands for itself there.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root_noscheme = F.regexp_replace(F.lit(_normalise_root(root)), "^file:", "")
    rel = F.regexp_replace(
        F.regexp_replace(full, "^file:", ""),
        F.concat(F.lit("^"), F.regexp_replace(root_noscheme, r"([\\^$.|?*+()\[\]{}])", r"\\$1"), F.lit("/")),
        "")
    body = F.col("content").cast("string")
    return df.select(
        rel.alias("file_path"),
        # A file with a newline alone stands for an empty body.
        F.when(body == "\n", "").otherwise(body).alias("body"),
        F.col("_metadata.file_modification_time").alias("landed_ts"),
    )


def pack_payloads(payloads: DataFrame, root: str) -> None:
    """Land all files of a landing frame below ``root`` as one packed delivery."""
    payloads.select(*LANDING_COLUMNS).write.mode("append").parquet(f"{_normalise_root(root)}/{PACKED}")


def is_packed(spark: SparkSession, root: str) -> bool:
    """Whether any payloads below ``root`` are packed."""
    return path_exists(spark, f"{_normalise_root(root)}/{PACKED}")


def replace_packed(folders: DataFrame, root: str) -> None:
    """Note that all packed files that have arrived in ``folders`` (column ``folder``) are replaced."""
    (folders.select("folder", F.current_timestamp().alias("replaced_ts"))
     .write.mode("append").parquet(f"{_normalise_root(root)}/{REPLACED}"))


def _without_replaced(packed: DataFrame, root: str) -> DataFrame:
    spark, path = packed.sparkSession, f"{_normalise_root(root)}/{REPLACED}"
    if not path_exists(spark, path):
        return packed
    gone = (spark.read.schema("folder string, replaced_ts timestamp").parquet(path)
            .groupBy("folder").agg(F.max("replaced_ts").alias("replaced_ts")))
    return packed.join(gone, (F.regexp_replace("file_path", "/[^/]*$", "") == gone["folder"])
                       & (packed["landed_ts"] < gone["replaced_ts"]), "left_anti")


def read_landing_dir(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """Every file below ``root``, at any depth, as a landing frame (batch).

    With ``since`` (UTC), only files that arrived after it are read.

    The folder tree is listed, and the small files packed into read tasks,
    with :func:`innsight.session.small_file_settings`.
    """
    with small_file_settings(spark):
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        if since:
            reader = reader.option("modifiedAfter", since.strftime("%Y-%m-%dT%H:%M:%S")).option("timeZone", "UTC")
        files = _from_file_metadata(reader.load(root), root)
    if not is_packed(spark, root):
        return files
    packed = spark.read.schema(LANDING_SCHEMA).parquet(f"{_normalise_root(root)}/{PACKED}")
    if since:
        packed = packed.where(F.col("landed_ts") > F.to_timestamp(F.lit(since.strftime("%Y-%m-%d %H:%M:%S+00:00"))))
    return files.unionByName(_without_replaced(packed, root))


def stream_landing_dir(spark: SparkSession, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """New single files below ``root`` as a streaming landing frame.

    Spark's file source logs every file it has handed out in the stream's
    checkpoint, so each file is read once across runs and restarts.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _from_file_metadata(reader.load(root), root)


def stream_packed(spark: SparkSession, root: str) -> DataFrame:
    """New packed files below ``root`` as a streaming landing frame, each read once likewise."""
    packed = (spark.readStream.schema(LANDING_SCHEMA).option("maxBytesPerTrigger", PACKED_BATCH)
              .parquet(f"{_normalise_root(root)}/{PACKED}"))
    return _without_replaced(packed, root)


def full_path(root: str, rel_path_col: str = "file_path"):
    """Absolute file path from the landing root and a relative path column."""
    return F.concat(F.lit(_normalise_root(root) + "/"), F.col(rel_path_col))


def path_value(key: str, path_col: str = "file_path"):
    """The text value of folder ``key=<value>`` in a path, NULL when absent."""
    value = F.regexp_extract(F.col(path_col), rf"(?:^|/){key}=([^/]*)/", 1)
    return F.when(F.col(path_col).rlike(rf"(?:^|/){key}=[^/]*/"), value)


def path_columns(landing: DataFrame) -> DataFrame:
    """hotel_id, year, month, day and path_date from each file's folders.

    The folder values win over anything in the body: ``hotel_id`` is the
    folder text, year/month/day are integers (leading zeros dropped), and
    ``path_date`` is that calendar date or NULL when it does not exist.
    """
    year = path_value("year").try_cast("int")
    month = path_value("month").try_cast("int")
    day = path_value("day").try_cast("int")
    out = landing.select(
        "file_path",
        path_value("hotel_id").alias("hotel_id"),
        year.alias("year"), month.alias("month"), day.alias("day"),
    )
    path_date = F.try_to_date(
        F.format_string("%04d-%02d-%02d", F.col("year"), F.col("month"), F.col("day")),
        "yyyy-MM-dd")
    return out.withColumn("path_date", path_date)
