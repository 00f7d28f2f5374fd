"""Spark session defaults and scratch locations shared by the jobs."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC dates, adaptive execution (runtime join
# strategy, partition coalescing and skew splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "innsight", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library defaults applied on top of ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)
    return spark


# Optional sub-folder of the checkpoint root for everything this library
# stores, settable at runtime (e.g. to keep one run's tables apart).
STORAGE_PREFIX_CONF = "spark.innsight.storagePrefix"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the library stores into.

    It is ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder
    when only that is set), which must be storage every executor sees, plus
    the optional ``spark.innsight.storagePrefix`` sub-folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    root = root.rstrip("/")
    prefix = spark.conf.get(STORAGE_PREFIX_CONF, None)
    return f"{root}/{prefix.strip('/')}" if prefix else root


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Keep a configured checkpoint folder; where none is set, use ``default``.

    ``spark.checkpoint.dir`` cannot change once the session runs, so an unset
    one is supplied through the SparkContext's checkpoint folder.
    """
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(default)
    return checkpoint_root(spark)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/innsight-{purpose}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """``path`` and the file system Spark resolves it to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file or folder, in the file system Spark resolves it to."""
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of what lies directly in ``folder``; none if it doesn't exist."""
    hpath, fs = _file_system(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which appears at once or not at all."""
    hpath, fs = _file_system(spark, path)
    fs.createNewFile(hpath)


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the name, size and modification time of every file in ``paths``, at any depth.

    Spark lists the files and reads none of them.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    return str(tuple(files.agg(F.count("file"), F.bit_xor("file")).first()))


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST = "spark.sql.files.openCostInBytes"
# Landed payloads are a few KB each; costing a file open at 4 MB (Spark's
# default) would put only ~32 of them in a task.
SMALL_FILE_OPEN_COST = str(64 * 1024)


@contextmanager
def small_file_settings(spark: SparkSession):
    """Session settings for reading many small files, restored afterwards.

    Listing a deep folder tree, or a file-stream batch that names each new
    file, makes Spark look paths up with up to one task per path (10,000 by
    default); the lookup is capped at the cluster's core count. Small files
    are also packed into fewer read tasks.
    """
    settings = {LISTING_PARALLELISM: str(max(8, spark.sparkContext.defaultParallelism)),
                OPEN_COST: SMALL_FILE_OPEN_COST}
    previous = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
