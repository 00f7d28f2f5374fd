"""Filling the gaps that an outage of the web service left.

Of the fan-out's requests, only those are sent again whose hotel-day has no
row in silver, whether nothing landed or nothing usable. What comes back lands
as files and passes through bronze, silver and gold like any other payload, so
hotel-days that were there already keep their rows. As gaps are found in the
tables, a second run asks only for what is still missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.plans.hotel import METRIC_KEYS
from innsight.plans.medallion import Medallion
from innsight.session import scratch_dir
from innsight.sources.fanout import land_payloads


def find_gaps(plan: DataFrame, silver: DataFrame | None) -> DataFrame:
    """The requests of ``plan`` whose hotel-day has no silver row; all of them without silver."""
    if silver is None:
        return plan
    present = silver.select("hotel_id", F.col("metric_date").alias("request_date")).distinct()
    return plan.join(present, ["hotel_id", "request_date"], "left_anti").select(*plan.columns)


def fill_gaps(job: Medallion, plan: DataFrame, fetch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Fetch the gaps of ``plan``, land them and refresh ``job``'s tables.

    ``fetch`` turns requests into their outcomes, for instance
    :func:`innsight.sources.fanout.fetch_with` around a web-service client.
    Returns one row per gap: the outcome, ``error`` with the reason of a
    failure, and ``filled``, whether silver has the hotel-day now. That is
    false for a payload that lacks its hotel or date, or names others.
    """
    spark = plan.sparkSession
    # Stored before anything lands: the service is asked once, and landing does not change what a gap is.
    path = scratch_dir(spark, "backfill")
    fetch(find_gaps(plan, job.silver.read())).write.parquet(path)
    fetched = spark.read.parquet(path)
    land_payloads(fetched, job.landing_root)
    job.refresh()
    reason = F.coalesce(F.concat(F.lit("status "), F.col("http_status").cast("string")), F.lit("no answer"))
    if "error" in fetched.columns:
        reason = F.coalesce("error", reason)
    report = fetched.withColumn("error", F.when(F.col("outcome") != "ok", reason))
    silver = job.silver.read()
    if silver is None:
        return report.drop("body").withColumn("filled", F.lit(False))
    there = silver.select(*METRIC_KEYS).distinct().withColumnRenamed("metric_date", "request_date").withColumn("filled", F.lit(True))
    return (report.drop("body").join(there, ["hotel_id", "request_date"], "left")
            .withColumn("filled", F.coalesce("filled", F.lit(False))))
