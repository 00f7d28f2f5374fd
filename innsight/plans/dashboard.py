"""The datasets behind the KPI dashboard, stored and replaced together.

All datasets of a refresh come from one gold table and are published as one
release (see :mod:`innsight.sources.releases`), so the tabs of the dashboard
always agree with each other. If a refresh fails, the datasets before it stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.plans import reports
from innsight.sources.releases import Releases

DATASETS = {report.__name__: report for report in (
    reports.overview_counters, reports.revenue_trend, reports.occupancy_trend, reports.revpar_vs_adr,
    reports.top_hotels, reports.segment_table, reports.segment_revenue_share, reports.segment_revpar_adr,
    reports.adr_vs_occupancy, reports.segment_revpar_trend, reports.operations_counters,
    reports.cancellations_vs_reservations, reports.nps_by_hotel, reports.at_risk_hotels,
    reports.occupancy_by_destination)}
DIMENSIONS = {"metric_date": "date", "hotel_id": "string", "market_segment": "string", "destination": "string"}


class Dashboard:
    """The stored datasets below ``root``, each a table named after its report."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.releases = Releases(spark, root)

    def refresh(self, gold: DataFrame) -> None:
        """Work out all datasets from ``gold``, a stored table, and show them to readers at once."""
        release = self.releases.begin()
        for name, report in DATASETS.items():
            report(gold).write.parquet(f"{release}/{name}")
        self.releases.publish(release)

    def datasets(self) -> dict[str, DataFrame]:
        """All datasets of the current release. They stay as they are when a refresh follows."""
        release = self.releases.current()
        return {name: self.spark.read.parquet(f"{release}/{name}") for name in DATASETS} if release else {}


def long_form(datasets: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset row and numeric column: dataset, the dimensions, measure and value.

    Dimensions that a dataset lacks are NULL; values that are NULL keep their row.
    """
    def one(name: str, rows: DataFrame) -> DataFrame:
        measures = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.NumericType)]
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return rows.select(
            F.lit(name).alias("dataset"),
            *[(F.col(d) if d in rows.columns else F.lit(None)).cast(kind).alias(d) for d, kind in DIMENSIONS.items()],
            F.inline(pairs))

    return reduce(DataFrame.unionByName, [one(name, rows) for name, rows in datasets.items()])
