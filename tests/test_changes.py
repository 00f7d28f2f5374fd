"""Figures at two moments, on bookings and changes made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from innsight.plans import jobs
from innsight.plans.dashboard import DATASETS, Dashboard, long_form

COLUMNS = "reservation_id string, hotel_id string, check_in string, check_out string, total_revenue_eur double, status string"
SNAPSHOT = [
    ("stays", "H1", "2025-08-01", "2025-08-03", 200.0, "CONFIRMED"),
    ("extends", "H1", "2025-08-01", "2025-08-03", 200.0, "CONFIRMED"),
    ("moves", "H1", "2025-08-01", "2025-08-02", 90.0, "CONFIRMED"),
    ("deleted", None, "2025-08-01", "2025-08-01", 10.0, "CONFIRMED"),
    ("changed early", "H1", "2025-08-09", "2025-08-10", 70.0, "CONFIRMED"),
    # Either row may be kept, but the same one at both moments.
    ("unclear", "H3", "2025-08-01", "2025-08-02", 50.0, "CONFIRMED"),
    ("unclear", "H3", "2025-08-01", "2025-08-02", 60.0, "CONFIRMED"),
]
FEED = [
    (1, "U", 1, "changed early", "H1", "2025-08-01", "2025-08-02", 80.0, "CONFIRMED"),
    (2, "U", 5, "extends", "H1", "2025-08-01", "2025-08-04", 300.0, "CONFIRMED"),
    (3, "U", 5, "moves", "H2", "2025-08-01", "2025-08-02", 90.0, "CONFIRMED"),
    (3, "U", 5, "moves", "H2", "2025-08-01", "2025-08-02", 90.0, "CONFIRMED"),
    (4, "D", 6, "deleted", None, None, None, None, None),
    (5, "I", 6, "new", "H2", "2025-08-01", "2025-08-02", 0.0, "CONFIRMED"),
    (6, "U", 20, "stays", "H1", "2025-08-01", "2025-08-03", 999.0, "CANCELLED"),
]


def moment(day: int):
    return F.lit(dt.datetime(2025, 7, day, tzinfo=dt.timezone.utc))


def test_no_restatement_when_closed_after_everything(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert jobs.kpi_restatement_report(spark, tables, closed_at="2030-01-01").isEmpty()


def test_dashboard_datasets_agree_and_outlive_a_failed_refresh(spark, data_root, scratch):
    gold = jobs.stored_gold(spark, f"{data_root}/sf0.001")
    dashboard = Dashboard(spark, f"{scratch}/dashboard")
    assert dashboard.datasets() == {}
    dashboard.refresh(gold)
    rows = long_form(dashboard.datasets())
    assert {r[0] for r in rows.select("dataset").distinct().collect()} == set(DATASETS)
    revenue = {r[0]: r[1] for r in rows.where("measure = 'total_revenue_eur'").groupBy("dataset").sum("value").collect()}
    for name in ("revenue_trend", "segment_table", "adr_vs_occupancy"):
        assert revenue[name] == pytest.approx(revenue["overview_counters"])
    assert rows.where("dataset = 'top_hotels' AND measure = 'rank'").count() == 15

    before = sorted(map(str, rows.collect()))
    with pytest.raises(Exception):
        dashboard.refresh(gold.withColumn("nps_score", F.raise_error(F.lit("lost")).cast("double")))
    assert sorted(map(str, long_form(dashboard.datasets()).collect())) == before


def test_long_form_keeps_null_values(spark):
    rows = spark.createDataFrame([("A", "x", None)], "market_segment string, hotel_name string, share double")
    assert [tuple(r) for r in long_form({"d": rows}).collect()] == [("d", None, None, "A", None, "share", None)]
