"""The hotel stages on a hand-worked case."""

import pytest
from pyspark.sql import functions as F

from innsight.operators.quality import RuleViolation
from innsight.plans import reports
from innsight.plans.hotel import HotelModel
from tests import fixtures


@pytest.fixture(scope="module")
def model(spark):
    hotels, reservations, landing = fixtures.frames(spark)
    return HotelModel(hotels, reservations, landing, landing_root="/landing")


def by_key(df, key="hotel_id"):
    return {r[key]: r for r in df.collect()}


def test_silver_hotels_dedup_and_trim(model):
    rows = by_key(model.silver_hotels())
    assert sorted(rows) == ["H1", "H2", "H3", "H4"]
    assert rows["H1"]["hotel_name"] == "Alpha"


def test_silver_reservations_filter_then_dedup(model):
    rows = by_key(model.silver_reservations, "reservation_id")
    # R3 cancelled, R4 NULL status, R5 bad dates, R6 negative revenue, R8 impossible date
    assert sorted(rows) == ["R1", "R2", "R7"]
    assert str(rows["R1"]["check_in"]) == "2024-04-01"


def test_only_rows_of_repeated_keys_are_grouped(spark):
    from innsight.operators.dedup import dedup_rare
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), (None, "z"), (None, "z"), ("c", None)], "id string, v string")
    kept = dedup_rare(rows, ["id"])
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([("a", "x"), ("b", "y"), (None, "z"), ("c", None)], key=str)
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan


def test_first_wins_and_latest_wins(model):
    first = by_key(model.silver_metrics.where("metric_date = '2024-04-01'"))
    latest = by_key(model.silver_metrics_latest.where("metric_date = '2024-04-01'"))
    assert first["H1"]["daily_revenue_eur"] == 30000.0
    assert latest["H1"]["daily_revenue_eur"] == 32000.0
    assert None not in first


def test_gold_values(model):
    gold = by_key(model.gold())
    assert sorted(gold) == ["H1", "H2", "H3"]
    h1, h2, h3 = gold["H1"], gold["H2"], gold["H3"]
    assert (h1["occupancy_pct"], h1["revpar_eur"], h1["booked_revenue_eur"],
            h1["reservations_count"], h1["gop_proxy_eur"]) == (75.0, 150.0, 400.0, 2, 18600.0)
    assert (h2["revpar_eur"], h2["reservations_count"], h2["gop_proxy_eur"]) == (40.0, 0, 1840.0)
    assert (h3["revpar_eur"], h3["gop_proxy_eur"]) == (40.0, 1000.0)
    assert h1["rooms_total"] == 200 and h1["hotel_name"] == "Alpha"


def test_totals_and_at_risk(model):
    gold = model.gold()
    t = reports.kpi_totals(gold).first()
    assert t["total_revenue_eur"] == 36000.0
    assert t["total_gop_proxy_eur"] == 21440.0
    assert (t["total_rooms_occupied"], t["total_rooms_available"]) == (215, 350)
    assert t["total_reservations"] == 2 and t["total_cancellations"] == 4
    assert t["avg_nps_score"] == pytest.approx(60.0)
    assert t["avg_revpar_eur"] == pytest.approx(76.6667, abs=1e-4)
    assert t["portfolio_revpar_eur"] == pytest.approx(102.8571, abs=1e-4)
    assert t["portfolio_occupancy_pct"] == pytest.approx(61.4286, abs=1e-4)
    risky = [r["hotel_id"] for r in reports.at_risk_hotels(gold).collect()]
    assert risky == ["H2"]


def test_quarantine_and_warnings_partition_rows(model):
    q = model.quarantine()
    per_stage = {r["stage"]: r["n"] for r in q.groupBy("stage").agg(F.count("*").alias("n")).collect()}
    assert per_stage["silver_reservations"] == 3
    assert per_stage["gold_hotel_daily_kpis"] == 3
    pre = model.silver_reservations_pre.count()
    assert model.silver_reservations.count() + per_stage["silver_reservations"] == pre
    warned = {(r["stage"], r["record_key"]): r["warned_rules"] for r in model.warnings().collect()}
    assert warned[("silver_hotels", "H4")] == ["rooms_positive"]
    assert warned[("silver_reservations", "R2")] == ["known_channel"]


def test_fail_rule_raises(spark):
    hotels, reservations, landing = fixtures.frames(spark)
    # A made-up hotel row with no id.
    bad = hotels.unionByName(spark.createDataFrame(
        [(None, "Nameless", "ES", "Costa", "Urban", 4, 10, True)], fixtures.HOTEL_DDL))
    with pytest.raises(RuleViolation):
        HotelModel(bad, reservations, landing).silver_hotels()


def test_forecast_sees_only_the_past_and_beats_repeating_last_week(spark):
    """A made-up hotel with busy weekends and daily noise, and one that stopped reporting."""
    import datetime as dt
    import random

    from innsight.plans import reports
    rng = random.Random(2)
    start = dt.date(2024, 1, 1)
    rows = [("H1", start + dt.timedelta(i), 100 + 40 * (i % 7 > 4) + rng.randint(-15, 15)) for i in range(100)]
    rows += [("H2", start + dt.timedelta(i), 0) for i in range(3)] + [("H3", start + dt.timedelta(95), 5)]
    gold = spark.createDataFrame([*rows, ("H1", start, None)], "hotel_id string, metric_date date, rooms_occupied long")
    found = reports.occupancy_forecast(gold, "2024-03-25").collect()
    assert {(r["hotel_id"], r["metric_date"]) for r in found} == {
        (h, dt.date(2024, 3, 25) + dt.timedelta(i)) for h in ("H1", "H2") for i in range(14)}
    assert all(r["forecast_rooms"] >= 0 for r in found)
    known = reports.occupancy_forecast(gold.where("metric_date < '2024-03-25'"), "2024-03-25").collect()
    assert sorted(found) == sorted(known)
    row = reports.forecast_backtest(gold.where("hotel_id = 'H1'"), "2024-03-25").first()
    assert row["days"] == 14 and row["forecast_error"] < row["naive_error"]
