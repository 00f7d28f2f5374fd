"""Queries without an exact statement, checked against brute force or their stated properties."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from innsight.plans import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_bookings_within_five_percent(spark, tables):
    approx = jobs.approx_distinct_bookings(spark, tables)
    exact = (jobs.model(spark, tables).silver_reservations
             .groupBy("hotel_id", F.trunc("check_in", "month").alias("month"))
             .agg(F.count_distinct("reservation_id").alias("exact")))
    a, e = approx.alias("a"), exact.alias("e")
    on = (F.col("a.hotel_id").eqNullSafe(F.col("e.hotel_id"))
          & F.col("a.month").eqNullSafe(F.col("e.month")))
    rows = a.join(e, on, "full_outer").select("approx_bookings", "exact").collect()
    assert all(r["approx_bookings"] is not None and r["exact"] is not None for r in rows)
    close = [abs(r["approx_bookings"] - r["exact"]) <= 0.05 * r["exact"] for r in rows]
    assert sum(close) >= 0.95 * len(close)
    assert min(r["approx_bookings"] for r in rows) >= 1
    assert approx.count() == exact.count()


def test_revpar_quantiles_have_bounded_rank_error(spark, tables):
    gold = jobs.stored_gold(spark, tables)
    q = {r["market_segment"]: r for r in jobs.approx_revpar_quantiles_by_segment(spark, tables).collect()}
    values = {}
    for r in gold.select("market_segment", "revpar_eur").collect():
        values.setdefault(r["market_segment"], []).append(r["revpar_eur"])
    assert set(q) == set(values)
    for seg, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[seg]["rows"] == n
        for col, p in (("p50_revpar_eur", 0.5), ("p90_revpar_eur", 0.9)):
            v = q[seg][col]
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_masked_view(spark, tables):
    silver = jobs.model(spark, tables).silver_reservations
    default = jobs.reservations_masked_view(spark, tables)
    assert default.where(F.col("hotel_id") != "HT-1000000").count() == 0
    assert default.where(F.col("guests").isNotNull()).count() == 0
    ids = [r[0] for r in silver.select("hotel_id").where("hotel_id IS NOT NULL").distinct().collect()]
    everything = jobs.reservations_masked_view(spark, tables, allowed_hotel_ids=ids, show_guests=True)
    assert everything.count() == silver.where("hotel_id IS NOT NULL").count()
    assert everything.select("reservation_id").exceptAll(
        silver.where("hotel_id IS NOT NULL").select("reservation_id")).count() == 0


def test_sample_preview_is_part_of_the_scan(spark, tables):
    scan = jobs.landing_zone_scan(spark, tables)
    sample = jobs.landing_sample_preview(spark, tables)
    rows = sample.collect()
    assert len(rows) == 20 and sample.schema == scan.schema
    all_rows = Counter(tuple(r) for r in scan.collect())
    for row, n in Counter(tuple(r) for r in rows).items():
        assert all_rows[row] >= n
