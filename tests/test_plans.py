"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import os

import pytest

from innsight.plans import jobs, reports


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def gold(spark, data_root):
    return jobs.stored_gold(spark, os.path.join(data_root, "sf0.001"))


def test_date_filter_and_columns_reach_the_scan(gold):
    plan = plan_of(reports.revpar_last_month(gold))
    assert "GreaterThanOrEqual(metric_date,2025-05-01)" in plan
    assert "LessThanOrEqual(metric_date,2025-05-31)" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "hotel_name" not in read and "revpar_eur" in read


def test_top_k_is_a_per_partition_top_k(gold):
    plan = plan_of(reports.top_hotels(gold))
    assert "TakeOrderedAndProject" in plan
    assert "SortAggregate" not in plan


def test_revised_payloads_need_one_scan_and_no_join(spark, data_root):
    plan = plan_of(jobs.revised_payload_impact(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("ReadSchema") == 1 and "Join" not in plan


def test_geo_lookup_is_broadcast(spark, gold, data_root):
    from innsight.sources.tables import SourceTables
    geo = SourceTables(spark, os.path.join(data_root, "sf0.001")).destinations_geo()
    plan = plan_of(reports.destination_map_dataset(gold, geo))
    assert "BroadcastHashJoin" in plan
