"""The metric view: any grain, additivity, stored definitions."""

import itertools
import os

import pytest

from innsight.operators.metrics import MetricView, MetricViewStore
from innsight.plans import jobs
from innsight.plans.hotel import HOTEL_KPI_VIEW_SPEC, hotel_kpi_view

ADDITIVE = ["total_revenue_eur", "total_rooms_occupied", "total_rooms_available",
            "total_reservations", "total_cancellations", "total_gop_proxy_eur"]


@pytest.fixture(scope="module")
def gold(spark, data_root):
    return jobs.stored_gold(spark, os.path.join(data_root, "sf0.001"))


@pytest.mark.parametrize("dims", [["country"], ["market_segment", "stars"], ["metric_date", "destination"],
                                  ["hotel_id", "hotel_name"]])
def test_additive_measures_sum_to_totals(gold, dims):
    view = hotel_kpi_view()
    totals = view.query(gold).first()
    grouped = view.query(gold, dims).collect()
    for m in ADDITIVE:
        assert sum(r[m] or 0 for r in grouped) == pytest.approx(totals[m] or 0, rel=1e-9)
    keys = [tuple(r[d] for d in dims) for r in grouped]
    assert len(keys) == len(set(keys))


def test_ratios_are_ratios_of_sums(gold):
    view = hotel_kpi_view()
    r = view.query(gold, measures=["total_revenue_eur", "total_rooms_available",
                                   "portfolio_revpar_eur"]).first()
    assert r["portfolio_revpar_eur"] == pytest.approx(r["total_revenue_eur"] / r["total_rooms_available"])


def test_every_grain_runs(gold):
    view = hotel_kpi_view()
    for n in (0, 1, 2):
        for dims in itertools.combinations(view.dimension_names(), n):
            assert view.query(gold, list(dims)).columns[: len(dims)] == list(dims)


def test_yaml_and_store_round_trip(spark, scratch):
    import yaml
    text = yaml.safe_dump(HOTEL_KPI_VIEW_SPEC)
    view = MetricView.from_yaml(text)
    assert view.measure_names() == hotel_kpi_view().measure_names()
    store = MetricViewStore(spark, scratch)
    store.save(view)
    view.measures = view.measures[:2]
    store.save(view)
    assert store.load(view.name).measure_names() == ["total_revenue_eur", "avg_revpar_eur"]
