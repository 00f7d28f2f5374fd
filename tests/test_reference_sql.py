"""Each job against its DuckDB statement over the same tables."""

import os

import pytest

from innsight.plans import jobs
from innsight.plans.sql import available, reference_sql
from tests import compare

NAMES = [n for n in available() if hasattr(jobs, n)]
# Where snapshot rows of a booking differ, any one may be its first version.
KEYS_ONLY = {"reservation_history": ["reservation_id", "version", "valid_from", "valid_to"]}


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def con(tables):
    return compare.duck(tables)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, tables, con, name):
    df = getattr(jobs, name)(spark, tables)
    cols = KEYS_ONLY.get(name, df.columns)
    got = compare.rows_of_spark(df, cols)
    want = compare.rows_of_duck(con, reference_sql(name), cols)
    assert not compare.diff(got, want), compare.diff(got, want)


# In the odd-rows set some booking ids repeat with different content; which of
# those rows survives deduplication is left open, so the columns and rule
# counts fed by bookings are not compared there.
OPEN_COLUMNS = {"gold_hotel_daily_kpis": {"booked_revenue_eur", "reservations_count"}}
OPEN_ROWS = {"quality_rule_report": "stage = 'silver_reservations'"}


@pytest.mark.parametrize("name", ["gold_hotel_daily_kpis", "quality_rule_report",
                                  "payload_coverage_gaps", "revised_payload_impact",
                                  "unknown_hotel_payloads", "endpoint_fanout_fetch"])
def test_matches_reference_odd_rows(spark, data_root, name):
    """The small table set with nulls, repeated rows and repeated keys."""
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd-rows table set")
    df = getattr(jobs, name)(spark, tables)
    sql = reference_sql(name)
    if name in OPEN_ROWS:
        df = df.where(f"NOT ({OPEN_ROWS[name]})")
        sql = f"SELECT * FROM ({sql}) WHERE NOT ({OPEN_ROWS[name]})"
    cols = [c for c in df.columns if c not in OPEN_COLUMNS.get(name, set())]
    got = compare.rows_of_spark(df, cols)
    want = compare.rows_of_duck(compare.duck(tables), sql, cols)
    assert not compare.diff(got, want), compare.diff(got, want)
