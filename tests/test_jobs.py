"""Stage jobs: stored tables, rule counts and failure behaviour."""

import os

import pytest
from pyspark.sql import functions as F

from innsight.operators.quality import RuleViolation
from innsight.plans import jobs
from innsight.plans.hotel import HOTEL_RULES, HotelModel
from innsight.sources.tables import table_metadata
from tests import fixtures


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stored_counts_equal_rule_report(spark, tables):
    path = jobs.gold_path(spark, tables)
    jobs.build_gold(spark, tables, path)
    stored = {r["rule"]: r["violations"] for r in jobs.read_counts(spark, path).collect()}
    # An independent recount over the stage frames, not the stored counts.
    report = {r["rule"]: r["violations"] for r in
              jobs.model(spark, tables).rule_report().where("stage = 'gold_hotel_daily_kpis'").collect()}
    assert stored == report
    meta = table_metadata(spark, path)
    assert meta["properties"] == {"quality": "gold"} and meta["comment"]
    gold = spark.read.parquet(path)
    assert gold.count() == gold.select("hotel_id", "metric_date").distinct().count()


def test_clustered_files_hold_disjoint_key_ranges(spark, tables, scratch):
    res = jobs.model(spark, tables).silver_reservations
    out = f"{scratch}/res"
    jobs.write_table(res, out, cluster_by=["hotel_id", "check_in"], partitions=4)
    per_file = (spark.read.parquet(out).withColumn("f", F.input_file_name())
                .groupBy("f").agg(F.min("hotel_id").alias("lo"), F.max("hotel_id").alias("hi"))
                .orderBy("lo").collect())
    for a, b in zip(per_file, per_file[1:]):
        assert a["hi"] <= b["lo"]


def test_failing_stage_leaves_previous_table(spark, tables, scratch):
    hotels = jobs.SourceTables(spark, tables).hotels()
    path = f"{scratch}/silver_hotels"
    jobs.store_stage(spark, hotels.dropDuplicates(["hotel_id"]), HOTEL_RULES, path, ["hotel_id"])
    before = spark.read.parquet(path).count()
    # One made-up row without an id makes the fail rule fire.
    bad = hotels.unionByName(hotels.limit(1).withColumn("hotel_id", F.lit(None).cast("string")))
    with pytest.raises(RuleViolation):
        jobs.store_stage(spark, bad.dropDuplicates(["hotel_id"]), HOTEL_RULES, path, ["hotel_id"])
    assert spark.read.parquet(path).count() == before


def test_snapshot_load_replaces_rows(spark, tables, scratch):
    out = f"{scratch}/sources"
    first = {r["table_name"]: r["row_count"] for r in jobs.source_snapshot_load(spark, tables, out).collect()}
    again = {r["table_name"]: r["row_count"] for r in jobs.source_snapshot_load(spark, tables, out).collect()}
    assert first == again
    src = jobs.SourceTables(spark, tables)
    assert first == {n: src.read(n).count() for n in first}
    assert spark.read.parquet(f"{out}/reservations").schema == src.read("reservations").schema


def test_daily_fanout_lands_one_file_per_ok_request(spark, tables, scratch):
    from innsight.sources.landing import read_landing_dir
    root = f"{scratch}/landing"
    report = jobs.daily_metrics_fanout(spark, tables, landing_root=root).collect()
    ok = {r["landed_path"]: r for r in report if r["outcome"] == "ok"}
    assert all(r["landed_path"] is None for r in report if r["outcome"] != "ok")
    files = {r["file_path"]: r["body"] for r in read_landing_dir(spark, root).collect()}
    assert set(files) == set(ok)
    fetched = {(r["endpoint_url"], r["request_date"]): r["body"]
               for r in jobs.endpoint_fanout_fetch(spark, tables).collect() if r["outcome"] == "ok"}
    for path, row in ok.items():
        assert files[path] == fetched[(row["endpoint_url"], row["request_date"])]
        assert path.startswith(f"hotel_id={row['hotel_id']}/year={row['request_date']:%Y}/"
                               f"month={row['request_date']:%m}/day={row['request_date']:%d}/")


def test_rule_report_counts_a_hotel_without_id(spark, scratch):
    hotels, reservations, landing = fixtures.frames(spark)
    nameless = hotels.limit(1).withColumn("hotel_id", F.lit(None).cast("string"))
    for name, df in (("hotels", hotels.unionByName(nameless)), ("reservations", reservations), ("landed_payloads", landing)):
        df.write.parquet(f"{scratch}/{name}.parquet")
    report = jobs.quality_rule_report(spark, scratch).where("action = 'fail'").collect()
    assert [r["violations"] for r in report] == [1]


def test_quarantine_and_kept_rows_are_all_rows(spark, scratch):
    """The stored bookings and their quarantine together hold every distinct id once."""
    hotels, reservations, landing = fixtures.frames(spark)
    for name, df in (("hotels", hotels), ("reservations", reservations), ("landed_payloads", landing)):
        df.write.parquet(f"{scratch}/{name}.parquet")
    removed = jobs.quality_quarantine(spark, scratch).where("stage = 'silver_reservations'")
    ids = [r[0] for r in removed.select("record_key").collect()]
    ids += [r[0] for r in jobs.stored_silver_reservations(spark, scratch).select("reservation_id").collect()]
    emitted = HotelModel(hotels, reservations, landing).silver_reservations_pre
    assert sorted(ids) == sorted(r[0] for r in emitted.select("reservation_id").collect())
