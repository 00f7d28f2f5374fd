"""Typing JSON payloads from the data."""

import datetime as dt

from innsight.sources import payloads
from innsight.sources.landing import path_columns

TS = dt.datetime(2024, 1, 1)

# Made-up bodies covering each typing rule, plus broken ones.
BODIES = [
    ("a/1.json", '{"i": 1, "d": 2.0, "e": 1, "s": "x", "b": true, "n": null, "m": 1, "z": {"k": 1}}', TS),
    ("a/2.json", '{"i": 2, "d": 3, "e": 1e3, "s": "y", "b": false, "m": "one", "late": 5}',
     TS + dt.timedelta(days=1)),
    ("a/3.json", '{"i": 3, "d": 4.5', TS),
    ("a/4.json", '[1, 2]', TS),
    ("a/5.json", '', TS),
    ("a/6.json", 'null', TS),
]


def landing(spark):
    return spark.createDataFrame(BODIES, "file_path string, body string, landed_ts timestamp")


def test_field_types(spark):
    stats = {r["field"]: r for r in payloads.field_stats(landing(spark)).collect()}
    types = {k: v["spark_type"] for k, v in stats.items()}
    assert types == {"i": "bigint", "d": "double", "e": "double", "s": "string", "b": "boolean",
                     "n": "string", "m": "string", "z": "string", "late": "bigint"}
    assert stats["n"]["files_with_field"] == 1 and stats["n"]["non_null_files"] == 0
    assert stats["late"]["first_landed_ts"] == TS + dt.timedelta(days=1)
    assert stats["i"]["files_with_field"] == 2


def test_a_value_is_typed_once(spark):
    plan = payloads.field_stats(landing(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().replace("_", "").count("schemaofvariant(") == 1


def test_objects_after_white_space(spark):
    # Made-up bodies: white space may stand before a value, nothing else may.
    bodies = [' \r\n\t{"a": 1}', ' [{"a": 1}]', ' "{"', '\u00a0{"a": 1}', None]
    frame = spark.createDataFrame([(f"{i}.json", b, TS) for i, b in enumerate(bodies)], landing(spark).schema)
    assert [r["file_path"] for r in payloads.objects(frame).collect()] == ["0.json"]


def test_schema_order_and_typed_rows(spark):
    lf = landing(spark)
    schema = payloads.infer_schema(lf)
    assert schema.names[:3] == ["i", "d", "e"]
    rows = payloads.typed_payloads(lf, schema).orderBy("i").collect()
    assert len(rows) == 2
    assert rows[0]["d"] == 2.0 and rows[1]["d"] == 3.0 and rows[1]["e"] == 1000.0
    assert rows[1]["m"] == "one" and rows[0]["m"] == "1"
    assert rows[0]["late"] is None and rows[1]["late"] == 5


def test_unparseable(spark):
    bad = sorted(r["file_path"] for r in payloads.unparseable(landing(spark)).collect())
    assert bad == ["a/3.json", "a/4.json", "a/5.json", "a/6.json"]


def test_widened_types_hold_known_and_new_values():
    from pyspark.sql import types as T
    known = T.StructType.fromDDL("a bigint, b string")
    seen = T.StructType.fromDDL("a double, c double")
    assert payloads.widen_schema(known, seen).simpleString() == "struct<a:double,b:string,c:double>"


def test_path_columns(spark):
    rows = [("hotel_id=H1/year=2025/month=02/day=30/metrics.json", "{}", TS),
            ("hotel_id=h1/year=2025/month=03/day=04/metrics-2.json", "{}", TS),
            ("loose.json", "{}", TS)]
    df = spark.createDataFrame(rows, "file_path string, body string, landed_ts timestamp")
    out = {r["file_path"]: r for r in path_columns(df).collect()}
    a = out["hotel_id=H1/year=2025/month=02/day=30/metrics.json"]
    assert (a["hotel_id"], a["year"], a["month"], a["day"], a["path_date"]) == ("H1", 2025, 2, 30, None)
    b = out["hotel_id=h1/year=2025/month=03/day=04/metrics-2.json"]
    assert (b["hotel_id"], b["month"], str(b["path_date"])) == ("h1", 3, "2025-03-04")
    assert out["loose.json"]["hotel_id"] is None
