"""Incremental ingest, first-wins and latest-wins streams, medallion refresh."""

import datetime as dt
import os
from innsight.plans.hotel import public_columns


def land(root, rows):
    """Write (file_path, body, landed_ts) rows as files with that modification time."""
    for rel, body, ts in rows:
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(body)
        secs = ts.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()
        os.utime(path, (secs, secs))


def test_stream_dedup_keeps_state_across_runs(spark, scratch):
    from pyspark.sql import functions as F
    from innsight.operators.dedup import stream_dedup
    src = f"{scratch}/src"
    schema = "k string, v bigint, ts timestamp"

    def run(rows, name):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        stream = stream_dedup(spark.readStream.schema(schema).parquet(src), ["k"], "ts")
        q = (stream.writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
        q.awaitTermination()

    import datetime as dt
    now = dt.datetime(2024, 1, 1)
    run([("a", 1, now), ("b", 1, now), ("a", 2, now)], "first")
    run([("a", 3, now), ("c", 1, now)], "second")
    out = spark.read.parquet(f"{scratch}/out")
    assert sorted(r["k"] for r in out.collect()) == ["a", "b", "c"]
    assert out.where(F.col("k") == "a").first()["v"] in (1, 2)
