"""Declared schemas of the source tables and the table writers.

Source snapshots are read with declared schemas (no inference), so a changed
upstream type fails loudly instead of silently changing downstream results.
Stage tables are written as Parquet, optionally clustered: rows are range
partitioned and sorted on the clustering keys, so each file covers a narrow
key range and Parquet min/max statistics let later scans skip files.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared column names and types of the operational snapshots.
SOURCE_SCHEMAS: dict[str, str] = {
    "hotels": (
        "hotel_id string, hotel_name string, country string, destination string, "
        "market_segment string, stars bigint, rooms bigint, active boolean"
    ),
    "reservations": (
        "reservation_id string, hotel_id string, booking_ts string, check_in string, "
        "check_out string, guests bigint, nights bigint, channel string, adr_eur double, "
        "total_revenue_eur double, status string"
    ),
    "reservation_changes": (
        "change_seq bigint, op string, commit_ts timestamp, reservation_id string, "
        "hotel_id string, booking_ts string, check_in string, check_out string, "
        "guests bigint, nights bigint, channel string, adr_eur double, "
        "total_revenue_eur double, status string"
    ),
    "control_endpoints": (
        "hotel_id string, endpoint_url string, auth_method string, params_json string, "
        "active boolean"
    ),
    "destinations_geo": (
        "destination string, country_iso2 string, country_iso3 string, "
        "country_name string, lat double, lon double"
    ),
    "landed_payloads": "file_path string, body string, landed_ts timestamp",
    "api_responses": (
        "endpoint_url string, request_date string, attempt bigint, http_status bigint, "
        "body string, latency_ms bigint"
    ),
}

# How each snapshot is clustered when stored.
SOURCE_CLUSTERING: dict[str, list[str]] = {
    "hotels": ["hotel_id"],
    "reservations": ["hotel_id", "check_in"],
    "control_endpoints": ["hotel_id"],
    "destinations_geo": [],
}


def schema_of(name: str) -> T.StructType:
    return T.StructType.fromDDL(SOURCE_SCHEMAS[name])


class SourceTables:
    """The source snapshots stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schema_of(name)).parquet(self.path(name))

    def __getattr__(self, name: str):
        if name in SOURCE_SCHEMAS:
            return lambda: self.read(name)
        raise AttributeError(name)


def clustered(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort rows on ``keys`` so files hold disjoint key ranges."""
    if not keys:
        return df
    cols = [F.col(k) for k in keys]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)


def write_table(df: DataFrame, path: str, cluster_by: list[str] | None = None,
                partition_by: list[str] | None = None, mode: str = "overwrite",
                comment: str | None = None, properties: dict[str, str] | None = None,
                partitions: int | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing rows and schema by default.

    ``cluster_by`` lays rows out by key range; ``partition_by`` writes
    ``key=value`` folders. The comment and properties are stored in a
    ``_table.json`` file beside the data (Spark ignores files starting with
    an underscore) and can be read back with :func:`table_metadata`.
    """
    out = clustered(df, cluster_by or [], partitions)
    writer = out.write.mode(mode).format("parquet")
    if partition_by:
        # The whole table is replaced, also where the session keeps partitions that are not written.
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    writer.save(path)
    if comment is not None or properties:
        _write_metadata(df.sparkSession, path, {
            "comment": comment, "properties": properties or {},
            "cluster_by": cluster_by or [], "partition_by": partition_by or [],
        })
    return path


def _write_metadata(spark: SparkSession, path: str, meta: dict) -> None:
    text = json.dumps(meta, sort_keys=True)
    (literal_frame(spark, [(text,)], "value string").coalesce(1)
     .write.mode("overwrite").text(f"{path}/_table.json"))


def table_metadata(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(f"{path}/_table.json").collect()
    return json.loads(rows[0][0]) if rows else {}


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_view(spark: SparkSession, name: str, path: str, comment: str | None = None,
                  properties: dict[str, str] | None = None) -> None:
    """Name a stored Parquet table in the session catalog; an earlier name moves over at once."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} "
              + (f"COMMENT {_text(comment)} " if comment else "")
              + (f"TBLPROPERTIES ({', '.join(f'{_text(k)} = {_text(v)}' for k, v in sorted(properties.items()))}) "
                 if properties else "")
              + f"AS SELECT * FROM parquet.`{path}`")


def register_batches(spark: SparkSession, name: str, path: str, stored: T.StructType, typed: T.StructType,
                     partition_by: list[str]) -> None:
    """Name a table that is stored in folders per batch, with the columns of ``typed``.

    The files are in the catalog as ``<name>_files``, with the columns ``stored``.
    """
    files = f"{name}_files"
    spark.sql(f"DROP TABLE IF EXISTS {files}")  # forgets the name; the files stay
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.fields)
    spark.sql(f"CREATE TABLE {files} ({columns}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) LOCATION {_text(path)}")
    spark.sql(f"MSCK REPAIR TABLE {files}")
    values = ", ".join(f"try_cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in typed.fields)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {values} FROM {files}")


def row_count_frame(spark: SparkSession, counts: list[tuple[str, DataFrame]],
                    label: str = "table_name") -> DataFrame:
    """One row per named frame with its row count, computed as one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias(label), F.col("row_count")) for name, df in counts]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def literal_frame(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A small DataFrame of literal rows built in the JVM (no Python worker)."""
    schema = T.StructType.fromDDL(ddl)
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
