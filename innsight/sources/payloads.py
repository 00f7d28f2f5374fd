"""Typing JSON payloads with Spark's VARIANT type.

Each body is parsed once with ``try_parse_json``; bodies that are not one
JSON object (truncated, empty, arrays, scalars) are set aside. Field types are
inferred from the data with the usual JSON rules:

* ``bigint``  - every non-null value is a number without decimal point or exponent;
* ``double``  - all non-null values are numbers and some have one;
* ``boolean`` - all non-null values are true or false;
* ``string``  - anything else, including never-set fields and mixed kinds.

Inference is one distributed aggregation over ``variant_explode`` of the
bodies: per field, a count of each value kind. Only the resulting field list
(one row per distinct top-level key) reaches the driver, to build the schema.
Columns are ordered by where a field sits in the payload (its latest position
across files), then by name, so fields appended by newer payloads come last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VARIANT = "_payload"

_KIND = """
CASE
  WHEN type = 'VOID' THEN 'null'
  WHEN type IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN 'integer'
  WHEN type = 'DOUBLE' OR type = 'FLOAT' OR type LIKE 'DECIMAL%' THEN 'decimal'
  WHEN type = 'BOOLEAN' THEN 'boolean'
  ELSE 'other'
END"""


def with_parsed(landing: DataFrame) -> DataFrame:
    """Add the parsed body as a VARIANT column and whether it is a JSON object.

    A frame that already carries them is returned as it is, so a caller can
    parse once, persist, and hand the result to every function here.
    """
    if VARIANT in landing.columns and "_is_object" in landing.columns:
        return landing
    # The first character of valid JSON tells its kind.
    opens = F.ltrim("body", F.lit(" \t\r\n")).startswith("{")
    return (landing.withColumn(VARIANT, F.try_parse_json("body"))
            .withColumn("_is_object", F.coalesce(F.col(VARIANT).isNotNull() & opens, F.lit(False))))


def objects(landing: DataFrame) -> DataFrame:
    """Only the files whose body is one JSON object, with the parsed VARIANT."""
    return with_parsed(landing).where(F.col("_is_object")).drop("_is_object")


def unparseable(landing: DataFrame) -> DataFrame:
    """Files whose body is not one JSON object."""
    return with_parsed(landing).where(~F.col("_is_object")).drop("_is_object", VARIANT)


def field_stats(landing: DataFrame) -> DataFrame:
    """Per top-level field: type, files with it, non-null files, first landing.

    Columns: field, spark_type, files_with_field, non_null_files,
    first_landed_ts, position.
    """
    parsed = objects(landing)
    spark = landing.sparkSession
    exploded = (parsed.select("landed_ts", VARIANT)
                .lateralJoin(spark.tvf.variant_explode(F.col(VARIANT).outer()))
                .select("landed_ts", "key", "value"))
    # A column of its own, so that a value's type is worked out once.
    types = exploded.select("key", "landed_ts", F.schema_of_variant("value").alias("type"))
    kinds = types.select("key", "landed_ts", F.expr(_KIND).alias("kind"))
    stats = kinds.groupBy(F.col("key").alias("field")).agg(
        F.count(F.lit(1)).alias("files_with_field"),
        F.count_if(F.col("kind") != "null").alias("non_null_files"),
        F.min("landed_ts").alias("first_landed_ts"),
        F.count_if(F.col("kind") == "integer").alias("_n_int"),
        F.count_if(F.col("kind") == "decimal").alias("_n_dec"),
        F.count_if(F.col("kind") == "boolean").alias("_n_bool"),
        F.count_if(F.col("kind") == "other").alias("_n_other"),
    )
    spark_type = (
        F.when(F.col("_n_other") > 0, "string")
        .when((F.col("_n_bool") > 0) & ((F.col("_n_int") + F.col("_n_dec")) > 0), "string")
        .when(F.col("_n_dec") > 0, "double")
        .when(F.col("_n_int") > 0, "bigint")
        .when(F.col("_n_bool") > 0, "boolean")
        .otherwise("string"))
    # Position of each key within its file, from the raw text (VARIANT objects
    # keep keys sorted, the text keeps the payload's own order).
    positions = (parsed.select(F.posexplode(F.json_object_keys("body")).alias("pos", "field"))
                 .groupBy("field").agg(F.max("pos").alias("position")))
    return (stats.join(positions, "field", "left")
            .select("field", spark_type.alias("spark_type"),
                    F.col("files_with_field").cast("bigint"),
                    F.col("non_null_files").cast("bigint"),
                    "first_landed_ts", "position"))


def schema_from_stats(stats: DataFrame, unset: T.DataType = T.StringType()) -> T.StructType:
    """The payload schema from :func:`field_stats`, in payload order.

    Fields that are null in every file get the type ``unset``.
    """
    rows = stats.select("field", "spark_type", "position", "non_null_files").collect()
    rows = sorted(rows, key=lambda r: (r["position"] if r["position"] is not None else 1 << 30,
                                       r["field"]))
    return T.StructType([T.StructField(r["field"], T._parse_datatype_string(r["spark_type"]) if r["non_null_files"] else unset)
                         for r in rows])


def infer_schema(landing: DataFrame, unset: T.DataType = T.StringType()) -> T.StructType:
    return schema_from_stats(field_stats(landing), unset)


def _wider(known: T.DataType, seen: T.DataType) -> T.DataType:
    """The narrowest type that holds the values of both."""
    if known == seen or isinstance(seen, T.NullType):
        return known
    if isinstance(known, T.NullType):
        return seen
    numbers = (T.LongType, T.DoubleType)
    return T.DoubleType() if isinstance(known, numbers) and isinstance(seen, numbers) else T.StringType()


def widen_schema(known: T.StructType | None, seen: T.StructType) -> T.StructType:
    """``known`` with types widened to hold ``seen``, plus the fields it lacks.

    A field of type void has only been null so far and takes any type.
    """
    if known is None:
        return seen
    types = {f.name: f.dataType for f in seen.fields}
    names = {f.name for f in known.fields}
    return T.StructType([T.StructField(f.name, _wider(f.dataType, types.get(f.name, f.dataType))) for f in known.fields]
                        + [f for f in seen.fields if f.name not in names])


def without_void(schema: T.StructType) -> T.StructType:
    """``schema`` with text in place of void, for reading."""
    return T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.NullType) else f.dataType)
                         for f in schema.fields])


def _json_path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def typed_fields(schema: T.StructType) -> list:
    """Columns extracting each schema field from the parsed VARIANT."""
    return [F.try_variant_get(F.col(VARIANT), _json_path(f.name), f.dataType.simpleString())
            .alias(f.name) for f in schema.fields]


def typed_payloads(landing: DataFrame, schema: T.StructType,
                   keep: list[str] | None = None) -> DataFrame:
    """One typed row per JSON-object file; ``keep`` carries landing columns along."""
    keep = keep or []
    return objects(landing).select(*typed_fields(schema), *[F.col(k) for k in keep])
