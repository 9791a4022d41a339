"""Declared schemas of the raw, landing, ledger and seed tables.

Every table is written by name against these schemas; nothing relies on
schema inference (an all-NULL column such as the deprecated ``tz`` would
otherwise lose its type).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 feed columns of the raw history table, in table order, with types.
RAW_FEED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()), ("mag", T.DoubleType()), ("place", T.StringType()),
    ("time", T.LongType()), ("updated", T.LongType()), ("tz", T.IntegerType()),
    ("url", T.StringType()), ("detail", T.StringType()), ("felt", T.IntegerType()),
    ("cdi", T.DoubleType()), ("mmi", T.DoubleType()), ("alert", T.StringType()),
    ("status", T.StringType()), ("tsunami", T.IntegerType()), ("sig", T.IntegerType()),
    ("net", T.StringType()), ("code", T.StringType()), ("ids", T.StringType()),
    ("sources", T.StringType()), ("types", T.StringType()), ("nst", T.IntegerType()),
    ("dmin", T.DoubleType()), ("rms", T.DoubleType()), ("gap", T.DoubleType()),
    ("magtype", T.StringType()), ("type", T.StringType()), ("title", T.StringType()),
    ("longitude", T.DoubleType()), ("latitude", T.DoubleType()), ("depth", T.DoubleType()),
]
RAW_FEED_NAMES = [name for name, _ in RAW_FEED_COLUMNS]

RAW_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in RAW_FEED_COLUMNS]
    + [T.StructField("dwh_create_timestamp", T.TimestampType())]
)
RAW_NAMES = RAW_SCHEMA.fieldNames()

# Text length limits of the raw table, in characters (Unicode code points).
RAW_LENGTH_LIMITS: dict[str, int] = {
    "id": 50, "place": 256, "url": 512, "detail": 512, "alert": 10, "status": 20,
    "net": 10, "code": 50, "ids": 256, "sources": 256, "types": 512, "magtype": 10,
    "type": 20, "title": 256,
}

LEDGER_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("last_query_time", T.TimestampNTZType()),
    T.StructField("last_updated_time", T.TimestampNTZType()),
    T.StructField("new_rows_ingested", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])
LEDGER_NAMES = LEDGER_SCHEMA.fieldNames()

SEED_SCHEMA = T.StructType([
    T.StructField("magnitude_type_code", T.StringType()),
    T.StructField("magnitude_type_desc", T.StringType()),
])

FEED_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("query_starttime", T.StringType()),
    T.StructField("min_magnitude", T.DoubleType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])


# Properties of a feature that the raw table keeps, as the feed names them.
PROPERTY_NAMES = ["magType" if n == "magtype" else n for n in RAW_FEED_NAMES
                  if n not in ("id", "longitude", "latitude", "depth")]


def feature_type() -> str:
    """What is read of a feature, every scalar as text: ``5.5`` and ``"5.5"`` both come as ``5.5``."""
    properties = ",".join(f"{p}:string" for p in PROPERTY_NAMES)
    return f"struct<id:string,properties:struct<{properties}>,geometry:struct<coordinates:array<string>>>"
