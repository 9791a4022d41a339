"""The warehouse's declared data checks and the check queries built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.functions.codes import ALERT_LEVELS, MAGNITUDE_BAND_LABELS
from seisflow.operators.quality import Suite, check_relationships, run_checks

REVIEW_STATUSES = ["automatic", "reviewed"]
TSUNAMI_VALUES = [0, 1]

# Required columns of the event staging model.
STG_EVENT_REQUIRED = ["event_id", "unix_timestamp", "event_url", "detail_url", "latitude", "longitude",
                      "depth_in_km", "magnitude", "location", "type", "magtype", "tsunami"]

# Physically allowed ranges of the event staging model, bounds inclusive.
COORDINATE_RANGES = [("latitude", -90.0, 90.0), ("longitude", -180.0, 180.0), ("magnitude", -2.0, 10.0)]

MIN_MAGNITUDE = 5.0

FACT_RELATIONSHIPS = [
    ("date_key", "dim_date", "date_key"),
    ("event_class_key", "dim_event_classification", "event_class_key"),
    ("alert_status_key", "dim_alert_status", "alert_status_key"),
    ("location_key", "dim_location", "location_key"),
]


def check_not_null_staging(stg_event: DataFrame) -> DataFrame:
    """NULL count of every required column of event staging, in one aggregate."""
    wide = stg_event.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in STG_EVENT_REQUIRED])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("failures"))
                                  for c in STG_EVENT_REQUIRED]))
    return wide.select(stacked.alias("s")).select("s.column_name", "s.failures")


def check_unique_event_ids(stg_event: DataFrame) -> DataFrame:
    """Event ids occurring more than once, with their row counts."""
    return (stg_event.where(F.col("event_id").isNotNull()).groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") >= 2))


def check_accepted_values(stg_alert: DataFrame, stg_event: DataFrame) -> DataFrame:
    """Values outside the documented sets in staging, with counts."""
    specs = [("stg_alert_status", stg_alert, "alert", ALERT_LEVELS),
             ("stg_alert_status", stg_alert, "status", REVIEW_STATUSES),
             ("stg_alert_status", stg_alert, "tsunami", TSUNAMI_VALUES),
             ("stg_seismic_event", stg_event, "alert", ALERT_LEVELS),
             ("stg_seismic_event", stg_event, "tsunami", TSUNAMI_VALUES)]
    parts = []
    # Each staging model is scanned once: its checked columns are unpivoted and grouped together.
    for model in ("stg_alert_status", "stg_seismic_event"):
        mine = [(df, col, values) for m, df, col, values in specs if m == model]
        df = mine[0][0]
        findings = F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value"),
                     (F.col(col).isNotNull() & ~F.col(col).isin(values)).alias("bad"))
            for _, col, values in mine])
        exploded = df.select(F.explode(F.filter(findings, lambda x: x["bad"])).alias("f"))
        parts.append(exploded.groupBy(F.lit(model).alias("model"), F.col("f.column_name").alias("column_name"),
                                      F.col("f.value").alias("value"))
                     .agg(F.count(F.lit(1)).alias("rows")))
    return parts[0].unionByName(parts[1])


def check_coordinate_ranges(stg_event: DataFrame) -> DataFrame:
    """One row per (row, column) outside the allowed ranges; NULL passes."""
    findings = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"),
                 (~F.col(c).between(lo, hi)).alias("bad"))
        for c, lo, hi in COORDINATE_RANGES])
    return (stg_event.select("event_id", F.explode(F.filter(findings, lambda x: F.coalesce(x["bad"], F.lit(False))))
                             .alias("f"))
            .select("event_id", "f.column_name", "f.value"))


def check_fact_relationships(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows per foreign key whose non-NULL key has no dimension row (0 included)."""
    parts = []
    for col, dim_name, field_name in FACT_RELATIONSHIPS:
        orphans = check_relationships(fact.select(col), col, dims[dim_name], field_name)
        parts.append(orphans.agg(F.count(F.lit(1)).cast("long").alias("failures"))
                     .select(F.lit(col).alias("column_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_min_magnitude(fact: DataFrame, floor: float = MIN_MAGNITUDE) -> DataFrame:
    """Facts whose magnitude is below the floor; exactly the floor and NULL pass."""
    return fact.where(F.col("magnitude") < floor).select("event_key", "event_id", "magnitude")


def check_country_not_in_region(dim_location: DataFrame) -> DataFrame:
    """Locations whose region still contains their country (case-sensitive)."""
    return (dim_location.where(F.contains(F.col("region"), F.col("country")))
            .select("location_key", "location", "region", "country"))


def declared_suite(seed: DataFrame | None, staging: dict[str, DataFrame] | None,
                   marts: dict[str, DataFrame] | None) -> Suite:
    """Every declared check over the layers given (seed, staging, marts; None skips a layer)."""
    models = {**({"magnitude_methods": seed} if seed is not None else {}), **(staging or {}), **(marts or {})}
    s = Suite(models=models)
    if seed is not None:
        s.not_null("magnitude_methods", "magnitude_type_code", "magnitude_type_desc")
    if staging is not None:
        _staging_checks(s)
    if marts is not None:
        _mart_checks(s, marts)
    return s


def _staging_checks(s: Suite) -> None:
    s.not_null("stg_event_classification", "type", "magtype", "mag", "time")
    s.not_null("stg_location", "place", "latitude", "longitude", "time")
    s.not_null("stg_alert_status", "status", "tsunami", "time")
    s.accepted_values("stg_alert_status", "alert", ALERT_LEVELS)
    s.accepted_values("stg_alert_status", "status", REVIEW_STATUSES)
    s.accepted_values("stg_alert_status", "tsunami", TSUNAMI_VALUES)
    s.not_null("stg_seismic_event", *STG_EVENT_REQUIRED)
    s.unique("stg_seismic_event", "event_id")
    s.accepted_values("stg_seismic_event", "alert", ALERT_LEVELS)
    s.accepted_values("stg_seismic_event", "tsunami", TSUNAMI_VALUES)
    for col, lo, hi in COORDINATE_RANGES:
        s.accepted_range("stg_seismic_event", col, lo, hi)


def _mart_checks(s: Suite, marts: dict[str, DataFrame]) -> None:
    s.not_null("dim_date", *marts["dim_date"].columns)
    s.unique("dim_date", "date_key")

    s.not_null("dim_event_classification", "event_class_key", "event_type", "magnitude_type_code",
               "row_effective_date", "row_expiry_date", "dwh_create_timestamp")
    s.unique("dim_event_classification", "event_class_key")
    s.accepted_values("dim_event_classification", "magnitude_band", MAGNITUDE_BAND_LABELS)

    s.not_null("dim_alert_status", "alert_status_key", "row_effective_date", "row_expiry_date",
               "dwh_create_timestamp")
    s.unique("dim_alert_status", "alert_status_key")
    for flag in ("reviewed_by_human_flag", "tsunami_flag", "felt_by_human_flag"):
        s.accepted_values("dim_alert_status", flag, ["Y", "N"])

    s.not_null("dim_location", "location_key", "location", "row_effective_date", "row_expiry_date")
    s.unique("dim_location", "location_key")
    s.accepted_values("dim_location", "lat_hemisphere", ["N", "S"])
    s.accepted_values("dim_location", "lon_hemisphere", ["E", "W"])
    s.table_check("dim_location", "country_not_in_region", "region",
                  check_country_not_in_region(marts["dim_location"]))

    fact = marts["fact_seismic_event"]
    s.not_null("fact_seismic_event", "event_key", "event_id", "date_key", "location_key", "event_class_key",
               "alert_status_key", "event_timestamp", "row_effective_date", "row_expiry_date",
               "dwh_create_timestamp")
    s.unique("fact_seismic_event", "event_key")
    for col, dim_name, field_name in FACT_RELATIONSHIPS:
        s.table_check("fact_seismic_event", "relationships", col,
                      check_relationships(fact.select(col), col, marts[dim_name], field_name))
    s.table_check("fact_seismic_event", "min_magnitude", "magnitude", check_min_magnitude(fact))


def presentation_suite(views: dict[str, DataFrame]) -> Suite:
    """The checks declared for the presentation views."""
    s = Suite(models=views)
    s.not_null("dim_date_view", *views["dim_date_view"].columns)
    s.not_null("dim_event_classification_view", "event_class_key", "event_type", "magnitude_type_code")
    s.not_null("dim_location_view", "location_key", "location")
    s.not_null("dim_alert_status_view", "alert_status_key")
    s.not_null("fact_seismic_event_view", "event_key", "event_id", "date_key", "location_key", "event_class_key",
               "alert_status_key", "event_timestamp")
    for view, key in [("dim_date_view", "date_key"), ("dim_event_classification_view", "event_class_key"),
                      ("dim_location_view", "location_key"), ("dim_alert_status_view", "alert_status_key"),
                      ("fact_seismic_event_view", "event_key")]:
        s.unique(view, key)
    s.accepted_values("dim_event_classification_view", "magnitude_band", MAGNITUDE_BAND_LABELS)
    s.accepted_values("dim_location_view", "lat_hemisphere", ["N", "S"])
    s.accepted_values("dim_location_view", "lon_hemisphere", ["E", "W"])
    for flag in ("reviewed_by_human_flag", "tsunami_flag", "felt_by_human_flag"):
        s.accepted_values("dim_alert_status_view", flag, ["Y", "N"])
    return s


LAYER_OF_MODEL = {
    "magnitude_methods": "seed",
    "stg_event_classification": "staging", "stg_location": "staging", "stg_alert_status": "staging",
    "stg_seismic_event": "staging",
    "dim_date": "marts", "dim_event_classification": "marts", "dim_alert_status": "marts",
    "dim_location": "marts", "fact_seismic_event": "marts",
}


def run_quality_checks(spark: SparkSession, seed: DataFrame, staging: dict[str, DataFrame],
                       marts: dict[str, DataFrame]) -> DataFrame:
    """Failures and pass or fail for every declared check."""
    return run_checks(spark, declared_suite(seed, staging, marts))


# DuckDB statements over a ``quake_history`` view, used by the tests as independent oracles.
CHECK_UNIQUE_EVENT_IDS_SQL = """
SELECT id AS event_id, count(*) AS occurrences
FROM quake_history WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

CHECK_NOT_NULL_STAGING_SQL = """
SELECT * FROM (
  SELECT 'event_id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM quake_history UNION ALL
  SELECT 'unix_timestamp', count(*) FILTER (WHERE time IS NULL) FROM quake_history UNION ALL
  SELECT 'event_url', count(*) FILTER (WHERE url IS NULL) FROM quake_history UNION ALL
  SELECT 'detail_url', count(*) FILTER (WHERE detail IS NULL) FROM quake_history UNION ALL
  SELECT 'latitude', count(*) FILTER (WHERE latitude IS NULL) FROM quake_history UNION ALL
  SELECT 'longitude', count(*) FILTER (WHERE longitude IS NULL) FROM quake_history UNION ALL
  SELECT 'depth_in_km', count(*) FILTER (WHERE depth IS NULL) FROM quake_history UNION ALL
  SELECT 'magnitude', count(*) FILTER (WHERE mag IS NULL) FROM quake_history UNION ALL
  SELECT 'location', count(*) FILTER (WHERE place IS NULL) FROM quake_history UNION ALL
  SELECT 'type', count(*) FILTER (WHERE type IS NULL) FROM quake_history UNION ALL
  SELECT 'magtype', count(*) FILTER (WHERE magtype IS NULL) FROM quake_history UNION ALL
  SELECT 'tsunami', count(*) FILTER (WHERE tsunami IS NULL) FROM quake_history)
"""

CHECK_COORDINATE_RANGES_SQL = """
SELECT id AS event_id, 'latitude' AS column_name, latitude AS value FROM quake_history
 WHERE latitude NOT BETWEEN -90 AND 90
UNION ALL
SELECT id, 'longitude', longitude FROM quake_history WHERE longitude NOT BETWEEN -180 AND 180
UNION ALL
SELECT id, 'magnitude', mag FROM quake_history WHERE mag NOT BETWEEN -2 AND 10
"""


def _mart_check_sql(select: str) -> str:
    from seisflow.plans.extract import GAZETTEER_CTES
    from seisflow.plans.marts import ALERT_DIM_CTE, CLASS_DIM_CTE, FACT_CTE, LOCATION_DIM_CTE
    return "WITH " + ",".join([GAZETTEER_CTES, LOCATION_DIM_CTE, ALERT_DIM_CTE, CLASS_DIM_CTE, FACT_CTE]) \
        + "\n" + select


CHECK_MIN_MAGNITUDE_SQL = _mart_check_sql(
    "SELECT event_key, event_id, magnitude FROM fact_rows WHERE magnitude < 5")
CHECK_COUNTRY_NOT_IN_REGION_SQL = _mart_check_sql(
    "SELECT location_key, location, region, country FROM location_dim WHERE contains(region, country)")
CHECK_FACT_RELATIONSHIPS_SQL = _mart_check_sql("""
SELECT 'date_key' AS column_name, count(*) FILTER (
         WHERE date_key IS NOT NULL AND (date_key < DATE '2015-01-01' OR date_key >= DATE '2036-01-01')) AS failures
FROM fact_rows
UNION ALL SELECT 'event_class_key', count(*) FROM fact_rows
  WHERE event_class_key IS NOT NULL AND event_class_key NOT IN (SELECT event_class_key FROM class_dim)
UNION ALL SELECT 'alert_status_key', count(*) FROM fact_rows
  WHERE alert_status_key IS NOT NULL AND alert_status_key NOT IN (SELECT alert_status_key FROM alert_dim)
UNION ALL SELECT 'location_key', count(*) FROM fact_rows
  WHERE location_key IS NOT NULL AND location_key NOT IN (SELECT location_key FROM location_dim)""")
CHECK_ACCEPTED_VALUES_SQL = """
SELECT model, column_name, value, count(*) AS rows FROM (
  SELECT 'stg_alert_status' AS model, 'alert' AS column_name, alert AS value FROM quake_history
   WHERE alert NOT IN ('green', 'yellow', 'orange', 'red')
  UNION ALL SELECT 'stg_alert_status', 'status', status FROM quake_history
   WHERE status NOT IN ('automatic', 'reviewed')
  UNION ALL SELECT 'stg_alert_status', 'tsunami', CAST(tsunami AS VARCHAR) FROM quake_history
   WHERE tsunami NOT IN (0, 1)
  UNION ALL SELECT 'stg_seismic_event', 'alert', alert FROM quake_history
   WHERE alert NOT IN ('green', 'yellow', 'orange', 'red')
  UNION ALL SELECT 'stg_seismic_event', 'tsunami', CAST(tsunami AS VARCHAR) FROM quake_history
   WHERE tsunami NOT IN (0, 1))
GROUP BY ALL
"""
