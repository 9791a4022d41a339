"""Star-schema marts: four dimensions and the event fact.

Every model keeps only the latest version of its key (type-1
dimensions).  Latest rows are chosen with aggregates
(``operators.latest.current_rows``), so the hot keys of the feed -- a
handful of alert combinations hold every row, one place holds a tenth --
are reduced map-side before any shuffle.  The fact never reads a
dimension: it recomputes each foreign key by hashing the same attributes,
so the five marts build independently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.functions.codes import (
    alert_rank, hemisphere, magnitude_band, normalize_code, review_flag, yes_no_flag,
)
from seisflow.functions.keys import surrogate_key
from seisflow.functions.place import clean_region, null_if_token, parse_direction, parse_distance
from seisflow.functions.time import (
    calendar_names, calendar_parts, epoch_ms_to_timestamp, expiry_sentinel,
    format_time,
)
from seisflow.operators.joins import enrich_distinct, lookup_join
from seisflow.operators.latest import current_rows, current_rows_by_id, newest_only
from seisflow.plans.extract import extract_place_gazetteer
from seisflow.sources.calendar import date_spine

CALENDAR_START = "2015-01-01"
CALENDAR_END = "2036-01-01"          # exclusive

# Stands for a missing event time, before any other (epoch ms).
NO_TIME = -(1 << 60)

AUDIT_COLUMNS = ["row_effective_date", "row_expiry_date", "dwh_create_timestamp"]


def build_timestamp(run_ts: dt.datetime | None = None):
    """The build's UTC wall-clock instant as a ``timestamp_ntz`` literal."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")


def _audit(df: DataFrame, effective, run_ts) -> DataFrame:
    return (df.withColumn("row_effective_date", effective)
            .withColumn("row_expiry_date", expiry_sentinel())
            .withColumn("dwh_create_timestamp", build_timestamp(run_ts)))


# ---- shared key expressions (dimension and fact hash the same attributes) ----

def event_class_parts(type_col="type", magtype_col="magtype", mag_col="mag"):
    return (normalize_code(type_col), normalize_code(magtype_col, "upper"), magnitude_band(mag_col))


def alert_status_parts(alert_col="alert", tsunami_col="tsunami", felt_col="felt"):
    return (F.col(alert_col), yes_no_flag(F.col(tsunami_col) == 1), yes_no_flag(F.col(felt_col) > 0))


# ---- dimensions ----

def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
             run_ts: dt.datetime | None = None) -> DataFrame:
    """Calendar dimension, one row per day from ``start`` to ``end`` (exclusive)."""
    d = F.col("date_key")
    parts = calendar_parts(d)
    names = calendar_names(d)
    return date_spine(spark, start, end).select(
        d,
        parts["day_of_month"].alias("day_of_month"),
        names["day_name"].alias("day_name"),
        parts["day_of_week_iso"].alias("day_of_week_iso"),
        parts["is_weekend"].alias("is_weekend"),
        parts["iso_week"].alias("iso_week"),
        parts["month_number"].alias("month_number"),
        names["month_name"].alias("month_name"),
        parts["quarter"].alias("quarter"),
        parts["year"].alias("year"),
        format_time(d, "yyyy-MM").alias("year_month"),
        build_timestamp(run_ts).alias("dwh_create_timestamp"),
    )


def dim_event_classification(stg: DataFrame, seed: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One current row per (event type, magnitude method, magnitude band).

    The method's description comes from the seed row whose trimmed,
    upper-cased code matches (the smallest description if several do).
    """
    event_type, code, band = event_class_parts()
    grouped = (stg.select(event_type.alias("event_type"), code.alias("magnitude_type_code"),
                          band.alias("magnitude_band"), "time")
               .groupBy("event_type", "magnitude_type_code", "magnitude_band")
               .agg(F.max("time").alias("_time")))
    described = lookup_join(grouped, seed, F.col("magnitude_type_code"),
                            F.upper(F.trim(F.col("magnitude_type_code"))), ["magnitude_type_desc"])
    out = described.select(
        surrogate_key("event_type", "magnitude_type_code", "magnitude_band").alias("event_class_key"),
        "event_type", "magnitude_type_code", "magnitude_type_desc", "magnitude_band", "_time")
    return _audit(out, epoch_ms_to_timestamp("_time"), run_ts).drop("_time")


def review_rank(status: str) -> Column:
    """Order of review flags among rows of one time: Y, then N, then NULL."""
    flag = review_flag(status)
    return F.when(flag == "Y", 2).when(flag == "N", 1).otherwise(0)


def dim_alert_status(stg: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One current row per (alert level as stored, tsunami flag, felt flag).

    The review flag comes from the group's latest row: greatest non-NULL
    time, ties preferring Y, then N, then NULL.
    """
    level, tsunami_flag, felt_flag = alert_status_parts()
    keys = ["pager_alert_level", "tsunami_flag", "felt_by_human_flag"]
    # Time and flag in one number, so that tasks keep a running maximum per key and sort nothing.
    newest = F.max(F.coalesce(F.col("time"), F.lit(NO_TIME)) * 4 + review_rank("status"))
    rank = F.pmod("newest", F.lit(4))
    latest = (stg.groupBy(level.alias(keys[0]), tsunami_flag.alias(keys[1]), felt_flag.alias(keys[2]))
              .agg(newest.alias("newest")).select(
                  *keys, F.nullif(F.expr("(newest - pmod(newest, 4)) div 4"), F.lit(NO_TIME)).alias("time"),
                  F.when(rank == 2, "Y").when(rank == 1, "N").alias("reviewed_by_human_flag")))
    out = latest.select(
        surrogate_key(*keys).alias("alert_status_key"), "pager_alert_level",
        alert_rank("pager_alert_level").alias("pager_alert_rank"), "reviewed_by_human_flag",
        "tsunami_flag", "felt_by_human_flag", "time")
    return _audit(out, epoch_ms_to_timestamp("time"), run_ts).drop("time")


def location_latest(stg: DataFrame) -> DataFrame:
    """Latest row per place text: greatest non-NULL time, then latitude, then longitude."""
    return current_rows(newest_only(stg, "place", "time"), ["place"],
                        [F.col("time"), F.col("latitude"), F.col("longitude")], ["time", "latitude", "longitude"])


def dim_location(stg: DataFrame, countries: DataFrame, run_ts: dt.datetime | None = None,
                 extractor=None) -> DataFrame:
    """One current row per place text, with region, country and hemispheres.

    ``extractor`` maps a DataFrame of distinct ``place`` values to
    ``place, region, country``; by default the gazetteer rule.  It runs
    once per distinct place, after the latest rows are chosen.
    """
    latest = location_latest(stg)
    if extractor is None:
        extracted = extract_place_gazetteer(latest, countries)
    else:
        def answers(places: DataFrame) -> DataFrame:
            country = null_if_token("country")
            return extractor(places.where(F.col("place").isNotNull())).select(
                "place", clean_region("region", "country").alias("region"), country.alias("country"))
        extracted = enrich_distinct(latest, "place", answers)
    out = extracted.select(
        surrogate_key("place").alias("location_key"), F.col("place").alias("location"),
        "region", "country",
        hemisphere("latitude", "N", "S").alias("lat_hemisphere"),
        hemisphere("longitude", "E", "W").alias("lon_hemisphere"), "time")
    return _audit(out, epoch_ms_to_timestamp("time"), run_ts).drop("time")


# ---- fact ----

def fact_latest(stg: DataFrame) -> DataFrame:
    """Latest staged row per event id: greatest non-NULL time, then greatest updated.

    ``stg`` is the event staging model plus the raw ``updated`` column.
    """
    payload = [c for c in stg.columns if c != "event_id"]
    return current_rows_by_id(stg, "event_id", [F.col("unix_timestamp"), F.col("updated")], payload)


def fact_columns() -> list[Column]:
    """Keys and measures of the fact, from the event staging columns."""
    event_type, code, band = event_class_parts("type", "magtype", "magnitude")
    level, tsunami_flag, felt_flag = alert_status_parts("alert", "tsunami", "felt")
    ts = epoch_ms_to_timestamp("unix_timestamp")
    return [F.col(c) if isinstance(c, str) else c for c in (
        surrogate_key("event_id").alias("event_key"),
        "event_id",
        ts.cast("date").alias("date_key"),
        surrogate_key("location").alias("location_key"),
        surrogate_key(event_type, code, band).alias("event_class_key"),
        surrogate_key(level, tsunami_flag, felt_flag).alias("alert_status_key"),
        ts.alias("event_timestamp"),
        "event_url", "detail_url", "latitude", "longitude", "depth_in_km", "magnitude",
        parse_direction("location").alias("direction_from_place"),
        parse_distance("location").alias("distance_from_place_km"),
        F.col("felt").alias("felt_count"), F.col("cdi").alias("cdi_max"), F.col("mmi").alias("mmi_max"),
        "significance", "num_stations", "dmin_deg", "rms_sec", "azimuthal_gap_deg",
    )]


def fact_seismic_event(stg: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One current row per event id with four dimension keys and measures."""
    return fact_of_latest(fact_latest(stg), run_ts)


def fact_of_latest(latest: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """The fact from staged rows of which each event has one."""
    return _audit(latest.select(*fact_columns()), F.col("event_timestamp"), run_ts)


def fact_input(raw: DataFrame) -> DataFrame:
    """Event staging columns plus ``updated``, the fact's second ordering column."""
    from seisflow.plans.staging import SEISMIC_EVENT_COLUMNS
    return raw.select(*[F.col(s).alias(d) for s, d in SEISMIC_EVENT_COLUMNS], "updated")


# Stored layout of the fact: one folder per event month, so date-range reads prune whole folders.
FACT_PARTITION_COLUMN = "event_month"


def write_fact(fact: DataFrame, path: str) -> None:
    """Fully rebuild the stored fact, partitioned by event month (NULL dates in their own folder).

    Adaptive execution gives a month with many events to several tasks.
    """
    (fact.withColumn(FACT_PARTITION_COLUMN, F.date_format("date_key", "yyyy-MM"))
     .hint("rebalance", F.col(FACT_PARTITION_COLUMN))
     .write.mode("overwrite").partitionBy(FACT_PARTITION_COLUMN).parquet(path))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.parquet(path)
    return stored.select(*[c for c in stored.columns if c != FACT_PARTITION_COLUMN])


def build_marts(spark: SparkSession, raw: DataFrame, seed: DataFrame, countries: DataFrame,
                run_ts: dt.datetime | None = None, extractor=None) -> dict[str, DataFrame]:
    """The five marts over one raw history, sharing one build timestamp."""
    from seisflow.plans.staging import stg_alert_status, stg_event_classification, stg_location
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    return {
        "dim_date": dim_date(spark, run_ts=run_ts),
        "dim_event_classification": dim_event_classification(stg_event_classification(raw), seed, run_ts),
        "dim_alert_status": dim_alert_status(stg_alert_status(raw), run_ts),
        "dim_location": dim_location(stg_location(raw), countries, run_ts, extractor),
        "fact_seismic_event": fact_seismic_event(fact_input(raw), run_ts),
    }


__all__ = [
    "AUDIT_COLUMNS", "CALENDAR_END", "CALENDAR_START", "build_marts", "build_timestamp", "dim_alert_status",
    "dim_date", "dim_event_classification", "dim_location", "fact_input",
    "fact_seismic_event",
]


# DuckDB statements of presentation rows over views named after the input tables, used by the
# tests as independent oracles.  The *_CTE fragments define one relation each and are combined
# by the report statements.
_NUL = "'_dbt_utils_surrogate_key_null_'"

ALERT_DIM_CTE = f"""
alert_src AS (
  SELECT alert AS pager_alert_level,
         CASE WHEN tsunami = 1 THEN 'Y' ELSE 'N' END AS tsunami_flag,
         CASE WHEN felt > 0 THEN 'Y' ELSE 'N' END AS felt_by_human_flag,
         CASE lower(status) WHEN 'reviewed' THEN 'Y' WHEN 'automatic' THEN 'N' END AS reviewed_by_human_flag,
         time
  FROM quake_history
), alert_ranked AS (
  SELECT *, row_number() OVER (
     PARTITION BY pager_alert_level, tsunami_flag, felt_by_human_flag
     ORDER BY time DESC NULLS LAST,
              CASE reviewed_by_human_flag WHEN 'Y' THEN 2 WHEN 'N' THEN 1 ELSE 0 END DESC) AS rn
  FROM alert_src
), alert_dim AS (
  SELECT md5(concat_ws('-', coalesce(pager_alert_level, {_NUL}), tsunami_flag, felt_by_human_flag))
           AS alert_status_key,
         pager_alert_level,
         CASE lower(pager_alert_level) WHEN 'green' THEN 1 WHEN 'yellow' THEN 2 WHEN 'orange' THEN 3
                                       WHEN 'red' THEN 4 END AS pager_alert_rank,
         reviewed_by_human_flag, tsunami_flag, felt_by_human_flag
  FROM alert_ranked WHERE rn = 1
)"""

_BAND_SQL = """CASE WHEN {m} >= 9 THEN 'Extreme' WHEN {m} >= 8 THEN 'Great' WHEN {m} >= 7 THEN 'Major'
              WHEN {m} >= 6 THEN 'Strong' WHEN {m} >= 5 THEN 'Moderate' END"""

CLASS_DIM_CTE = f"""
class_src AS (
  SELECT DISTINCT trim(type) AS event_type, upper(trim(magtype)) AS magnitude_type_code,
         {_BAND_SQL.format(m="mag")} AS magnitude_band
  FROM quake_history
), class_seed AS (
  SELECT upper(trim(magnitude_type_code)) AS code, min(magnitude_type_desc) AS magnitude_type_desc
  FROM magnitude_methods WHERE magnitude_type_code IS NOT NULL GROUP BY 1
), class_dim AS (
  SELECT md5(concat_ws('-', coalesce(event_type, {_NUL}), coalesce(magnitude_type_code, {_NUL}),
                       coalesce(magnitude_band, {_NUL}))) AS event_class_key,
         event_type, magnitude_type_code, class_seed.magnitude_type_desc, magnitude_band
  FROM class_src LEFT JOIN class_seed ON class_src.magnitude_type_code = class_seed.code
)"""

LOCATION_DIM_CTE = f"""
loc_ranked AS (
  SELECT place, latitude, longitude, row_number() OVER (
           PARTITION BY place ORDER BY time DESC NULLS LAST, latitude DESC NULLS LAST,
                                       longitude DESC NULLS LAST) AS rn
  FROM quake_history
), location_dim AS (
  SELECT md5(coalesce(r.place, {_NUL})) AS location_key, r.place AS location, g.region, g.country,
         CASE WHEN latitude > 0 THEN 'N' WHEN latitude < 0 THEN 'S' END AS lat_hemisphere,
         CASE WHEN longitude > 0 THEN 'E' WHEN longitude < 0 THEN 'W' END AS lon_hemisphere
  FROM loc_ranked r LEFT JOIN gazetteer g ON r.place = g.place
  WHERE rn = 1
)"""

FACT_CTE = f"""
fact_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY time DESC NULLS LAST, updated DESC NULLS LAST) AS rn
  FROM quake_history
), fact_rows AS (
  SELECT md5(coalesce(id, {_NUL})) AS event_key, id AS event_id, CAST(epoch_ms(time) AS DATE) AS date_key,
         md5(coalesce(place, {_NUL})) AS location_key,
         md5(concat_ws('-', coalesce(trim(type), {_NUL}), coalesce(upper(trim(magtype)), {_NUL}),
                       coalesce({_BAND_SQL.format(m="mag")}, {_NUL}))) AS event_class_key,
         md5(concat_ws('-', coalesce(alert, {_NUL}), CASE WHEN tsunami = 1 THEN 'Y' ELSE 'N' END,
                       CASE WHEN felt > 0 THEN 'Y' ELSE 'N' END)) AS alert_status_key,
         epoch_ms(time) AS event_timestamp, url AS event_url, detail AS detail_url, latitude, longitude,
         depth AS depth_in_km, mag AS magnitude,
         nullif(regexp_extract(place, '^\\d+ km ([NSEW]+) of', 1), '') AS direction_from_place,
         nullif(regexp_extract(place, '^(\\d+ km)', 1), '') AS distance_from_place_km,
         felt AS felt_count, cdi AS cdi_max, mmi AS mmi_max, sig AS significance, nst AS num_stations,
         dmin AS dmin_deg, rms AS rms_sec, gap AS azimuthal_gap_deg
  FROM fact_ranked WHERE rn = 1
)"""

DATE_DIM_CTE = """
date_dim AS (
  SELECT CAST(d AS DATE) AS date_key, dayname(d) AS day_name, isodow(d) IN (6, 7) AS is_weekend,
         strftime(d, '%Y-%m') AS year_month
  FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2035-12-31', INTERVAL 1 DAY) AS t(d)
)"""

DIM_ALERT_STATUS_VIEW_SQL = "WITH " + ALERT_DIM_CTE + "\nSELECT * FROM alert_dim"
DIM_EVENT_CLASSIFICATION_VIEW_SQL = "WITH " + CLASS_DIM_CTE + "\nSELECT * FROM class_dim"
FACT_SEISMIC_EVENT_VIEW_SQL = "WITH " + FACT_CTE + "\nSELECT * FROM fact_rows"


def _location_view_sql() -> str:
    from seisflow.plans.extract import GAZETTEER_CTES
    return "WITH " + GAZETTEER_CTES + "," + LOCATION_DIM_CTE + "\nSELECT * FROM location_dim"


DIM_LOCATION_VIEW_SQL = _location_view_sql()
