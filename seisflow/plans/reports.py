"""Analyst reports over the star schema and operational reports over the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seisflow.functions.time import epoch_ms_to_timestamp, format_time
from seisflow.operators.joins import star_join
from seisflow.operators.quality import check_freshness


def seismic_star_join(fact: DataFrame, dim_date: DataFrame, dim_class: DataFrame,
                      dim_alert: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Each current event with its date, classification, alert and location attributes.

    Many-to-one left joins: a fact without a dimension row keeps NULL
    attributes.  The date, classification and alert dimensions are small
    (bounded by the calendar and by code combinations); the planner
    broadcasts them after measuring.  The location dimension grows with
    the number of place texts and is joined by shuffle when large.
    """
    joined = star_join(fact.select("event_key", "event_id", "event_timestamp", "magnitude", "depth_in_km",
                                   "date_key", "event_class_key", "alert_status_key", "location_key"), [
        (dim_date, "date_key", ["year_month", "is_weekend"]),
        (dim_class, "event_class_key", ["event_type", "magnitude_type_desc", "magnitude_band"]),
        (dim_alert, "alert_status_key", ["pager_alert_rank", "tsunami_flag"]),
        (dim_location, "location_key", ["region", "country"]),
    ])
    return joined.select("event_key", "event_id", "event_timestamp", "magnitude", "depth_in_km",
                         "year_month", "is_weekend", "event_type", "magnitude_type_desc",
                         "magnitude_band", "pager_alert_rank", "tsunami_flag", "region", "country")


def monthly_band_summary(fact: DataFrame, dim_date: DataFrame, dim_class: DataFrame) -> DataFrame:
    """Current events and their strongest magnitude per calendar month and band."""
    star = star_join(fact.select("magnitude", "date_key", "event_class_key"), [
        (dim_date, "date_key", ["year_month"]), (dim_class, "event_class_key", ["magnitude_band"])])
    return star.groupBy("year_month", "magnitude_band").agg(
        F.count(F.lit(1)).alias("events"), F.max("magnitude").alias("max_magnitude"))


def magnitude_recurrence(fact: DataFrame, dim_class: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Slope of the magnitude-frequency law per country, and the major earthquakes it predicts.

    Maximum-likelihood estimate for earthquakes of magnitude 5 to 10 reported
    to 0.1: the mean excess over the lower edge of the first step, 4.95, sets
    the slope.  Events without a country form a group of their own.
    """
    quakes = star_join(fact.where(F.col("event_id").isNotNull() & F.col("magnitude").between(5, 10))
                       .select("magnitude", "event_class_key", "location_key"), [
        (dim_class, "event_class_key", ["event_type"]), (dim_location, "location_key", ["country"]),
    ]).where(F.lower("event_type") == "earthquake")
    slope = F.log10(F.exp(F.lit(1.0))) / (F.col("mean_magnitude") - 4.95)
    return (quakes.groupBy("country").agg(F.count(F.lit(1)).alias("events"), F.avg("magnitude").alias("mean_magnitude"),
                                          F.count_if(F.col("magnitude") >= 7).alias("observed_major"))
            .withColumn("b_value", slope)
            .select("country", "events", "mean_magnitude", "b_value",
                    (F.col("b_value") / F.sqrt("events")).alias("b_error"),
                    (F.col("events") * F.pow(F.lit(10.0), -2 * F.col("b_value"))).alias("expected_major"),
                    "observed_major"))


def country_year_summary(fact: DataFrame, dim_alert: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Events, mean magnitude and tsunami events per country and year."""
    star = star_join(fact.select("event_timestamp", "magnitude", "alert_status_key", "location_key"), [
        (dim_alert, "alert_status_key", ["tsunami_flag"]), (dim_location, "location_key", ["country"])])
    return star.groupBy("country", F.year("event_timestamp").alias("year")).agg(
        F.count(F.lit(1)).alias("events"), F.avg("magnitude").alias("mean_magnitude"),
        F.count_if(F.col("tsunami_flag") == "Y").alias("tsunami_events"))


def alert_level_summary(fact: DataFrame, dim_alert: DataFrame) -> DataFrame:
    """Events, strongest magnitude and felt events per alert rank and tsunami flag."""
    joined = fact.select("alert_status_key", "magnitude", "felt_count").join(
        dim_alert.select("alert_status_key", "pager_alert_rank", "tsunami_flag"), "alert_status_key", "left")
    return joined.groupBy("pager_alert_rank", "tsunami_flag").agg(
        F.count(F.lit(1)).alias("events"), F.max("magnitude").alias("max_magnitude"),
        F.count_if(F.col("felt_count") > 0).alias("felt_events"))


def hemisphere_summary(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Events and mean depth per hemisphere pair of the event's location."""
    joined = fact.select("location_key", "depth_in_km").join(
        dim_location.select("location_key", "lat_hemisphere", "lon_hemisphere"), "location_key", "left")
    return joined.groupBy("lat_hemisphere", "lon_hemisphere").agg(
        F.count(F.lit(1)).alias("events"), F.avg("depth_in_km").alias("mean_depth_km"))


def daily_event_calendar(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Every calendar day with its events (0 if none), strongest magnitude and felt events.

    The fact is aggregated per day before the join, so the join sees one
    row per day on both sides.
    """
    per_day = fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("events"), F.max("magnitude").alias("max_magnitude"),
        F.count_if(F.col("felt_count") > 0).alias("felt_events"))
    return (dim_date.select("date_key", "day_name", "is_weekend")
            .join(per_day, "date_key", "left")
            .select("date_key", "day_name", "is_weekend",
                    F.coalesce("events", F.lit(0)).cast("long").alias("events"), "max_magnitude",
                    F.coalesce("felt_events", F.lit(0)).cast("long").alias("felt_events")))


def top_locations(fact: DataFrame, dim_location: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` place texts with the most current events.

    Counts are aggregated per location key first; only the top ``n``
    are ordered (a ``TakeOrderedAndProject`` plan) and joined to the
    dimension.
    """
    counts = fact.groupBy("location_key").agg(F.count(F.lit(1)).alias("events"),
                                              F.max("magnitude").alias("max_magnitude"))
    loc = dim_location.select("location_key", "location", "region", "country")
    ranked = counts.join(loc, "location_key", "left")
    top = ranked.orderBy(F.col("events").desc(), F.col("location").asc_nulls_last(),
                         F.col("location_key").asc()).limit(n)
    w = Window.orderBy(F.col("events").desc(), F.col("location").asc_nulls_last(), F.col("location_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "location_key", "location",
                      "region", "country", "events", "max_magnitude")


def ledger_run_report(ledger: DataFrame) -> DataFrame:
    """Runs, rows, first and last run and latest cursor per job, source and status."""
    return ledger.groupBy("job_id", "source_name", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("new_rows_ingested"), F.lit(0)).cast("long").alias("rows_ingested"),
        F.min("last_query_time").alias("first_run"), F.max("last_query_time").alias("last_run"),
        F.max("last_updated_time").alias("latest_watermark"))


def source_freshness(raw: DataFrame, now: dt.datetime, warn_after_hours: float = 24.0) -> DataFrame:
    """Newest load time of raw history, its age at ``now`` and pass or warn."""
    return check_freshness(raw, "dwh_create_timestamp", now, warn_after_hours)


def unknown_magnitude_types(raw: DataFrame, seed: DataFrame) -> DataFrame:
    """Magnitude method codes used in raw history that the seed does not describe.

    Raw rows are reduced to (code, spelling) counts map-side before the
    seed (a fixed lookup) is consulted.
    """
    code = F.upper(F.trim("magtype"))
    per_spelling = raw.groupBy(code.alias("magnitude_type_code"), F.col("magtype")).agg(
        F.count(F.lit(1)).alias("n"))
    seed_codes = seed.select(F.upper(F.trim("magnitude_type_code")).alias("magnitude_type_code")) \
        .where(F.col("magnitude_type_code").isNotNull()).distinct()
    unknown = per_spelling.join(F.broadcast(seed_codes), "magnitude_type_code", "left_anti")
    return unknown.groupBy("magnitude_type_code").agg(
        F.sum("n").cast("long").alias("raw_rows"),
        F.array_sort(F.collect_set("magtype")).alias("spellings"))


def approx_distinct_places_monthly(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct place texts per month of event time.

    HyperLogLog++ sketches merge map-side; ``rsd`` 0.01 keeps estimates
    well inside 5% of the exact count.
    """
    month = format_time(epoch_ms_to_timestamp("time"), "yyyy-MM")
    return (raw.where(F.col("time").isNotNull())
            .groupBy(month.alias("year_month"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("place", rsd).alias("distinct_places")))


def approx_magnitude_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Rows and approximate 50th, 90th and 99th magnitude percentiles per event type.

    ``percentile_approx`` keeps a bounded sketch per group that merges
    map-side; accuracy 10,000 bounds the rank error by n/10,000.
    """
    q = F.percentile_approx("mag", [0.5, 0.9, 0.99], accuracy)
    return (raw.where(F.col("mag").isNotNull())
            .groupBy(F.trim("type").alias("event_type"))
            .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
            .select("event_type", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def event_summary(features: DataFrame) -> DataFrame:
    """Ten-column exploratory summary of fetched events with readable times."""
    return features.select(
        "id", "place", F.col("mag").alias("magnitude"),
        epoch_ms_to_timestamp("time").alias("time"), epoch_ms_to_timestamp("updated").alias("updated"),
        "tsunami", "type", "longitude", "latitude", F.col("depth").alias("depth_km"))


def preview_latest_events(summary: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent events of the summary, in a repeatable order, ranked."""
    order = [F.col("time").desc_nulls_last(), F.col("id").asc_nulls_last(),
             F.col("updated").desc_nulls_last(), F.col("magnitude").desc_nulls_last()]
    top = summary.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *summary.columns)


def place_label_agreement(labels: DataFrame) -> DataFrame:
    """Places labelled two or more times, and whether their labels agree.

    Labels compare after trimming and ignoring case, NULL equal to NULL.
    """
    norm_c = F.lower(F.trim("country"))
    norm_r = F.lower(F.trim("region"))
    return (labels.groupBy("place").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_distinct(norm_c).alias("_c"), F.count_if(norm_c.isNull()).alias("_cn"),
        F.count_distinct(norm_r).alias("_r"), F.count_if(norm_r.isNull()).alias("_rn"))
        .where(F.col("labels") >= 2)
        .select("place", "labels",
                (((F.col("_c") == 1) & (F.col("_cn") == 0)) | ((F.col("_c") == 0) & (F.col("_cn") == F.col("labels"))))
                .alias("country_agrees"),
                (((F.col("_r") == 1) & (F.col("_rn") == 0)) | ((F.col("_r") == 0) & (F.col("_rn") == F.col("labels"))))
                .alias("region_agrees")))


# DuckDB statements over views named after the input tables, used by the tests as oracles.
LEDGER_RUN_REPORT_SQL = """
SELECT job_id, source_name, status, count(*) AS runs, coalesce(sum(new_rows_ingested), 0) AS rows_ingested,
       min(last_query_time) AS first_run, max(last_query_time) AS last_run,
       max(last_updated_time) AS latest_watermark
FROM ingest_ledger GROUP BY ALL
"""

UNKNOWN_MAGNITUDE_TYPES_SQL = """
SELECT upper(trim(magtype)) AS magnitude_type_code, count(*) AS raw_rows,
       coalesce(list_sort(list_distinct(list(magtype) FILTER (WHERE magtype IS NOT NULL))), []) AS spellings
FROM quake_history
WHERE upper(trim(magtype)) IS NULL
   OR upper(trim(magtype)) NOT IN (SELECT upper(trim(magnitude_type_code)) FROM magnitude_methods
                                   WHERE magnitude_type_code IS NOT NULL)
GROUP BY 1
"""

PLACE_LABEL_AGREEMENT_SQL = """
SELECT place, count(*) AS labels,
       count(DISTINCT coalesce(lower(trim(country)), '<null>')) = 1 AS country_agrees,
       count(DISTINCT coalesce(lower(trim(region)), '<null>')) = 1 AS region_agrees
FROM place_labels GROUP BY place HAVING count(*) >= 2
"""


def _star_sql(select: str) -> str:
    from seisflow.plans.extract import GAZETTEER_CTES
    from seisflow.plans.marts import ALERT_DIM_CTE, CLASS_DIM_CTE, DATE_DIM_CTE, FACT_CTE, LOCATION_DIM_CTE
    ctes = ",".join([GAZETTEER_CTES, LOCATION_DIM_CTE, ALERT_DIM_CTE, CLASS_DIM_CTE, DATE_DIM_CTE, FACT_CTE])
    star = """
star AS (
  SELECT f.event_key, f.event_id, f.event_timestamp, f.magnitude, f.depth_in_km, d.year_month, d.is_weekend,
         c.event_type, c.magnitude_type_desc, c.magnitude_band, a.pager_alert_rank, a.tsunami_flag,
         l.region, l.country
  FROM fact_rows f
  LEFT JOIN date_dim d ON f.date_key = d.date_key
  LEFT JOIN class_dim c ON f.event_class_key = c.event_class_key
  LEFT JOIN alert_dim a ON f.alert_status_key = a.alert_status_key
  LEFT JOIN location_dim l ON f.location_key = l.location_key
)"""
    return "WITH " + ctes + "," + star + "\n" + select


SEISMIC_STAR_JOIN_SQL = _star_sql("SELECT * FROM star")
MONTHLY_BAND_SUMMARY_SQL = _star_sql(
    "SELECT year_month, magnitude_band, count(*) AS events, max(magnitude) AS max_magnitude FROM star GROUP BY ALL")
COUNTRY_YEAR_SUMMARY_SQL = _star_sql(
    "SELECT country, CAST(year(event_timestamp) AS INTEGER) AS year, count(*) AS events, "
    "avg(magnitude) AS mean_magnitude, count(*) FILTER (WHERE tsunami_flag = 'Y') AS tsunami_events "
    "FROM star GROUP BY ALL")
MAGNITUDE_RECURRENCE_SQL = _star_sql(
    "SELECT country, events, mean_magnitude, b_value, b_value / sqrt(events) AS b_error, "
    "events * pow(10, -2 * b_value) AS expected_major, observed_major FROM ("
    "SELECT country, count(*) AS events, avg(magnitude) AS mean_magnitude, "
    "log10(exp(1)) / (avg(magnitude) - 4.95) AS b_value, count(*) FILTER (WHERE magnitude >= 7) AS observed_major "
    "FROM star WHERE event_id IS NOT NULL AND magnitude BETWEEN 5 AND 10 AND lower(event_type) = 'earthquake' "
    "GROUP BY country)")
ALERT_LEVEL_SUMMARY_SQL = _star_sql(
    "SELECT a.pager_alert_rank, a.tsunami_flag, count(*) AS events, max(f.magnitude) AS max_magnitude, "
    "count(*) FILTER (WHERE f.felt_count > 0) AS felt_events "
    "FROM fact_rows f LEFT JOIN alert_dim a ON f.alert_status_key = a.alert_status_key GROUP BY ALL")
HEMISPHERE_SUMMARY_SQL = _star_sql(
    "SELECT l.lat_hemisphere, l.lon_hemisphere, count(*) AS events, avg(f.depth_in_km) AS mean_depth_km "
    "FROM fact_rows f LEFT JOIN location_dim l ON f.location_key = l.location_key GROUP BY ALL")
DAILY_EVENT_CALENDAR_SQL = _star_sql(
    "SELECT d.date_key, d.day_name, d.is_weekend, count(f.event_key) AS events, max(f.magnitude) AS max_magnitude, "
    "count(*) FILTER (WHERE f.felt_count > 0) AS felt_events "
    "FROM date_dim d LEFT JOIN fact_rows f ON f.date_key = d.date_key GROUP BY ALL")
TOP_LOCATIONS_SQL = _star_sql(
    "SELECT CAST(row_number() OVER (ORDER BY events DESC, location ASC NULLS LAST, location_key) AS INTEGER) "
    "AS rank, * FROM (SELECT f.location_key, l.location, l.region, l.country, count(*) AS events, "
    "max(f.magnitude) AS max_magnitude FROM fact_rows f LEFT JOIN location_dim l "
    "ON f.location_key = l.location_key GROUP BY ALL) ORDER BY rank LIMIT 10")
SOURCE_FRESHNESS_SQL = """
SELECT timezone('UTC', max(dwh_create_timestamp)) AS max_loaded_at,
       (epoch_us(TIMESTAMPTZ '2026-03-01 12:00:00+00') - epoch_us(max(dwh_create_timestamp))) / 3600000000.0
         AS age_hours,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2026-03-01 12:00:00+00') - epoch_us(max(dwh_create_timestamp)))
                 / 3600000000.0 <= 24 THEN 'pass' ELSE 'warn' END AS status
FROM quake_history
"""


def _features_sql(select: str) -> str:
    from seisflow.sources.feed import FEED_CTES
    return "WITH " + FEED_CTES + "\n" + select


EVENT_SUMMARY_SQL = _features_sql("""
SELECT id, place, mag AS magnitude, epoch_ms(time) AS time, epoch_ms(updated) AS updated, tsunami, type,
       longitude, latitude, depth AS depth_km
FROM feature_rows""")
