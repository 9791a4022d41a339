"""Version history of events and places, duplicate reports and revision merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow.functions.codes import hemisphere
from seisflow.functions.keys import surrogate_key
from seisflow.functions.time import epoch_ms_to_timestamp
from seisflow.operators.joins import DEFAULT_BROADCAST_KEYS, bounded_broadcast
from seisflow.operators.latest import current_rows, validity_intervals
from seisflow.operators.ordering import ordinal
from seisflow.schemas import RAW_NAMES, RAW_SCHEMA
from seisflow.sources.keyed import KeyedTable, latest_settles


def event_version_history(raw: DataFrame) -> DataFrame:
    """Every stored (id, updated) version with its validity interval and version number.

    Exact repeats collapse into one version; each version's values come
    from one of its rows, chosen deterministically.  Intervals and
    version numbers are computed over range partitions, so an id with a
    very long history does not land in one task.
    """
    versions = current_rows(raw.where(F.col("id").isNotNull() & F.col("updated").isNotNull()),
                            ["id", "updated"], [], ["time", "mag", "status"])
    timed = versions.withColumn("valid_from", epoch_ms_to_timestamp("updated"))
    with_expiry = validity_intervals(timed, ["id"], "valid_from", "valid_to")
    numbered = ordinal(with_expiry, ["updated"], "version", within=["id"])
    return numbered.select(F.col("id").alias("event_id"), F.col("version").cast("int"), "valid_from", "valid_to",
                           epoch_ms_to_timestamp("time").alias("event_timestamp"),
                           F.col("mag").alias("magnitude"), "status")


def location_history(raw: DataFrame) -> DataFrame:
    """Type-2 history of places: every timed version with its validity interval.

    The attributes at a time come from its row with the greatest latitude,
    then longitude (NULLs last).  Intervals are computed skew-safely: one
    place may hold a large share of all versions.
    """
    versions = current_rows(raw.where(F.col("time").isNotNull()).select("place", "time", "latitude", "longitude"),
                            ["place", "time"], [F.col("latitude"), F.col("longitude")],
                            ["latitude", "longitude"])
    timed = versions.withColumn("row_effective_date", epoch_ms_to_timestamp("time"))
    with_expiry = validity_intervals(timed, ["place"], "row_effective_date", "row_expiry_date")
    return with_expiry.select(
        surrogate_key("place").alias("location_key"), F.col("place").alias("location"),
        hemisphere("latitude", "N", "S").alias("lat_hemisphere"),
        hemisphere("longitude", "E", "W").alias("lon_hemisphere"),
        "row_effective_date", "row_expiry_date")


def duplicate_feature_report(raw: DataFrame) -> DataFrame:
    """Ids stored more than once: rows, distinct whole rows, distinct update times.

    Rows are first reduced to (id, whole-row hash) counts, so the final
    grouping sees at most one row per distinct version.
    """
    per_row = (raw.where(F.col("id").isNotNull())
               .groupBy("id", F.struct(*RAW_NAMES).alias("_row"))
               .agg(F.count(F.lit(1)).alias("_n")))
    return (per_row.groupBy(F.col("id").alias("event_id"))
            .agg(F.sum("_n").cast("long").alias("stored_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct(F.col("_row.updated")).alias("distinct_updated"))
            .where(F.col("stored_rows") >= 2))


def revised_events_ignored(raw: DataFrame, features: DataFrame) -> DataFrame:
    """Stored events for which the feed delivered a newer version that append-only ingest ignores.

    History is first cut to the ids the fetch carries (their distinct ids are broadcast after a
    size check), so only those events' stored versions are aggregated and shuffled.
    """
    fetched_ids = features.where(F.col("id").isNotNull()).select("id").distinct()
    small = bounded_broadcast(fetched_ids, DEFAULT_BROADCAST_KEYS)
    raw = raw.join(small if small is not None else fetched_ids, "id", "left_semi")
    stored = (raw.where(F.col("id").isNotNull())
              .groupBy("id").agg(F.max_by("mag", F.struct(F.col("updated").isNotNull(), "updated", "mag"))
                                 .alias("stored_magnitude"),
                                 F.max("updated").alias("stored_updated")))
    fetched = features.where(F.col("id").isNotNull()).join(stored.select("id", "stored_updated"), "id")
    newer = fetched.where(F.col("updated") > F.coalesce(F.col("stored_updated"), F.lit(-(2 ** 62))))
    per_id = newer.groupBy("id").agg(
        F.max("updated").alias("fetched_updated"),
        F.max_by("mag", F.struct("updated", "mag")).alias("fetched_magnitude"),
        F.count(F.lit(1)).alias("newer_copies"))
    return (per_id.join(stored, "id")
            .select(F.col("id").alias("event_id"), "stored_updated", "fetched_updated", "stored_magnitude",
                    "fetched_magnitude", "newer_copies"))


CURRENT_EVENT_COLUMNS = ["id", "source", "updated", "time", "mag", "status", "alert", "felt", "place"]
CURRENT_EVENT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()) if c == "source" else RAW_SCHEMA[c] for c in CURRENT_EVENT_COLUMNS])


def current_events_table(path: str) -> KeyedTable:
    """One row per event id: its newest version; on equal ``updated`` a stored row beats a fetched one."""
    payload = CURRENT_EVENT_COLUMNS[1:]
    # 'history' is greater than 'feed', so ordering by source prefers what was stored first.
    return KeyedTable(path, CURRENT_EVENT_SCHEMA, ("id",), latest_settles(["id"], ["updated", "source"], payload))


def event_revision_upsert(path: str, raw: DataFrame, features: DataFrame) -> DataFrame:
    """Current-events table at ``path``: stored history first, then feed revisions merged in."""
    table = current_events_table(path)
    for source, rows in (("history", raw), ("feed", features)):
        table.merge(rows.where(F.col("id").isNotNull()).withColumn("source", F.lit(source)))
    return table.read(raw.sparkSession)


# DuckDB statement of the duplicate report over a ``quake_history`` view, used by the tests.
DUPLICATE_FEATURE_REPORT_SQL = """
SELECT id AS event_id, count(*) AS stored_rows,
       count(DISTINCT (id, mag, place, time, updated, tz, url, detail, felt, cdi, mmi, alert, status, tsunami,
                       sig, net, code, ids, sources, types, nst, dmin, rms, gap, magtype, type, title,
                       longitude, latitude, depth, dwh_create_timestamp)) AS distinct_rows,
       count(DISTINCT updated) AS distinct_updated
FROM quake_history WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""


# DuckDB statements over views named after the input tables, used by the tests as oracles.
EVENT_VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT id, updated, min(time) AS time, min(mag) AS mag, min(status) AS status
  FROM quake_history WHERE id IS NOT NULL AND updated IS NOT NULL GROUP BY id, updated
)
SELECT id AS event_id, CAST(row_number() OVER (PARTITION BY id ORDER BY updated) AS INTEGER) AS version,
       epoch_ms(updated) AS valid_from,
       coalesce(epoch_ms(lead(updated) OVER (PARTITION BY id ORDER BY updated) - 1),
                TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
       epoch_ms(time) AS event_timestamp, mag AS magnitude, status
FROM v
"""

LOCATION_HISTORY_SQL = """
WITH v AS (
  SELECT place, time, latitude, longitude, row_number() OVER (
           PARTITION BY place, time ORDER BY latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
  FROM quake_history WHERE time IS NOT NULL
)
SELECT md5(coalesce(place, '_dbt_utils_surrogate_key_null_')) AS location_key, place AS location,
       CASE WHEN latitude > 0 THEN 'N' WHEN latitude < 0 THEN 'S' END AS lat_hemisphere,
       CASE WHEN longitude > 0 THEN 'E' WHEN longitude < 0 THEN 'W' END AS lon_hemisphere,
       epoch_ms(time) AS row_effective_date,
       coalesce(epoch_ms(lead(time) OVER (PARTITION BY place ORDER BY time) - 1),
                TIMESTAMP '9999-12-31 00:00:00') AS row_expiry_date
FROM v WHERE rn = 1
"""


def _feed_sql(select: str) -> str:
    from seisflow.sources.feed import FEED_CTES
    return "WITH " + FEED_CTES + "\n" + select


STREAM_CURRENT_EVENTS_SQL = _feed_sql("""
SELECT id, updated, time, mag, status, place, doc_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, arrived_at DESC, doc_id DESC,
                                                       feature_index DESC) AS rn
  FROM feature_rows WHERE id IS NOT NULL)
WHERE rn = 1""")

REVISED_EVENTS_IGNORED_SQL = "WITH " + __import__("seisflow.sources.feed", fromlist=["FEED_CTES"]).FEED_CTES + """
, stored AS (
  SELECT id, max(updated) AS stored_updated, arg_max(mag, coalesce(updated, -9223372036854775807)) AS stored_magnitude
  FROM quake_history WHERE id IS NOT NULL GROUP BY id
)
SELECT s.id AS event_id, s.stored_updated, max(f.updated) AS fetched_updated, s.stored_magnitude,
       arg_max(f.mag, f.updated) AS fetched_magnitude, count(*) AS newer_copies
FROM stored s JOIN feature_rows f ON f.id = s.id
WHERE f.updated > coalesce(s.stored_updated, -9223372036854775807)
GROUP BY ALL"""

EVENT_REVISION_UPSERT_SQL = "WITH " + __import__("seisflow.sources.feed", fromlist=["FEED_CTES"]).FEED_CTES + """
, versions AS (
  SELECT id, 'history' AS source, 1 AS stored, updated, time, mag, status, alert, felt, place
  FROM quake_history WHERE id IS NOT NULL
  UNION ALL
  SELECT id, 'feed', 0, updated, time, mag, status, alert, felt, place FROM feature_rows WHERE id IS NOT NULL
)
SELECT id, source, updated, time, mag, status, alert, felt, place FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, stored DESC) AS rn FROM versions)
WHERE rn = 1"""
