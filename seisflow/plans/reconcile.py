"""Audits that compare what was stored with what should have been."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.operators.ordering import running_max
from seisflow.plans.ingest import MAIN_JOB, MAIN_SOURCE
from seisflow.plans.marts import fact_input, fact_seismic_event
from seisflow.plans.views import presentation_columns


def reconcile_fact(stored_fact: DataFrame, raw: DataFrame, features: DataFrame) -> DataFrame:
    """Events whose stored fact row is missing or outdated.

    Expected is the fact over raw history plus every fetched feature, late
    and revised ones included.  ``changed_columns`` names what differs.
    """
    versions = fact_input(raw).unionByName(fact_input(features))
    expected = fact_seismic_event(versions)
    columns = presentation_columns(expected)
    old = stored_fact.select(F.struct(*columns).alias("old"), F.col("event_key").alias("old_key"))
    new = expected.select("event_key", "event_id", F.struct(*columns).alias("new"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    missing = F.col("old_key").isNull()
    return (new.join(old, F.col("event_key") == F.col("old_key"), "left")
            .select("event_key", "event_id", F.when(missing, "missing").otherwise("changed").alias("difference"),
                    F.when(missing, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"))
            .where((F.col("difference") == "missing") | (F.size("changed_columns") > 0)))


def reconcile_ledger(ledger: DataFrame, raw: DataFrame) -> DataFrame:
    """Logged against stored rows of every successful main run.

    A run is logged after its rows are stored, so a row belongs to the
    first run at or after its load time, among equal times to the lowest
    ``load_id``.  Rows loaded after the last run form a row without one.
    """
    epoch = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    runs = ledger.where((F.col("job_id") == MAIN_JOB) & (F.col("source_name") == MAIN_SOURCE)
                        & (F.col("status") == "SUCCESS") & F.col("last_query_time").isNotNull()).select(
        "load_id", "last_query_time", F.coalesce("new_rows_ingested", F.lit(0)).cast("long").alias("logged_rows"),
        F.timestamp_diff("MICROSECOND", epoch, F.col("last_query_time")).alias("at"))
    # Backwards in time, the latest run seen so far is the first one at or after each load.
    loads = raw.groupBy(F.unix_micros("dwh_create_timestamp").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    times = (loads.select("at", "n", F.lit(None).cast("long").alias("run"))
             .union(runs.select("at", F.lit(0).cast("long"), "load_id"))
             .groupBy((-F.col("at")).alias("back")).agg(F.sum("n").alias("n"), F.min("run").alias("run")))
    reached = running_max(times.withColumn("run_back", F.when(F.col("run").isNotNull(), F.col("back"))),
                          "back", "run_back", "owner", inclusive=True)
    totals = reached.groupBy((-F.col("owner")).alias("at")).agg(F.sum("n").alias("stored_rows"))
    owners = runs.groupBy("at").agg(F.min("load_id").alias("owner_id"))
    owned = owners.join(totals, "at").select("owner_id", "stored_rows")
    per_run = runs.join(owned, F.col("load_id") == F.col("owner_id"), "left").select(
        "load_id", "last_query_time", "logged_rows", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"))
    after = totals.where(F.col("at").isNull() & (F.col("stored_rows") > 0)).select(
        F.lit(None).cast("long"), F.lit(None).cast("timestamp_ntz"), F.lit(0).cast("long"), "stored_rows")
    result = (F.when(F.col("stored_rows") == F.col("logged_rows"), "match")
              .when(F.col("stored_rows") < F.col("logged_rows"), "lost").otherwise("unlogged"))
    return per_run.union(after).withColumn("result", result)


# DuckDB statement of the ledger audit over views named after the input tables, used by the tests.
RECONCILE_LEDGER_SQL = """
WITH runs AS (
  SELECT load_id, last_query_time, coalesce(new_rows_ingested, 0) AS logged_rows FROM ingest_ledger
  WHERE job_id = 'P1' AND source_name = 'QUAKE_FEED' AND status = 'SUCCESS' AND last_query_time IS NOT NULL
), loads AS (
  SELECT CAST(dwh_create_timestamp AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded, count(*) AS n
  FROM quake_history GROUP BY 1
), owned AS (
  SELECT (SELECT arg_min(load_id, (last_query_time, load_id)) FROM runs WHERE last_query_time >= loaded) AS load_id, n
  FROM loads
), both_sides AS (
  SELECT load_id, last_query_time, logged_rows,
         coalesce((SELECT sum(n) FROM owned o WHERE o.load_id = runs.load_id), 0) AS stored_rows FROM runs
  UNION ALL SELECT NULL, NULL, 0, sum(n) FROM owned WHERE load_id IS NULL HAVING count(*) > 0
)
SELECT load_id, last_query_time, CAST(logged_rows AS BIGINT) AS logged_rows, CAST(stored_rows AS BIGINT) AS stored_rows,
       CASE WHEN stored_rows = logged_rows THEN 'match' WHEN stored_rows < logged_rows THEN 'lost'
            ELSE 'unlogged' END AS result
FROM both_sides
"""
