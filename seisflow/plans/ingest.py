"""Incremental ingest of feed documents under an audited high-water mark.

One run reads the cursor of the latest successful run from the ledger,
keeps the fetched features at or after it with magnitude at least 5,
quarantines unusable documents, replaces the landing table with the
batch, appends the features whose event id raw history does not hold
yet, and logs one ledger row with the appended count and the new cursor
(latest kept event time + 1 s, truncated to the second).

Only the cursor and a few counts reach the Spark driver.  The unseen-id
check ships the batch's distinct ids to the tasks that scan raw history
(``operators.joins.new_rows``), so history is read column-pruned and
never shuffled.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.functions.time import next_cursor
from seisflow.operators.conform import conform_to_schema, length_violations, violates_limits
from seisflow.operators.joins import new_rows, new_rows_strict
from seisflow.operators.ordering import ordinal
from seisflow.schemas import LEDGER_NAMES, RAW_FEED_NAMES, RAW_LENGTH_LIMITS, RAW_SCHEMA
from seisflow.session import stored
from seisflow.sources.feed import (
    UNUSABLE_OUTCOMES, flatten_features, flatten_parsed, parse_feed_documents, spread,
)
from seisflow.sources.tables import Warehouse

MAIN_JOB = "P1"
MAIN_SOURCE = "QUAKE_FEED"
APPEND_JOB = "APPEND"
DEFAULT_START = "2026-01-01"
MIN_MAGNITUDE = 5.0
DOCUMENT_ORDER = ["requested_at", "arrived_at", "doc_id"]

_EPOCH = dt.datetime(1970, 1, 1)


# ---- cursor ----

def last_watermark(ledger: DataFrame, job_id: str = MAIN_JOB, source: str = MAIN_SOURCE,
                   default: str = DEFAULT_START) -> DataFrame:
    """One row: the latest successful run's load_id, cursor, and the start time it implies.

    ``start_time`` is the cursor as ``YYYY-MM-DDTHH:MM:SS``, or ``default``
    when there is no such run or its cursor is NULL.
    """
    ok = ledger.where((F.col("job_id") == job_id) & (F.col("source_name") == source)
                      & (F.col("status") == "SUCCESS"))
    latest = ok.agg(F.max_by(F.struct("load_id", "last_updated_time"), F.col("load_id")).alias("r"))
    return latest.select(
        F.col("r.load_id").alias("load_id"), F.col("r.last_updated_time").alias("last_updated_time"),
        F.coalesce(F.date_format("r.last_updated_time", "yyyy-MM-dd'T'HH:mm:ss"), F.lit(default))
        .alias("start_time"))


def start_time_ms(start_time: str) -> int:
    """Epoch milliseconds of a cursor text, read as UTC (a bare date means midnight)."""
    ts = dt.datetime.fromisoformat(start_time)
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (ts - _EPOCH) // dt.timedelta(milliseconds=1)


def ms_to_wall_clock(ms: int | None) -> dt.datetime | None:
    return None if ms is None else _EPOCH + dt.timedelta(milliseconds=ms)


def cursor_after(max_time_ms: int) -> dt.datetime:
    """Latest event time + 1 s, truncated to the second, as UTC wall clock."""
    return ms_to_wall_clock(max_time_ms - max_time_ms % 1000 + 1000)


@dataclass(frozen=True)
class LedgerState:
    """What a new run needs from the ledger."""

    next_load_id: int
    load_id: int | None                 # latest successful main run
    last_updated_time: dt.datetime | None
    start_time: str

    @property
    def cursor_ms(self) -> int:
        return start_time_ms(self.start_time)


def read_ledger_state(ledger: DataFrame, job_id: str = MAIN_JOB, source: str = MAIN_SOURCE) -> LedgerState:
    """Cursor and next load id, in one aggregate over the ledger."""
    w = last_watermark(ledger, job_id, source).first()
    m = ledger.agg(F.max("load_id").alias("max_id")).first()["max_id"]
    return LedgerState((m or 0) + 1, w["load_id"], w["last_updated_time"], w["start_time"])


# ---- selections over the fetched batch ----

def _since_cursor(cursor_ms: int, min_magnitude: float) -> Column:
    return (F.col("time") >= F.lit(cursor_ms)) & (F.col("mag") >= F.lit(min_magnitude))


def feed_since_cursor(features: DataFrame, cursor_ms: int, min_magnitude: float = MIN_MAGNITUDE) -> DataFrame:
    """Feature rows at or after the cursor with magnitude at least ``min_magnitude``."""
    return features.where(_since_cursor(cursor_ms, min_magnitude))


def read_documents(docs: DataFrame, cursor_ms: int, min_magnitude: float) -> tuple[DataFrame, DataFrame]:
    """Outcome of each document, and the features that ``feed_since_cursor`` keeps.

    Both come from one stored table, so that bodies are parsed once and not
    held in memory: the first row of a document is stored in any case.
    """
    flat = flatten_parsed(parse_feed_documents(spread(docs), keep_features=True), ["outcome"], all_documents=True)
    first = F.coalesce("feature_index", F.lit(0)) == 0
    read = stored(flat.withColumn("kept", F.coalesce(_since_cursor(cursor_ms, min_magnitude), F.lit(False)))
                  .where(F.col("kept") | first), "kept-features")
    return read.where(first).select("doc_id", "outcome"), read.where("kept").drop("outcome", "kept")


def next_watermark(docs: DataFrame) -> DataFrame:
    """Per usable document: its latest event time and the cursor a run over it would log."""
    flat = flatten_features(docs)
    return (flat.groupBy("doc_id").agg(F.max("time").alias("max_time"))
            .select("doc_id", "max_time", next_cursor("max_time").alias("next_watermark")))


def batch_counts(docs: DataFrame, history: DataFrame) -> DataFrame:
    """Per parsed document: features fetched and features with ids raw history lacks."""
    parsed = parse_feed_documents(docs).where(F.col("outcome").isin("ok", "empty", "no_features"))
    flat = flatten_features(docs).select("doc_id", "feature_index", "id")
    fresh = new_rows(flat, history, "id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("new_rows"))
    return (parsed.select("doc_id", F.col("feature_count").cast("long").alias("fetched_rows"))
            .join(fresh, "doc_id", "left")
            .select("doc_id", "fetched_rows", F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows")))


def unseen_events(features: DataFrame, history: DataFrame) -> DataFrame:
    """Feature rows whose non-NULL id raw history does not hold; every copy kept."""
    return new_rows(features, history, "id")


def unseen_events_strict(features: DataFrame, history: DataFrame) -> DataFrame:
    """As ``unseen_events`` under ``NOT IN`` rules: a NULL stored id blocks every row."""
    return new_rows_strict(features, history, "id")


def conform_raw_batch(features: DataFrame) -> DataFrame:
    """Every feed value longer than the raw table's limit for its column."""
    return length_violations(features, RAW_LENGTH_LIMITS, ["doc_id", "feature_index"], carry=["id"]).select(
        "doc_id", "feature_index", "column_name", "id", "length")


# ---- one run ----

@dataclass
class RunResult:
    load_id: int
    status: str
    new_rows_ingested: int
    last_updated_time: dt.datetime | None
    error_message: str | None
    appended: DataFrame | None = None


class UnusableFetch(RuntimeError):
    """Every fetched document was unusable: the run fails rather than logging an empty success."""


class IngestInterrupted(RuntimeError):
    """Raised by a run asked to stop between the raw append and the ledger row."""


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _ledger_row(load_id, job_id, source, run_ts, cursor, rows, status, error) -> tuple:
    return (load_id, job_id, source, run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None), cursor,
            rows, status, error)


def success_row(load_id, job_id, source, run_ts, cursor, rows) -> tuple:
    return _ledger_row(load_id, job_id, source, run_ts, cursor, rows, "SUCCESS", None)


def log_failure(spark: SparkSession, warehouse: Warehouse, load_id: int, job_id: str, source: str,
                run_ts: dt.datetime, error: Exception, attempt: str | None) -> str:
    """Take back what the failed run appended, if anything, and log its FAILURE; returns the message."""
    if attempt is not None:
        warehouse.empty_attempt(spark, attempt)
    message = f"{type(error).__name__}: {error}"
    warehouse.append_ledger(spark, [_ledger_row(load_id, job_id, source, run_ts, None, 0, "FAILURE", message)])
    return message


def quarantine(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Store documents set aside (doc_id, reason, and load_id of their run, if any); returns their ids as stored."""
    attempt = uuid.uuid4().hex
    rows.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(warehouse.quarantine_dir)
    held = rows.sparkSession.read.parquet(warehouse.quarantine_dir)
    return held.where(F.col("attempt") == attempt).select("doc_id")


def validate_documents(spark: SparkSession, warehouse: Warehouse, docs: DataFrame) -> DataFrame:
    """Outcome and feature count of each document; unusable ones are quarantined with their ``doc_id``."""
    path = f"{warehouse.root}/document_outcomes"
    parse_feed_documents(spread(docs)).select("doc_id", "outcome", "feature_count").write.mode("overwrite").parquet(path)
    judged = spark.read.parquet(path)
    quarantine(warehouse, judged.where(F.col("outcome").isin(UNUSABLE_OUTCOMES)).select(
        "doc_id", F.col("outcome").alias("reason"), F.lit(None).cast("long").alias("load_id")))
    return judged


def append_unseen(spark: SparkSession, warehouse: Warehouse, docs: DataFrame) -> DataFrame:
    """Append every fetched feature whose id raw history lacks, whatever its time or magnitude.

    The ledger reports the count under a job of its own, which moves no
    cursor.  Returns the appended rows with their place in the feed.
    """
    load_id = read_ledger_state(warehouse.ledger(spark)).next_load_id
    path = f"{warehouse.root}/unseen_batch"
    unseen_events(flatten_features(docs), warehouse.raw_history(spark)).write.mode("overwrite").parquet(path)
    batch, run_ts = spark.read.parquet(path), _utc_now()
    _, rows = warehouse.append_raw(
        spark, batch.select(*RAW_FEED_NAMES, F.lit(run_ts).cast("timestamp").alias("dwh_create_timestamp")), load_id)
    warehouse.append_ledger(spark, [success_row(load_id, APPEND_JOB, MAIN_SOURCE, run_ts, None, rows)])
    return batch


def ingest_run(spark: SparkSession, warehouse: Warehouse, docs: DataFrame, run_ts: dt.datetime | None = None,
               job_id: str = MAIN_JOB, source: str = MAIN_SOURCE, min_magnitude: float = MIN_MAGNITUDE,
               stop_before_log: bool = False, lookback: dt.timedelta = dt.timedelta(0)) -> RunResult:
    """One incremental ingest run over the fetched documents ``docs``.

    Unusable documents (HTTP error, no body, not one JSON object) and
    documents with a kept feature that breaks a raw length limit are
    quarantined whole; the run goes on without them, and fails when no
    fetched document is usable.  No kept row: an
    empty SUCCESS that carries the previous cursor and writes nothing
    else.  Any other error logs FAILURE with its message; rows that the run
    had appended by then are taken back.  ``stop_before_log`` stops the run after the raw append and
    before the ledger row, as a crash would.  With a ``lookback`` the run
    keeps rows from (cursor - lookback) on, so late-reported events are
    still stored, and logs the greater of the previous cursor and its own.
    """
    run_ts = run_ts or _utc_now()
    state = read_ledger_state(warehouse.ledger(spark), job_id, source)
    load_id = state.next_load_id
    attempt = None
    try:
        parsed, kept = read_documents(docs, state.cursor_ms - lookback // dt.timedelta(milliseconds=1), min_magnitude)
        bad_docs = kept.where(violates_limits(RAW_LENGTH_LIMITS)).select("doc_id").distinct()
        quarantined = (parsed.where(F.col("outcome").isin(UNUSABLE_OUTCOMES))
                       .select("doc_id", F.col("outcome").alias("reason"))
                       .unionByName(bad_docs.select("doc_id", F.lit("length_limit").alias("reason"))))
        held = quarantine(warehouse, quarantined.withColumn("load_id", F.lit(load_id).cast("long")))
        fetched = parsed.agg(F.count(F.lit(1)).alias("n")).first()["n"]
        held_count = held.distinct().count()
        if fetched > 0 and held_count == fetched:
            raise UnusableFetch(f"all {fetched} fetched document(s) quarantined as unusable")
        batch = kept.join(held, "doc_id", "left_anti")
        stats = batch.agg(F.count(F.lit(1)).alias("n"), F.max("time").alias("max_time")).first()
        if stats["n"] == 0:
            warehouse.append_ledger(spark, [success_row(load_id, job_id, source, run_ts, state.last_updated_time, 0)])
            return RunResult(load_id, "SUCCESS", 0, state.last_updated_time, None,
                             spark.createDataFrame([], RAW_SCHEMA))
        # The cursor never moves back (a look-back run may keep only rows before it).
        cursor = max(cursor_after(stats["max_time"]), ms_to_wall_clock(state.cursor_ms))
        landing_rows = conform_to_schema(batch, RAW_SCHEMA,
                                         defaults={"dwh_create_timestamp": F.lit(run_ts).cast("timestamp")})
        landing_rows.write.mode("overwrite").parquet(warehouse.landing_dir)
        landing = warehouse.landing(spark)
        attempt, rows = warehouse.append_raw(spark, unseen_events(landing, warehouse.raw_history(spark)), load_id)
        if stop_before_log:
            raise IngestInterrupted(f"run {load_id} stopped after appending {rows} rows")
        warehouse.append_ledger(spark, [success_row(load_id, job_id, source, run_ts, cursor, rows)])
        return RunResult(load_id, "SUCCESS", rows, cursor, None, spark.read.schema(RAW_SCHEMA).parquet(attempt))
    except IngestInterrupted:
        raise
    except Exception as exc:  # the run's failure is data for the ledger
        message = log_failure(spark, warehouse, load_id, job_id, source, run_ts, exc, attempt)
        return RunResult(load_id, "FAILURE", 0, None, message, spark.createDataFrame([], RAW_SCHEMA))


def ledger_row(spark: SparkSession, warehouse: Warehouse, load_id: int) -> DataFrame:
    return warehouse.ledger(spark).where(F.col("load_id") == load_id)


# ---- documents judged one by one ----

def empty_runs(spark: SparkSession, warehouse: Warehouse, docs: DataFrame,
               job_id: str = MAIN_JOB, source: str = MAIN_SOURCE) -> DataFrame:
    """Log an empty SUCCESS for every document without features, in request order.

    Empty runs never move the cursor, so each carries the cursor of the
    latest successful run.  Returns the ledger rows, read back.
    """
    state = read_ledger_state(warehouse.ledger(spark), job_id, source)
    run_ts = _utc_now().replace(tzinfo=None)
    empty = parse_feed_documents(docs).where(F.col("outcome").isin("no_features", "empty"))
    rows = ordinal(empty.select(*DOCUMENT_ORDER), DOCUMENT_ORDER).select(
        "doc_id", (F.lit(state.next_load_id - 1) + F.col("k")).cast("long").alias("load_id"),
        F.lit(job_id).alias("job_id"), F.lit(source).alias("source_name"),
        F.lit(run_ts).cast("timestamp_ntz").alias("last_query_time"),
        F.lit(state.last_updated_time).cast("timestamp_ntz").alias("last_updated_time"),
        F.lit(0).cast("long").alias("new_rows_ingested"), F.lit("SUCCESS").alias("status"),
        F.lit(None).cast("string").alias("error_message"))
    return _log_document_runs(spark, warehouse, rows)


def failed_runs(spark: SparkSession, warehouse: Warehouse, docs: DataFrame, job_id: str = MAIN_JOB,
                source: str = MAIN_SOURCE, min_magnitude: float = MIN_MAGNITUDE) -> DataFrame:
    """Log a FAILURE for every document a run cannot use, in request order.

    Unusable: HTTP error, no body, not one JSON object, or a feature that
    passes the run's filter and breaks a raw length limit.  Failures never
    move the cursor.  Returns the ledger rows, read back.
    """
    state = read_ledger_state(warehouse.ledger(spark), job_id, source)
    run_ts = _utc_now().replace(tzinfo=None)
    parsed = parse_feed_documents(docs).select(*DOCUMENT_ORDER, "outcome")
    kept = feed_since_cursor(flatten_features(docs), state.cursor_ms, min_magnitude)
    too_long = (kept.where(violates_limits(RAW_LENGTH_LIMITS)).groupBy("doc_id")
                .agg(F.count(F.lit(1)).alias("_n")))
    failing = (parsed.join(too_long, "doc_id", "left")
               .where(F.col("outcome").isin(UNUSABLE_OUTCOMES) | F.col("_n").isNotNull()))
    message = (F.when(F.col("outcome") == "http_error", F.lit("HTTP error from the feed service"))
               .when(F.col("outcome") == "no_body", F.lit("Feed response has no body"))
               .when(F.col("outcome") == "not_json", F.lit("Feed response is not a JSON object"))
               .otherwise(F.concat(F.lit("Value longer than the raw table allows in "),
                                   F.col("_n").cast("string"), F.lit(" feature(s)"))))
    rows = ordinal(failing.select(*DOCUMENT_ORDER, message.alias("error_message")), DOCUMENT_ORDER).select(
        "doc_id", (F.lit(state.next_load_id - 1) + F.col("k")).cast("long").alias("load_id"),
        F.lit(job_id).alias("job_id"), F.lit(source).alias("source_name"),
        F.lit(run_ts).cast("timestamp_ntz").alias("last_query_time"),
        F.lit(None).cast("timestamp_ntz").alias("last_updated_time"),
        F.lit(0).cast("long").alias("new_rows_ingested"), F.lit("FAILURE").alias("status"), "error_message")
    return _log_document_runs(spark, warehouse, rows)


def _log_document_runs(spark: SparkSession, warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Append per-document ledger rows and return them (with doc_id) as stored."""
    path = f"{warehouse.root}/document_runs"
    rows.write.mode("overwrite").parquet(path)
    runs = spark.read.parquet(path)
    warehouse.append_ledger(spark, runs.select(*LEDGER_NAMES))
    return runs


__all__ = [
    "DEFAULT_START", "RunResult", "batch_counts", "conform_raw_batch",
    "empty_runs", "failed_runs", "feed_since_cursor", "ingest_run", "last_watermark",
    "next_watermark", "read_ledger_state", "unseen_events", "unseen_events_strict",
]


# DuckDB statement of the cursor read over an ``ingest_ledger`` view, used by the tests as an oracle.
LAST_WATERMARK_SQL = """
WITH ok AS (
  SELECT load_id, last_updated_time FROM ingest_ledger
  WHERE job_id = 'P1' AND source_name = 'QUAKE_FEED' AND status = 'SUCCESS'
  ORDER BY load_id DESC LIMIT 1
)
SELECT ok.load_id, ok.last_updated_time,
       coalesce(strftime(ok.last_updated_time, '%Y-%m-%dT%H:%M:%S'), '2026-01-01') AS start_time
FROM (SELECT 1) AS one LEFT JOIN ok ON true
"""


def _feed_sql(select: str) -> str:
    from seisflow.sources.feed import FEED_CTES
    cursor = """
cursor_row AS (
  SELECT coalesce(strftime(max_by(last_updated_time, load_id), '%Y-%m-%dT%H:%M:%S'), '2026-01-01') AS start_time
  FROM ingest_ledger WHERE job_id = 'P1' AND source_name = 'QUAKE_FEED' AND status = 'SUCCESS'
), cursor_ms AS (
  SELECT epoch_ms(CAST(start_time AS TIMESTAMP)) AS ms FROM cursor_row
)"""
    return "WITH " + FEED_CTES + "," + cursor + "\n" + select


# DuckDB statements over views named after the input tables, used by the tests as oracles.
FEED_SINCE_CURSOR_SQL = _feed_sql(
    "SELECT r.* EXCLUDE (arrived_at) FROM feature_rows r, cursor_ms WHERE r.time >= cursor_ms.ms AND r.mag >= 5")
NEXT_WATERMARK_SQL = _feed_sql("""
SELECT d.doc_id, max(r.time) AS max_time,
       CAST(to_timestamp(floor(max(r.time) / 1000) + 1) AT TIME ZONE 'UTC' AS TIMESTAMP) AS next_watermark
FROM doc_outcomes d LEFT JOIN feature_rows r ON r.doc_id = d.doc_id
WHERE d.outcome = 'ok' GROUP BY d.doc_id""")
BATCH_COUNTS_SQL = _feed_sql("""
SELECT d.doc_id,
       CAST(CASE WHEN d.outcome = 'ok' THEN json_array_length(d.j, '$.features') ELSE 0 END AS BIGINT) AS fetched_rows,
       count(r.id) FILTER (WHERE r.id NOT IN (SELECT id FROM quake_history WHERE id IS NOT NULL)) AS new_rows
FROM doc_outcomes d LEFT JOIN feature_rows r ON r.doc_id = d.doc_id
WHERE d.outcome IN ('ok', 'empty', 'no_features') GROUP BY ALL""")
APPEND_UNSEEN_EVENTS_SQL = _feed_sql("""
SELECT doc_id, feature_index, id, updated FROM feature_rows
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM quake_history WHERE id IS NOT NULL)""")
NEW_EVENT_IDS_STRICT_SQL = _feed_sql("""
SELECT doc_id, feature_index, id FROM feature_rows
WHERE id NOT IN (SELECT id FROM quake_history)
   OR NOT EXISTS (SELECT 1 FROM quake_history)""")
CONFORM_RAW_BATCH_SQL = _feed_sql("""
SELECT doc_id, feature_index, column_name, id, CAST(len AS INTEGER) AS length FROM (
  SELECT doc_id, feature_index, id,
         unnest([{'c': 'id', 'n': length(id), 'm': 50}, {'c': 'place', 'n': length(place), 'm': 256},
                 {'c': 'url', 'n': length(url), 'm': 512}, {'c': 'detail', 'n': length(detail), 'm': 512},
                 {'c': 'alert', 'n': length(alert), 'm': 10}, {'c': 'status', 'n': length(status), 'm': 20},
                 {'c': 'net', 'n': length(net), 'm': 10}, {'c': 'code', 'n': length(code), 'm': 50},
                 {'c': 'ids', 'n': length(ids), 'm': 256}, {'c': 'sources', 'n': length(sources), 'm': 256},
                 {'c': 'types', 'n': length(types), 'm': 512}, {'c': 'magtype', 'n': length(magtype), 'm': 10},
                 {'c': 'type', 'n': length(type), 'm': 20}, {'c': 'title', 'n': length(title), 'm': 256}]) AS v
  FROM feature_rows)
CROSS JOIN LATERAL (SELECT v.c AS column_name, v.n AS len, v.m AS lim)
WHERE len > lim""")

INGEST_EMPTY_BATCH_SQL = _feed_sql("""
, top AS (SELECT max(load_id) AS max_id FROM ingest_ledger),
carried AS (
  SELECT max_by(last_updated_time, load_id) AS t FROM ingest_ledger
  WHERE job_id = 'P1' AND source_name = 'QUAKE_FEED' AND status = 'SUCCESS'
)
SELECT d.doc_id, top.max_id + row_number() OVER (ORDER BY d.requested_at, d.arrived_at, d.doc_id) AS load_id,
       'P1' AS job_id, 'QUAKE_FEED' AS source_name, 'SUCCESS' AS status, CAST(0 AS BIGINT) AS new_rows_ingested,
       carried.t AS last_updated_time
FROM doc_outcomes d, top, carried WHERE d.outcome IN ('no_features', 'empty')""")


def _feed_batch_rows_sql() -> str:
    cols = ", ".join(RAW_FEED_NAMES)
    long_value = " OR ".join(f"length({c}) > {n}" for c, n in RAW_LENGTH_LIMITS.items())
    return _feed_sql(f"""
, kept AS (SELECT r.* FROM feature_rows r, cursor_ms WHERE r.time >= cursor_ms.ms AND r.mag >= 5)
, held AS (SELECT DISTINCT doc_id FROM kept WHERE {long_value})
SELECT {cols} FROM kept
WHERE doc_id NOT IN (SELECT doc_id FROM held) AND id IS NOT NULL
  AND id NOT IN (SELECT id FROM quake_history WHERE id IS NOT NULL)""")


# DuckDB statement of the rows one ingest run appends (without their load time).
INGEST_FEED_BATCH_ROWS_SQL = _feed_batch_rows_sql()
