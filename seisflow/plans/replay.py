"""Replays: every fetched document as its own ingest run, in request order.

Run k sees the cursor and raw rows left by runs 1..k-1.  Instead of k
Spark jobs in sequence, the replay is planned in three steps:

1. One distributed pass summarises each document: its parse outcome,
   the latest event time among features with magnitude >= 5, and the
   latest such time among features that break a raw length limit.
2. The cursor recurrence is solved over these summaries as a running
   maximum (see ``plan_replay``), in distributed passes over one small
   row per document: it decides each run's status, the time filter it
   applies and the cursor it logs.
3. One distributed pass selects the appended rows: features kept by
   their run whose id raw history lacks, taken from the first run that
   keeps that id (every copy in that document).  Raw rows, ledger rows
   and the landing table are then written once each.

The result equals running the documents one by one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.functions.time import epoch_ms_to_timestamp
from seisflow.operators.conform import violates_limits
from seisflow.operators.joins import new_rows, stored_keys
from seisflow.operators.ordering import ordinal, running_max
from seisflow.plans.ingest import (
    DOCUMENT_ORDER, MAIN_JOB, MAIN_SOURCE, MIN_MAGNITUDE, _utc_now, cursor_after, quarantine, read_ledger_state,
    success_row,
)
from seisflow.session import new_work_dir
from seisflow.schemas import LEDGER_NAMES, RAW_FEED_NAMES, RAW_LENGTH_LIMITS
from seisflow.sources.feed import UNUSABLE_OUTCOMES, flatten_features, flatten_parsed, parse_feed_documents, spread
from seisflow.sources.tables import Warehouse

BACKFILL_JOB = "P2"
BACKFILL_SOURCE = "QUAKE_FEED_BACKFILL"


def document_summaries(parsed: DataFrame, features: DataFrame, min_magnitude: float = MIN_MAGNITUDE) -> DataFrame:
    """Per parsed document: order keys, outcome, latest qualifying time and latest too-long time."""
    stats = features.where(F.col("mag") >= F.lit(min_magnitude)).groupBy("doc_id").agg(
        F.max("time").alias("max_time"),
        F.max(F.when(violates_limits(RAW_LENGTH_LIMITS), F.col("time"))).alias("max_bad_time"))
    return parsed.select(*DOCUMENT_ORDER, "outcome").join(stats, "doc_id", "left")


@dataclass
class ReplayPlan:
    runs: DataFrame          # per document: load_id, status, reason, filter_ms, keeps_rows, cursor, message
    appended: DataFrame      # raw feed columns + load_id
    landing: DataFrame       # kept rows of the last run that kept any
    features: DataFrame      # flattened features of the documents (persisted while planning)


def plan_replay(spark: SparkSession, history: DataFrame, ledger: DataFrame, docs: DataFrame,
                lookback: dt.timedelta = dt.timedelta(0), job_id: str = MAIN_JOB, source: str = MAIN_SOURCE,
                min_magnitude: float = MIN_MAGNITUDE) -> ReplayPlan:
    """Plan the replay of ``docs`` as one run each, after ``ledger`` and ``history``.

    The cursor recurrence is computed as a running maximum: cursors are
    whole seconds and never move back, so after run k the cursor is the
    greatest of the starting cursor and ``floor(M / 1 s) + 1 s`` over the
    runs up to k that were not failures, where M is a run's latest
    qualifying event time (a run keeping nothing cannot raise it).
    Whether a run with an over-long value fails depends on the cursor
    before it; the set of such runs that succeed is found by a monotone
    fixpoint (start with none, admit those that succeed under the current
    cursors, repeat), which converges to the sequential answer because
    admitting runs only raises cursors.  Every step is a distributed
    pass over one small row per document.

    With a ``lookback`` each run keeps rows from (cursor - lookback) on and
    logs the greater of the previous cursor and its own; ids already
    stored are never appended again, which keeps the overlap harmless.
    """
    state = read_ledger_state(ledger, job_id, source)
    lookback_ms = lookback // dt.timedelta(milliseconds=1)
    start_ms = state.cursor_ms
    parsed = parse_feed_documents(spread(docs), keep_features=True).persist(StorageLevel.MEMORY_AND_DISK)
    features = flatten_parsed(parsed).persist(StorageLevel.MEMORY_AND_DISK)
    # Numbering reads its rows twice, so they are stored first.
    summaries = _stored(spark, document_summaries(parsed, features, min_magnitude), "document-summaries")
    parsed.unpersist()
    numbered = ordinal(summaries, DOCUMENT_ORDER)
    t = F.col("max_time")
    base = numbered.select(
        "doc_id", "k", "outcome", "max_time", "max_bad_time",
        (~F.col("outcome").isin(UNUSABLE_OUTCOMES)).alias("usable"),
        (t - F.pmod(t, F.lit(1000)) + F.lit(1000)).alias("step_cursor"))
    admitted = F.col("usable") & F.col("max_bad_time").isNull()
    flags = _stored(spark, base.withColumn("admitted", admitted), "replay-flags")
    while True:
        cursors = _cursor_before(flags, start_ms)
        floor_ms = F.col("prev_cursor") - F.lit(lookback_ms)
        newly = (F.col("usable") & ~F.col("admitted") & (F.col("max_bad_time") < floor_ms))
        if cursors.where(newly).limit(1).count() == 0:
            break
        flags = _stored(spark, cursors.withColumn("admitted", F.col("admitted") | newly).drop("prev_cursor"),
                        "replay-flags")

    floor_ms = F.col("prev_cursor") - F.lit(lookback_ms)
    status = (F.when(~F.col("usable"), "FAILURE")
              .when(F.col("max_bad_time") >= floor_ms, "FAILURE").otherwise("SUCCESS"))
    keeps = (status == "SUCCESS") & F.col("max_time").isNotNull() & (F.col("max_time") >= floor_ms)
    message = (F.when(~F.col("usable"), F.concat(F.lit("Feed document unusable: "), F.col("outcome")))
               .when(status == "FAILURE", F.lit("Value longer than the raw table allows")))
    reason = F.when(~F.col("usable"), F.col("outcome")).when(status == "FAILURE", "length_limit")
    decided = cursors.select("doc_id", "k", status.alias("status"), reason.alias("reason"), floor_ms.alias("filter_ms"),
                             keeps.alias("keeps_rows"), "prev_cursor", "step_cursor", message.alias("error_message"))
    # An empty success carries the cursor of the latest success before it: a run of this replay that
    # kept rows, else the ledger's own.
    marked = running_max(decided.withColumn("_kept", F.col("keeps_rows").cast("int")), "k", "_kept", "_kept_before")
    own = F.timestamp_add("MILLISECOND", F.greatest("prev_cursor", "step_cursor"),
                          F.expr("timestamp_ntz'1970-01-01 00:00:00'"))
    carried = F.when(F.col("_kept_before") == 1, F.timestamp_add(
        "MILLISECOND", F.col("prev_cursor"), F.expr("timestamp_ntz'1970-01-01 00:00:00'"))).otherwise(
        F.lit(state.last_updated_time).cast("timestamp_ntz"))
    runs_df = _stored(spark, marked.select(
        "doc_id", (F.lit(state.next_load_id - 1) + F.col("k")).cast("long").alias("load_id"), "status", "reason",
        F.col("filter_ms").cast("long").alias("filter_ms"), "keeps_rows",
        F.when(F.col("status") == "FAILURE", F.lit(None).cast("timestamp_ntz"))
        .when(F.col("keeps_rows"), own).otherwise(carried).alias("last_updated_time"),
        "error_message"), "replay-runs")

    keeping = runs_df.where(F.col("keeps_rows")).select("doc_id", "load_id", "filter_ms")
    kept = (features.join(keeping, "doc_id")
            .where((F.col("time") >= F.col("filter_ms")) & (F.col("mag") >= F.lit(min_magnitude))))
    with_id = kept.where(F.col("id").isNotNull())
    first_run = with_id.groupBy("id").agg(F.min("load_id").alias("_first"))
    firsts = (with_id.join(first_run, "id")
              .where(F.col("load_id") == F.col("_first")).drop("_first"))
    stored = stored_keys(history, firsts, "id")
    appended = firsts.join(stored, "id", "left_anti").select(*RAW_FEED_NAMES, "load_id", "doc_id", "feature_index")
    last_keeping = keeping.agg(F.max("load_id").alias("_last"))
    landing = kept.join(last_keeping, F.col("load_id") == F.col("_last")).select(*RAW_FEED_NAMES)
    return ReplayPlan(runs_df, appended, landing, features)


def _cursor_before(flags: DataFrame, start_ms: int) -> DataFrame:
    """Add ``prev_cursor``: the cursor in force before each run, given the admitted runs."""
    contrib = flags.withColumn("_step", F.when(F.col("admitted"), F.col("step_cursor")))
    return (running_max(contrib, "k", "_step", "_prev_step")
            .withColumn("prev_cursor", F.greatest(F.lit(start_ms), F.col("_prev_step")))
            .drop("_step", "_prev_step"))


def _stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def replay_documents(spark: SparkSession, warehouse: Warehouse, docs: DataFrame,
                     lookback: dt.timedelta = dt.timedelta(0), run_ts: dt.datetime | None = None,
                     job_id: str = MAIN_JOB, source: str = MAIN_SOURCE) -> DataFrame:
    """Run the replay against the warehouse and return one row per document.

    Columns: doc_id, load_id, status, new_rows_ingested, last_updated_time,
    error_message.  Documents of failed runs are quarantined.  Raw rows, ledger rows and the landing table are each
    written once.
    """
    run_ts = run_ts or _utc_now()
    plan = plan_replay(spark, warehouse.raw_history(spark), warehouse.ledger(spark), docs, lookback,
                       job_id, source)
    stamp = F.lit(run_ts).cast("timestamp")
    # Rows of one run go to one task, so that its folder gets one file and not one from every task.
    (plan.appended.select(*RAW_FEED_NAMES, stamp.alias("dwh_create_timestamp"), "load_id")
     .hint("rebalance", F.col("load_id")).write.partitionBy("load_id").mode("append").parquet(warehouse.raw_dir))
    counts = (warehouse.appended_raw(spark).groupBy("load_id").agg(F.count(F.lit(1)).alias("_rows")))
    runs = plan.runs
    quarantine(warehouse, runs.where(F.col("status") == "FAILURE").select("doc_id", "reason", "load_id"))
    ledger_rows = (runs.join(counts, "load_id", "left").select(
        "doc_id", "load_id", F.lit(job_id).alias("job_id"), F.lit(source).alias("source_name"),
        F.lit(run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz").alias("last_query_time"),
        "last_updated_time",
        F.when(F.col("keeps_rows"), F.coalesce("_rows", F.lit(0))).otherwise(F.lit(0)).cast("long")
        .alias("new_rows_ingested"),
        "status", "error_message"))
    path = f"{warehouse.root}/document_runs"
    ledger_rows.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    warehouse.append_ledger(spark, stored.select(*LEDGER_NAMES))
    landing = plan.landing.select(*RAW_FEED_NAMES, stamp.alias("dwh_create_timestamp"))
    if runs.where(F.col("keeps_rows")).limit(1).count() > 0:
        landing.write.mode("overwrite").parquet(warehouse.landing_dir)
    plan.features.unpersist()
    return stored.select("doc_id", "load_id", "status", "new_rows_ingested", "last_updated_time", "error_message")


def backfill_missed(spark: SparkSession, warehouse: Warehouse, docs: DataFrame,
                    min_magnitude: float = MIN_MAGNITUDE) -> DataFrame:
    """Append fetched events that raw history lacks, whatever their time, in a run that leaves the main cursor alone.

    Rows with an over-long value are quarantined singly; every copy of the
    others is appended.  Returns the appended rows with their place in the feed.
    """
    run_ts, load_id = _utc_now(), read_ledger_state(warehouse.ledger(spark)).next_load_id
    strong = flatten_features(docs).where(F.col("mag") >= F.lit(min_magnitude))
    missed = _stored(spark, new_rows(strong, warehouse.raw_history(spark), "id").withColumn(
        "too_long", violates_limits(RAW_LENGTH_LIMITS)), "missed-rows")
    quarantine(warehouse, missed.where("too_long").select(
        "doc_id", F.lit("length_limit").alias("reason"), F.lit(load_id).cast("long").alias("load_id"), "feature_index"))
    kept = missed.where("not too_long").drop("too_long")
    _, rows = warehouse.append_raw(spark, kept.select(
        *RAW_FEED_NAMES, F.lit(run_ts).cast("timestamp").alias("dwh_create_timestamp")), load_id)
    latest = kept.agg(F.max("time")).first()[0]
    warehouse.append_ledger(spark, [success_row(load_id, BACKFILL_JOB, BACKFILL_SOURCE, run_ts,
                                                None if latest is None else cursor_after(latest), rows)])
    return kept


def late_events_missed(spark: SparkSession, history: DataFrame, ledger: DataFrame, docs: DataFrame,
                       min_magnitude: float = MIN_MAGNITUDE) -> DataFrame:
    """Fetched events (magnitude >= 5) that neither history nor the replay ever stores.

    Per id: the latest fetched event time, the documents carrying it and
    its fetched copies (all copies, whatever their magnitude).
    """
    plan = plan_replay(spark, history, ledger, docs, min_magnitude=min_magnitude)
    flat = plan.features.where(F.col("id").isNotNull())
    candidates = flat.where(F.col("mag") >= F.lit(min_magnitude)).select("id").distinct()
    appended_ids = plan.appended.select("id").distinct()
    stored = stored_keys(history, candidates, "id")
    missed_ids = candidates.join(stored, "id", "left_anti").join(appended_ids, "id", "left_anti")
    # Statistics cover every fetched copy of a missed id, whatever its magnitude.
    missed = flat.join(missed_ids, "id", "left_semi")
    report = _stored(spark, missed.groupBy(F.col("id").alias("event_id")).agg(
        epoch_ms_to_timestamp(F.max("time")).alias("event_timestamp"),
        F.count_distinct("doc_id").alias("documents"), F.count(F.lit(1)).alias("copies")), "missed-events")
    plan.features.unpersist()
    return report
