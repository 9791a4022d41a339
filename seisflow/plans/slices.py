"""Incremental ingest of a feed that is asked for one time slice after another.

A run requests everything since its cursor in adjoining slices.  Slices
can fail one by one: the run stores what the others returned, and the
cursor stops at the first failed slice, so a later run asks for it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.operators.conform import conform_to_schema, violates_limits
from seisflow.plans.ingest import (
    MAIN_JOB, MAIN_SOURCE, UnusableFetch, cursor_after, log_failure, ms_to_wall_clock, read_ledger_state,
    success_row, unseen_events,
)
from seisflow.schemas import RAW_LENGTH_LIMITS, RAW_SCHEMA
from seisflow.sources.feed import UNUSABLE_OUTCOMES, flatten_parsed, parse_feed_documents, spread
from seisflow.sources.tables import Warehouse

SLICE_COLUMNS = ["starttime", "endtime", "min_magnitude"]


def parse_slices(slices: DataFrame) -> DataFrame:
    """Replies to slice requests as classified feed documents; ``doc_id`` is the ``slice_id``."""
    docs = slices.select(F.col("slice_id").alias("doc_id"), "http_status", "body", *SLICE_COLUMNS)
    return parse_feed_documents(spread(docs), keep_features=True)


def slice_features(parsed: DataFrame) -> DataFrame:
    """Feature rows that belong to their slice.

    The feed takes both bounds as inclusive; a row at the far edge is left
    to the next slice, so none comes twice.
    """
    flat = flatten_parsed(parsed, extra=SLICE_COLUMNS)
    return flat.where((F.col("time") >= F.unix_millis("starttime")) & (F.col("time") < F.unix_millis("endtime"))
                      & (F.col("mag") >= F.col("min_magnitude"))).drop(*SLICE_COLUMNS)


def ingest_slices(spark: SparkSession, warehouse: Warehouse, slices: DataFrame, run_at: dt.datetime,
                  job_id: str = MAIN_JOB, source: str = MAIN_SOURCE) -> tuple:
    """One run over the replies to its slices; returns its row for the run report.

    Over-long rows are quarantined singly, with their ``slice_id``.  When every
    slice failed the run fails and appends nothing.
    """
    state = read_ledger_state(warehouse.ledger(spark), job_id, source)
    load_id, start = state.next_load_id, ms_to_wall_clock(state.cursor_ms)
    parsed = parse_slices(slices).persist(StorageLevel.MEMORY_AND_DISK)
    batch, attempt, n_failed = None, None, 0
    try:
        failed = F.col("outcome").isin(UNUSABLE_OUTCOMES)
        open_from = F.when(failed & (F.unix_millis("endtime") > state.cursor_ms), F.unix_millis("starttime"))
        replies = parsed.agg(F.count(F.lit(1)).alias("n"), F.count_if(failed).alias("failed"),
                             F.min(open_from).alias("open_from")).first()
        n_failed = replies["failed"]
        if replies["n"] == n_failed:
            raise UnusableFetch(f"all {n_failed} requested slice(s) failed")
        batch = slice_features(parsed).where(F.col("time") >= state.cursor_ms).withColumn(
            "too_long", F.coalesce(violates_limits(RAW_LENGTH_LIMITS), F.lit(False))).persist(
            StorageLevel.MEMORY_AND_DISK)
        (batch.where("too_long").drop("too_long").withColumnRenamed("doc_id", "slice_id")
         .withColumn("load_id", F.lit(load_id).cast("long"))
         .write.mode("append").parquet(warehouse.table_path("slice_quarantine")))
        kept = batch.where("not too_long")
        stats = kept.agg(F.count(F.lit(1)).alias("n"), F.max("time").alias("max_time")).first()
        rows, cursor = 0, state.last_updated_time
        if stats["n"]:
            cursor = cursor_after(stats["max_time"])
            if replies["open_from"] is not None:
                cursor = min(cursor, ms_to_wall_clock(replies["open_from"]))
            cursor = max(cursor, start)
            conform_to_schema(kept, RAW_SCHEMA, defaults={
                "dwh_create_timestamp": F.lit(run_at).cast("timestamp")}).write.mode("overwrite").parquet(
                warehouse.landing_dir)
            attempt, rows = warehouse.append_raw(
                spark, unseen_events(warehouse.landing(spark), warehouse.raw_history(spark)), load_id)
        warehouse.append_ledger(spark, [success_row(load_id, job_id, source, run_at, cursor, rows)])
        return run_at, load_id, "SUCCESS", rows, cursor, n_failed
    except Exception as exc:  # the run's failure is data for the ledger
        log_failure(spark, warehouse, load_id, job_id, source, run_at, exc, attempt)
        return run_at, load_id, "FAILURE", 0, None, n_failed
    finally:
        parsed.unpersist()
        if batch is not None:
            batch.unpersist()


def ingest_from_cursor(spark: SparkSession, warehouse: Warehouse, slices: DataFrame) -> DataFrame:
    """Ingest recorded replies run by run, in order of ``run_at``; each sees what earlier runs left."""
    # One value per run: runs are few, and each depends on the one before.
    moments = [r["at"] for r in slices.select(F.unix_micros("run_at").alias("at")).distinct().orderBy("at").collect()]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [ingest_slices(spark, warehouse, slices.where(F.unix_micros("run_at") == at),
                          epoch + dt.timedelta(microseconds=at)) for at in moments]
    return spark.createDataFrame(rows, "run_at timestamp, load_id bigint, status string, new_rows_ingested bigint, "
                                       "last_updated_time timestamp_ntz, failed_slices bigint")
