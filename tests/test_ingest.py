"""Ingest runs: replay equals one-by-one runs; reruns and crashes add nothing twice."""

import datetime as dt
import os
import uuid

import pytest

from pyspark.sql import functions as F

from seisflow.plans import ingest
from seisflow.plans.replay import replay_documents
from seisflow.schemas import RAW_FEED_NAMES
from seisflow.session import checkpoint_root
from seisflow.sources.tables import InputTables, Warehouse


def _warehouse(spark, folder):
    t = InputTables(folder)
    return Warehouse(f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex[:8]}", t.path("quake_history"),
                     t.path("ingest_ledger"))


@pytest.mark.parametrize("lookback", [dt.timedelta(0), dt.timedelta(days=7)])
def test_replay_equals_sequential_runs(spark, tiny_dir, lookback):
    docs = InputTables(tiny_dir).read(spark, "feed_documents")
    run_ts = dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc)

    # Brute force: one real ingest run per document, in request order.
    seq = _warehouse(spark, tiny_dir)
    order = [r.doc_id for r in docs.orderBy(*ingest.DOCUMENT_ORDER).select("doc_id").collect()]
    expected = {}
    for doc_id in order:
        res = ingest.ingest_run(spark, seq, docs.where(F.col("doc_id") == doc_id), run_ts=run_ts, lookback=lookback)
        expected[doc_id] = (res.load_id, res.status, res.new_rows_ingested, res.last_updated_time)

    planned = _warehouse(spark, tiny_dir)
    got = {r.doc_id: (r.load_id, r.status, r.new_rows_ingested, r.last_updated_time)
           for r in replay_documents(spark, planned, docs, lookback=lookback, run_ts=run_ts).collect()}
    assert got == expected
    seq_raw = sorted(map(tuple, seq.raw_history(spark).select(*RAW_FEED_NAMES).collect()), key=str)
    planned_raw = sorted(map(tuple, planned.raw_history(spark).select(*RAW_FEED_NAMES).collect()), key=str)
    assert seq_raw == planned_raw
    held, planned_held = (sorted((r.load_id, r.doc_id, r.reason) for r in spark.read.parquet(w.quarantine_dir).collect())
                          for w in (seq, planned))
    assert held == planned_held != []


def test_rerun_adds_nothing_and_keeps_cursor(spark, small_dir):
    wh = _warehouse(spark, small_dir)
    docs = InputTables(small_dir).read(spark, "feed_documents")
    first = ingest.ingest_run(spark, wh, docs)
    raw_after_first = wh.raw_history(spark).count()
    second = ingest.ingest_run(spark, wh, docs)
    assert first.status == "SUCCESS" and first.new_rows_ingested > 0
    assert (second.status, second.new_rows_ingested, second.last_updated_time) == \
        ("SUCCESS", 0, first.last_updated_time)
    assert second.load_id == first.load_id + 1
    assert wh.raw_history(spark).count() == raw_after_first


def test_crash_between_append_and_log_is_resumable(spark, small_dir):
    wh = _warehouse(spark, small_dir)
    clean = _warehouse(spark, small_dir)
    docs = InputTables(small_dir).read(spark, "feed_documents")
    try:
        ingest.ingest_run(spark, wh, docs, stop_before_log=True)
        raise AssertionError("the run should have stopped")
    except ingest.IngestInterrupted:
        pass
    rerun = ingest.ingest_run(spark, wh, docs)
    whole = ingest.ingest_run(spark, clean, docs)
    assert (rerun.load_id, rerun.status, rerun.new_rows_ingested) == (whole.load_id, "SUCCESS", 0)
    assert rerun.last_updated_time == whole.last_updated_time
    assert wh.raw_history(spark).count() == clean.raw_history(spark).count()


def test_strict_not_in_blocks_on_null_history_id(spark):
    batch = spark.createDataFrame([("a",), (None,), ("b",)], "id string")
    with_null = spark.createDataFrame([("b",), (None,)], "id string")
    clean = spark.createDataFrame([("b",)], "id string")
    empty = spark.createDataFrame([], "id string")
    assert ingest.unseen_events_strict(batch, with_null).count() == 0
    assert [r.id for r in ingest.unseen_events_strict(batch, clean).collect()] == ["a"]
    assert ingest.unseen_events_strict(batch, empty).count() == 3
    assert sorted(r.id for r in ingest.unseen_events(batch, with_null).collect()) == ["a"]


def test_empty_and_failed_documents_are_logged(spark, small_dir):
    wh = _warehouse(spark, small_dir)
    docs = InputTables(small_dir).read(spark, "feed_documents")
    before = ingest.read_ledger_state(wh.ledger(spark))
    empty = ingest.empty_runs(spark, wh, docs).orderBy("load_id").collect()
    assert all(r.status == "SUCCESS" and r.new_rows_ingested == 0 for r in empty)
    assert all(r.last_updated_time == before.last_updated_time for r in empty)
    failed = ingest.failed_runs(spark, wh, docs).collect()
    assert failed and all(r.status == "FAILURE" and r.error_message for r in failed)
    after = ingest.read_ledger_state(wh.ledger(spark))
    assert after.start_time == before.start_time
    assert os.path.isdir(wh.ledger_dir)


def test_unusable_documents_and_append_counts_are_stored(spark, small_dir):
    from seisflow.plans.ingest import append_unseen, validate_documents
    from seisflow.sources.feed import UNUSABLE_OUTCOMES
    t = InputTables(small_dir)
    docs = t.read(spark, "feed_documents")
    wh = _warehouse(spark, small_dir)
    judged = validate_documents(spark, wh, docs)
    unusable = sorted((r.doc_id, r.outcome) for r in judged.collect() if r.outcome in UNUSABLE_OUTCOMES)
    assert unusable and sorted((r.doc_id, r.reason) for r in spark.read.parquet(wh.quarantine_dir).collect()) == unusable
    before = wh.raw_history(spark).count()
    appended = append_unseen(spark, wh, docs).count()
    assert appended and wh.raw_history(spark).count() == before + appended
    assert [r.new_rows_ingested for r in wh.ledger(spark).where("job_id = 'APPEND'").collect()] == [appended]


def test_backfill_stores_missed_events_and_leaves_the_cursor(spark, tiny_dir):
    from seisflow.plans.replay import backfill_missed
    from seisflow.sources.feed import flatten_features
    docs, wh = InputTables(tiny_dir).read(spark, "feed_documents"), _warehouse(spark, tiny_dir)
    replay_documents(spark, wh, docs)
    cursor = ingest.last_watermark(wh.ledger(spark)).collect()
    held = {r.id for r in wh.raw_history(spark).select("id").collect()}
    strong = [(r.doc_id, r.feature_index, r.id) for r in flatten_features(docs).where("mag >= 5").collect() if r.id]
    got = backfill_missed(spark, wh, docs)
    assert sorted((r.doc_id, r.feature_index, r.id) for r in got.collect()) == sorted(
        r for r in strong if r[2] not in held) != []
    assert backfill_missed(spark, wh, docs).count() == 0
    assert ingest.last_watermark(wh.ledger(spark)).collect() == cursor
    runs = wh.ledger(spark).where("source_name = 'QUAKE_FEED_BACKFILL'").orderBy("load_id").collect()[-2:]
    assert [r.last_updated_time is None for r in runs] == [False, True]
