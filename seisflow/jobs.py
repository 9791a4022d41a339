"""Runnable jobs: each takes a session and the folder of input tables.

Every function here reads the warehouse's input tables from
``data_dir`` (``<data_dir>/<table>.parquet``) and returns a DataFrame.
Jobs that store tables (marts, staging, ledger rows, quarantine) write
below a fresh folder under ``spark.checkpoint.dir`` and return what they
read back, so the result is what was stored.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.operators.quality import Suite, run_checks
from seisflow.plans import (
    catalog, checks, declared, environments, extract, extract_model, history, identity, ingest, marts, publish, reconcile,
    refresh, replay, reports, sequences, slices, staging, views, warehouse,
)
from seisflow.session import new_work_dir, stored
from seisflow.sources.feed import flatten_features, flatten_parsed, member_report
from seisflow.sources.seed import seed_code_conflicts
from seisflow.sources.tables import InputTables, Warehouse
from seisflow.streaming import alerts, documents

# Moment at which source freshness is judged in the bundled job.
FRESHNESS_NOW = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return InputTables(data_dir).read(spark, name)


def _seed(spark, data_dir):
    return _t(spark, data_dir, "magnitude_methods").select("magnitude_type_code", "magnitude_type_desc")


def _marts(spark, data_dir, run_ts=None) -> dict[str, DataFrame]:
    raw = _t(spark, data_dir, "quake_history")
    return marts.build_marts(spark, raw, _seed(spark, data_dir), _t(spark, data_dir, "country_names"), run_ts)


def _fact(spark, data_dir):
    return marts.fact_seismic_event(marts.fact_input(_t(spark, data_dir, "quake_history")))


def _dim_event_classification(spark, data_dir):
    return marts.dim_event_classification(staging.stg_event_classification(_t(spark, data_dir, "quake_history")),
                                          _seed(spark, data_dir))


def _dim_location(spark, data_dir):
    return marts.dim_location(staging.stg_location(_t(spark, data_dir, "quake_history")),
                              _t(spark, data_dir, "country_names"))


def _dim_alert_status(spark, data_dir):
    return marts.dim_alert_status(staging.stg_alert_status(_t(spark, data_dir, "quake_history")))


def _stored_marts(spark, data_dir) -> dict[str, DataFrame]:
    """The five marts, each built and written once."""
    return {name: stored(df, name) for name, df in _marts(spark, data_dir).items()}


def _stored(spark: SparkSession, df: DataFrame, name: str, layer: str = "marts") -> DataFrame:
    """Write ``df`` as a fully rebuilt table and return the stored rows."""
    path = f"{new_work_dir(spark, 'warehouse')}/{layer}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- staging ----

def stg_event_classification(spark, data_dir):
    return _stored(spark, staging.stg_event_classification(_t(spark, data_dir, "quake_history")),
                   "stg_event_classification", "staging")


def stg_location(spark, data_dir):
    return _stored(spark, staging.stg_location(_t(spark, data_dir, "quake_history")), "stg_location", "staging")


def stg_alert_status(spark, data_dir):
    return _stored(spark, staging.stg_alert_status(_t(spark, data_dir, "quake_history")),
                   "stg_alert_status", "staging")


def stg_seismic_event(spark, data_dir):
    return _stored(spark, staging.stg_seismic_event(_t(spark, data_dir, "quake_history")),
                   "stg_seismic_event", "staging")


# ---- marts and views ----

def dim_event_classification(spark, data_dir):
    return _stored(spark, _dim_event_classification(spark, data_dir), "dim_event_classification")


def dim_alert_status(spark, data_dir):
    return _stored(spark, _dim_alert_status(spark, data_dir), "dim_alert_status")


def dim_location(spark, data_dir):
    return _stored(spark, _dim_location(spark, data_dir), "dim_location")


def fact_seismic_event(spark, data_dir):
    raw = _t(spark, data_dir, "quake_history")
    path = f"{new_work_dir(spark, 'warehouse')}/marts/fact_seismic_event"
    marts.write_fact(marts.fact_seismic_event(marts.fact_input(raw)), path)
    return marts.read_fact(spark, path)


def dim_event_classification_view(spark, data_dir):
    return views.publish_view(spark, dim_event_classification(spark, data_dir), "dim_event_classification_view")


def dim_alert_status_view(spark, data_dir):
    return views.publish_view(spark, dim_alert_status(spark, data_dir), "dim_alert_status_view")


def dim_location_view(spark, data_dir):
    return views.publish_view(spark, dim_location(spark, data_dir), "dim_location_view")


def fact_seismic_event_view(spark, data_dir):
    return views.publish_view(spark, fact_seismic_event(spark, data_dir), "fact_seismic_event_view")


# ---- analyst reports ----

def seismic_star_join(spark, data_dir):
    m = _marts(spark, data_dir)
    return reports.seismic_star_join(m["fact_seismic_event"], m["dim_date"], m["dim_event_classification"],
                                     m["dim_alert_status"], m["dim_location"])


def monthly_band_summary(spark, data_dir):
    return reports.monthly_band_summary(_fact(spark, data_dir), marts.dim_date(spark),
                                        _dim_event_classification(spark, data_dir))


def country_year_summary(spark, data_dir):
    return reports.country_year_summary(_fact(spark, data_dir), _dim_alert_status(spark, data_dir),
                                        _dim_location(spark, data_dir))


def magnitude_recurrence(spark, data_dir):
    return reports.magnitude_recurrence(_fact(spark, data_dir), _dim_event_classification(spark, data_dir),
                                        _dim_location(spark, data_dir))


def alert_level_summary(spark, data_dir):
    return reports.alert_level_summary(_fact(spark, data_dir), _dim_alert_status(spark, data_dir))


def hemisphere_summary(spark, data_dir):
    return reports.hemisphere_summary(_fact(spark, data_dir), _dim_location(spark, data_dir))


def daily_event_calendar(spark, data_dir):
    return reports.daily_event_calendar(marts.dim_date(spark), _fact(spark, data_dir))


def top_locations(spark, data_dir):
    return reports.top_locations(_fact(spark, data_dir), _dim_location(spark, data_dir))


def unknown_magnitude_types(spark, data_dir):
    return reports.unknown_magnitude_types(_t(spark, data_dir, "quake_history"), _seed(spark, data_dir))


def approx_distinct_places_monthly(spark, data_dir):
    return reports.approx_distinct_places_monthly(_t(spark, data_dir, "quake_history"))


def approx_magnitude_quantiles(spark, data_dir):
    return reports.approx_magnitude_quantiles(_t(spark, data_dir, "quake_history"))


def source_freshness(spark, data_dir):
    return reports.source_freshness(_t(spark, data_dir, "quake_history"), FRESHNESS_NOW)


def ledger_run_report(spark, data_dir):
    return reports.ledger_run_report(_t(spark, data_dir, "ingest_ledger"))


def place_label_agreement(spark, data_dir):
    return reports.place_label_agreement(_t(spark, data_dir, "place_labels"))


# ---- seed ----

def load_magnitude_methods(spark, data_dir):
    """Store the seed as given and return it; NULL codes or descriptions are reported, not dropped.

    The not-NULL check of both columns is written beside the seed table as ``<seed>_checks``.
    """
    folder = f"{new_work_dir(spark, 'warehouse')}/seed"
    _seed(spark, data_dir).write.mode("overwrite").parquet(f"{folder}/magnitude_methods")
    seed = spark.read.parquet(f"{folder}/magnitude_methods")
    suite = Suite(models={"magnitude_methods": seed}).not_null(
        "magnitude_methods", "magnitude_type_code", "magnitude_type_desc")
    run_checks(spark, suite).write.mode("overwrite").parquet(f"{folder}/magnitude_methods_checks")
    return seed


def seed_conflicts(spark, data_dir):
    return seed_code_conflicts(_seed(spark, data_dir))


# ---- feed documents ----

def parse_feed_documents_job(spark, data_dir):
    return ingest.validate_documents(spark, _warehouse(spark, data_dir), _docs(spark, data_dir))


def feed_member_report(spark, data_dir):
    return member_report(_docs(spark, data_dir))


def fetch_feed_slices(spark, data_dir):
    """Features of every recorded reply to a sliced fetch that belong to its slice; a slice asked again comes again."""
    return slices.slice_features(slices.parse_slices(_t(spark, data_dir, "feed_slices")))


def flatten_features_job(spark, data_dir):
    return flatten_features(_t(spark, data_dir, "feed_documents"))


def event_summary(spark, data_dir):
    return reports.event_summary(flatten_features_job(spark, data_dir))


def preview_latest_events(spark, data_dir):
    return reports.preview_latest_events(event_summary(spark, data_dir))


# ---- checks ----

def _stg_event(spark, data_dir):
    return staging.stg_seismic_event(_t(spark, data_dir, "quake_history"))


def check_not_null_staging(spark, data_dir):
    return checks.check_not_null_staging(_stg_event(spark, data_dir))


def check_unique_event_ids(spark, data_dir):
    return checks.check_unique_event_ids(_stg_event(spark, data_dir))


def check_accepted_values(spark, data_dir):
    raw = _t(spark, data_dir, "quake_history")
    return checks.check_accepted_values(staging.stg_alert_status(raw), staging.stg_seismic_event(raw))


def check_coordinate_ranges(spark, data_dir):
    return checks.check_coordinate_ranges(_stg_event(spark, data_dir))


def check_fact_relationships(spark, data_dir):
    m = _stored_marts(spark, data_dir)
    return checks.check_fact_relationships(m["fact_seismic_event"], m)


def check_min_magnitude(spark, data_dir):
    return checks.check_min_magnitude(_fact(spark, data_dir))


def check_country_not_in_region(spark, data_dir):
    return checks.check_country_not_in_region(_dim_location(spark, data_dir))


def run_quality_checks(spark, data_dir):
    raw = _t(spark, data_dir, "quake_history")
    return checks.run_quality_checks(spark, _seed(spark, data_dir), staging.build_staging(raw),
                                     _stored_marts(spark, data_dir))


def check_presentation_views(spark, data_dir):
    """Publish the five views over stored marts and run every check declared for them."""
    m = _stored_marts(spark, data_dir)
    published = {view: views.publish_view(spark, m[mart], view) for view, mart in views.VIEW_OF.items()}
    return run_checks(spark, checks.presentation_suite(published))


def extract_place_gazetteer(spark, data_dir):
    places = _t(spark, data_dir, "quake_history").select("place").where(F.col("place").isNotNull()).distinct()
    out = extract.extract_place_gazetteer(places, _t(spark, data_dir, "country_names"))
    return out.select("place", "region", "country")


# ---- ingest ----

def _warehouse(spark, data_dir):
    tables = InputTables(data_dir)
    return Warehouse(new_work_dir(spark, "warehouse"), tables.path("quake_history"), tables.path("ingest_ledger"))


def _docs(spark, data_dir):
    return _t(spark, data_dir, "feed_documents")


def last_watermark(spark, data_dir):
    return ingest.last_watermark(_t(spark, data_dir, "ingest_ledger"))


def feed_since_cursor(spark, data_dir):
    state = ingest.read_ledger_state(_t(spark, data_dir, "ingest_ledger"))
    return ingest.feed_since_cursor(flatten_features(_docs(spark, data_dir)), state.cursor_ms)


def append_unseen_events(spark, data_dir):
    """Append the fetched rows whose id raw history lacks; return them as appended."""
    batch = ingest.append_unseen(spark, _warehouse(spark, data_dir), _docs(spark, data_dir))
    return batch.select("doc_id", "feature_index", "id", "updated")


def new_event_ids_strict(spark, data_dir):
    flat = flatten_features(_docs(spark, data_dir)).select("doc_id", "feature_index", "id")
    return ingest.unseen_events_strict(flat, _t(spark, data_dir, "quake_history"))


def next_watermark(spark, data_dir):
    return ingest.next_watermark(_docs(spark, data_dir))


def batch_counts(spark, data_dir):
    return ingest.batch_counts(_docs(spark, data_dir), _t(spark, data_dir, "quake_history"))


def conform_raw_batch(spark, data_dir):
    """Report, and quarantine, every fetched value longer than the raw table allows."""
    wh = _warehouse(spark, data_dir)
    findings = ingest.conform_raw_batch(flatten_features(_docs(spark, data_dir)))
    findings.write.mode("overwrite").parquet(wh.quarantine_dir)
    return spark.read.parquet(wh.quarantine_dir)


def ingest_feed_batch(spark, data_dir):
    result = ingest.ingest_run(spark, _warehouse(spark, data_dir), _docs(spark, data_dir))
    return result.appended


def ingest_empty_batch(spark, data_dir):
    rows = ingest.empty_runs(spark, _warehouse(spark, data_dir), _docs(spark, data_dir))
    return rows.select("doc_id", "load_id", "job_id", "source_name", "status", "new_rows_ingested",
                       "last_updated_time")


def ingest_failed_batch(spark, data_dir):
    rows = ingest.failed_runs(spark, _warehouse(spark, data_dir), _docs(spark, data_dir))
    return rows.select("doc_id", "load_id", "job_id", "source_name", "status", "new_rows_ingested",
                       "last_updated_time", "error_message")


_RUN_COLUMNS = ["load_id", "status", "new_rows_ingested", "last_updated_time"]


def ingest_replay_batch(spark, data_dir):
    """Run the same ingest twice; the second run must add nothing."""
    wh = _warehouse(spark, data_dir)
    docs = _docs(spark, data_dir)
    ingest.ingest_run(spark, wh, docs)
    second = ingest.ingest_run(spark, wh, docs)
    return ingest.ledger_row(spark, wh, second.load_id).select(*_RUN_COLUMNS)


def ingest_resume_after_crash(spark, data_dir):
    """Stop a run between its raw append and its ledger row, then rerun it."""
    wh = _warehouse(spark, data_dir)
    docs = _docs(spark, data_dir)
    try:
        first = ingest.ingest_run(spark, wh, docs, stop_before_log=True)
        return ingest.ledger_row(spark, wh, first.load_id).select(*_RUN_COLUMNS)
    except ingest.IngestInterrupted:
        pass
    rerun = ingest.ingest_run(spark, wh, docs)
    return ingest.ledger_row(spark, wh, rerun.load_id).select(*_RUN_COLUMNS)


def ingest_all_documents(spark, data_dir):
    return replay.replay_documents(spark, _warehouse(spark, data_dir), _docs(spark, data_dir))


def backfill_missed_events(spark, data_dir):
    """Run the main ingest over all documents, then store what its cursor missed."""
    wh = _warehouse(spark, data_dir)
    replay.replay_documents(spark, wh, _docs(spark, data_dir))
    return replay.backfill_missed(spark, wh, _docs(spark, data_dir)).select(
        "doc_id", "feature_index", "id", "mag", "place", "time", "updated")


def ingest_with_lookback(spark, data_dir):
    out = replay.replay_documents(spark, _warehouse(spark, data_dir), _docs(spark, data_dir),
                           lookback=dt.timedelta(days=7))
    return out.select("doc_id", "load_id", "status", "new_rows_ingested", "last_updated_time")


def late_events_missed(spark, data_dir):
    return replay.late_events_missed(spark, _t(spark, data_dir, "quake_history"), _t(spark, data_dir, "ingest_ledger"),
                  _docs(spark, data_dir))


# ---- history, revisions and streams ----

def event_version_history(spark, data_dir):
    return history.event_version_history(_t(spark, data_dir, "quake_history"))


def location_history(spark, data_dir):
    return history.location_history(_t(spark, data_dir, "quake_history"))


def duplicate_feature_report(spark, data_dir):
    return history.duplicate_feature_report(_t(spark, data_dir, "quake_history"))


def revised_events_ignored(spark, data_dir):
    return history.revised_events_ignored(_t(spark, data_dir, "quake_history"),
                                          flatten_features(_docs(spark, data_dir)))


def event_revision_upsert(spark, data_dir):
    table = f"{new_work_dir(spark, 'current_events')}/table"
    return history.event_revision_upsert(table, _t(spark, data_dir, "quake_history"),
                                         flatten_features(_docs(spark, data_dir)))


def ingest_document_stream(spark, data_dir):
    wh = _warehouse(spark, data_dir)
    return documents.ingest_document_stream(spark, InputTables(data_dir).path("feed_documents"), wh,
                                            f"{wh.root}/_checkpoints/documents")


def stream_current_events(spark, data_dir):
    root = new_work_dir(spark, "current_events_stream")
    return documents.stream_current_events(spark, InputTables(data_dir).path("feed_documents"), root,
                                           f"{root}/_checkpoint")


def stream_event_alerts(spark, data_dir):
    root = new_work_dir(spark, "event_alerts")
    return alerts.stream_event_alerts(spark, InputTables(data_dir).path("feed_documents"), root, f"{root}/_checkpoint")


def load_declared_tables(spark, data_dir):
    """Load history, every fetched feature, and the ledger with a run that has just begun."""
    replies = flatten_parsed(slices.parse_slices(_t(spark, data_dir, "feed_slices")))
    features = flatten_features(_docs(spark, data_dir)).unionByName(replies)
    started = spark.createDataFrame([("P1", "QUAKE_FEED", "PROCESSING")], "job_id string, source_name string, status string")
    return declared.load_declared_tables(spark, f"raw_{uuid.uuid4().hex[:12]}", _t(spark, data_dir, "quake_history"),
                                         features, _t(spark, data_dir, "ingest_ledger"), started)


# ---- the whole build ----

def refresh_marts_by_load(spark, data_dir):
    """Apply every load of raw history to marts that start empty; report what each load changed."""
    following = refresh.FollowingMarts(spark, new_work_dir(spark, "following-marts"), _seed(spark, data_dir),
                                       _t(spark, data_dir, "country_names"))
    return following.apply(_t(spark, data_dir, "quake_history"))


def build_warehouse(spark, data_dir):
    report = warehouse.build_warehouse(spark, _warehouse(spark, data_dir), _docs(spark, data_dir),
                                       _seed(spark, data_dir), _t(spark, data_dir, "country_names"))
    return warehouse.build_report_frame(spark, report)


def build_environments(spark, data_dir):
    """Build all environments, then ingest and rebuild in dev only; count what readers of each find."""
    seed, countries = _seed(spark, data_dir), _t(spark, data_dir, "country_names")
    built = [environments.Environment(name, _warehouse(spark, data_dir)) for name in environments.ENVIRONMENTS]
    for environment in built:
        environment.build(spark, seed, countries)
    dev = built[0]
    dev.ingest(spark, _docs(spark, data_dir))
    dev.build(spark, seed, countries)
    return reduce(DataFrame.unionByName, [environment.row_counts(spark) for environment in built])


def build_warehouse_fail_fast(spark, data_dir):
    report = warehouse.build_warehouse(spark, _warehouse(spark, data_dir), _docs(spark, data_dir),
                                       _seed(spark, data_dir), _t(spark, data_dir, "country_names"), fail_fast=True)
    return warehouse.layer_report_frame(spark, report)


def publish_checked_build(spark, data_dir):
    """Three builds in turn: complete raw rows, all of them, and complete ones again after an ingest.

    Returns per build how many checks fail, whether it was published, and what readers see afterwards.
    """
    wh, countries = _warehouse(spark, data_dir), _t(spark, data_dir, "country_names")
    published = publish.PublishedMarts(spark, wh.table_path("published"))
    rows = []
    for build in (1, 2, 3):
        if build == 3:
            ingest.ingest_run(spark, wh, _docs(spark, data_dir))
        raw = wh.raw_history(spark)
        if build != 2:
            raw = raw.dropna(subset=["id", "place", "time", "type", "magtype"])
        failed = published.publish(build, marts.build_marts(spark, raw, _seed(spark, data_dir), countries)).count()
        served = published.served_build()
        events = published.served_views()["fact_seismic_event_view"].count() if served else None
        rows.append((build, failed, "rejected" if failed else "published", served, events))
    return spark.createDataFrame(
        rows, "build int, failed_checks bigint, status string, served_build int, served_events bigint")


def fact_seismic_event_view_sql(spark, data_dir):
    """Publish the fact and its view by name; the view outlives the session and follows rebuilds."""
    raw = _t(spark, data_dir, "quake_history")
    catalog.publish_table(spark, marts.fact_seismic_event(marts.fact_input(raw)), catalog.MARTS, "fact_seismic_event")
    catalog.publish_named_view(spark, "fact_seismic_event_view")
    return spark.table(f"{catalog.PRESENTATION}.fact_seismic_event_view")


def publish_warehouse_catalog(spark, data_dir):
    """Publish every model by name, ingest new events, rebuild, and count all objects before and after."""
    wh, seed, countries = _warehouse(spark, data_dir), _seed(spark, data_dir), _t(spark, data_dir, "country_names")
    catalog.publish_table(spark, seed, catalog.STAGING, "magnitude_methods")
    catalog.publish_models(spark, wh.raw_history(spark), seed, countries)
    for view in views.VIEW_OF:
        catalog.publish_named_view(spark, view)
    first = catalog.count_objects(spark)
    ingest.ingest_run(spark, wh, _docs(spark, data_dir))
    catalog.publish_models(spark, wh.raw_history(spark), seed, countries)
    rebuilt = catalog.count_objects(spark)
    return spark.createDataFrame(
        [(schema, name, kind, first[name], rebuilt[name]) for schema, name, kind in catalog.catalog_objects(spark)],
        "schema_name string, object_name string, object_type string, first_rows bigint, rebuilt_rows bigint")


# ---- events across networks, in space and over time ----

def ingest_from_cursor(spark, data_dir):
    return slices.ingest_from_cursor(spark, _warehouse(spark, data_dir), _t(spark, data_dir, "feed_slices"))


def resolve_event_ids(spark, data_dir):
    fetched = slices.slice_features(slices.parse_slices(_t(spark, data_dir, "feed_slices")))
    return identity.resolve_event_ids(_t(spark, data_dir, "quake_history").select("id", "ids").union(
        fetched.select("id", "ids")))


def seismic_sequences(spark, data_dir):
    return sequences.seismic_sequences(fact_seismic_event(spark, data_dir))


def reconcile_fact(spark, data_dir):
    return reconcile.reconcile_fact(fact_seismic_event(spark, data_dir), _t(spark, data_dir, "quake_history"),
                                    flatten_features(_docs(spark, data_dir)))


def reconcile_ledger(spark, data_dir):
    return reconcile.reconcile_ledger(_t(spark, data_dir, "ingest_ledger"), _t(spark, data_dir, "quake_history"))


# ---- place extraction ----

def extract_places_once(spark, data_dir):
    """Build the location dimension before and after an ingest; only places without a stored answer are extracted."""
    wh, countries = _warehouse(spark, data_dir), _t(spark, data_dir, "country_names")
    answers = extract.StoredAnswers(spark, wh.table_path("place_answers"),
                                    lambda places: extract.extract_place_gazetteer(places, countries))
    for build in (1, 2):
        if build == 2:
            ingest.ingest_run(spark, wh, _docs(spark, data_dir))
        dim = marts.dim_location(staging.stg_location(wh.raw_history(spark)), countries,
                                 extractor=lambda places, b=build: answers.extract(places, b))
        dim.write.mode("overwrite").parquet(wh.table_path("marts/dim_location"))
    return answers.read()


def extract_place_model(spark, data_dir):
    return extract_model.extract_place_model(_t(spark, data_dir, "quake_history"),
                                             _t(spark, data_dir, "place_labels"), _t(spark, data_dir, "country_names"))


def dim_location_learned(spark, data_dir):
    extractor = extract_model.train_place_extractor(_t(spark, data_dir, "place_labels"),
                                                    _t(spark, data_dir, "country_names"))
    raw = _t(spark, data_dir, "quake_history")
    df = marts.dim_location(staging.stg_location(raw), _t(spark, data_dir, "country_names"),
                            extractor=extractor.transform)
    return _stored(spark, df, "dim_location_learned")
