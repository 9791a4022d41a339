"""Each job agrees with the DuckDB statement kept beside its code."""

import math
import os

import duckdb
import pytest

from seisflow import jobs
from seisflow.plans import checks, extract, history, ingest, marts, reports, staging
from seisflow.sources import feed, seed

CASES = {
    "stg_event_classification": (jobs.stg_event_classification, staging.STG_EVENT_CLASSIFICATION_SQL),
    "stg_location": (jobs.stg_location, staging.STG_LOCATION_SQL),
    "stg_alert_status": (jobs.stg_alert_status, staging.STG_ALERT_STATUS_SQL),
    "stg_seismic_event": (jobs.stg_seismic_event, staging.STG_SEISMIC_EVENT_SQL),
    "extract_place_gazetteer": (jobs.extract_place_gazetteer, extract.EXTRACT_PLACE_GAZETTEER_SQL),
    "check_unique_event_ids": (jobs.check_unique_event_ids, checks.CHECK_UNIQUE_EVENT_IDS_SQL),
    "check_not_null_staging": (jobs.check_not_null_staging, checks.CHECK_NOT_NULL_STAGING_SQL),
    "check_coordinate_ranges": (jobs.check_coordinate_ranges, checks.CHECK_COORDINATE_RANGES_SQL),
    "ledger_run_report": (jobs.ledger_run_report, reports.LEDGER_RUN_REPORT_SQL),
    "unknown_magnitude_types": (jobs.unknown_magnitude_types, reports.UNKNOWN_MAGNITUDE_TYPES_SQL),
    "place_label_agreement": (jobs.place_label_agreement, reports.PLACE_LABEL_AGREEMENT_SQL),
    "last_watermark": (jobs.last_watermark, ingest.LAST_WATERMARK_SQL),
    "seed_code_conflicts": (jobs.seed_conflicts, seed.SEED_CODE_CONFLICTS_SQL),
    "duplicate_feature_report": (jobs.duplicate_feature_report, history.DUPLICATE_FEATURE_REPORT_SQL),
    "dim_alert_status_view": (jobs.dim_alert_status_view, marts.DIM_ALERT_STATUS_VIEW_SQL),
    "dim_event_classification_view": (jobs.dim_event_classification_view, marts.DIM_EVENT_CLASSIFICATION_VIEW_SQL),
    "dim_location_view": (jobs.dim_location_view, marts.DIM_LOCATION_VIEW_SQL),
    "check_accepted_values": (jobs.check_accepted_values, checks.CHECK_ACCEPTED_VALUES_SQL),
    "check_country_not_in_region": (jobs.check_country_not_in_region, checks.CHECK_COUNTRY_NOT_IN_REGION_SQL),
    "parse_feed_documents": (jobs.parse_feed_documents_job, feed.PARSE_FEED_DOCUMENTS_SQL),
    "flatten_features": (jobs.flatten_features_job, feed.FLATTEN_FEATURES_SQL),
    "event_summary": (jobs.event_summary, reports.EVENT_SUMMARY_SQL),
    "feed_since_cursor": (jobs.feed_since_cursor, ingest.FEED_SINCE_CURSOR_SQL),
    "next_watermark": (jobs.next_watermark, ingest.NEXT_WATERMARK_SQL),
    "batch_counts": (jobs.batch_counts, ingest.BATCH_COUNTS_SQL),
    "append_unseen_events": (jobs.append_unseen_events, ingest.APPEND_UNSEEN_EVENTS_SQL),
    "new_event_ids_strict": (jobs.new_event_ids_strict, ingest.NEW_EVENT_IDS_STRICT_SQL),
    "conform_raw_batch": (jobs.conform_raw_batch, ingest.CONFORM_RAW_BATCH_SQL),
    "location_history": (jobs.location_history, history.LOCATION_HISTORY_SQL),
    "stream_current_events": (jobs.stream_current_events, history.STREAM_CURRENT_EVENTS_SQL),
    "ingest_empty_batch": (jobs.ingest_empty_batch, ingest.INGEST_EMPTY_BATCH_SQL),
}

# Jobs that take "any one" of several tied rows: where tied rows differ the result is open, so
# these are compared on tables without such ties.
FACT_CASES = {
    "magnitude_recurrence": (jobs.magnitude_recurrence, reports.MAGNITUDE_RECURRENCE_SQL),
    "fact_seismic_event_view": (jobs.fact_seismic_event_view, marts.FACT_SEISMIC_EVENT_VIEW_SQL),
    "seismic_star_join": (jobs.seismic_star_join, reports.SEISMIC_STAR_JOIN_SQL),
    "monthly_band_summary": (jobs.monthly_band_summary, reports.MONTHLY_BAND_SUMMARY_SQL),
    "country_year_summary": (jobs.country_year_summary, reports.COUNTRY_YEAR_SUMMARY_SQL),
    "alert_level_summary": (jobs.alert_level_summary, reports.ALERT_LEVEL_SUMMARY_SQL),
    "hemisphere_summary": (jobs.hemisphere_summary, reports.HEMISPHERE_SUMMARY_SQL),
    "daily_event_calendar": (jobs.daily_event_calendar, reports.DAILY_EVENT_CALENDAR_SQL),
    "top_locations": (jobs.top_locations, reports.TOP_LOCATIONS_SQL),
    "check_min_magnitude": (jobs.check_min_magnitude, checks.CHECK_MIN_MAGNITUDE_SQL),
    "check_fact_relationships": (jobs.check_fact_relationships, checks.CHECK_FACT_RELATIONSHIPS_SQL),
    "source_freshness": (jobs.source_freshness, reports.SOURCE_FRESHNESS_SQL),
    "event_version_history": (jobs.event_version_history, history.EVENT_VERSION_HISTORY_SQL),
    "revised_events_ignored": (jobs.revised_events_ignored, history.REVISED_EVENTS_IGNORED_SQL),
    "event_revision_upsert": (jobs.event_revision_upsert, history.EVENT_REVISION_UPSERT_SQL),
}


def _key(row):
    return tuple((v is None, str(round(v, 3)) if isinstance(v, float) else str(v)) for v in row)


def _same(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif (tuple(x) if isinstance(x, list) else x) != (tuple(y) if isinstance(y, list) else y):
            return False
    return True


def _compare(got, expected):
    got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert _same(g, e), (g, e)


def _duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_statement(spark, folder, name):
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    job, sql = CASES[name]
    expected = _duck(folder).execute(sql).fetchall()
    _compare([tuple(r) for r in job(spark, folder).collect()], expected)


@pytest.mark.parametrize("name", sorted(FACT_CASES))
def test_fact_job_matches_duckdb_statement(spark, small_dir, name):
    job, sql = FACT_CASES[name]
    expected = _duck(small_dir).execute(sql).fetchall()
    _compare([tuple(r) for r in job(spark, small_dir).collect()], expected)
