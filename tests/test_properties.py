"""Laws of the warehouse: partitioning and time-zone independence, history/dimension agreement,
resolvable keys, and plan shapes that matter at scale."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seisflow import jobs
from seisflow.operators.latest import current_rows
from seisflow.plans import ingest
from seisflow.sources.feed import flatten_features
from seisflow.sources.tables import InputTables

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 5)),
              st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 100)),
    min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_latest_row_does_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, t int, u int, v int")
    one = current_rows(df.repartition(1), ["k"], ["t", "u"]).collect()
    many = current_rows(df.repartition(parts), ["k"], ["t", "u"]).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


def test_fact_does_not_depend_on_session_time_zone(spark, small_dir):
    cols = ["event_key", "date_key", "event_timestamp", "event_class_key", "alert_status_key"]
    utc = sorted(map(tuple, jobs.fact_seismic_event_view(spark, small_dir).select(cols).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = sorted(map(tuple, jobs.fact_seismic_event_view(spark, small_dir).select(cols).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_open_history_rows_equal_location_dimension(spark, small_dir):
    cols = ["location_key", "location", "lat_hemisphere", "lon_hemisphere", "row_effective_date"]
    hist = jobs.location_history(spark, small_dir).where(F.year("row_expiry_date") == 9999).select(cols)
    dim = jobs.dim_location(spark, small_dir).where(F.col("row_effective_date").isNotNull()).select(cols)
    assert hist.exceptAll(dim).count() == 0 and dim.exceptAll(hist).count() == 0


def test_every_fact_key_resolves_inside_the_calendar(spark, small_dir):
    failures = {r.column_name: r.failures for r in jobs.check_fact_relationships(spark, small_dir).collect()}
    assert failures["event_class_key"] == 0 and failures["alert_status_key"] == 0
    assert failures["location_key"] == 0


def test_unseen_id_plan_scans_history_without_null_aware_join(spark, small_dir):
    t = InputTables(small_dir)
    flat = flatten_features(t.read(spark, "feed_documents"))
    plan = ingest.unseen_events(flat, t.read(spark, "quake_history"))._jdf.queryExecution().executedPlan().toString()
    assert "NullAware" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_warehouse_models_run_without_python_workers(spark, small_dir):
    for job in (jobs.fact_seismic_event_view, jobs.dim_location_view, jobs.monthly_band_summary,
                jobs.run_quality_checks, jobs.flatten_features_job):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "PythonEval" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    from seisflow.plans import marts, staging
    raw = spark.read.parquet(os.path.join(small_dir, "quake_history.parquet"))
    marts.dim_alert_status(staging.stg_alert_status(raw)).createOrReplaceTempView("alert_dim_plan")
    text = spark.sql("EXPLAIN FORMATTED SELECT * FROM alert_dim_plan").first()[0]
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<time:bigint,felt:int,alert:string,status:string,tsunami:int>"]


def test_revision_upsert_rerun_changes_nothing(spark, small_dir, tmp_path):
    from seisflow.plans.history import event_revision_upsert
    t = InputTables(small_dir)
    raw, flat = t.read(spark, "quake_history"), flatten_features(t.read(spark, "feed_documents"))
    first, second = (sorted(map(tuple, event_revision_upsert(str(tmp_path), raw, flat).collect()), key=str)
                     for _ in range(2))
    assert first == second
    assert len({r[0] for r in first}) == len(first)
