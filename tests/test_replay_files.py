import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from seisflow.plans.replay import replay_documents
from seisflow.session import checkpoint_root
from seisflow.sources.tables import Warehouse


def test_each_run_of_a_replay_writes_one_file(spark):
    """A run's rows lie in one file, however many tasks the replay has."""
    start = dt.datetime(2026, 2, 1)
    docs = spark.createDataFrame([
        (k, 200, json.dumps({"features": [
            {"id": f"e{k}-{i}", "properties": {"mag": 5.5, "time": 1_780_000_000_000 + k * 10_000_000 + i}}
            for i in range(40)]}), start + dt.timedelta(days=k), start + dt.timedelta(days=k)) for k in range(3)],
        "doc_id long, http_status int, body string, requested_at timestamp, arrived_at timestamp")
    wh = Warehouse(f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex[:8]}")
    # As with tables too large to be broadcast or to fit one task.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        runs = replay_documents(spark, wh, docs).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sorted((r.doc_id, r.status, r.new_rows_ingested) for r in runs) == [(k, "SUCCESS", 40) for k in range(3)]
    files = wh.appended_raw(spark).select("load_id", F.input_file_name()).distinct().groupBy("load_id").count().collect()
    assert [r["count"] for r in files] == [1, 1, 1]
