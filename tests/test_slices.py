"""Slice ingest loses no event of a failed slice, and failed runs leave raw history alone."""

import datetime as dt
import json
import uuid

from seisflow.plans import ingest
from seisflow.plans.slices import ingest_from_cursor
from seisflow.session import checkpoint_root
from seisflow.sources.seed import load_seed
from seisflow.sources.tables import InputTables, Warehouse

UTC = dt.timezone.utc


def _root(spark):
    return f"{checkpoint_root(spark)}/slices-{uuid.uuid4().hex[:8]}"


def _reply(*events):
    return json.dumps({"features": [
        {"id": i, "properties": {"time": int(at.timestamp() * 1000), "mag": 5.5, "magType": kind}}
        for i, at, kind in events]})


def test_cursor_waits_for_failed_slices(spark):
    days = [dt.datetime(2026, 2, d, tzinfo=UTC) for d in range(1, 6)]
    late = days[1] + dt.timedelta(hours=1)
    # Replies made up for the test: "edge" comes with both slices, "odd" breaks a length limit.
    rows = [(1, days[3], days[0], days[1], 5.0, 200, _reply(("first", days[0], "mb"), ("edge", days[1], "mb"))),
            (2, days[3], days[1], days[2], 5.0, 503, None),
            (3, days[3], days[2], days[3], 5.0, 200, _reply(("third", days[2], "mb"), ("odd", days[2], "m" * 11))),
            (4, days[4], days[1], days[4], 5.0, 200,
             _reply(("edge", days[1], "mb"), ("second", late, "mb"), ("third", days[2], "mb"))),
            (5, days[4] + dt.timedelta(days=1), days[4], days[4] + dt.timedelta(days=1), 5.0, 500, "<html>")]
    slices = spark.createDataFrame(rows, "slice_id bigint, run_at timestamp, starttime timestamp, endtime timestamp, "
                                         "min_magnitude double, http_status int, body string")
    wh = Warehouse(_root(spark))
    runs = [tuple(r)[1:] for r in ingest_from_cursor(spark, wh, slices).collect()]
    naive = [d.replace(tzinfo=None) for d in days]
    assert runs == [(1, "SUCCESS", 2, naive[1], 1), (2, "SUCCESS", 2, naive[2] + dt.timedelta(seconds=1), 0),
                    (3, "FAILURE", 0, None, 1)]
    assert sorted(r.id for r in wh.raw_history(spark).collect()) == ["edge", "first", "second", "third"]
    held = spark.read.parquet(wh.table_path("slice_quarantine")).collect()
    assert [(r.slice_id, r.id) for r in held] == [(3, "odd")]


class LedgerFailsOnce(Warehouse):
    """A warehouse whose first ledger write fails."""

    failed = []

    def append_ledger(self, spark, rows):
        if not self.failed:
            self.failed.append(True)
            raise OSError("ledger is away")
        super().append_ledger(spark, rows)


def test_failed_run_takes_back_its_rows(spark, tiny_dir):
    tables = InputTables(tiny_dir)
    wh = LedgerFailsOnce(_root(spark), tables.path("quake_history"), tables.path("ingest_ledger"))
    docs = tables.read(spark, "feed_documents")
    before = wh.raw_history(spark).count()
    failed = ingest.ingest_run(spark, wh, docs)
    assert (failed.status, failed.new_rows_ingested, wh.raw_history(spark).count()) == ("FAILURE", 0, before)
    second = ingest.ingest_run(spark, wh, docs)
    assert second.status == "SUCCESS" and second.new_rows_ingested > 0
    assert wh.raw_history(spark).count() == before + second.new_rows_ingested == before + second.appended.count()


def test_seed_comes_back_exactly(spark, tmp_path):
    (tmp_path / "seed.csv").write_text('magnitude_type_code,magnitude_type_desc\n ML ,"a, ""b""\nc"\n007,""\n'
                                       'é,x\n' + "k" * 21 + ',too long\né,x\n', encoding="utf-8")
    wh = Warehouse(_root(spark))
    got = sorted(map(tuple, load_seed(spark, str(tmp_path / "seed.csv"), wh).collect()))
    assert got == sorted([(" ML ", 'a, "b"\nc'), ("007", ""), ("é", "x"), ("é", "x")])
    assert spark.read.parquet(wh.table_path("seed_quarantine")).count() == 1
