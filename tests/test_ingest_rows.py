"""Rows appended by an ingest run and by the document stream, against DuckDB statements."""

import os

import duckdb
import pytest

from seisflow import jobs
from seisflow.plans.ingest import INGEST_FEED_BATCH_ROWS_SQL
from seisflow.schemas import RAW_FEED_NAMES


def _duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def _rows(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_feed_batch_appends_expected_rows(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = jobs.ingest_feed_batch(spark, folder)
    assert got.where("dwh_create_timestamp IS NULL").count() == 0
    assert _rows(got.select(*RAW_FEED_NAMES).collect()) == _rows(_duck(folder).execute(INGEST_FEED_BATCH_ROWS_SQL)
                                                                  .fetchall())
