"""Declared tables refuse what breaks a limit, and fill what a load leaves out."""

import uuid

import pytest

from seisflow import jobs
from seisflow.plans.declared import DeclaredTable, number_next_load
from seisflow.schemas import LEDGER_SCHEMA


@pytest.fixture()
def ledger(spark):
    table = DeclaredTable(f"ledger_{uuid.uuid4().hex[:8]}", LEDGER_SCHEMA, {"job_id": 3}, ("source_name",),
                          {"load_id": "1", "new_rows_ingested": "0"})
    table.create(spark)
    return table


def test_rows_that_do_not_fit_are_refused_alone(spark, ledger):
    rows = [(7, "abc", "s", None), (8, "abcd", "s", 1), (9, "abc ", "s", 1), (10, "éèê", "s", 1), (11, "a", None, 1)]
    loaded = ledger.load(spark.createDataFrame(
        rows, "load_id bigint, job_id string, source_name string, new_rows_ingested bigint"))
    assert loaded == (5, 2, 3, 0)
    stored = {r["load_id"]: (r["job_id"], r["new_rows_ingested"]) for r in spark.table(ledger.name).collect()}
    assert stored == {7: ("abc", None), 10: ("éèê", 1)}          # a supplied NULL stays


def test_defaults_fill_columns_that_are_not_supplied(spark, ledger):
    ledger.load(spark.createDataFrame([(41, "a", "s")], "load_id bigint, job_id string, source_name string"))
    number_next_load(spark, ledger)
    assert ledger.load(spark.createDataFrame([("b", "s")], "job_id string, source_name string")) == (1, 1, 0, 1)
    row = spark.table(ledger.name).where("job_id = 'b'").first()
    assert (row["load_id"], row["new_rows_ingested"], row["status"]) == (42, 0, None)


def test_the_table_itself_refuses_long_texts(spark, ledger):
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(f"INSERT INTO {ledger.name} (job_id, source_name) VALUES ('abcd', 's')")


def test_counts_add_up(spark, tiny_dir):
    rows = {r["table_name"]: r for r in jobs.load_declared_tables(spark, tiny_dir).collect()}
    assert set(rows) == {"raw", "landing", "ledger"}
    assert all(r["offered_rows"] == r["stored_rows"] + r["refused_rows"] for r in rows.values())
    assert rows["landing"]["defaulted_rows"] == rows["landing"]["stored_rows"]
    assert (rows["raw"]["defaulted_rows"], rows["ledger"]["defaulted_rows"]) == (0, 1)
