"""Event identity, sequences and audits agree with brute force on small made-up rows and with DuckDB."""

import datetime as dt
import os
import random

import duckdb
import pytest

from seisflow import jobs
from seisflow.plans import marts
from seisflow.plans.identity import resolve_event_ids
from seisflow.plans.reconcile import RECONCILE_LEDGER_SQL, reconcile_fact
from seisflow.plans.sequences import seismic_sequences
from seisflow.session import stored


def test_ids_meet_through_any_number_of_lists(spark):
    rng = random.Random(3)
    rows = [(f"e{rng.randrange(60)}", ",".join(f"{rng.choice('ex')}{rng.randrange(60)}" for _ in range(rng.choice([0, 1, 1, 2]))))
            for _ in range(60)]
    rows += [(None, ",e1,x99,"), ("alone", None), (" e1", ""), ("far", "x99"), (None, None)] + rows[:5]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for i, ids in rows:
        names = [n for n in [i] if n is not None] + [n for n in (ids or "").split(",") if n]
        for n in names:
            root[find(n)] = find(names[0])
    groups = {}
    for i in {i for i, _ in rows if i is not None}:
        groups.setdefault(find(i), []).append(i)
    expected = {(i, min(g), len(g)) for g in groups.values() for i in g}
    got = resolve_event_ids(spark.createDataFrame(rows, "id string, ids string")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_sequences_equal_a_scan_of_each_cell(spark):
    rng = random.Random(5)
    day = dt.timedelta(days=1)
    start = dt.datetime(2026, 1, 1)
    rows = [(f"q{i}", start + day * rng.randrange(60) + dt.timedelta(milliseconds=rng.choice([0, 0, 1, 77])),
             rng.choice([-0.5, 0.5]), rng.choice([10.2, 10.9]), rng.choice([None, 5.0, 5.5, 6.0])) for i in range(40)]
    rows += [("a", start, 50.0, 1.0, None), ("b", start + 3 * day, 50.9, 1.9, None),     # exactly the gap
             ("c", start, 60.0, 1.0, 5.0), ("d", start + 3 * day + dt.timedelta(milliseconds=1), 60.0, 1.0, 5.0),
             (None, start, 50.0, 1.0, 9.0), ("e", None, 50.0, 1.0, 9.0), ("f", start, 91.0, 1.0, 9.0)]
    cells = {}
    for i, at, lat, lon, mag in rows:
        if i and at and -90 <= lat <= 90:
            cells.setdefault((int(lat // 1), int(lon // 1)), []).append((at, i, mag))
    expected = set()
    for cell, events in cells.items():
        events.sort()
        runs = [[events[0]]]
        for e in events[1:]:
            runs[-1].append(e) if e[0] - runs[-1][-1][0] <= 3 * day else runs.append([e])
        for run in (r for r in runs if len(r) > 1):
            main = min(((-m, at, i) for at, i, m in run if m is not None), default=None)
            around = (main[2], -main[0], sum(e[0] < main[1] for e in run), sum(e[0] > main[1] for e in run)) \
                if main else (None,) * 4
            expected.add((*cell, run[0][0], run[-1][0], len(run), *around))
    fact = spark.createDataFrame(rows, "event_id string, event_timestamp timestamp_ntz, latitude double, "
                                       "longitude double, magnitude double")
    assert {tuple(r) for r in seismic_sequences(fact).collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_ledger_audit(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    db = duckdb.connect()
    db.sql("SET TimeZone = 'UTC'")
    for name in ("ingest_ledger", "quake_history"):
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    rows = jobs.reconcile_ledger(spark, folder).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(db.sql(RECONCILE_LEDGER_SQL).fetchall(), key=str)
    assert sum(r.stored_rows for r in rows) == db.sql("SELECT count(*) FROM quake_history").fetchall()[0][0]


def test_fact_audit_names_missing_events_and_changed_columns(spark, tiny_dir):
    raw = spark.read.parquet(f"{tiny_dir}/quake_history.parquet").where("id IS NOT NULL AND time IS NOT NULL")
    one = stored(raw.orderBy("id").limit(1), "one-event")
    event = one.first()["id"]
    fact = stored(marts.fact_seismic_event(marts.fact_input(raw)), "fact")
    revised = (one.selectExpr("* EXCEPT (mag, updated)", "mag + 1000 AS mag", "9000000000000 AS updated",)
               .withColumn("time", marts.F.lit(8000000000000)))
    new = one.selectExpr("* EXCEPT (id)", "'made-up' AS id")
    got = {r.event_id: (r.difference, r.changed_columns)
           for r in reconcile_fact(fact, raw, raw.unionByName(revised).unionByName(new).unionByName(new)).collect()}
    assert set(got) == {event, "made-up"}
    assert got["made-up"] == ("missing", [])
    assert got[event][0] == "changed" and {"date_key", "event_timestamp", "magnitude"} <= set(got[event][1])
