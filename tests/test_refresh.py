"""Marts that follow loads equal a full rebuild, whatever the order of loads."""

from pyspark.sql import functions as F

from seisflow.plans.marts import build_marts
from seisflow.plans.refresh import FOLLOWED, FollowingMarts
from seisflow.sources.tables import InputTables


def rows_of(df):
    shown = df.drop("dwh_create_timestamp")
    return sorted(map(tuple, shown.select(sorted(shown.columns)).collect()), key=str)


def test_loads_in_any_order_end_in_a_full_rebuild(spark, tiny_dir, tmp_path):
    t = InputTables(tiny_dir)
    raw, seed, countries = (t.read(spark, n) for n in ("quake_history", "magnitude_methods", "country_names"))
    load = F.col("dwh_create_timestamp")
    times = [r[0] for r in raw.select(load).distinct().orderBy(load).collect()]
    early, late = raw.where(load <= times[5]), raw.where(load > times[5])
    full = build_marts(spark, raw, seed, countries)
    at_once, in_turn, late_last = (FollowingMarts(spark, f"{tmp_path}/{i}", seed, countries) for i in range(3))
    report = at_once.apply(raw).collect()
    parts = in_turn.apply(early).collect() + in_turn.apply(late).collect()
    late_last.apply(late)
    late_last.apply(early)
    assert sorted(map(tuple, report), key=str) == sorted(map(tuple, parts), key=str) and len(report) == 4 * len(times)
    for mart in FOLLOWED:
        right = rows_of(full[mart.name])
        assert [rows_of(m.read(mart.name)) == right for m in (at_once, in_turn, late_last)] == [True] * 3
        # After each load as many rows as a rebuild has, and repeated loads change nothing.
        assert max(r.total_rows for r in report if r.mart == mart.name) == len(right)
    first = build_marts(spark, raw.where(load <= times[3]), seed, countries)
    second = build_marts(spark, raw.where(load <= times[4]), seed, countries)
    by_load = {r.mart: r for r in report if r.loaded_at == times[4]}
    for mart in FOLLOWED:
        key = mart.key_column
        old, new = ({r[key]: r for r in m[mart.name].drop("dwh_create_timestamp").collect()} for m in (first, second))
        assert (by_load[mart.name].new_rows, by_load[mart.name].changed_rows, by_load[mart.name].total_rows) == (
            len(new.keys() - old.keys()), sum(new[k] != old[k] for k in old), len(new))
    assert all(r.new_rows == r.changed_rows == 0 for r in in_turn.apply(early).collect())


def test_fact_follows_its_state_without_a_shuffle(spark, tiny_dir, tmp_path):
    """The state has one row per event, by key, so the fact is made from it where it lies."""
    t = InputTables(tiny_dir)
    raw, seed, countries = (t.read(spark, n) for n in ("quake_history", "magnitude_methods", "country_names"))
    staged = raw.select(*[F.col(c).alias(name) for c, name in FOLLOWED[-1].staged]).dropDuplicates(["event_id"])
    staged.write.parquet(f"{tmp_path}/state")
    fact = FollowingMarts(spark, f"{tmp_path}/marts", seed, countries)._build(
        "fact_seismic_event", spark.read.parquet(f"{tmp_path}/state"), None)
    assert "Exchange" not in fact._jdf.queryExecution().executedPlan().toString()
    assert fact.count() == staged.count()
