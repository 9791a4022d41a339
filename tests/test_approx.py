"""Approximate reports stay inside their promised error bounds."""

import os

import duckdb
import pytest

from seisflow import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_places_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = dict(duckdb.sql(f"""
        SELECT strftime(epoch_ms(time), '%Y-%m'), count(DISTINCT place)
        FROM '{folder}/quake_history.parquet' WHERE time IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.year_month: r.distinct_places for r in jobs.approx_distinct_places_monthly(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_magnitude_quantiles_within_one_percent_of_rank(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    mags = {}
    for t, m in duckdb.sql(f"SELECT trim(type), mag FROM '{folder}/quake_history.parquet' "
                           "WHERE mag IS NOT NULL").fetchall():
        mags.setdefault(t, []).append(m)
    for r in jobs.approx_magnitude_quantiles(spark, folder).collect():
        values = sorted(mags[r.event_type])
        n = len(values)
        assert r.events == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - q * n) <= slack for k in ranks), (r.event_type, q, v)
