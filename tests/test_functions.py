import hashlib

from pyspark.sql import functions as F

from seisflow.functions import (
    alert_rank, epoch_ms_to_timestamp, hemisphere, magnitude_band, next_cursor, parse_direction,
    parse_distance, review_flag, surrogate_key, yes_no_flag,
)
from seisflow.functions.keys import NULL_KEY_PART


def test_surrogate_key_matches_md5_of_joined_parts(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    got = df.select(surrogate_key("x", "y", "z")).first()[0]
    assert got == hashlib.md5(f"a-{NULL_KEY_PART}-c".encode()).hexdigest()


def test_magnitude_bands_cover_edges(spark):
    mags = [4.9, 5.0, 5.99, 6.0, 7.0, 8.0, 8.99, 9.0, 9.5, 12.4, None, -9.99]
    df = spark.createDataFrame([(m,) for m in mags], "mag double")
    got = [r[0] for r in df.select(magnitude_band("mag")).collect()]
    assert got == [None, "Moderate", "Moderate", "Strong", "Major", "Great", "Great", "Extreme", "Extreme",
                   "Extreme", None, None]


def test_alert_flags_fixture(spark):
    rows = [("red", "reviewed", 1, 5), (None, "automatic", 0, 0), ("Green ", "REVIEWED", None, None)]
    df = spark.createDataFrame(rows, "alert string, status string, tsunami int, felt int")
    got = df.select(alert_rank("alert"), review_flag("status"), yes_no_flag(F.col("tsunami") == 1),
                    yes_no_flag(F.col("felt") > 0)).collect()
    assert [tuple(r) for r in got] == [(4, "Y", "Y", "Y"), (None, "N", "N", "N"), (None, "Y", "N", "N")]


def test_place_parsing_fixture(spark):
    places = ["10 km NE of Town, Country", "10km NE of Town", "Near the coast", None, "250 km SSW of X"]
    df = spark.createDataFrame([(p,) for p in places], "place string")
    got = [tuple(r) for r in df.select(parse_direction("place"), parse_distance("place")).collect()]
    assert got == [("NE", "10 km"), (None, None), (None, None), (None, None), ("SSW", "250 km")]


def test_epoch_conversion_ignores_session_zone(spark):
    df = spark.createDataFrame([(1772373531999,), (0,), (None,)], "t long")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r[0] for r in df.select(epoch_ms_to_timestamp("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2026-03-01 13:58:51.999", "1970-01-01 00:00:00", None]


def test_next_cursor_truncates_then_adds_a_second(spark):
    df = spark.createDataFrame([(12000,), (12345,), (0,), (None,)], "t long")
    got = [r[0] for r in df.select(next_cursor("t").cast("string")).collect()]
    assert got == ["1970-01-01 00:00:13", "1970-01-01 00:00:13", "1970-01-01 00:00:01", None]


def test_hemisphere_zero_and_null_give_null(spark):
    df = spark.createDataFrame([(1.0,), (-0.5,), (0.0,), (None,)], "c double")
    assert [r[0] for r in df.select(hemisphere("c", "N", "S")).collect()] == ["N", "S", None, None]


def test_calendar_dimension(spark):
    import datetime as dt

    from seisflow.plans.marts import dim_date
    days = dim_date(spark, run_ts=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    assert days.count() == 7670
    row = days.where(F.col("date_key") == dt.date(2026, 3, 1)).first()
    assert (row.day_name, row.day_of_week_iso, row.is_weekend, row.month_name, row.quarter, row.year_month) == \
        ("Sunday", 7, True, "March", 1, "2026-03")
    first = days.orderBy("date_key").first()
    assert (first.date_key, first.iso_week, first.day_name) == (dt.date(2015, 1, 1), 1, "Thursday")
    last = days.orderBy(F.col("date_key").desc()).first()
    assert last.date_key == dt.date(2035, 12, 31)
    assert {r.dwh_create_timestamp for r in days.select("dwh_create_timestamp").distinct().collect()} == \
        {dt.datetime(2026, 1, 1)}
