"""Checks fail on dirty input; the learned extractor generalises to held-out places."""

import os

from pyspark.sql import functions as F

from seisflow.operators.quality import Suite, check_freshness, run_checks
from seisflow.plans.extract import extract_place_gazetteer
from seisflow.plans.extract_model import label_agreement, train_place_extractor


def test_every_check_kind_fails_on_dirty_rows(spark):
    # Made-up rows, each breaking one kind of check.
    df = spark.createDataFrame(
        [("a", "green", 45.0), ("a", "RED", 95.0), (None, "red", -91.0), ("b", None, None)],
        "k string, alert string, lat double")
    s = Suite(models={"t": df})
    s.not_null("t", "k").accepted_values("t", "alert", ["green", "yellow", "orange", "red"])
    s.accepted_range("t", "lat", -90, 90).unique("t", "k")
    got = {(r.check_name, r.column_name): (r.failures, r.status) for r in run_checks(spark, s).collect()}
    assert got == {("not_null", "k"): (1, "fail"), ("accepted_values", "alert"): (1, "fail"),
                   ("accepted_range", "lat"): (2, "fail"), ("unique", "k"): (1, "fail")}


def test_checks_pass_on_clean_rows(spark):
    df = spark.createDataFrame([("a", "green", 45.0)], "k string, alert string, lat double")
    s = Suite(models={"t": df}).not_null("t", "k").accepted_range("t", "lat", -90, 90).unique("t", "k")
    assert {r.status for r in run_checks(spark, s).collect()} == {"pass"}


def test_freshness_warns_after_a_day(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.datetime(2026, 2, 28, 10, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
    row = check_freshness(df, "t", dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)).first()
    assert (round(row.age_hours, 6), row.status) == (26.0, "warn")
    empty = check_freshness(df.limit(0), "t", dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)).first()
    assert (empty.max_loaded_at, empty.age_hours, empty.status) == (None, None, "warn")


def test_gazetteer_examples(spark):
    countries = spark.createDataFrame(
        [(1, "Valdoria", ["Republic of Valdoria"]), (2, "Tavrun", []), (3, "Oran", []), (4, "Orania", [])],
        "country_id long, country_name string, alt_names array<string>")
    places = spark.createDataFrame([("12 km N of New Valdoria, Valdoria",), ("Kessary Islands region",),
                                    ("Tavrun region",), ("Town, ORANIA",), ("5 km from X, Oran",)], "place string")
    got = {r.place: (r.region, r.country) for r in extract_place_gazetteer(places, countries).collect()}
    assert got == {"12 km N of New Valdoria, Valdoria": ("New", "Valdoria"),
                   "Kessary Islands region": (None, None), "Tavrun region": (None, "Tavrun"),
                   "Town, ORANIA": ("Town", "Orania"), "5 km from X, Oran": ("5 km from X", "Oran")}


def test_learned_extractor_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/place_labels.parquet")
    countries = spark.read.parquet(f"{folder}/country_names.parquet")
    places = labels.select("place").distinct()
    held = places.where(F.xxhash64("place") % 5 == 0)
    train = labels.join(held, "place", "left_anti")
    extractor = train_place_extractor(train, countries)
    predicted = extractor.transform(held)
    scores = label_agreement(predicted, labels.join(held, "place", "left_semi")).first()
    assert scores.labelled_places > 100
    assert scores.country_agreement >= 0.9 and scores.region_agreement >= 0.85
    names = {r.country_name for r in countries.collect()}
    assert all(r.country is None or r.country in names for r in predicted.collect())


def test_learned_location_dimension_agrees_with_labels(spark, small_dir):
    from seisflow import jobs
    labels = spark.read.parquet(f"{small_dir}/place_labels.parquet")
    dim = jobs.dim_location_learned(spark, small_dir)
    predicted = dim.select(F.col("location").alias("place"), "region", "country").where(F.col("place").isNotNull())
    scores = label_agreement(predicted, labels).first()
    assert scores.country_agreement >= 0.95 and scores.region_agreement >= 0.90
    assert dim.count() == dim.select("location_key").distinct().count()
