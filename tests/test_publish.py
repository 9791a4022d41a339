"""Builds are published whole or not at all; stored answers are asked for once."""

from pyspark.sql import functions as F

from seisflow.plans import extract, marts, staging
from seisflow.plans.publish import PublishedMarts
from seisflow.sources.tables import InputTables


def test_failing_build_leaves_readers_on_the_old_one(spark, tiny_dir, tmp_path):
    t = InputTables(tiny_dir)
    raw, seed, countries = (t.read(spark, n) for n in ("quake_history", "magnitude_methods", "country_names"))
    # Rows that pass every check, so that the first build is published.
    clean = raw.dropna(subset=["id", "place", "time", "type", "magtype"]).where(
        "status in ('reviewed', 'automatic') and latitude != 0 and longitude != 0 and mag between 5 and 9")
    published = PublishedMarts(spark, str(tmp_path))
    assert published.served_build() is None and published.served_views() == {}
    assert published.publish(1, marts.build_marts(spark, clean, seed, countries)).count() == 0
    before = {name: df.count() for name, df in published.served_views().items()}
    assert len(before) == 5 and before["fact_seismic_event_view"] == clean.select("id").distinct().count()
    assert published.publish(2, marts.build_marts(spark, raw, seed, countries)).count() > 0
    assert published.served_build() == 1 and {n: df.count() for n, df in published.served_views().items()} == before
    published.serve(2)
    assert published.served_views()["fact_seismic_event_view"].count() == raw.select("id").distinct().count()
    published.serve(1)
    assert published.served_build() == 1


def test_each_place_is_sent_to_the_extractor_once(spark, tiny_dir, tmp_path):
    t = InputTables(tiny_dir)
    raw, countries = t.read(spark, "quake_history"), t.read(spark, "country_names")
    asked = []

    def extractor(places):
        asked.extend(r["place"] for r in places.collect())
        return extract.extract_place_gazetteer(places, countries)

    answers = extract.StoredAnswers(spark, str(tmp_path), extractor)
    for build, rows in enumerate([raw.where("mag < 5.5"), raw, raw], 1):
        stg = staging.stg_location(rows)
        got = marts.dim_location(stg, countries, extractor=lambda p, b=build: answers.extract(p, b))
        right = marts.dim_location(stg, countries)
        assert sorted(map(str, got.drop("dwh_create_timestamp").collect())) == sorted(
            map(str, right.drop("dwh_create_timestamp").collect()))
    assert sorted(asked) == sorted(r[0] for r in raw.select("place").dropna().distinct().collect())
    assert {r[0] for r in answers.read().select(F.col("asked_in_build")).distinct().collect()} == {1, 2}
