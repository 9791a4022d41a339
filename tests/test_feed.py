import json

from seisflow.sources.feed import flatten_features, parse_feed_documents


def _doc(doc_id, body, status=200):
    return (doc_id, status, body)


def _feature(fid, **props):
    geometry = props.pop("geometry", {"type": "Point", "coordinates": [10.5, -3.25, 12.0]})
    return {"type": "Feature", "id": fid, "properties": props, "geometry": geometry}


def test_outcomes_and_feature_counts(spark):
    # Feed responses made up for the test, including broken ones.
    ok = json.dumps({"type": "FeatureCollection", "features": [_feature("a", mag=5.1), _feature("b", mag=6.0)]})
    docs = [
        _doc(1, ok), _doc(2, None, 429), _doc(3, None), _doc(4, "<html>503</html>"), _doc(5, ok[:40]),
        _doc(6, json.dumps({"metadata": {}})), _doc(7, json.dumps({"features": None})),
        _doc(8, json.dumps({"features": []})), _doc(9, "  \n" + ok + "  "), _doc(10, "[1, 2]"),
    ]
    df = spark.createDataFrame(docs, "doc_id long, http_status int, body string")
    got = {r.doc_id: (r.outcome, r.feature_count) for r in parse_feed_documents(df).collect()}
    assert got == {1: ("ok", 2), 2: ("http_error", 0), 3: ("no_body", 0), 4: ("not_json", 0),
                   5: ("not_json", 0), 6: ("no_features", 0), 7: ("no_features", 0), 8: ("empty", 0),
                   9: ("ok", 2), 10: ("not_json", 0)}


def test_flatten_types_nulls_and_text(spark):
    # Made-up features: a magnitude sent as text, missing geometry, short coordinates, extra properties.
    feats = [
        _feature("a", mag="5.5", place=" 10 km N of Åre, Valdoria ", time=1, magType="Mww", extra="x"),
        _feature("b", mag="n/a", felt=3, geometry=None),
        {"type": "Feature", "properties": None, "geometry": {"coordinates": [1.0, 2.0]}},
        _feature("a", mag=7, tsunami=1),
    ]
    body = json.dumps({"type": "FeatureCollection", "features": feats})
    df = spark.createDataFrame([(1, 200, body)], "doc_id long, http_status int, body string")
    rows = flatten_features(df).orderBy("feature_index").collect()
    assert [r.feature_index for r in rows] == [0, 1, 2, 3]
    assert rows[0].mag == 5.5 and rows[0].place == " 10 km N of Åre, Valdoria " and rows[0].magtype == "Mww"
    assert (rows[0].longitude, rows[0].latitude, rows[0].depth) == (10.5, -3.25, 12.0)
    assert rows[1].mag is None and rows[1].felt == 3 and rows[1].longitude is None
    assert rows[2].id is None and rows[2].mag is None and (rows[2].longitude, rows[2].latitude, rows[2].depth) \
        == (1.0, 2.0, None)
    assert rows[3].mag == 7.0 and rows[3].tsunami == 1
    assert len(flatten_features(df).columns) == 32


def test_length_limits_report_each_long_value(spark):
    from seisflow.plans.ingest import conform_raw_batch
    # Made-up features: one method code longer than the raw table allows, one place at its limit.
    feats = [_feature("a", magType="finite fault", place="x" * 256), _feature("b" * 51, title="t" * 257)]
    body = json.dumps({"type": "FeatureCollection", "features": feats})
    df = spark.createDataFrame([(7, 200, body)], "doc_id long, http_status int, body string")
    got = sorted((r.feature_index, r.column_name, r.length) for r in conform_raw_batch(flatten_features(df)).collect())
    assert got == [(0, "magtype", 12), (1, "id", 51), (1, "title", 257)]


def test_conform_to_schema_casts_defaults_and_rejects_nulls(spark):
    import pytest
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from seisflow.operators.conform import conform_to_schema
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.IntegerType())])
    df = spark.createDataFrame([("1", None), ("2", "x")], "a string, b string")
    got = conform_to_schema(df, schema, defaults={"b": F.lit("dflt")}).collect()
    assert [tuple(r) for r in got] == [(1, "dflt", None), (2, "x", None)]
    with pytest.raises(Exception, match="NOT NULL column c"):
        conform_to_schema(df, schema, not_null=["c"]).collect()


def test_read_geojson_files(spark, tmp_path):
    from seisflow.sources.feed import read_geojson
    # Two made-up FeatureCollection files and one truncated file.
    (tmp_path / "a.geojson").write_text(json.dumps({"type": "FeatureCollection",
                                                    "features": [_feature("x", mag=5.0), _feature("y", mag=6.1)]}))
    (tmp_path / "b.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": []}))
    (tmp_path / "c.geojson").write_text('{"type": "FeatureCollection", "features": [')
    docs = read_geojson(spark, str(tmp_path))
    outcomes = sorted(r.outcome for r in parse_feed_documents(docs).collect())
    assert outcomes == ["empty", "not_json", "ok"]
    assert sorted(r.id for r in flatten_features(docs).collect()) == ["x", "y"]


def test_enrich_distinct_computes_once_per_value(spark):
    from pyspark.sql import functions as F

    from seisflow.operators.joins import enrich_distinct
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    seen = []

    def fn(values):
        seen.append(values.count())
        return values.withColumn("n", F.length("k"))

    got = sorted((r.k, r.n) for r in enrich_distinct(df, "k", fn).collect() if r.k)
    assert got == [("a", 1), ("a", 1), ("b", 1)] and seen == [3]


def test_odd_bodies_and_features(spark):
    """Bodies made up for the test: only one whole JSON object counts, and an odd feature stays by itself."""
    feature = '{"id":"a","properties":{"mag":"%s","time":%s,"felt":%s},"geometry":%s}'
    good = '{"features":[%s,%s,null]}' % (feature % ("5.5", "3.0", "2.5", '"n/a"'),
                                          feature % ("NaN", "1700000000000", "7", '{"coordinates":[1,2]}'))
    bodies = [good, good + " trailing", good + good, good.replace('"', "'"), '{"features":[{"properties":{"mag":"5.5d"}}]}']
    docs = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "doc_id bigint, http_status int, body string")
    outcomes = [r["outcome"] for r in parse_feed_documents(docs).orderBy("doc_id").collect()]
    assert outcomes == ["ok", "not_json", "not_json", "not_json", "ok"]
    rows = flatten_features(docs).orderBy("doc_id", "feature_index").select("mag", "time", "felt", "longitude").collect()
    assert [tuple(r) for r in rows] == [(5.5, 3, None, None), (None, 1700000000000, 7, 1.0), (None,) * 4, (None,) * 4]


def test_member_report_names_what_the_feed_sends(spark):
    # Features made up for the test: a new property, a null one, a name in other case, a text that isn't an object.
    feats = [{"id": "a", "properties": {"mag": 5, "new.one": [1], "Mag": None}, "geometry": {"coordinates": [1]}},
             {"id": 7, "properties": None, "geometry": "n/a", "other": {"deep": True}}, {"properties": {"mag": "5"}}, "x"]
    docs = [(1, 200, json.dumps({"features": feats[:2]}), 1), (2, 200, json.dumps({"features": feats[1:]}), 2),
            (3, 500, json.dumps({"features": feats}), 0), (4, 200, "[", 0)]
    from seisflow.sources.feed import member_report
    got = member_report(spark.createDataFrame(docs, "doc_id bigint, http_status int, body string, arrived_at int"))
    assert sorted(map(tuple, got.collect())) == [
        ("geometry.coordinates", 1, 1, ["array"], True, 1), ("id", 3, 2, ["number", "string"], True, 1),
        ("other", 2, 2, ["object"], False, 1), ("properties.Mag", 1, 1, ["null"], False, 1),
        ("properties.mag", 2, 2, ["number", "string"], True, 1), ("properties.new.one", 1, 1, ["array"], False, 1)]


def test_repeated_members_and_members_that_are_no_list(spark):
    # Bodies made up for the test.
    bodies = ['{"features":[],"features":[{"id":"a","id":"b"}]}', '{"features":"x"}']
    docs = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "doc_id bigint, http_status int, body string")
    assert [r["outcome"] for r in parse_feed_documents(docs).orderBy("doc_id").collect()] == ["ok", "no_features"]
    assert [r["id"] for r in flatten_features(docs).collect()] == ["b"]
