import json

from pyspark.sql import functions as F

from seisflow.plans.ingest import feed_since_cursor, read_documents
from seisflow.sources.feed import flatten_features, spread


def test_filters_read_each_feature_once(spark):
    """A filter on feature columns compares values that were read before; it doesn't read the feature again."""
    body = json.dumps({"features": [
        {"id": "a", "properties": {"mag": 5.5, "time": 2000}}, {"id": "b", "properties": {"mag": 4.0, "time": 2000}},
        {"id": "c", "properties": {"mag": 6.0, "time": 10}}, 7]})
    docs = spark.createDataFrame([(1, 200, body)], "doc_id long, http_status int, body string")
    kept = feed_since_cursor(flatten_features(docs), 1000)
    assert [r["id"] for r in kept.select("id").collect()] == ["a"]
    plan = kept.where(F.length("place").isNull())._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert filters and not any("variant_get(feature" in f.lower() or "variantget(feature" in f.lower() for f in filters)
    assert plan.count("StructField(properties") <= 1


def test_documents_are_dealt_in_several_shares_per_core(spark):
    """One share per core would leave all cores waiting for the one with the largest bodies."""
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(100).withColumnRenamed("id", "doc_id").repartition(cores)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 50 * cores)
    try:
        dealt = spread(docs)
        assert cores < dealt.rdd.getNumPartitions() < 50 * cores
        assert dealt.count() == 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_outcomes_and_kept_features_come_from_one_table(spark):
    """Documents of which no feature is kept still have their outcome, and one feature is not kept twice."""
    def body(*features):
        return json.dumps({"features": [{"id": i, "properties": {"mag": m, "time": t}} for i, m, t in features]})
    docs = spark.createDataFrame([
        (1, 200, body(("a", 5.5, 2000), ("b", 4.0, 2000), ("c", 6.0, 3000))), (2, 200, body(("d", 4.0, 2000))),
        (3, 200, body(("e", None, 2000), ("f", 5.0, 1000))), (4, 200, body()), (5, 200, "{}"), (6, 200, "no JSON"),
        (7, 200, None), (8, 503, body(("g", 7.0, 2000)))], "doc_id long, http_status int, body string")
    judged, kept = read_documents(docs, 1000, 5.0)
    assert sorted(map(tuple, judged.collect())) == [
        (1, "ok"), (2, "ok"), (3, "ok"), (4, "empty"), (5, "no_features"), (6, "not_json"), (7, "no_body"),
        (8, "http_error")]
    assert sorted(map(tuple, kept.select("doc_id", "feature_index", "id").collect())) == [
        (1, 0, "a"), (1, 2, "c"), (3, 1, "f")]
    assert sorted(judged.inputFiles()) == sorted(kept.inputFiles()) != []
