"""Feed documents: validation and flattening of GeoJSON FeatureCollections.

A document's body is parsed once, into a VARIANT.  Its outcome
(``parse_feed_documents``), its features as flat rows (``flatten_features``)
and the report of what the feed sends (``member_report``) all take their
values from there.  Features stay apart, so an odd one never costs its
neighbours.  Every scalar is read as text: a magnitude sent as ``"5.5"``
gives 5.5 and other text gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow.schemas import PROPERTY_NAMES, RAW_FEED_COLUMNS, feature_type

OUTCOMES = ["http_error", "no_body", "not_json", "no_features", "empty", "ok"]
UNUSABLE_OUTCOMES = ["http_error", "no_body", "not_json"]

JSON_NUMBER = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$"
REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"

# Bodies differ much in size, so each core gets several small shares of them.
SHARES_PER_CORE = 4


def _parse_bodies(docs: DataFrame) -> DataFrame:
    """Add ``_doc``: the values that a body of status 200 spells, as a list, or NULL if it isn't JSON.

    The body is read as the inside of a list, so that text or a second value
    after the first shows.  Of members with one name the last counts.
    """
    spark = docs.sparkSession
    body = F.when(F.col("http_status") == 200, F.concat(F.lit("["), F.col("body"), F.lit("]")))
    # The setting is taken over when the column is made.
    before = spark.conf.get(REPEATED_NAMES)
    spark.conf.set(REPEATED_NAMES, "true")
    try:
        return docs.withColumn("_doc", F.try_variant_get(F.try_parse_json(body), "$", "array<variant>"))
    finally:
        spark.conf.set(REPEATED_NAMES, before)


def number(text: Column, dtype: T.DataType) -> Column:
    """The number that ``text`` spells as JSON does, else NULL; whole types take ``3.0`` but not ``3.5``."""
    spelled = F.when(text.rlike(JSON_NUMBER), text)
    if isinstance(dtype, T.DoubleType):
        return spelled.try_cast(dtype)
    exact = spelled.try_cast("decimal(38,9)")
    return F.when(exact == F.floor(exact), exact.try_cast(dtype))


def parse_feed_documents(docs: DataFrame, keep_features: bool = False) -> DataFrame:
    """Classify each document and count its features.

    ``outcome`` is the first that applies: ``http_error`` (status not
    200), ``no_body``, ``not_json`` (not one JSON object), ``no_features``
    (member missing or not a list), ``empty`` (empty list), else ``ok``.
    ``feature_count`` is 0 unless ``ok``.  With ``keep_features`` the
    features are kept as VARIANTs for flattening.
    """
    names = docs.columns
    document = F.get("_doc", F.lit(0))
    # Members one level down only; what they hold is not read yet.
    opened = _parse_bodies(docs).select(
        *names, (F.size("_doc") == 1).alias("_single"),
        F.try_variant_get(document, "$", "map<string,variant>").alias("_members"))
    parsed = opened.select(
        *names, F.coalesce(F.col("_single") & F.col("_members").isNotNull(), F.lit(False)).alias("_object"),
        F.try_variant_get(F.try_element_at("_members", F.lit("features")), "$", "array<variant>").alias("features"))
    outcome = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), "http_error")
               .when(F.col("body").isNull(), "no_body")
               .when(~F.col("_object"), "not_json")
               .when(F.col("features").isNull(), "no_features")
               .when(F.size("features") == 0, "empty")
               .otherwise("ok"))
    usable = F.when(F.col("outcome") == "ok", F.col("features"))
    out = parsed.withColumn("outcome", outcome).withColumn(
        "feature_count", F.coalesce(F.size(usable), F.lit(0)).cast("int")).drop("_object")
    return out.withColumn("features", usable) if keep_features else out.drop("features")


def spread(docs: DataFrame) -> DataFrame:
    """Spread documents over all cores, in several shares each, when they sit in fewer partitions.

    Feed documents are few, large rows that pack well: a small file yields
    one partition, and one task would parse every body.  Inputs that already
    have as many partitions are left as they are (no extra shuffle); the spread
    is capped by the shuffle partition count, so a handful of documents
    never fans out to thousands of empty tasks.
    """
    spark = docs.sparkSession
    target = min(SHARES_PER_CORE * spark.sparkContext.defaultParallelism,
                 int(spark.conf.get("spark.sql.shuffle.partitions")))
    if docs.rdd.getNumPartitions() < target:
        return docs.repartition(target, "doc_id")
    return docs


def _each_feature(parsed: DataFrame, extra: list[str], features: Column | None = None,
                  all_documents: bool = False) -> DataFrame:
    """One row per feature of parsed documents, with its place in the document.

    With ``all_documents`` those without features have one row, too, without a place.
    """
    # ``features`` is NULL unless the outcome is ``ok``.  The outer explode keeps Spark from
    # inferring a non-empty-array filter and pushing it below the parse, which would evaluate
    # the JSON parse several times per document; the padding rows are dropped after it.
    features = F.col("features") if features is None else features
    each = parsed.select("doc_id", *extra, F.posexplode_outer(features).alias("feature_index", "feature"))
    return each if all_documents else each.where(F.col("feature_index").isNotNull())


def flatten_parsed(parsed: DataFrame, extra: list[str] | None = None, all_documents: bool = False) -> DataFrame:
    """Feature rows of documents already classified with ``keep_features=True``.

    With ``all_documents`` those without features have one row, too, without a ``feature_index``.
    """
    extra = extra or []
    # Read before the explode, so that a filter on feature columns doesn't read the whole feature again
    # for every value that it compares.
    read = F.transform("features", lambda v: F.try_variant_get(v, "$", feature_type()))
    exploded = _each_feature(parsed, extra, read, all_documents).withColumnRenamed("feature", "f")
    cols = [F.col("doc_id"), F.col("feature_index").cast("int").alias("feature_index")]
    cols += [F.col(c) for c in extra]
    coords = F.col("f.geometry.coordinates")
    for name, dtype in RAW_FEED_COLUMNS:
        if name == "id":
            src = F.col("f.id")
        elif name in ("longitude", "latitude", "depth"):
            src = F.get(coords, ["longitude", "latitude", "depth"].index(name))
        else:
            src = F.col("f.properties." + ("magType" if name == "magtype" else name))
        cols.append((src if dtype.simpleString() == "string" else number(src, dtype)).alias(name))
    return exploded.select(*cols)


def flatten_features(docs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One flat row per feature of every ``ok`` document.

    Keys ``doc_id`` and 0-based ``feature_index``; then ``id``, the 26
    properties and longitude, latitude, depth from the coordinates.
    Missing keys, JSON nulls, null objects and short coordinate arrays
    give NULL.  ``extra`` names document columns to carry along.
    """
    return flatten_parsed(parse_feed_documents(spread(docs), keep_features=True), extra)


def _members(prefix: str, value: Column) -> Column:
    """Name and value of each member of an object; NULL for anything else."""
    entries = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    return F.transform(entries, lambda e: F.struct(F.concat(F.lit(prefix), e["key"]).alias("member"),
                                                   e["value"].alias("value")))


def member_report(docs: DataFrame) -> DataFrame:
    """Every member that features carry, with its JSON types, and whether the raw table keeps it.

    Members of ``properties`` and ``geometry`` are named with that word and a
    dot before them.  ``features`` and ``documents`` count those that carry the
    member, also as JSON null; ``first_arrived_at`` tells when it first came.
    """
    features = _each_feature(parse_feed_documents(spread(docs), keep_features=True), ["arrived_at"])
    inner = ["properties", "geometry"]
    own = F.filter(_members("", F.col("feature")), lambda m: ~m["member"].isin(inner))
    below = [_members(f"{i}.", F.try_variant_get("feature", f"$.{i}", "variant")) for i in inner]
    each = features.select("doc_id", "arrived_at", F.explode(F.flatten(F.array_compact(F.array(own, *below)))).alias("m"))
    kind = F.regexp_extract(F.schema_of_variant("m.value"), "^[A-Z]+", 0)
    json_type = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in {
        "VOID": "null", "BOOLEAN": "boolean", "STRING": "string", "ARRAY": "array", "OBJECT": "object"}.items()
        for x in pair]), kind), F.lit("number"))
    # First within documents, as the few members have very many features each.
    by_document = each.groupBy("m.member", "doc_id", json_type.alias("type")).agg(
        F.count("*").alias("n"), F.min("arrived_at").alias("arrived_at"))
    kept = ["id", "geometry.coordinates", *[f"properties.{p}" for p in PROPERTY_NAMES]]
    return by_document.groupBy("member").agg(
        F.sum("n").alias("features"), F.count_distinct("doc_id").alias("documents"),
        F.array_sort(F.collect_set("type")).alias("json_types"), F.col("member").isin(kept).alias("kept"),
        F.min("arrived_at").alias("first_arrived_at"))


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read FeatureCollection files (one document per file) as feed documents.

    Each file becomes one document row with a synthetic ``doc_id``;
    ``flatten_features`` then turns it into feature rows.  Malformed
    files are classified ``not_json`` rather than silently dropped.
    """
    raw = spark.read.option("wholetext", True).text(path)
    return raw.select(
        F.xxhash64(F.input_file_name()).alias("doc_id"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


# DuckDB statements over a ``feed_documents`` view, parsing the JSON with DuckDB's own reader;
# the tests use them as independent oracles.  FEED_CTES defines ``doc_outcomes`` and ``feature_rows``.
_FEATURE_COLUMNS_SQL = ",\n".join(
    ["f->>'$.id' AS id"]
    + [(f"TRY_CAST(f->'$.properties'->>'$.{'magType' if n == 'magtype' else n}' AS {t.simpleString().upper()})"
        if t.simpleString() != "string" else f"f->'$.properties'->>'$.{'magType' if n == 'magtype' else n}'")
       + f" AS {n}"
       for n, t in RAW_FEED_COLUMNS if n not in ("id", "longitude", "latitude", "depth")]
    + [f"TRY_CAST(f->'$.geometry.coordinates'->>'$[{i}]' AS DOUBLE) AS {n}"
       for i, n in enumerate(["longitude", "latitude", "depth"])])

FEED_CTES = f"""
doc_json AS (
  SELECT *, CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) THEN body END AS _valid
  FROM feed_documents
), doc_typed AS (
  SELECT *, CAST(_valid AS JSON) AS j FROM doc_json
), doc_outcomes AS (
  SELECT doc_id, requested_at, arrived_at,
         CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
              WHEN body IS NULL THEN 'no_body'
              WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
              WHEN json_type(j, '$.features') IS NULL OR json_type(j, '$.features') = 'NULL' THEN 'no_features'
              WHEN json_array_length(j, '$.features') = 0 THEN 'empty'
              ELSE 'ok' END AS outcome,
         j
  FROM doc_typed
), feature_items AS (
  SELECT doc_id, arrived_at, unnest(json_extract(j, '$.features[*]')) AS f,
         CAST(generate_subscripts(json_extract(j, '$.features[*]'), 1) - 1 AS INTEGER) AS feature_index
  FROM doc_outcomes WHERE outcome = 'ok'
), feature_rows AS (
  SELECT doc_id, feature_index, arrived_at,
{_FEATURE_COLUMNS_SQL}
  FROM feature_items
)"""

PARSE_FEED_DOCUMENTS_SQL = "WITH " + FEED_CTES + """
SELECT doc_id, outcome,
       CAST(CASE WHEN outcome = 'ok' THEN json_array_length(j, '$.features') ELSE 0 END AS INTEGER) AS feature_count
FROM doc_outcomes"""

FLATTEN_FEATURES_SQL = "WITH " + FEED_CTES + "\nSELECT * EXCLUDE (arrived_at) FROM feature_rows"
