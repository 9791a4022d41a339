"""Region and country from free-text place descriptions.

``extract_place_gazetteer`` is the deterministic extractor: it strips a
``<n> km <DIR> of`` prefix, splits at the last comma and matches the tail
against a gazetteer of country names and alternative names.  It runs on
the distinct place texts only, with the gazetteer broadcast (a gazetteer
has one row per country, a few hundred at most).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.functions.place import clean_region, strip_distance_prefix
from seisflow.operators.joins import bounded_broadcast
from seisflow.session import stored
from seisflow.sources.tables import read_or_empty

# Most names a gazetteer may hold before it is joined by shuffle instead of broadcast.
MAX_GAZETTEER_NAMES = 200_000


def gazetteer_names(countries: DataFrame) -> DataFrame:
    """Lower-cased name or alternative name -> canonical country name.

    A name claimed by two countries resolves to the smallest canonical
    name, so every match key is unique.
    """
    names = countries.select(
        "country_name",
        F.explode(F.array_union(F.array(F.col("country_name")),
                                F.coalesce(F.col("alt_names"), F.array().cast("array<string>")))
                  ).alias("name"))
    return (names.where(F.col("name").isNotNull())
            .groupBy(F.lower(F.col("name")).alias("match_key"))
            .agg(F.min("country_name").alias("country")))


def split_place(place_col: str = "place") -> dict[str, F.Column]:
    """Head and tail of a place text around its last comma, after the distance prefix."""
    rest = strip_distance_prefix(F.col(place_col))
    has_comma = F.instr(rest, ",") > 0
    tail = F.substring_index(rest, ",", -1)
    head = F.when(has_comma, F.expr("substring(_rest, 1, length(_rest) - length(_tail) - 1)"))
    return {"_rest": rest, "_tail": tail, "_head": head}


def extract_place_gazetteer(places: DataFrame, countries: DataFrame, place_col: str = "place") -> DataFrame:
    """Region and country for each row of ``places`` (call it on distinct places).

    country: the gazetteer country whose name or alternative name equals
    the trimmed tail, less a trailing `` region``, ignoring case; else
    NULL.  region: the head without every occurrence of that country name,
    without a trailing comma and blanks, trimmed; empty or no head gives
    NULL.
    """
    parts = split_place(place_col)
    staged = (places.withColumn("_rest", parts["_rest"])
              .withColumn("_tail", parts["_tail"])
              .withColumn("_head", parts["_head"])
              .withColumn("_match", F.lower(F.regexp_replace(F.trim(F.col("_tail")), r"(?i) region$", ""))))
    names = gazetteer_names(countries)
    small = bounded_broadcast(names, MAX_GAZETTEER_NAMES)
    lookup = small if small is not None else names
    joined = staged.join(lookup, on=F.col("_match") == F.col("match_key"), how="left")
    return (joined.withColumn("region", F.when(F.col(place_col).isNotNull(), clean_region("_head", "country")))
            .drop("_rest", "_tail", "_head", "_match", "match_key"))


@dataclass(frozen=True)
class StoredAnswers:
    """Places that a costly extractor has answered, kept below ``path`` for each version of it.

    ``extractor`` gets a DataFrame of distinct ``place`` texts and returns
    ``place, region, country``.  Places are compared exactly, and an answer without
    region and country counts as one, so none is asked for twice.
    """

    spark: SparkSession
    path: str
    extractor: Callable[[DataFrame], DataFrame]
    version: str = "1"

    def read(self) -> DataFrame:
        schema = self.spark.createDataFrame([], "place string, region string, country string, asked_in_build int").schema
        return read_or_empty(self.spark, f"{self.path}/{self.version}", schema)

    def extract(self, places: DataFrame, build: int) -> DataFrame:
        """Region and country of each place; those without a stored answer are sent to the extractor first."""
        wanted = places.where(F.col("place").isNotNull()).select("place").distinct()
        # Stored, so that the extractor sees each place once.
        unknown = stored(wanted.join(self.read().select("place"), "place", "left_anti"), "unknown-places")
        (self.extractor(unknown).select("place", "region", "country", F.lit(build).alias("asked_in_build"))
         .write.mode("append").parquet(f"{self.path}/{self.version}"))
        return self.read().join(wanted, "place", "left_semi").select("place", "region", "country")


# DuckDB statement of the gazetteer rule over ``quake_history`` and ``country_names`` views.
# GAZETTEER_CTES defines ``gazetteer(place, region, country)`` for reuse by other statements.
GAZETTEER_CTES = r"""
gaz_names AS (
  SELECT lower(n) AS match_key, min(country_name) AS country
  FROM (SELECT country_name, unnest(list_concat([country_name], coalesce(alt_names, []))) AS n
        FROM country_names)
  WHERE n IS NOT NULL GROUP BY 1
), gaz_places AS (
  SELECT DISTINCT place, regexp_replace(place, '^\d+ km [NSEW]+ of ', '') AS rest
  FROM quake_history WHERE place IS NOT NULL
), gaz_split AS (
  SELECT place,
         CASE WHEN strpos(rest, ',') > 0
              THEN substr(rest, 1, length(rest) - length(split_part(rest, ',', -1)) - 1) END AS head,
         split_part(rest, ',', -1) AS tail
  FROM gaz_places
), gaz_matched AS (
  SELECT gaz_split.*, gaz_names.country
  FROM gaz_split LEFT JOIN gaz_names
    ON lower(regexp_replace(trim(tail), ' region$', '', 'i')) = gaz_names.match_key
), gazetteer AS (
  SELECT place,
         nullif(trim(regexp_replace(CASE WHEN country IS NULL THEN head ELSE replace(head, country, '') END,
                                    ',\s*$', '')), '') AS region,
         country
  FROM gaz_matched
)"""

EXTRACT_PLACE_GAZETTEER_SQL = "WITH " + GAZETTEER_CTES + "\nSELECT place, region, country FROM gazetteer"
