"""A learned place extractor trained on human annotations.

The hosted language model of the original pipeline is replaced by two
Spark ML classifiers trained on annotated place texts:

* the **country model** predicts the country (or none) from tokens of the
  text's tail (the part after the last comma, less a trailing
  `` region``), its words and character trigrams, so spelling variants
  such as upper-case names or transliterations are learned from the
  annotations;
* the **span model** predicts where the region lies: the head before the
  last comma (after a ``<n> km <DIR> of`` prefix), the whole text, or
  nowhere (oceans, vague descriptions).

Both are multinomial naive Bayes models over hashed token counts,
trained in one aggregation pass each; prediction is a JVM-side transform
of the distinct place texts.  Predicted countries are restricted to the
gazetteer, and a predicted region equal to a country name is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seisflow.plans.extract import gazetteer_names

NO_VALUE = "<none>"
# Distance prefixes in their written variants: "12 km NE of ", "12km NE of ", "12 km from ".
LOOSE_DISTANCE_PREFIX = r"^\d+\s*km\s+(?:[NSEW]+\s+of|from)\s+"
SPAN_HEAD, SPAN_WHOLE = "head", "whole"
NUM_FEATURES = 1 << 14


def place_features(df: DataFrame, place_col: str = "place") -> DataFrame:
    """Add ``_rest``, ``_head``, ``_tail`` and the token arrays the models read."""
    place = F.trim(F.col(place_col))
    rest = F.regexp_replace(place, LOOSE_DISTANCE_PREFIX, "")
    tail = F.substring_index(rest, ",", -1)
    out = (df.withColumn("_rest", F.trim(rest))
           .withColumn("_has_prefix", rest != place)
           .withColumn("_has_comma", F.instr(rest, ",") > 0)
           .withColumn("_tail", F.lower(F.trim(F.regexp_replace(F.trim(tail), r"(?i) region$", ""))))
           .withColumn("_head", F.when(F.col("_has_comma"), F.trim(F.expr(
               "substring(_rest, 1, length(_rest) - length(substring_index(_rest, ',', -1)) - 1)")))))
    words = F.split(F.lower(F.trim(place)), r"\s+")
    tail_words = F.split(F.col("_tail"), r"\s+")
    padded = F.concat(F.lit("^"), F.col("_tail"), F.lit("$"))
    trigrams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1))),
                           lambda i: F.concat(F.lit("g:"), F.substring(padded, i, 3)))
    shape = F.array(
        F.concat(F.lit("prefix:"), F.col("_has_prefix").cast("string")),
        F.concat(F.lit("comma:"), F.col("_has_comma").cast("string")),
        F.concat(F.lit("last:"), F.element_at(words, -1)),
        F.concat(F.lit("first:"), F.element_at(words, 1)),
        F.concat(F.lit("words:"), F.size(words).cast("string")),
        F.concat(F.lit("region_suffix:"), F.lower(F.trim(place)).endswith(" region").cast("string")),
        F.concat(F.lit("coast:"), F.lower(place).contains("off the coast of").cast("string")),
    )
    country_tokens = F.concat(
        F.array(F.concat(F.lit("tail:"), F.col("_tail"))),
        F.transform(tail_words, lambda w: F.concat(F.lit("w:"), w)), trigrams, shape)
    return (out.withColumn("_country_tokens", country_tokens)
            .withColumn("_span_tokens", F.concat(shape, F.array(F.concat(F.lit("tail:"), F.col("_tail"))))))


def majority_labels(labels: DataFrame) -> DataFrame:
    """The most frequent (region, country) label per place, comparing trimmed lower-case text."""
    norm = labels.select(
        "place",
        F.nullif(F.trim("region"), F.lit("")).alias("region"),
        F.nullif(F.trim("country"), F.lit("")).alias("country"))
    counted = norm.groupBy("place", F.lower("region").alias("_r"), F.lower("country").alias("_c")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("region").alias("region"), F.min("country").alias("country"))
    return (counted.groupBy("place")
            .agg(F.max(F.struct("_n", F.col("_r").isNotNull().alias("_hr"), "_r", "_c", "region", "country"))
                 .alias("m"))
            .select("place", "m.region", "m.country"))


def _span_label(region: Column) -> Column:
    r = F.lower(F.trim(region))
    return (F.when(region.isNull(), F.lit(NO_VALUE))
            .when(F.col("_head").isNotNull() & F.lower(F.col("_head")).contains(r), F.lit(SPAN_HEAD))
            .otherwise(F.lit(SPAN_WHOLE)))


@dataclass
class PlaceExtractor:
    country_model: PipelineModel
    span_model: PipelineModel
    names: DataFrame        # lower-cased gazetteer name -> canonical country

    def transform(self, places: DataFrame, place_col: str = "place") -> DataFrame:
        """``place, region, country`` for each row of ``places`` (pass distinct places)."""
        feats = place_features(places.select(F.col(place_col).alias("place")))
        scored = self.span_model.transform(self.country_model.transform(feats))
        canonical = F.broadcast(self.names.select(F.col("country").alias("_canon")).distinct())
        with_country = scored.join(canonical, F.col("country_pred") == F.col("_canon"), "left")
        country = F.col("_canon")
        span = F.col("span_pred")
        region = (F.when(span == SPAN_HEAD, F.col("_head"))
                  .when(span == SPAN_WHOLE, F.regexp_replace(F.col("_rest"), r"(?i)\s+region$", "")))
        region = F.nullif(F.trim(region), F.lit(""))
        names = F.broadcast(self.names.select(F.col("match_key").alias("_nk")))
        out = (with_country.withColumn("region", region).withColumn("country", country)
               .join(names, F.lower(F.col("region")) == F.col("_nk"), "left")
               .withColumn("region", F.when(F.col("_nk").isNull(), F.col("region"))))
        return out.select("place", "region", "country")


def train_place_extractor(labels: DataFrame, countries: DataFrame, seed: int = 7) -> PlaceExtractor:
    """Fit the country and span models on annotated places (majority label per place)."""
    names = gazetteer_names(countries)
    train = place_features(majority_labels(labels))
    train = (train.withColumn("country_label", F.coalesce(F.col("country"), F.lit(NO_VALUE)))
             .withColumn("span_label", _span_label(F.col("region"))))

    def pipeline(tokens: str, label: str, prediction: str) -> Pipeline:
        indexer = StringIndexer(inputCol=label, outputCol=f"{label}_ix", handleInvalid="keep")
        tf = HashingTF(inputCol=tokens, outputCol=f"{tokens}_tf", numFeatures=NUM_FEATURES)
        nb = NaiveBayes(featuresCol=f"{tokens}_tf", labelCol=f"{label}_ix", predictionCol=f"{prediction}_ix",
                        probabilityCol=f"{prediction}_prob", rawPredictionCol=f"{prediction}_raw",
                        modelType="multinomial", smoothing=0.1)
        return Pipeline(stages=[indexer, tf, nb])

    country_fit = pipeline("_country_tokens", "country_label", "country_pred").fit(train)
    span_fit = pipeline("_span_tokens", "span_label", "span_pred").fit(train)

    def with_labels(model: PipelineModel, label: str, prediction: str) -> PipelineModel:
        indexer = model.stages[0]
        back = IndexToString(inputCol=f"{prediction}_ix", outputCol=prediction, labels=indexer.labels)
        # Only the feature and classifier stages are needed at prediction time.
        return PipelineModel(stages=[model.stages[1], model.stages[2], back])

    return PlaceExtractor(with_labels(country_fit, "country_label", "country_pred"),
                          with_labels(span_fit, "span_label", "span_pred"), names)


def extract_place_model(places: DataFrame, labels: DataFrame, countries: DataFrame) -> DataFrame:
    """Train on ``labels`` and extract region and country for every distinct place."""
    extractor = train_place_extractor(labels, countries)
    distinct = places.select("place").where(F.col("place").isNotNull()).distinct()
    return extractor.transform(distinct)


def label_agreement(predicted: DataFrame, labels: DataFrame) -> DataFrame:
    """Share of labelled places whose predicted country and region match the majority label."""
    truth = majority_labels(labels)
    def same(a, b):
        return F.coalesce(F.lower(F.trim(a)) == F.lower(F.trim(b)), a.isNull() & b.isNull())
    j = truth.alias("t").join(predicted.alias("p"), "place")
    return j.agg(F.avg(same(F.col("t.country"), F.col("p.country")).cast("double")).alias("country_agreement"),
                 F.avg(same(F.col("t.region"), F.col("p.region")).cast("double")).alias("region_agreement"),
                 F.count(F.lit(1)).alias("labelled_places"))


__all__ = ["PlaceExtractor", "extract_place_model", "label_agreement", "majority_labels",
           "train_place_extractor"]
