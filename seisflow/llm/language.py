"""Tell the language of web pages from several kinds of evidence.

The likelihood of the page's text under a letter-trigram model is combined
with what the page declares, with the suffix of its address and with a
prior for its host.  How far each hint can be trusted is learned from the
pages themselves, by counting how often it agrees with the text.  Host
priors lean on those of the domain, and these on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import pack, read_table, small_batches, stored, text_bytes, unpack
from seisflow.operators.joins import bounded_broadcast

# Labelled documents for the text model, at most, taken by a hash of their ids.
TRAINING_DOCUMENTS = 5_000
TRIGRAM_SLOTS = 1 << 14
# Each byte is part of three trigrams, so their evidence counts a third.
TEXT_WEIGHT = 1 / 3
SMOOTHING = 5.0
MAX_BROADCAST_HINTS = 100_000

_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32


def trigram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A slot for every three bytes inside one text, and the text of each."""
    data, offsets = text_bytes(texts)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    b = _LOWER[data]
    slots = (b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * 2654435761 % (1 << 32) * TRIGRAM_SLOTS >> 32
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    inside = owner[:-2] == owner[2:]
    return slots[inside], owner[:-2][inside]


def train_text_model(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of every trigram slot in each, from (doc_id, text, lang) rows."""
    usable = labelled.where("doc_id is not null and lang is not null and text is not null")
    # Ids are chosen first, so that no task gathers texts; there are at most ``most`` to broadcast.
    chosen = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in small_batches(batches, lambda b: b.column(1)):
            slots, owner = trigram_slots(batch.column(1))
            langs = np.array(batch.column(0).to_pylist())
            for lang in set(langs):
                found = np.bincount(slots[(langs == lang)[owner]], minlength=TRIGRAM_SLOTS)
                totals[str(lang)] = totals.get(str(lang), 0) + found
        if totals:
            yield pa.RecordBatch.from_pydict({"lang": list(totals), "counts": [c.tolist() for c in totals.values()]})

    rows = sample.mapInArrow(count, "lang string, counts array<bigint>").collect()
    langs = sorted({r["lang"] for r in rows})
    counts = np.ones((len(langs), TRIGRAM_SLOTS))
    for r in rows:
        counts[langs.index(r["lang"])] += r["counts"]
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def visible_text(html: Column) -> Column:
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def _one_per_language(languages: int, value) -> Column:
    return F.array(*[value(i) for i in range(languages)])


def _likelihoods(pages: DataFrame, hint: str, languages: int) -> DataFrame:
    """Log P(hint | language) for every value of a hint, smoothed towards the hint's overall share."""
    counts = pages.groupBy(hint).agg(F.count(F.lit(1)).alias("n"), _one_per_language(
        languages, lambda i: F.count_if(F.col("guess") == i)).alias("by_language"))
    totals = pages.agg(F.count(F.lit(1)).alias("n"), _one_per_language(
        languages, lambda i: F.count_if(F.col("guess") == i)).alias("by_language")).first()
    share = F.col("n") / max(1, totals["n"])
    table = counts.select(F.col(hint).alias(f"{hint}_value"), _one_per_language(languages, lambda i: F.log(
        (F.col("by_language")[i] + SMOOTHING * share) / (totals["by_language"][i] + SMOOTHING))).alias(f"{hint}_log"))
    small = bounded_broadcast(table, MAX_BROADCAST_HINTS)
    return table if small is None else small


def _host_priors(pages: DataFrame, languages: int) -> DataFrame:
    """Pages by language of each host, and the prior its domain lends it."""
    def counts(key: str) -> DataFrame:
        return pages.groupBy(*key.split()).agg(_one_per_language(
            languages, lambda i: F.count_if(F.col("guess") == i)).alias("counts"))

    total = pages.agg(_one_per_language(languages, lambda i: F.count_if(F.col("guess") == i)).alias("c")).first()["c"]
    whole = [(n + 1) / (sum(total) + languages) for n in total]
    domains = counts("domain").select(F.col("domain").alias("known_domain"), _one_per_language(languages, lambda i: (
        F.col("counts")[i] + SMOOTHING * whole[i]) / (
            sum(F.col("counts")[j] for j in range(languages)) + SMOOTHING)).alias("lent"))
    hosts = counts("host domain").join(domains, F.col("domain").eqNullSafe(F.col("known_domain")))
    return hosts.select(F.col("host").alias("known_host"), F.col("counts").alias("host_counts"), "lent")


def identify_languages(pages: DataFrame, labelled: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``language`` and its ``probability`` to pages with ``url`` and ``html``.

    ``labelled`` documents (doc_id, text, lang) train the text model.  A page
    without text is judged by the other evidence; a missing declaration or
    address is a value of its own.  Without labelled documents the language
    is null.  Equal languages go to the first by code.
    """
    names = keep or pages.columns
    langs, weights = train_text_model(labelled)
    if not langs:
        return pages.select(*[f"`{c}`" for c in names if c not in ("language", "probability")],
                            F.lit(None).cast("string").alias("language"),
                            F.lit(None).cast("double").alias("probability"))
    n = len(langs)
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", 1))
    packed = pack(pages, visible_text(F.coalesce("html", F.lit(""))).alias("text"),
                  F.when(declared != "", declared).alias("declared"), F.substring_index(host, ".", -1).alias("suffix"),
                  F.substring_index(host, ".", -2).alias("domain"), host.alias("host"), keep=names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, lambda b: b.column(1)):
            slots, owner = trigram_slots(batch.column(1))
            logs = np.stack([np.bincount(owner, w[slots], minlength=batch.num_rows) for w in weights], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], pa.array((logs * TEXT_WEIGHT).tolist(), pa.list_(pa.float64())),
                 pa.array(logs.argmax(axis=1), pa.int32())], names=out.names)

    out = packed.drop("text").withColumns({"logs": F.array(F.lit(0.0)), "guess": F.lit(0)}).schema
    scored = stored(packed.mapInArrow(score, out), "page-languages")
    joined = scored
    for hint in ("declared", "suffix"):
        table = _likelihoods(scored, hint, n)
        joined = joined.join(table, F.col(hint).eqNullSafe(F.col(f"{hint}_value")), "left")
    hosts = stored(_host_priors(scored, n), "host-priors")
    small = bounded_broadcast(hosts, MAX_BROADCAST_HINTS)
    joined = joined.join(hosts if small is None else small, F.col("host").eqNullSafe(F.col("known_host")), "left")

    def prior(i: int) -> Column:
        """The host's share of a language among its other pages, leaning on its domain."""
        others = F.col("host_counts")[i] - (F.col("guess") == i).cast("int")
        total = sum(F.col("host_counts")[j] for j in range(n)) - 1
        return F.log((others + SMOOTHING * F.col("lent")[i]) / (total + SMOOTHING))

    fused = joined.withColumn("fused", _one_per_language(n, lambda i: (
        F.col("logs")[i] + F.col("declared_log")[i] + F.col("suffix_log")[i] + prior(i))))
    top = F.array_max("fused")
    return unpack(fused, names,
                  language=F.element_at(F.array(*map(F.lit, langs)), F.array_position("fused", top).cast("int")),
                  probability=1 / F.aggregate("fused", F.lit(0.0), lambda acc, x: acc + F.exp(x - top)))


def page_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page."""
    return identify_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"),
                              keep=["page_id"])
