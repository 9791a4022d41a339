"""Mix document sources to target weights by repeating or thinning their documents.

Words are added up per source, the corpus size is shared out by weight,
and each source gets a repetition rate = target / size.  A document is
then emitted floor(rate) times, plus once more with probability equal to
the fraction; the coin is a hash of the document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import pack, read_table, stored, unpack, word_count
from seisflow.operators.joins import bounded_broadcast
from seisflow.operators.ordering import ordinal

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
MAX_BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give: (source, source_size, target).

    ``sizes`` holds (source, size) rows, any number per source.  Sources
    in code-point order, null last, take ``weights`` in turn, repeating.
    Together they share the size of the whole corpus; no target exceeds
    ``max_repeats`` times its source, and what a capped source leaves is
    shared again by weight.  An empty corpus has no targets; one without
    words has targets of 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = ordinal(totals, [F.col("source").isNull(), F.col("source")], "k")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("k") - 1) % len(weights) + 1).cast("int"))
    sources = stored(ranked.select("source", "source_size", weight.alias("weight")), "mix-sources")

    cap = F.col("source_size") * max_repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, None
    while True:
        # Sources below the water level are full; the rest share what is left by weight.
        full = cap <= F.col("weight") * level
        row = sources.agg(F.count_if(full).alias("n"), F.sum(F.when(full, cap)).alias("taken"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if row["n"] == capped or not row["weight"]:
            break
        capped, level = row["n"], (total - (row["taken"] or 0)) / row["weight"]
    return sources.select("source", "source_size",
                          F.least(cap.cast("double"), F.col("weight") * level).alias("target"))


def _coin(seed: int, *parts: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the given values only."""
    return F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(1 << 53)) / float(1 << 53)


def _decided(docs: DataFrame, names: list[str], weights: tuple[float, ...], max_repeats: int,
             seed: int) -> DataFrame:
    """The columns ``names`` as ``row``, with sizes, the source's target and the number of copies."""
    sized = pack(docs, F.col("source"), word_count(F.col("text")).alias("size"),
                 _coin(seed, F.col("doc_id"), F.col("text")).alias("coin"), keep=names)
    targets = source_targets(sized.select("source", "size"), weights, max_repeats)
    targets = targets.withColumnRenamed("source", "target_source")
    # Few sources are broadcast, so a source with most documents needs no shuffle;
    # with more of them the join is left to adaptive execution, which splits hot keys.
    side = bounded_broadcast(targets, MAX_BROADCAST_SOURCES)
    joined = sized.join(targets if side is None else side, F.col("source").eqNullSafe(F.col("target_source")))
    rate = F.least(F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)),
                   F.lit(float(max_repeats)))
    copies = F.floor(rate) + (F.col("coin") < rate - F.floor(rate)).cast("long")
    return joined.select("row", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = 17, keep: list[str] | None = None) -> DataFrame:
    """Decide how often the mix takes each document.

    Needs the columns ``doc_id``, ``text`` and ``source``; returns the
    columns ``keep`` (default: all) with ``size`` (words), ``source_size``,
    ``target`` and ``copies``.  A null text has no words; documents without
    a source form one source of their own.  Rows that repeat in full share
    one coin.  Documents without words are taken at their source's rate too.
    """
    names = keep or docs.columns
    return unpack(_decided(docs, names, weights, max_repeats, seed), names,
                  **{c: F.col(c) for c in ("size", "source_size", "target", "copies")})


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                    seed: int = 17) -> DataFrame:
    """The mix itself: each document, unchanged, as many times as it is taken."""
    decided = _decided(docs, docs.columns, weights, max_repeats, seed)
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return unpack(decided.select("row", copies.alias("copy")), docs.columns)


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents by source weights takes of each document, in words."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))
