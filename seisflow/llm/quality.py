"""Quality rules under weak supervision.

Rules look at simple measures of a text and vote good or bad, or abstain.
No rule is trusted by itself: expectation-maximisation estimates from the
votes of the whole corpus how often each rule votes which way on good and
on bad documents, and the posterior probability that a document is good
decides.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import let, pack, read_table, stored, unpack, words_of

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_PROBABILITY = 0.5
EM_STEPS = 50
# Rules are written so that they call at most this share of good documents bad.
MAX_FALSE_ALARMS = 0.002

_LOW_BITS = 31
_POSITION = (1 << _LOW_BITS) - 1


def _repeated_words(words: Column) -> Column:
    """Words inside a 3-word window that occurs twice or more in ``words``.

    Windows are packed as (hash, position) numbers and sorted, which leaves
    the few whose neighbour has an equal hash; those are compared as text.
    """
    def gram(p: Column) -> Column:
        return F.concat_ws(" ", F.get(words, p), F.get(words, p + 1), F.get(words, p + 2))

    def packed(p: Column) -> Column:
        code = F.xxhash64(F.get(words, p), F.get(words, p + 1), F.get(words, p + 2))
        return code.bitwiseAND(F.lit(~_POSITION).cast("long")).bitwiseOR(p.cast("long"))

    def beside(rows: Column, key) -> Column:
        return F.filter(rows, lambda x, i: (key(x) == key(F.get(rows, i - 1))) | (key(x) == key(F.get(rows, i + 1))))

    windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), packed))
    candidates = let(windows, lambda rows: beside(rows, lambda x: F.shiftright(x, _LOW_BITS)))
    texts = F.sort_array(F.transform(candidates, lambda x: let(
        x.bitwiseAND(F.lit(_POSITION).cast("long")).cast("int"),
        lambda p: F.struct(gram(p).alias("gram"), p.alias("p")))))
    repeated = let(texts, lambda rows: beside(rows, lambda x: x["gram"]))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["p"], x["p"] + 1, x["p"] + 2)))
    return F.when(F.size(words) < 3, 0).otherwise(F.size(F.array_distinct(covered)))


def text_measures(text: Column) -> Column:
    """Struct of counts over one text; a null text counts as empty.

    ``n_words``; ``word_chars`` characters in words; ``n_symbols`` markup-like
    characters; ``n_dup_lines`` lines with a word that equal an earlier line;
    ``n_repeat_words``; ``n_lines`` lines with a word; ``n_stops`` sentence
    marks; ``n_capitals`` upper-case letters.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    return let(words_of(text), lambda words: let(lines, lambda rows: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
        F.size(rows).cast("long").alias("n_lines"),
        count(r"[.!?]").alias("n_stops"),
        count(r"\p{Lu}").alias("n_capitals"))))


def _vote(value: Column, good: Column, bad: Column) -> Column:
    """1 for good, -1 for bad, 0 to abstain; a measure without a value abstains."""
    return F.when(value.isNull(), 0).when(good, 1).when(bad, -1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules, as votes over the measures of a document."""
    def share(part: str, whole: str) -> Column:
        return F.try_divide(F.col(part), F.col(whole))

    length = share("word_chars", "n_words")
    symbols = share("n_symbols", "n_words")
    stops = share("n_stops", "n_words")
    capitals = share("n_capitals", "word_chars")
    lines = share("n_dup_lines", "n_lines")
    windows = share("n_repeat_words", "n_words")
    return {
        "word_length": _vote(length, length.between(3, 12), (length < 2) | (length > 20)),
        "few_symbols": _vote(symbols, symbols <= 0.05, symbols >= 0.2),
        "sentence_marks": _vote(stops, stops.between(0.01, 0.3), stops > 0.6),
        "few_capitals": _vote(capitals, capitals <= 0.15, capitals >= 0.4),
        "new_lines": _vote(lines, lines <= 0.1, lines >= 0.7),
        "new_windows": _vote(windows, windows <= 0.2, windows >= 0.5),
    }


def estimate_rules(votes: DataFrame, steps: int = EM_STEPS) -> tuple[float, list[float]]:
    """Expectation-maximisation over the votes of all documents.

    ``votes`` has one column per rule.  Returns the log odds of a good
    document before any vote, and for each rule the log odds that its votes
    bad, abstain and good add (three numbers a rule, in column order).

    Documents with equal votes are counted once with their number, so the
    steps run over at most 3 ** rules entries, inside one expression.  The
    start doubts every document that some rule calls bad; counts are smoothed
    by one document.  A rule's bad votes on good documents are held at
    ``MAX_FALSE_ALARMS``: without that bound the two classes may settle on any
    other split of the corpus, such as by length.
    """
    rules = votes.columns
    slots = F.array(*[F.col(r) + 3 * i + 1 for i, r in enumerate(rules)])
    patterns = votes.groupBy(*rules).agg(F.count(F.lit(1)).cast("double").alias("n")).select(
        F.struct("n", slots.alias("slots"), F.when(F.least(*rules) < 0, 0.1).otherwise(0.9).alias("good"))
        .alias("p")).agg(F.collect_list("p").alias("rows"))

    def total(rows: Column, value) -> Column:
        return F.aggregate(rows, F.lit(0.0), lambda acc, x: acc + value(x))

    def good_part(x: Column) -> Column:
        return x["n"] * x["good"]

    def bad_part(x: Column) -> Column:
        return x["n"] * (1 - x["good"])

    def maximise(rows: Column) -> Column:
        """Log odds of the classes and of every vote, from the documents' present verdicts."""
        def odds(slot: Column, good: Column, bad: Column) -> Column:
            def share(part, whole: Column) -> Column:
                return (total(rows, lambda x: F.when(F.array_contains(x["slots"], slot), part(x)).otherwise(0.0))
                        + 1 / 3) / (whole + 1)
            on_good = share(good_part, good)
            bounded = F.when(slot % 3 == 0, F.least(on_good, F.lit(MAX_FALSE_ALARMS))).otherwise(on_good)
            return F.when(slot % 3 == 1, 0.0).otherwise(F.log(bounded / share(bad_part, bad)))
        return let(total(rows, good_part), lambda good: let(total(rows, bad_part), lambda bad: F.struct(
            F.log((good + 1) / (bad + 1)).alias("prior"),
            F.transform(F.sequence(F.lit(0), F.lit(3 * len(rules) - 1)), lambda slot: odds(slot, good, bad))
            .alias("weights"))))

    def judge(rows: Column, model: Column) -> Column:
        def odds(x: Column) -> Column:
            return model["prior"] + F.aggregate(x["slots"], F.lit(0.0),
                                                lambda acc, slot: acc + F.get(model["weights"], slot))
        return F.transform(rows, lambda x: F.struct(x["n"].alias("n"), x["slots"].alias("slots"),
                                                    (1 / (1 + F.exp(-odds(x)))).alias("good")))

    settled = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.col("rows"),
                          lambda rows, _: let(maximise(rows), lambda model: judge(rows, model)))
    model = patterns.select(let(settled, maximise).alias("m")).first()["m"]
    return model["prior"], list(model["weights"])


def good_probability(prior: float, weights: list[float], rules: list[str]) -> Column:
    """Posterior probability of a good document, given the votes in its columns."""
    odds = F.lit(prior)
    for i, rule in enumerate(rules):
        odds = odds + F.element_at(F.array(*map(F.lit, weights[3 * i:3 * i + 3])), (F.col(rule) + 2).cast("int"))
    return 1 / (1 + F.exp(-odds))


def _judged(docs: DataFrame, names: list[str]) -> DataFrame:
    """The columns ``names`` as ``row``, with measures and verdict of each document.

    The measures are stored once and serve both the estimate and the verdict.
    """
    measured = stored(pack(docs, text_measures(F.col("text")).alias("m"), keep=names).select("row", "m.*"),
                      "quality-measures")
    votes = rule_votes()
    voted = measured.select("*", *[v.alias(k) for k, v in votes.items()])
    prior, weights = estimate_rules(voted.select(*votes))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    quality = good_probability(prior, weights, list(votes))
    return voted.select("*", failed.alias("base_failed"), quality.alias("quality"),
                        (~failed & (quality >= KEEP_PROBABILITY)).alias("kept"))


def judge_quality(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Measure, vote and judge every document by its ``text``.

    Returns the columns ``keep`` (default: all) with the measures,
    ``base_failed`` (too short or mostly repeated windows), ``quality`` (the
    posterior probability) and ``kept``.  A null or empty text fails the base
    rules.  Equal texts get equal verdicts; an empty table stays empty.
    """
    names = keep or docs.columns
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "quality", "kept")
    return unpack(_judged(docs, names), names, **{c: F.col(c) for c in added})


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, unchanged."""
    return unpack(_judged(docs, docs.columns).where("kept"), docs.columns)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge_quality(read_table(spark, data_dir, "documents"), keep=["doc_id"])
