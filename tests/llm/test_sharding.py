"""Shards along the curve: equal counts, whole rows, and narrow ranges that let filters skip shards."""

import itertools
import random
import zlib

import pytest
from pyspark.sql import functions as F

from seisflow.llm.sharding import curve_shards, hilbert_index


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_curve_passes_every_cell_once_and_steps_to_a_neighbour(spark, dimensions, bits):
    cells = list(itertools.product(range(1 << bits), repeat=dimensions))
    table = spark.createDataFrame(cells, [f"c{i}" for i in range(dimensions)])
    index = hilbert_index([F.col(c) for c in table.columns], bits)
    path = [r[:-1] for r in sorted(table.select("*", index.alias("i")).collect(), key=lambda r: r["i"])]
    assert sorted(r["i"] for r in table.select(index.alias("i")).collect()) == list(range(len(cells)))
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(path, path[1:]))


def table(spark, n, seed=1):
    r = random.Random(seed)
    rows = [(i, None if i % 11 == 0 else "é" * r.randint(0, 9), r.choice(["a", "b", "hot", "hot", "hot", None]),
             r.choice("xyz"), r.randint(0, 99), -i) for i in range(n)]
    rows += rows[:3] + [(None, "x" * 100_000, "a", None, None, 0)] if n else []
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars int, size int")


@pytest.mark.parametrize("n", [0, 5, 900])
def test_shards_hold_all_rows_in_equal_counts(spark, n):
    rows, docs = table(spark, n)
    got = curve_shards(docs, ["source", "lang", "n_chars"]).collect()
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"], r["n_chars"] or 0) for r in got) == sorted(
        (str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), c or 0) for i, t, _, _, c, _ in rows)
    slots = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(16)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_filters_on_any_column_skip_shards(spark):
    _, docs = table(spark, 4000)
    ranges = curve_shards(docs, ["source", "lang", "n_chars"]).groupBy("shard").agg(
        *[f(c).alias(f"{f.__name__}_{c}") for c in ("source", "lang", "n_chars") for f in (F.min, F.max)]).collect()

    def read(column, value):
        return sum(r[f"min_{column}"] <= value <= r[f"max_{column}"] for r in ranges if r[f"min_{column}"] is not None)
    assert read("source", "b") <= 6 and read("lang", "x") <= 12 and read("n_chars", 5) <= 10
