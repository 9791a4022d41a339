"""Rank documents for the items of a benchmark by the words they share.

The words of all items form one Aho-Corasick automaton, with a blank at both
ends of each so that only whole words match.  Documents are scanned once
and without an index: the automaton counts the items' words in each text.
Every task then keeps the best documents of each item, and only those meet.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seisflow.llm.common import read_table, small_batches, stored, text_bytes

# What separates words: all ASCII but letters and digits.  Letters lose their case, separators become blanks.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_INSIDE = np.array([i > 127 or chr(i).isalnum() for i in range(256)])
_LETTERS[~_INSIDE] = 32

# Item text (bytes) whose words go into one automaton; more items are searched in several scans.
BLOCK_BYTES = 16 << 20
# Scores (documents x items) worked out at once.
SCORES = 1 << 20
LAST_ID = (1 << 63) - 1


def plain_words(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Each text as lower-case words between single separators, and its number of words."""
    data, offsets = text_bytes(texts)
    inside = np.append(_INSIDE[data], False)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside & (edge | ~np.concatenate([[False], inside[:-1]]))
    before = np.concatenate([[0], np.cumsum(starts)])
    letters = _LETTERS[data].tobytes()
    ends = offsets.tolist()
    return [f" {letters[a:b].decode('utf-8', 'replace')} " for a, b in zip(ends, ends[1:])], np.diff(before[offsets])


def _count_words(docs: DataFrame, words: list[str]) -> DataFrame:
    """Per document: its id, number of words, and which of ``words`` (by place) it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for i, word in enumerate(words):
            automaton.add_word(f" {word} ", i)
        automaton.make_automaton()
        for batch in small_batches(batches, lambda b: b.column(1)):
            texts, sizes = plain_words(batch.column(1))
            found = [Counter(map(itemgetter(1), automaton.iter(t))) if words else {} for t in texts]
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array([w for f in found for w in f], pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array([n for f in found for n in f.values()], pa.int64()))],
                names=["doc_id", "size", "words", "counts"])

    return stored(docs.select("doc_id", "text").mapInArrow(
        count, "doc_id bigint, size bigint, words array<int>, counts array<bigint>"), "word-counts")


class Best:
    """The ``k`` best documents of each item among those seen so far; ties go to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        item, doc, score = (np.concatenate(x) for x in (
            (self.item, item), (self.doc, ids[row]), (self.score, scores[row, item])))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.least[item[place == self.k - 1]] = score[place == self.k - 1]
        self.item, self.doc, self.score = (x[place < self.k] for x in (item, doc, score))


def _best_documents(counted: DataFrame, weights: np.ndarray, holders: list[list[int]], items: int, k: int,
                    documents: int, total_words: int) -> DataFrame:
    """The best documents of each item (by place) within each task."""
    sizes = np.array([len(h) for h in holders])
    begin, flat = np.cumsum(sizes) - sizes, np.array([i for h in holders for i in h], np.int64)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = Best(items, k), max(1, SCORES // items)
        for batch in (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows)):
            ids = batch.column(0).fill_null(LAST_ID).to_numpy()
            words, counts = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            row = np.repeat(np.arange(len(ids)), np.diff(batch.column(2).offsets.to_numpy()))
            length = 10 + 90 * batch.column(1).to_numpy() * documents // total_words
            value = weights[words] * (1_000_000_000 * counts // (1000 * counts + 8 * length[row]))
            times = sizes[words]
            place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            item = flat[np.repeat(begin[words], times) + place]
            # Sums stay far below 2 ** 53, so doubles hold them exactly.
            scores = np.bincount(np.repeat(row, times) * items + item, np.repeat(value, times), len(ids) * items)
            found.add(ids, scores.reshape(-1, items).astype(np.int64))
        yield pa.RecordBatch.from_arrays([
            pa.array(found.item, pa.int32()), pa.array(found.doc, mask=found.doc == LAST_ID),
            pa.array(found.score)], names=["item", "doc_id", "score"])

    return counted.mapInArrow(best, "item int, doc_id bigint, score bigint")


def _search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``rank_documents`` for items whose words fit into one automaton."""
    texts = defaultdict(str)
    for row in items.collect():
        texts[row["item_id"]] += f" {row['text'] or ''}"
    holders: dict[str, list[int]] = {}
    for i, words in enumerate(plain_words(pa.array(texts.values(), pa.string()))[0]):
        for word in dict.fromkeys(words.split(" ")):
            if word:
                holders.setdefault(word, []).append(i)
    counted = _count_words(docs, list(holders))
    documents, total = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    # One row per word of the items at most.
    having = dict(counted.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * having.get(i, 0) + 1)))
                        for i in range(len(holders))], np.int64)
    kind = items.schema["item_id"].dataType.simpleString()
    names = items.sparkSession.createDataFrame(list(enumerate(texts)), f"item int, item_id {kind}")
    if not having:
        return names.select("item_id", F.lit(0).alias("rank"), F.lit(None).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    best = _best_documents(counted, weights, list(holders.values()), len(texts), k, documents, total)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each item (item_id, text), best first.

    Words are runs of letters, digits and anything beyond ASCII; only A-Z lose
    their case.  A word counts more the fewer documents hold it and the more
    often it stands in a short document.  Equal scores rank by ``doc_id``, null
    last.  Items without words, or whose words no document holds, get no rows;
    null texts have no words.  Rows that share an ``item_id`` are one item, and
    repeated documents are ranked each.  Texts of any length are read in full.
    Items beyond ``block_bytes`` of text are searched in several scans.
    """
    items = items.select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    block: Column = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    return reduce(DataFrame.union, [_search(docs, items.where(block == i), k) for i in range(blocks)])


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find benchmark passages in a corpus."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
