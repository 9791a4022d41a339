"""Ranked search against scores worked out document by document."""

import math
import random
import re

from seisflow.llm.search import rank_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    found = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    rows = []
    for item in dict.fromkeys(i for i, _ in items):
        wanted = {w for i, t in items if i == item for w in terms(t)}
        weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(w in t for _, t in found) + 1))) for w in wanted}
        scores = []
        for doc, words in found:
            m = 10 + 90 * len(words) * n_docs // total if total else 0
            score = sum(weight[w] * (10**9 * words.count(w) // (1000 * words.count(w) + 8 * m)) for w in wanted & set(words))
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        rows += [(item, rank, None if last else doc, -score) for rank, (score, last, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def found(spark, docs, items, **options):
    got = rank_documents(spark.createDataFrame(docs, "doc_id bigint, text string"),
                         spark.createDataFrame(items, "item_id bigint, text string"), **options)
    return sorted(map(tuple, got.select("item_id", "rank", "doc_id", "score").collect()), key=str)


def made_up(seed, n, length):
    r = random.Random(seed)
    words = [*"abcdefgh", "Ab", "ÉT", "été", "日本", "x1", "1", "ab", "bc"]
    return [(i, "".join(r.choice(words) + r.choice([" ", " ", "-", "\n", "_", "\x7f", " "])
                        for _ in range(r.randint(0, length)))) for i in range(n)]


def test_ranking_equals_plain_one(spark):
    docs = made_up(1, 300, 12) + [(900, None), (901, ""), (902, "?!"), (None, "été ab"), (7, "x1 x1"), (7, "x1 x1")]
    docs.append((903, "ab x1 " * 30_000))
    items = made_up(2, 12, 6) + [(50, None), (51, "unheard"), (None, "ab"), (3, "日本 1")]
    right = plain_ranking(docs, items, 10)
    assert found(spark, docs, items) == right
    assert found(spark, docs, items, block_bytes=60) == right


def test_nothing_to_find(spark):
    assert found(spark, [], [(1, "a")]) == found(spark, [(1, "a")], []) == found(spark, [(1, "a")], [(1, "b")]) == []
