"""The tree of conversations against a plain one built from all beginnings."""

import hashlib
import random
import re

import numpy as np

from seisflow.llm.conversations import closing, conversations_of, prefix_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(conversations):
    """Every beginning of every conversation, with its members."""
    members = {}
    for i, path in conversations:
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((i, len(path)))
    rows = []
    for path, held in members.items():
        below = [p for p in members if p[:len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        inner = {p[:-1] for p in members if p}
        ends = ",".join(str(i) for i, size in sorted(held) if size == len(path))
        rows.append((min(held)[0], len(path), min(members[path[:-1]])[0] if path else None, len(held),
                     sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def tree_of(spark, conversations, **options):
    table = spark.createDataFrame([(i, [*map(tuple, path)], 7) for i, path in conversations],
                                  "conv_id bigint, messages array<struct<role:string,text:string>>, depth int")
    return sorted((tuple(r[c] for c in COLUMNS) for r in prefix_tree(table, **options).collect()), key=str)


def made_up(seed, n, words=3, depth=5):
    """Chat turns made up for the test; few different ones, so that many conversations begin alike."""
    r = random.Random(seed)
    return [(i, tuple((r.choice("ua"), " ".join("x" * r.randint(0, words))) for _ in range(r.randint(0, depth))))
            for i in r.sample(range(10 * n), n)]


def test_tree_equals_plain_one_over_many_shards(spark):
    for seed in range(3):
        conversations = made_up(seed, 150)
        assert tree_of(spark, conversations, turns_per_shard=15) == plain_tree(conversations)


def test_many_equal_conversations_spread_over_shards(spark):
    same = (("user", "hello there"), ("assistant", "hi"))  # made up for the test
    conversations = [(i, same if i % 9 else same[:i % 2]) for i in range(120)] + [(500, same + same)]
    assert tree_of(spark, conversations, turns_per_shard=20) == plain_tree(conversations)


def test_turnless_and_missing_conversations(spark):
    assert tree_of(spark, []) == []
    assert tree_of(spark, [(4, ()), (3, ())]) == plain_tree([(4, ()), (3, ())])


def test_turns_in_order_with_nulls_and_ties(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, None), (1, 2, "user", "b"), (None, 1, "user", "x"), (2, 1, "user", "a"),
            (2, 1, "user", "a")]  # made up for the test
    got = conversations_of(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert {r["conv_id"]: [tuple(m) for m in r["messages"]] for r in got.collect()} == {
        1: [("", ""), ("user", "b"), ("user", "c")], 2: [("user", "a"), ("user", "a")]}


def test_closing_parentheses():
    r = random.Random(3)
    for size in (1, 2, 7, 300):
        steps, depth = [1], 1
        while len(steps) < size or depth:
            step = 1 if len(steps) < size and r.random() < 0.55 else -1
            if depth + step == 0 and len(steps) < size:
                step = 1
            steps.append(step)
            depth += step
        excess = np.cumsum(steps)
        opens = np.flatnonzero(np.array(steps) > 0)
        plain = [next(j for j in range(i + 1, len(steps)) if excess[j] < excess[i]) for i in opens]
        assert closing(excess, opens).tolist() == plain
