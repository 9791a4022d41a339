import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa

from seisflow.llm import passages
from seisflow.llm.common import small_batches


def test_only_strings_of_several_documents_become_rows(spark):
    # Texts made up for the test: random letters, one passage in two of them, and one twice in the same text.
    r = random.Random(8)
    letters = ["".join(r.choices("abcdefgh ", k=400)) for _ in range(30)]
    common, own = "".join(r.choices("xyz", k=90)), "".join(r.choices("uvw", k=90))
    letters[3] += common
    letters[20] = common + letters[20]
    letters[7] = own + letters[7] + own
    rows = [(i * 1_000_003 - 5, text) for i, text in enumerate(letters)]
    found = passages.shared_runs(spark.createDataFrame(rows, "id bigint, text string"), 50, parts=5).collect()
    key, text, start, count = passages.string_keys(pa.array(letters))
    holders = defaultdict(set)
    for k, t in zip(key, text):
        holders[k].add(t)
    expected = [(rows[t][0], int(s) << 8 | int(c)) for k, t, s, c in zip(key, text, start, count) if len(holders[k]) > 1]
    assert sorted((row["id"], row["run"]) for row in found) == sorted(expected)
    assert {row["id"] for row in found} == {rows[3][0], rows[20][0]}
    assert not any(row["crowded"] for row in found)
    # Each string inside the common passage is in a run of both texts.
    covered = {(row["id"], s) for row in found for s in range(row["run"] >> 8, (row["run"] >> 8) + (row["run"] & 255))}
    assert covered >= {(rows[3][0], 400 + s) for s in range(41)} | {(rows[20][0], s) for s in range(41)}


def test_strings_with_too_little_in_common_are_not_merged(spark, monkeypatch):
    # Texts made up for the test: random letters around a string that is too short to be removed, and a passage.
    r, merge = random.Random(9), passages.earliest_holders
    short, passage = "".join(r.choices("xyz", k=36)), "".join(r.choices("uvw", k=90))
    around = [["".join(r.choices("abcdefgh ", k=60)) for _ in range(3)] for _ in range(40)]
    # A letter of its own on both sides of the passage, so that nothing else is in common with it.
    rows = [(i, a + short + b + chr(48 + i) + (passage if i % 8 == 3 else "") + chr(48 + i) + c)
            for i, (a, b, c) in enumerate(around)]

    def checked_merge(strings, ids, length):
        assert not any(short.encode() in s for s in strings)
        return merge(strings, ids, length)

    monkeypatch.setattr(passages, "earliest_holders", checked_merge)
    got = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    removed = {row["doc_id"]: row["n_removed"] for row in got.collect()}
    assert removed == {i: 90 if i % 8 == 3 and i != 3 else 0 for i in range(40)}


def test_merge_of_several_shards_equals_brute_force():
    r = random.Random(10)
    strings = ["".join(r.choices("ab", k=r.randint(12, 20))).encode() for _ in range(3 * passages.SHARD_STRINGS)]
    ids = np.array(r.sample(range(10_000), len(strings)))
    first = {}
    for s, i in zip(strings, ids):
        for at in range(len(s) - 11):
            first[s[at:at + 12]] = min(i, first.get(s[at:at + 12], i))
    got = passages.earliest_holders(strings, ids, 12)
    assert [g.tolist() for g in got] == [[first[s[at:at + 12]] for at in range(len(s) - 11)] for s in strings]


def test_packed_runs_come_back():
    r = np.random.default_rng(4)
    fields = [r.integers(0, 1 << 32, 70), r.integers(-(1 << 63), (1 << 63) - 1, 70), r.integers(0, 1 << 31, 70),
              r.integers(1, 28, 70)]
    for a, b in zip(passages.unpack_runs(passages.pack_runs(*fields), 70), fields):
        assert a.tolist() == b.tolist()


def test_long_tables_of_text_take_little_memory():
    texts = pa.RecordBatch.from_pydict({"text": [f"{i} " * 300 for i in range(6000)]})
    tracemalloc.start()
    for batch in small_batches(iter([texts]), lambda b: b.column(0)):
        passages.string_keys(batch.column(0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20
