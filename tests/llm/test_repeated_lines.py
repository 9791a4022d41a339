"""Removal of repeated lines and sentences against a brute-force version, on small made-up rows."""

import random
import re

from seisflow.llm.lines import drop_repeated_lines


def brute_force(rows, sentence_words):
    """Characters to remove per document: every unit seen before goes, in order of id and position."""
    seen, gone = set(), {}
    for doc_id, text in sorted(r for r in rows if r[1] is not None):
        gone[doc_id], start = set(), 0
        for line in text.split("\n"):
            units, at = [(0, line, 1)], 0
            sentences = re.findall(r".*?[.!?]\s+|.+$", line)
            for sentence in sentences if len(sentences) > 1 else []:
                units.append((at, sentence, sentence_words))
                at += len(sentence)
            for at, unit, least in units:
                key = tuple(unit.lower().split())
                if len(key) >= least:
                    if key in seen:
                        gone[doc_id] |= set(range(start + at, start + at + len(unit)))
                    seen.add(key)
            start += len(line) + 1
    return gone


def test_removed_spans_equal_brute_force(spark):
    r = random.Random(3)
    pool = [" ".join(r.choice(["Ab", "cd", "é", "f,"]) for _ in range(r.randint(1, 9))) + r.choice(".!?,")
            for _ in range(40)]
    rows = [(i, "\n".join(" ".join(r.choice(pool) for _ in range(r.randint(0, 4))) for _ in range(r.randint(1, 5))))
            for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n \n")]
    want = brute_force(rows, 5)
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(got) == len(rows)
    for row in got:
        spans = [(s["start"], s["end"]) for s in row["removed"]]
        assert {i for a, b in spans for i in range(a, b)} == want.get(row["doc_id"], set()), row["doc_id"]
        assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))


def test_sentence_inside_a_line_goes_and_the_rest_stays(spark):
    shared = "One two three four five six."
    rows = [(1, f"Start here. {shared} End."), (2, f"Other words. {shared} Thank you."), (3, f"{shared}\nlast")]
    got = {r["doc_id"]: r["text"] for r in
           drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: rows[0][1], 2: "Other words. Thank you.", 3: "last"}


def test_own_output_and_clashing_columns_are_accepted(spark):
    rows = [(1, "a b c", 5, "x", "y", 0), (2, "a b c\nd", 6, "x", "y", 0), (2, "a b c\nd", 6, "x", "y", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, removed int, document string, row string, start int")
    once = drop_repeated_lines(docs)
    again = drop_repeated_lines(once)
    assert again.columns == once.columns == ["doc_id", "document", "row", "start", "text", "removed"]
    assert sorted(r["text"] for r in again.collect()) == ["a b c", "d", "d"]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
