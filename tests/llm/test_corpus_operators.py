"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seisflow.llm import bpe, language, lines, mixing, neighbours, passages, quality, secrets, similar, warc

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, size int, kept int"


def sentences(seed, n, vocabulary=300):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}x" for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, empty and long texts, repeated rows, and columns with the operators' own names."""
    base = sentences(1, 120)
    texts = [base, base, base.replace("w", "v", 3), sentences(2, 80), sentences(3, 3), None, "", " \n\t", "é" * 60,
             sentences(4, 20_000), "a " * 200, sentences(2, 80) + "\n" + base]
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", None, i, -i, 7) for i, t in enumerate(texts)]
    rows += [rows[3], (None, base, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def word_sets(rows, width):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [tuple(words[k:k + width]) for k in range(len(words) - width + 1)] or ([tuple(words)] if words else [])
        sets[i] = set(grams)
    return sets


def test_similar_groups_equal_brute_force(spark):
    r = random.Random(5)
    rows = []
    for base in range(12):
        words = sentences(base, r.randint(3, 90)).split()
        for _ in range(r.randint(1, 12)):
            copy = list(words)
            for _ in range(r.randint(0, 3)):
                copy[r.randrange(len(copy))] = f"n{r.randrange(50)}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows), None), (len(rows) + 1, " ")]
    sets, component = word_sets(rows, 4), {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if v == high else v for k, v in component.items()}
    got = by_id(similar.link_similar(spark.createDataFrame(rows, "doc_id bigint, text string"), 4, 85))
    assert {i: (x["n_shingles"], x["component_id"]) for i, x in got.items()} == {
        i: (len(sets[i]), component[i]) for i, _ in rows}


def test_shared_shingles_are_counted_in_one_shuffle(spark):
    rows = [(1, "a", False), (1, "b", False), (2, "a", False), (3, "a", True), (4, "a", False), (4, "b", False),
            (4, "c", False)]
    shared = similar._shared(spark.createDataFrame(rows, "shingle bigint, node string, several boolean"))
    assert sorted(map(tuple, shared.select("shingle", "node", "n").collect())) == [
        (1, "a", 2), (1, "b", 2), (3, "a", 3), (4, "a", 3), (4, "b", 3), (4, "c", 3)]
    assert shared._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_one_similar_text_stays_whatever_its_id(spark):
    a, b, c = (sentences(i, 60) for i in (11, 12, 13))
    rows = [(1, a), (1, b), (2, b), (3, a), (None, a), (None, c), (None, c), (None, c + " more"), (4, ""), (5, None)]
    got = [tuple(r) for r in similar.one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()]
    assert len(got) == 5 and {(1, a), (1, b), (4, ""), (5, None)} < set(got)
    assert [t.startswith(c) for i, t in got if i is None] == [True]


def assert_passages_gone(rows, got):
    first = {}
    for i, data in rows:
        for k in range(len(data) - 49):
            first[data[k:k + 50]] = min(i, first.get(data[k:k + 50], i))
    for i, data in rows:
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < i:
                gone[k:k + 50] = True
        assert got[i]["n_removed"] == gone.sum() and got[i]["n_bytes"] == len(data)
        assert bytes(got[i]["kept_text"]) == bytes(np.frombuffer(data, np.uint8)[~gone])


def test_passages_equal_brute_force(spark, docs):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.where("doc_id is not null").distinct().collect()]
    assert_passages_gone(rows, by_id(passages.drop_repeated_passages(docs)))


def test_passage_of_many_texts_is_not_merged_at_once(spark, monkeypatch):
    r, merge = random.Random(5), passages.earliest_holders
    shared, other = sentences(6, 14), sentences(7, 14)
    rows = [(i, "".join(r.choices("abcd", k=40)) + (shared if i % 100 else other) + "".join(r.choices("abcd", k=40)))
            for i in range(1500)]

    def small_merge(strings, ids, length):
        assert sum(shared.encode()[30:40] in s for s in strings) <= 1024
        return merge(strings, ids, length)

    monkeypatch.setattr(passages, "earliest_holders", small_merge)
    got = by_id(passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert_passages_gone([(i, text.encode()) for i, text in rows], got)


def test_secrets_near_keywords_and_checksums():
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"  # made up for the test
    check, digits = zlib.crc32(body.encode()), ""
    while len(digits) < 6:
        check, d = divmod(check, 62)
        digits = secrets.BASE62[d] + digits
    good, bad = f"ghp_{body}{digits}", f"ghp_{body}000000"
    text = f"é PassWord = 'hunter22' token:x {'0123456789abcdef' * 2} AKIA{'Z' * 16} {good} {bad}"  # all made up
    found = [(k, text[a:b]) for k, a, b in secrets.find_secrets(text)]
    assert found == [("assign", "PassWord = 'hunter22"), ("hex", "0123456789abcdef" * 2), ("access", "AKIA" + "Z" * 16),
                     ("repository", good)]
    assert "hunter22" not in secrets.redact(text) and bad in secrets.redact(text)


def test_bpe_equals_the_tokenizers_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    known, mine = Tokenizer.from_file(path), bpe.load_vocabulary(open(path, encoding="utf-8").read())
    r = random.Random(7)
    odd = ["'s", "'LL", "<|endoftext|>", " ", "\x1c", " ", "ἈΣ", "İ", "é", "日本", "½", "🙂", "aaaa", "!!!", "\x00"]
    texts = ["", *("".join(r.choice(odd) if r.random() < 0.4 else "".join(r.choices("abcdefghi", k=r.randint(1, 12)))
                           for _ in range(r.randint(1, 8))) for _ in range(3000))]
    for text, ids in zip(texts, mine.encode(texts)):
        right = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == right, text
        assert mine.decode(ids) == known.decode(right, skip_special_tokens=False)


def test_mix_meets_targets(spark):
    rows = [(i, "a " * (1 + i % 7), f"s{i % 4}" if i % 9 else None) for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    for r in mixed.selectExpr("*", "size * copies as taken").groupBy("source").agg(
            {"taken": "sum", "target": "max", "source_size": "max", "copies": "max"}).collect():
        assert abs(r["sum(taken)"] - r["max(target)"]) < 0.15 * r["max(target)"]
        assert r["max(target)"] <= 3 * r["max(source_size)"] + 1e-6 and r["max(copies)"] <= 3
    assert mixed.exceptAll(mixing.mix_sources(mixed.select("doc_id", "text", "source"))).isEmpty()


def test_quality_measures_and_verdicts(spark, small_dir):
    text = "a b c a b c d\nx y\nx y\n\n#$ z"
    row = spark.createDataFrame([(1, text)], "doc_id int, text string").select(
        quality.text_measures(F.col("text")).alias("m")).first()["m"]
    assert (row["n_words"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (13, 2, 1, 6)
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    judged = quality.judge_quality(table, keep=["doc_id"]).drop("quality")
    assert not re.search("Python|Arrow|Pandas", judged._jdf.queryExecution().toString())
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    right = judged.where("not base_failed").join(labels, "doc_id").selectExpr("avg(int(kept = (quality = 1)))")
    assert right.first()[0] > 0.95


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "ü" * 80
    rows = [(1, "http://a.invalid/x y", page), (2, None, page), (3, "u", None), (4, "u", "short"), (5, "u", "short"),
            (0, "u", page)]
    folder = tmp_path.as_uri()
    listed = warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    got = {r["page_id"]: r for r in warc.read_archives(listed, folder).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", 0) if i in (1, 2) else ("response", None))


def test_neighbours_find_most_true_ones(spark):
    r = np.random.default_rng(1)
    x = r.normal(size=(1500, 16)).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = collections.defaultdict(set)
    for row in neighbours.search(table, table.where("vec_id % 50 = 0"), k=10).collect():
        found[row["query_id"]].add(row["vec_id"])
    hits = [len(found[q] & set([int(i) for i in np.argsort(-(x @ x[q])) if i != q][:10])) for q in range(0, 1500, 50)]
    assert len(found) == 30 and np.mean(hits) >= 9


def test_language_of_pages(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/documents.parquet").where("length(text) > 200")
    pages = table.where("doc_id % 4 = 0").selectExpr(
        "doc_id as page_id", "'http://x.invalid/' as url", "concat('<p>', text) as html", "lang")
    told = language.identify_languages(pages, table.where("doc_id % 4 != 0"))
    assert told.selectExpr("avg(int(language = lang))").first()[0] > 0.95


def test_repeated_lines_keep_the_first(spark):
    line = "one two three four five six seven eight nine ten"
    rows = [(2, f"{line}\nown"), (1, f"x\n{line.upper()}"), (3, f"short\nshort\n{line}"), (4, None), (5, "")]
    got = by_id(lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), min_words=10))
    assert {i: r["text"] for i, r in got.items()} == {1: f"x\n{line.upper()}", 2: "own", 3: "short\nshort", 4: None, 5: ""}
    assert [tuple(s) for s in got[3]["removed"]] == [(12, 12 + len(line))]


def test_repeated_lines_of_any_length_go(spark):
    rows = [(1, "Read more\n\nown"), (2, "a\n\nread  more\n\na"), (3, "own\nnew")]
    got = by_id(lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert {i: r["text"] for i, r in got.items()} == {1: "Read more\n\nown", 2: "a\n\n", 3: "new"}


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda s: s[0])
def test_stages_take_odd_and_empty_tables(spark, docs, stage):
    out = stage[1](spark, docs, "")
    assert out.columns[:len(docs.columns)] == docs.columns
    for row in out.collect():
        assert row["doc_id"] is None or row["row"] == row["doc_id"]
    assert stage[1](spark, docs.limit(0), "").count() == 0


def test_reports_take_odd_and_empty_tables(spark, docs):
    n = docs.count()
    for operator in (secrets.scan_secrets, lines.drop_repeated_lines, passages.drop_repeated_passages,
                     mixing.mix_sources, quality.judge_quality, similar.link_similar):
        assert operator(docs).count() == n, operator.__name__
        assert operator(docs.limit(0)).count() == 0, operator.__name__
