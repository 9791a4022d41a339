import random

from pyspark.sql import functions as F

from seisflow.operators.latest import current_rows, validity_intervals


def test_current_rows_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["k1", "k2", "k3", None]), rng.choice([None, 1, 2, 3]), rng.choice([None, 1.0, 2.0]),
             rng.randint(0, 9)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, t long, x double, v int")
    got = {r.k: (r.t, r.x, r.v) for r in current_rows(df, ["k"], ["t", "x"], ["t", "x", "v"]).collect()}

    def rank(row):
        t, x, v = row[1], row[2], row[3]
        return ((t is not None, t or 0), (x is not None, x or 0.0), v)

    expected = {}
    for r in rows:
        if r[0] not in expected or rank(r) > rank(expected[r[0]]):
            expected[r[0]] = r
    assert got == {k: (r[1], r[2], r[3]) for k, r in expected.items()}


def test_skew_safe_intervals_equal_plain_window(spark):
    # One hot key with most versions, several small keys, and a NULL key.
    rows = [("hot", t) for t in range(0, 4000, 3)] + [("a", 5), ("a", 9), (None, 1), (None, 2), ("b", 7)]
    df = spark.createDataFrame(rows, "k string, t long").withColumn(
        "eff", F.timestamp_add("MILLISECOND", F.col("t"), F.expr("timestamp_ntz'2020-01-01 00:00:00'")))
    plain = validity_intervals(df, ["k"], "eff", skew_safe=False)
    safe = validity_intervals(df, ["k"], "eff", skew_safe=True, partitions=7)
    cols = ["k", "t", "row_expiry_date"]
    assert sorted(map(tuple, plain.select(cols).collect()), key=str) == \
        sorted(map(tuple, safe.select(cols).collect()), key=str)


def test_ordinal_numbers_follow_the_order(spark):
    from seisflow.operators.ordering import ordinal
    rows = [(i % 7, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, id int")
    got = [(r.k, r.id) for r in ordinal(df, ["a", "b", "id"], partitions=5).orderBy("k").collect()]
    expected = sorted(rows)
    assert [k for k, _ in got] == list(range(1, 501))
    assert [i for _, i in got] == [r[2] for r in expected]


def test_expected_rows_diff_is_a_multiset_difference(spark):
    from seisflow.operators.quality import check_expected_rows
    actual = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "x int, y string")
    expected = spark.createDataFrame([(1, "a"), (3, "c")], "x int, y string")
    got = sorted((r.x, r.y, r.side) for r in check_expected_rows(actual, expected, ["x", "y"]).collect())
    assert got == [(1, "a", "unexpected"), (2, "b", "unexpected"), (3, "c", "missing")]


def test_ordinal_within_groups_matches_row_number(spark):
    from pyspark.sql import Window

    from seisflow.operators.ordering import ordinal
    # One hot group with most rows, small groups, and a NULL group.
    rows = [("hot", i) for i in range(300)] + [("a", 5), ("a", 2), (None, 7), (None, 1), ("b", 4)]
    df = spark.createDataFrame(rows, "g string, t int")
    got = sorted(map(tuple, ordinal(df, ["t"], "n", partitions=6, within=["g"]).select("g", "t", "n").collect()),
                 key=str)
    w = Window.partitionBy("g").orderBy("t")
    expected = sorted(map(tuple, df.withColumn("n", F.row_number().over(w)).collect()), key=str)
    assert got == expected


def test_rows_with_an_id_of_their_own_are_not_shuffled(spark):
    from seisflow.operators.latest import current_rows_by_id
    rng = random.Random(6)
    rows = [(f"e{i}", rng.choice([None, 1, 2]), f"url {i}") for i in range(400)]
    rows += [(rng.choice(["e1", "e2", "e3", None]), rng.choice([None, 1, 2, 3]), f"revision {i}") for i in range(40)]
    df = spark.createDataFrame(rows, "id string, t long, url string")
    expected = sorted(map(tuple, current_rows(df, ["id"], ["t"]).collect()), key=str)
    assert sorted(map(tuple, current_rows_by_id(df, "id", ["t"]).collect()), key=str) == expected
    assert sorted(map(tuple, current_rows_by_id(df, "id", ["t"], max_keys=2).collect()), key=str) == expected
    # With no repeated id at all, nothing is left to compare.
    single = current_rows_by_id(df.where("url like 'url%'"), "id", ["t"])
    single.collect()
    assert single.count() == 400
