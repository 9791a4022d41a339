"""Keyed tables: merges in any order end alike and leave other folders alone."""

import random

from pyspark.sql import types as T

from seisflow.sources.keyed import KeyedTable, latest_settles

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("at", T.LongType()),
                       T.StructField("v", T.IntegerType())])


def table_at(path, buckets=8):
    return KeyedTable(str(path), SCHEMA, ("k",), latest_settles(["k"], ["at"], ["at", "v"]), buckets)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merges_in_any_order_keep_the_latest_row(spark, tmp_path):
    r = random.Random(2)
    batches = [[(r.choice(["a", "b", "c", "d", None]), r.choice([None, 1, 2, 3]), r.randint(0, 9)) for _ in range(20)]
               for _ in range(3)]
    ends = []
    for i, order in enumerate([(0, 1, 2), (2, 1, 0), (1, 1, 2, 0)]):
        table = table_at(tmp_path / str(i))
        for b in order:
            table.merge(spark.createDataFrame(batches[b], SCHEMA))
        ends.append(rows_of(table.read(spark)))
    best = {}
    for k, at, v in sum(batches, []):
        best[k] = max(best.get(k, ((False, 0), 0, None)), ((at is not None, at or 0), v, at), key=lambda x: x[:2])
    assert ends == [sorted(((k, at, v) for k, (_, v, at) in best.items()), key=str)] * 3


def test_merge_rewrites_touched_folders_only(spark, tmp_path):
    table = table_at(tmp_path)
    table.merge(spark.createDataFrame([(str(i), 1, i) for i in range(50)], SCHEMA))
    before = {f.parent.name: f.name for f in tmp_path.glob("bucket=*/*.parquet")}
    table.merge(spark.createDataFrame([("7", 2, 70)], SCHEMA))
    after = {f.parent.name: f.name for f in tmp_path.glob("bucket=*/*.parquet")}
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert table.merge(spark.createDataFrame([], SCHEMA)) == []
    assert table.read(spark).where("v = 70 or v = 8").count() == 2
