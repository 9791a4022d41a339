"""Latest row per key and validity intervals.

``current_rows`` keeps one row per key with an aggregate, not a window:
``max(struct(order..., payload...))`` combines partially on the map side,
so a key holding a third of all rows is reduced inside every input task
before the shuffle, and the exchange carries at most one row per key per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seisflow.functions.time import expiry_sentinel
from seisflow.operators.joins import bounded_broadcast
from seisflow.session import new_work_dir, stored

MAX_BROADCAST_KEYS = 500_000


def current_rows(df: DataFrame, keys: list[str], order: list[Column | str],
                 payload: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    ``order`` entries compare left to right, NULL lowest.  Remaining ties
    are broken by the payload columns themselves, so the result is
    deterministic.  ``payload`` defaults to every non-key column.  The
    output has the key columns followed by the payload columns.
    """
    payload = payload if payload is not None else [c for c in df.columns if c not in keys]
    order_cols = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_cols, *[F.col(c) for c in payload])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload]))


def newest_only(df: DataFrame, key: str, time: str, max_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows with the greatest ``time`` of their key, so that a full order has few rows left to sort.

    The times come from a hash aggregate and go to the tasks that scan ``df``
    again.  With more than ``max_keys`` keys all rows stay: then few share a key.
    """
    times = df.groupBy(F.col(key).alias("_key")).agg(F.max(time).alias("_time"))
    small = bounded_broadcast(stored(times, "newest-times"), max_keys)
    if small is None:
        return df
    return df.join(small, F.col(key).eqNullSafe(F.col("_key")) & F.col(time).eqNullSafe(F.col("_time")), "left_semi")


def current_rows_by_id(df: DataFrame, key: str, order: list[Column | str], payload: list[str] | None = None,
                       max_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``current_rows`` for a key that most rows have to themselves.

    Keys are counted by their hashes, and only rows whose hash occurs more than
    once are shuffled and compared; the others stay where they are read.  With
    more than ``max_keys`` repeated hashes all rows are compared.
    """
    payload = payload if payload is not None else [c for c in df.columns if c != key]
    hashed = df.groupBy(F.xxhash64(key).alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = bounded_broadcast(stored(hashed.where("_n > 1").select("_hash"), "repeated-keys"), max_keys)
    if repeated is None:
        return current_rows(df, [key], order, payload)
    several = df.join(repeated, F.xxhash64(key) == F.col("_hash"), "left_semi")
    single = df.join(repeated, F.xxhash64(key) == F.col("_hash"), "left_anti")
    return single.select(key, *payload).union(current_rows(several, [key], order, payload))


def validity_intervals(df: DataFrame, keys: list[str], effective: str,
                       valid_to: str = "row_expiry_date", skew_safe: bool = True,
                       partitions: int | None = None) -> DataFrame:
    """Add each version's expiry: the next version's effective time minus 1 ms.

    The latest version gets ``9999-12-31 00:00:00``.  ``effective`` must be
    unique within a key (pass distinct versions).  With ``skew_safe`` the
    rows are range-partitioned on (keys, effective) first, the next value is
    found inside each range, and only the last row of each (key, range)
    looks across to the next range: a key with a third of all versions is
    spread over many tasks instead of one.
    """
    if not skew_safe:
        w = Window.partitionBy(*keys).orderBy(F.col(effective))
        nxt = F.lead(effective).over(w)
        return df.withColumn(valid_to, F.coalesce(
            F.timestamp_add("MILLISECOND", F.lit(-1), nxt), expiry_sentinel()))

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The range number is read once and stored in a table under the shared checkpoint folder:
    # both branches below must see the same numbering, which adaptive partition coalescing
    # could otherwise change between them.
    spark = df.sparkSession
    path = new_work_dir(spark, "ranged-versions")
    (df.repartitionByRange(n, *[F.col(k) for k in keys], F.col(effective))
     .withColumn("_part", F.spark_partition_id())
     .write.parquet(path))
    ranged = spark.read.parquet(path)
    w = Window.partitionBy(*keys, "_part").orderBy(F.col(effective))
    local = ranged.withColumn("_next", F.lead(effective).over(w))
    firsts = ranged.groupBy(*keys, "_part").agg(F.min(effective).alias("_first"))
    wf = Window.partitionBy(*keys).orderBy("_part")
    follow = firsts.select(*[F.col(k).alias(f"_fk{i}") for i, k in enumerate(keys)],
                           F.col("_part").alias("_fpart"),
                           F.lead("_first").over(wf).alias("_next_range_first"))
    cond = [local["_part"] == follow["_fpart"]]
    cond += [local[k].eqNullSafe(follow[f"_fk{i}"]) for i, k in enumerate(keys)]
    joined = local.join(follow, on=cond, how="left").drop(
        "_fpart", *[f"_fk{i}" for i in range(len(keys))])
    nxt = F.coalesce(F.col("_next"), F.col("_next_range_first"))
    return (joined.withColumn(valid_to, F.coalesce(
        F.timestamp_add("MILLISECOND", F.lit(-1), nxt), expiry_sentinel()))
        .drop("_part", "_next", "_next_range_first"))
