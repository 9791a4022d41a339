"""Dense 1-based numbering of rows in a total order, without a single-partition window.

``Window.orderBy`` with no partition moves every row to one task.  Here
rows are range-partitioned on the order, numbered inside each range, and
each range adds the row count of the ranges before it (one small row per
range, broadcast).  The ranges are stored once under the shared
checkpoint folder so that the numbering and the offsets read the same
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seisflow.session import new_work_dir


def ordinal(df: DataFrame, order: list[str | Column], name: str = "k", partitions: int | None = None,
            within: list[str] | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (make the order total, e.g. end with a unique key).

    With ``within`` the numbering restarts for each value of those columns
    (like ``row_number`` over a window partitioned by them): rows are
    numbered globally in (within, order) and each group subtracts its own
    first number, so a group holding most rows still spreads over many
    tasks.
    """
    if within:
        numbered = ordinal(df, [*within, *order], "_global", partitions)
        firsts = numbered.groupBy(*within).agg(F.min("_global").alias("_first"))
        renamed = firsts.withColumnsRenamed({c: f"_w_{c}" for c in within})
        on = [numbered[c].eqNullSafe(renamed[f"_w_{c}"]) for c in within]
        return (numbered.join(renamed, on=on, how="inner")
                .withColumn(name, (F.col("_global") - F.col("_first") + 1).cast("long"))
                .drop("_global", "_first", *[f"_w_{c}" for c in within]))
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    path = new_work_dir(spark, "ordinal")
    (df.repartitionByRange(n, *cols).withColumn("_range", F.spark_partition_id())
     .write.parquet(path))
    ranged = spark.read.parquet(path)
    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_range").orderBy(*cols)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range: the running total is a window over at most ``n`` rows.
    offsets = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size"))
                           .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_range", "_pos", "_offset"))


def running_max(df: DataFrame, order: str, value: str, name: str, inclusive: bool = False,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = the greatest ``value`` over rows before (or up to) each row in ``order``.

    ``order`` must be unique.  Rows are range-partitioned on it; each range
    takes its own running maximum and the maximum of all earlier ranges
    (one small row per range, broadcast), so no task holds every row.
    NULL values are ignored; the result is NULL when no earlier value exists.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_dir(spark, "running-max")
    df.repartitionByRange(n, F.col(order)).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    upto = 0 if inclusive else -1
    w = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, upto)
    local = ranged.withColumn("_local", F.max(value).over(w))
    per_range = ranged.groupBy("_range").agg(F.max(value).alias("_range_max"))
    before = per_range.select("_range", F.max("_range_max").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    return (local.join(F.broadcast(before), "_range")
            .withColumn(name, F.greatest("_local", "_before"))
            .drop("_range", "_local", "_before"))
