"""Tables kept by key, of which a merge rewrites only what it touches.

Rows lie in folders by a hash of their key.  A merge reads the folders that
the new rows fall into, settles stored and new rows together, and replaces
just these folders.  How rows of one key are settled is up to the table; as
long as the order of merges doesn't matter there, it doesn't for the table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow.operators.latest import current_rows
from seisflow.session import stored

BUCKETS = 64


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table below ``path`` whose merges keep what ``settle`` leaves of the rows of each key.

    ``buckets`` must stay the same for the life of the table.  A merge that is
    repeated changes nothing, so a run that broke off can be started again.
    """

    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    settle: Callable[[DataFrame], DataFrame] | None = None
    buckets: int = BUCKETS

    def _files(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])
        # Created partitioned and empty: the folder holds only bucket=<n> sub-folders.
        spark.createDataFrame([], schema).write.partitionBy("bucket").mode("ignore").parquet(self.path)
        return spark.read.schema(schema).parquet(self.path)

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def read(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those in some ``buckets`` only."""
        files = self._files(spark)
        return (files if buckets is None else files.where(F.col("bucket").isin(buckets))).drop("bucket")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The folders that ``rows`` fall into."""
        return [r["bucket"] for r in self._bucketed(rows.select(*self.keys)).select("bucket").distinct().collect()]

    def replace(self, rows: DataFrame, gathered: bool = False) -> None:
        """Put ``rows`` in place of everything in the folders that they fall into.

        ``gathered`` rows already lie so that each task has those of few folders, and aren't shuffled.
        """
        self._files(rows.sparkSession)
        placed = self._bucketed(rows.select(self.schema.fieldNames()))
        placed = placed if gathered else placed.hint("rebalance", F.col("bucket"))
        (placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy("bucket").parquet(self.path))

    def merge(self, rows: DataFrame) -> list[int]:
        """Settle ``rows`` with the stored ones; returns the buckets that they fell into."""
        names = self.schema.fieldNames()
        fresh = stored(self._bucketed(self.settle(rows.select(names))), "keyed-rows")
        touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
        if touched:
            self.replace(self.settle(self.read(rows.sparkSession, touched).unionByName(fresh.select(names))))
        return touched


def latest_settles(keys: list[str], order: list[str | Column], payload: list[str]) -> Callable[[DataFrame], DataFrame]:
    """One row per key stays: the greatest by ``order``, then by ``payload``."""
    return lambda rows: current_rows(rows, keys, order, payload)
