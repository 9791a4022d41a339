"""Input tables and the warehouse's own table folders.

``InputTables`` names the Parquet tables a job reads, by logical name, in
one folder.  ``Warehouse`` is the writable side: landing, raw history
appends, the run ledger, quarantine, staging, marts and seed tables, each
a Parquet folder under one root.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow.schemas import LEDGER_NAMES, LEDGER_SCHEMA, RAW_NAMES, RAW_SCHEMA
from seisflow.sources.keyed import KeyedTable


@dataclass(frozen=True)
class InputTables:
    """Parquet tables stored as ``<folder>/<name>.parquet``."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan a declared input table by its logical name."""
    return InputTables(folder).read(spark, name)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty Parquet folder with this schema unless one exists."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    ensure_table(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def _first_arrivals(rows: DataFrame) -> DataFrame:
    """Every copy of an event in the document that arrived first with it."""
    arrival = F.struct("arrived_at", "doc_id")
    first = rows.groupBy(F.col("id").alias("_id")).agg(F.min(arrival).alias("_first"))
    return (rows.join(first, (F.col("id") == F.col("_id")) & (arrival == F.col("_first"))).drop("_id", "_first")
            .dropDuplicates(["id", "doc_id", "feature_index"]))


@dataclass(frozen=True)
class Warehouse:
    """Writable table folders of one warehouse, plus read-only history.

    ``history_path`` and ``ledger_path`` point at raw history and run
    ledger rows that existed before this warehouse folder (for example a
    snapshot carried over from an earlier system); they are read, never
    written.  Appended raw rows go to ``raw_history`` partitioned by
    ``load_id``, one folder per run, and ledger rows to ``ledger``.
    """

    root: str
    history_path: str | None = None
    ledger_path: str | None = None

    def table_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw_dir(self) -> str:
        return self.table_path("raw_history")

    @property
    def landing_dir(self) -> str:
        return self.table_path("landing")

    @property
    def ledger_dir(self) -> str:
        return self.table_path("ledger")

    @property
    def quarantine_dir(self) -> str:
        return self.table_path("quarantine")

    def appended_raw(self, spark: SparkSession) -> DataFrame:
        """Raw rows appended by runs of this warehouse, with their ``load_id``."""
        schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("load_id", T.LongType())])
        # Created partitioned and empty: the folder holds only load_id=<n> sub-folders.
        spark.createDataFrame([], schema).write.partitionBy("load_id").mode("ignore").parquet(self.raw_dir)
        return spark.read.schema(schema).parquet(self.raw_dir)

    @property
    def first_arrivals(self) -> KeyedTable:
        """Raw rows appended by the document stream: per event those of the document that arrived first."""
        schema = T.StructType([*RAW_SCHEMA.fields, T.StructField("arrived_at", T.TimestampType()),
                               T.StructField("doc_id", T.LongType()), T.StructField("feature_index", T.IntegerType())])
        return KeyedTable(self.table_path("raw_history_stream"), schema, ("id",), _first_arrivals)

    def stream_appends(self, spark: SparkSession) -> DataFrame:
        return self.first_arrivals.read(spark).select(*RAW_NAMES)

    def raw_history(self, spark: SparkSession, with_stream: bool = True) -> DataFrame:
        """All stored raw rows: carried-over history, appended runs and, unless left out, stream batches."""
        appended = self.appended_raw(spark).select(*RAW_NAMES)
        if with_stream:
            appended = appended.unionByName(self.stream_appends(spark))
        if self.history_path is None:
            return appended
        base = spark.read.parquet(self.history_path).select(
            *[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA.fields])
        return base.unionByName(appended)

    def append_raw(self, spark: SparkSession, rows: DataFrame, load_id: int) -> tuple[str, int]:
        """Append one run's rows in a folder of their own; returns it and the row count."""
        path = f"{self.raw_dir}/load_id={load_id}/{uuid.uuid4().hex}"
        counted = Observation(f"appended_{load_id}")
        rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return path, int(counted.get["rows"])

    def empty_attempt(self, spark: SparkSession, path: str) -> None:
        """Take back the rows of an append that the same run made at ``path``."""
        spark.createDataFrame([], RAW_SCHEMA).write.mode("overwrite").parquet(path)

    def ledger(self, spark: SparkSession) -> DataFrame:
        appended = read_or_empty(spark, self.ledger_dir, LEDGER_SCHEMA)
        if self.ledger_path is None:
            return appended
        base = spark.read.parquet(self.ledger_path).select(
            *[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])
        return base.unionByName(appended.select(*LEDGER_NAMES))

    def append_ledger(self, spark: SparkSession, rows: list[tuple] | DataFrame) -> None:
        """Append run rows; ``source_name`` is NOT NULL and the row count defaults to 0."""
        from seisflow.operators.conform import conform_to_schema
        df = rows if isinstance(rows, DataFrame) else spark.createDataFrame(rows, LEDGER_SCHEMA)
        conformed = conform_to_schema(df, LEDGER_SCHEMA, defaults={"new_rows_ingested": F.lit(0)},
                                      not_null=["source_name"])
        conformed.coalesce(1).write.mode("append").parquet(self.ledger_dir)

    def landing(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.landing_dir, RAW_SCHEMA)
