"""Raw-layer tables with declared text limits, required columns and defaults.

The limits are part of the tables in the catalog, so Spark itself refuses a
later write that breaks them.  A load sets rows that don't fit aside one by
one and inserts the rest; columns that it doesn't supply take their default.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow.operators.conform import violates_limits
from seisflow.schemas import LEDGER_SCHEMA, RAW_LENGTH_LIMITS, RAW_SCHEMA
from seisflow.session import new_work_dir

LEDGER_LENGTH_LIMITS = {"job_id": 10, "source_name": 50, "status": 10}


@dataclass(frozen=True)
class DeclaredTable:
    """A catalog table whose definition carries what its rows must satisfy."""

    name: str
    schema: T.StructType
    limits: dict[str, int]
    required: tuple[str, ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)

    def _column(self, f: T.StructField) -> str:
        kind = f"VARCHAR({self.limits[f.name]})" if f.name in self.limits else f.dataType.simpleString()
        default = f" DEFAULT {self.defaults[f.name]}" if f.name in self.defaults else ""
        return f"`{f.name}` {kind}{' NOT NULL' if f.name in self.required else ''}{default}"

    def create(self, spark: SparkSession) -> None:
        columns = ", ".join(self._column(f) for f in self.schema.fields)
        folder = new_work_dir(spark, f"declared-{self.name.replace('.', '-')}")
        spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet LOCATION '{folder}'")

    def load(self, rows: DataFrame) -> tuple[int, int, int, int]:
        """Insert the rows that fit; returns rows offered, stored, refused, and stored with a default."""
        supplied = [c for c in self.schema.fieldNames() if c in rows.columns]
        refused = violates_limits({c: n for c, n in self.limits.items() if c in supplied})
        for c in self.required:
            refused = refused | (F.col(c).isNull() if c in supplied else F.lit(c not in self.defaults))
        counted = Observation()
        fitting = (rows.select(*supplied, refused.alias("_refused"))
                   .observe(counted, F.count(F.lit(1)).alias("offered"), F.count_if("_refused").alias("refused"))
                   .where(~F.col("_refused")).select(*supplied))
        columns = ", ".join(f"`{c}`" for c in supplied)
        rows.sparkSession.sql(f"INSERT INTO {self.name} ({columns}) SELECT * FROM {{fitting}}", fitting=fitting)
        offered, n_refused = counted.get["offered"], counted.get["refused"]
        stored = offered - n_refused
        return offered, stored, n_refused, stored if set(self.defaults) - set(supplied) else 0


def raw_layer(schema: str) -> dict[str, DeclaredTable]:
    """The raw, landing and ledger tables of a catalog schema."""
    loaded_now = {"dwh_create_timestamp": "current_timestamp()"}
    return {
        "raw": DeclaredTable(f"{schema}.raw", RAW_SCHEMA, RAW_LENGTH_LIMITS, defaults=loaded_now),
        "landing": DeclaredTable(f"{schema}.landing", RAW_SCHEMA, RAW_LENGTH_LIMITS, defaults=loaded_now),
        "ledger": DeclaredTable(f"{schema}.ledger", LEDGER_SCHEMA, LEDGER_LENGTH_LIMITS, ("source_name",),
                                {"load_id": "1", "new_rows_ingested": "0"}),
    }


def number_next_load(spark: SparkSession, ledger: DeclaredTable) -> None:
    """Make the next load id the default of the ledger."""
    highest = spark.table(ledger.name).agg(F.max("load_id")).first()[0] or 0
    spark.sql(f"ALTER TABLE {ledger.name} ALTER COLUMN load_id SET DEFAULT {highest + 1}")


def load_declared_tables(spark: SparkSession, schema: str, history: DataFrame, features: DataFrame,
                         ledger: DataFrame, started: DataFrame) -> DataFrame:
    """Create the raw layer in ``schema`` and load it; one row of counts per table.

    ``started`` holds ledger rows of runs that have just begun, without an id of their own.
    """
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{new_work_dir(spark, schema)}'")
    tables = raw_layer(schema)
    for table in tables.values():
        table.create(spark)
    counts = {"raw": tables["raw"].load(history),
              "landing": tables["landing"].load(features.drop("dwh_create_timestamp"))}
    logged = tables["ledger"].load(ledger)
    number_next_load(spark, tables["ledger"])
    counts["ledger"] = tuple(a + b for a, b in zip(logged, tables["ledger"].load(started)))
    return spark.createDataFrame(
        [(name, *n) for name, n in counts.items()],
        "table_name string, offered_rows bigint, stored_rows bigint, refused_rows bigint, defaulted_rows bigint")
