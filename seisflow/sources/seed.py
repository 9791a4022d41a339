"""Seed lookups: the magnitude-method table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.operators.conform import violates_limits
from seisflow.operators.quality import Suite, run_checks
from seisflow.schemas import SEED_SCHEMA
from seisflow.sources.tables import Warehouse


# Longest code and description, in code points.
SEED_LIMITS = {"magnitude_type_code": 20, "magnitude_type_desc": 100}
# Values keep their blanks, quotes and line breaks; a quote inside a value is doubled.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def load_seed(spark: SparkSession, path: str, warehouse: Warehouse) -> DataFrame:
    """Load the seed from headed CSV as text columns and return it as stored.

    Values are neither trimmed nor re-cased.  Records with a value over its
    limit go to ``seed_quarantine`` whole; the not-NULL check of both columns
    is written to ``seed_checks``.
    """
    # Spark takes a quoted empty value for NULL unless NULL is spelled otherwise.
    records = spark.read.schema(SEED_SCHEMA).options(**CSV_FORMAT, multiLine="true", nullValue="\u0001").csv(path)
    too_long = F.coalesce(violates_limits(SEED_LIMITS), F.lit(False))
    records.where(too_long).write.mode("overwrite").parquet(warehouse.table_path("seed_quarantine"))
    target = warehouse.table_path("magnitude_methods")
    records.where(~too_long).write.mode("overwrite").parquet(target)
    seed = spark.read.schema(SEED_SCHEMA).parquet(target)
    suite = Suite(models={"magnitude_methods": seed}).not_null("magnitude_methods", *SEED_LIMITS)
    run_checks(spark, suite).write.mode("overwrite").parquet(warehouse.table_path("seed_checks"))
    return seed


def seed_code_conflicts(seed: DataFrame) -> DataFrame:
    """Seed codes that collide once trimmed and upper-cased.

    One row per normalised code held by two or more rows, with the
    number of rows and their distinct descriptions in code-point order.
    """
    code = F.upper(F.trim("magnitude_type_code"))
    return (seed.where(F.col("magnitude_type_code").isNotNull())
            .groupBy(code.alias("code"))
            .agg(F.count(F.lit(1)).alias("seed_rows"),
                 F.array_sort(F.collect_set("magnitude_type_desc")).alias("descriptions"))
            .where(F.col("seed_rows") >= 2))


# DuckDB statement of the collision report over a ``magnitude_methods`` view, used by the tests.
SEED_CODE_CONFLICTS_SQL = """
SELECT upper(trim(magnitude_type_code)) AS code, count(*) AS seed_rows,
       list_sort(list_distinct(list(magnitude_type_desc))) AS descriptions
FROM magnitude_methods WHERE magnitude_type_code IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""
