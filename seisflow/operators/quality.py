"""Declarative data checks.

Each ``check_*`` returns the violations as a DataFrame; an empty result
passes.  ``run_checks`` evaluates a whole suite with few scans: all
row-level checks of one table (not NULL, accepted values, ranges) fuse
into a single aggregate of conditional counts, and only uniqueness and
relationship checks add their own aggregate or anti-join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Values outside the accepted list (case-sensitive; NULL passes), with counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(values)).groupBy(col)
            .agg(F.count(F.lit(1)).alias("rows")))


def check_accepted_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows outside inclusive bounds; NULL passes."""
    return df.where(~F.col(col).between(lo, hi))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field_name).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, on=col, how="left_anti")


def check_expected_rows(actual: DataFrame, expected: DataFrame, columns: list[str]) -> DataFrame:
    """Rows present on one side only (multiset difference), tagged ``side``."""
    a = actual.select(*columns)
    e = expected.select(*columns)
    return (a.exceptAll(e).withColumn("side", F.lit("unexpected"))
            .unionByName(e.exceptAll(a).withColumn("side", F.lit("missing"))))


def check_freshness(df: DataFrame, loaded_at: str, now: dt.datetime,
                    warn_after_hours: float = 24.0) -> DataFrame:
    """One row: newest load time, its age in hours at ``now``, and pass or warn.

    ``now`` is an aware instant or a naive UTC one.  NULL load times are
    ignored; an empty table gives NULL, NULL and ``warn``.
    """
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    now_us = (now - epoch) // dt.timedelta(microseconds=1)
    newest = F.max(loaded_at)
    if isinstance(df.schema[loaded_at].dataType, T.TimestampType):
        newest_us = F.unix_micros(newest)
    else:
        newest_us = F.timestamp_diff("MICROSECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), newest)
    age = (F.lit(now_us) - newest_us) / F.lit(3_600_000_000.0)
    return df.agg(newest.alias("max_loaded_at"), age.alias("age_hours")).select(
        "max_loaded_at", "age_hours",
        F.when(F.col("age_hours") <= warn_after_hours, "pass").otherwise("warn").alias("status"))


@dataclass
class Check:
    """One declared check of a model."""

    model: str
    check_name: str
    column_name: str
    kind: str = "row"                      # "row" (fused count) or "table" (own query)
    condition: Column | None = None        # row checks: failing rows
    distinct_of: Column | None = None      # row checks counted as distinct failing values
    query: DataFrame | None = None         # table checks: failures as a one-row count


@dataclass
class Suite:
    """Checks grouped by model, with the DataFrames they read."""

    models: dict[str, DataFrame] = field(default_factory=dict)
    checks: list[Check] = field(default_factory=list)

    def not_null(self, model: str, *cols: str) -> Suite:
        for c in cols:
            self.checks.append(Check(model, "not_null", c, condition=F.col(c).isNull()))
        return self

    def accepted_values(self, model: str, col: str, values: list, distinct: bool = True) -> Suite:
        cond = F.col(col).isNotNull() & ~F.col(col).isin(values)
        self.checks.append(Check(model, "accepted_values", col, condition=cond,
                                 distinct_of=F.col(col) if distinct else None))
        return self

    def accepted_range(self, model: str, col: str, lo: float, hi: float) -> Suite:
        self.checks.append(Check(model, "accepted_range", col, condition=~F.col(col).between(lo, hi)))
        return self

    def unique(self, model: str, col: str) -> Suite:
        q = check_unique(self.models[model], col).agg(F.count(F.lit(1)).alias("failures"))
        self.checks.append(Check(model, "unique", col, kind="table", query=q))
        return self

    def table_check(self, model: str, check_name: str, col: str, failures: DataFrame) -> Suite:
        """A check whose failures are the rows of ``failures``."""
        q = failures.agg(F.count(F.lit(1)).alias("failures"))
        self.checks.append(Check(model, check_name, col, kind="table", query=q))
        return self


def _stacked(model: str, checks: list[Check], wide: DataFrame) -> DataFrame:
    """One row per check from one row that holds its failures as ``c0``, ``c1``, ..."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c.check_name).alias("check_name"), F.lit(c.column_name).alias("column_name"),
                 F.col(f"c{i}").cast("long").alias("failures")) for i, c in enumerate(checks)]))
    return wide.select(stacked.alias("s")).select(F.lit(model).alias("model"), "s.check_name", "s.column_name",
                                                  "s.failures")


def run_checks(spark: SparkSession, suite: Suite) -> DataFrame:
    """Evaluate every check: model, check_name, column_name, failures, status.

    Row checks of one model share one aggregate.  Values outside a list are
    picked out first, so that only they are made distinct.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for chk in suite.checks:
        if chk.kind == "row":
            by_model.setdefault(chk.model, []).append(chk)
        else:
            parts.append(chk.query.select(
                F.lit(chk.model).alias("model"), F.lit(chk.check_name).alias("check_name"),
                F.lit(chk.column_name).alias("column_name"), F.col("failures").cast("long")))
    for model, checks in by_model.items():
        df = suite.models[model]
        rows = [c for c in checks if c.distinct_of is None]
        values = [c for c in checks if c.distinct_of is not None]
        if rows:
            parts.append(_stacked(model, rows, df.agg(*[
                F.count_if(F.coalesce(c.condition, F.lit(False))).alias(f"c{i}") for i, c in enumerate(rows)])))
        if values:
            found = F.array_compact(F.array(*[
                F.when(c.condition, F.struct(F.lit(i).alias("i"), c.distinct_of.cast("string").alias("value")))
                for i, c in enumerate(values)]))
            bad = df.select(F.explode(found).alias("f")).select("f.i", "f.value").distinct()
            parts.append(_stacked(model, values, bad.agg(*[
                F.count_if(F.col("i") == i).alias(f"c{i}") for i in range(len(values))])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
