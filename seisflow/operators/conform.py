"""Conformance of rows to a table's declared text length limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def length_violations(df: DataFrame, limits: dict[str, int], keys: list[str],
                      carry: list[str] | None = None) -> DataFrame:
    """One row per (row, column) whose text is longer than its limit.

    Lengths are counted in characters (code points); NULL and values at the
    limit pass.  Output: ``keys``, ``column_name``, ``carry`` columns and
    ``length``.  One pass: each row builds an array of its findings, which
    is filtered and exploded.
    """
    carry = carry or []
    findings = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).cast("int").alias("length"),
                 F.lit(limit).alias("limit"))
        for c, limit in limits.items()])
    over = F.filter(findings, lambda x: x["length"] > x["limit"])
    return (df.select(*keys, *carry, F.explode(over).alias("_v"))
            .select(*keys, F.col("_v.column_name").alias("column_name"), *carry,
                    F.col("_v.length").alias("length")))


def violates_limits(limits: dict[str, int]):
    """Boolean column: the row breaks at least one limit."""
    cond = None
    for c, limit in limits.items():
        term = F.coalesce(F.length(F.col(c)) > limit, F.lit(False))
        cond = term if cond is None else (cond | term)
    return cond


def conform_to_schema(df: DataFrame, schema, defaults: dict | None = None,
                      not_null: list[str] | None = None) -> DataFrame:
    """Fit rows to a table's declared schema, by column name.

    Each column is cast to its declared type (absent columns are NULL),
    NULLs in columns with a default take the default, and a NULL in a
    NOT NULL column fails the write with an error naming the column.
    Parquet files store no such constraints, so they are enforced here.
    """
    defaults = defaults or {}
    not_null = set(not_null or [])
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        if f.name in defaults:
            c = F.coalesce(c, defaults[f.name].cast(f.dataType))
        if f.name in not_null:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)
