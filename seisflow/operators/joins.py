"""Joins of the warehouse: lookups, the unseen-key append, enrichment, star join.

Broadcasts are used only for tables whose size is bounded by
construction (seed lookups, gazetteers) or checked at run time
(``bounded_broadcast``); everything else is left to the planner, whose
adaptive execution converts a join to a broadcast only after measuring
the side it broadcasts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of distinct keys shipped to every task in a broadcast semi-join.
DEFAULT_BROADCAST_KEYS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else None.

    The count is one small job over ``df``; use it for sides whose size is
    not known in advance.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else None


def lookup_join(df: DataFrame, lookup: DataFrame, left_key: Column, right_key: Column,
                value_cols: list[str], max_lookup_rows: int = 100_000) -> DataFrame:
    """Left join to a small lookup on normalised keys; unknown keys keep their row.

    The lookup is reduced to one row per normalised key first (the
    smallest value of each column in code-point order), so a lookup with
    colliding codes never multiplies rows.
    """
    reduced = lookup.where(right_key.isNotNull()).groupBy(right_key.alias("_rk")).agg(
        *[F.min(c).alias(c) for c in value_cols])
    small = bounded_broadcast(reduced, max_lookup_rows)
    side = small if small is not None else reduced
    return (df.withColumn("_lk", left_key)
            .join(side, on=F.col("_lk") == F.col("_rk"), how="left")
            .drop("_lk", "_rk"))


def stored_keys(existing: DataFrame, batch_keys: DataFrame, key: str,
                max_broadcast_keys: int = DEFAULT_BROADCAST_KEYS) -> DataFrame:
    """Distinct keys of ``batch_keys`` that ``existing`` already holds.

    When the batch has at most ``max_broadcast_keys`` distinct keys they
    are broadcast and the (large) existing table is only scanned, column
    pruned to the key, with no shuffle of its rows.  Larger batches fall
    back to a shuffled semi-join.
    """
    distinct_keys = batch_keys.select(key).where(F.col(key).isNotNull()).distinct()
    small = bounded_broadcast(distinct_keys, max_broadcast_keys)
    probe = small if small is not None else distinct_keys
    return (existing.select(key).where(F.col(key).isNotNull())
            .join(probe, on=key, how="left_semi").distinct())


def new_rows(batch: DataFrame, existing: DataFrame, key: str,
             max_broadcast_keys: int = DEFAULT_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``batch`` whose non-NULL key no row of ``existing`` holds.

    NULL keys never qualify and NULL keys in ``existing`` are ignored
    (``left_anti`` semantics, not SQL's three-valued ``NOT IN``).  Every
    copy of an unseen key in the batch is kept.
    """
    hits = stored_keys(existing, batch, key, max_broadcast_keys)
    return batch.where(F.col(key).isNotNull()).join(hits, on=key, how="left_anti")


def new_rows_strict(batch: DataFrame, existing: DataFrame, key: str,
                    max_broadcast_keys: int = DEFAULT_BROADCAST_KEYS) -> DataFrame:
    """``NOT IN`` semantics: one NULL key in ``existing`` rejects every row.

    A NULL batch key qualifies only when ``existing`` is empty.  The guard
    is one aggregate over the key column; its two numbers decide which of
    three plans runs.
    """
    guard = existing.agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(F.col(key).isNull()).alias("nulls")).first()
    if guard["n"] == 0:
        return batch
    if guard["nulls"] > 0:
        return batch.limit(0)
    return new_rows(batch, existing, key, max_broadcast_keys)


def enrich_distinct(df: DataFrame, col: str, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Attach values computed once per distinct value of ``col``.

    ``fn`` receives the distinct values (one column, NULL included) and
    returns them with extra columns; the result is joined back null-safely.
    Use it for costly per-value work such as text extraction.
    """
    distinct_values = df.select(col).distinct()
    enriched = fn(distinct_values)
    extra = [c for c in enriched.columns if c != col]
    right = enriched.select(F.col(col).alias("_ek"), *extra)
    return df.join(right, on=df[col].eqNullSafe(right["_ek"]), how="left").drop("_ek")


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str, list[str]]]) -> DataFrame:
    """Join a fact many-to-one to dimensions; a missing dimension row leaves NULLs.

    ``dims`` holds (dimension, key column, attribute columns).  Each
    dimension is reduced to the key and its attributes before the join so
    that column pruning reaches its scan.
    """
    out = fact
    for dim, key, attrs in dims:
        out = out.join(dim.select(key, *attrs), on=key, how="left")
    return out
