"""Marts that follow raw history load by load.

Of all staged rows, a mart depends on the latest one of each key only.  These
rows are kept as its state, by key.  A load is merged into the state, and the
mart rows of the touched folders are built again from it, by the same models
as in a full rebuild.  As the latest row doesn't depend on the order of loads,
late ones end in the same marts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seisflow.functions.codes import hemisphere, review_flag
from seisflow.functions.keys import surrogate_key
from seisflow.operators.latest import current_rows
from seisflow.plans import marts
from seisflow.plans.staging import SEISMIC_EVENT_COLUMNS
from seisflow.session import stored
from seisflow.sources.keyed import KeyedTable

LOADED_AT = "dwh_create_timestamp"


@dataclass(frozen=True)
class FollowedMart:
    """How a mart follows raw history: what it stages, and the key, order and visible part of its versions."""

    name: str
    key_column: str
    staged: tuple[tuple[str, str], ...]          # raw column, staged name
    key: Callable[[], Column]
    order: Callable[[], list[Column]]
    shown: Callable[[], list[Column]]


def _same(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, n) for n in names)


FOLLOWED = (
    FollowedMart("dim_event_classification", "event_class_key", _same("type", "magtype", "mag", "time"),
                 lambda: surrogate_key(*marts.event_class_parts()), lambda: [F.col("time")], lambda: [F.col("time")]),
    FollowedMart("dim_alert_status", "alert_status_key", _same("alert", "status", "tsunami", "felt", "time"),
                 lambda: surrogate_key(*marts.alert_status_parts()),
                 lambda: [F.col("time"), marts.review_rank("status")], lambda: [F.col("time"), review_flag("status")]),
    FollowedMart("dim_location", "location_key", _same("place", "latitude", "longitude", "time"),
                 lambda: surrogate_key("place"), lambda: [F.col("time"), F.col("latitude"), F.col("longitude")],
                 lambda: [F.col("time"), hemisphere("latitude", "N", "S"), hemisphere("longitude", "E", "W")]),
    FollowedMart("fact_seismic_event", "event_key", (*SEISMIC_EVENT_COLUMNS, ("updated", "updated")),
                 lambda: surrogate_key("event_id"), lambda: [F.col("unix_timestamp"), F.col("updated")],
                 marts.fact_columns),
)


def _versions(mart: FollowedMart, staged: DataFrame, before: DataFrame) -> DataFrame:
    """Each key's row after each load: whether it is new, whether it differs, and the last one in full as ``row``.

    ``before`` holds what was stored; these rows have no ``loaded_at``.
    """
    names = before.columns
    per_load = current_rows(staged, ["key", LOADED_AT], mart.order(), [c for c in names if c != "key"])
    held = before.withColumn(LOADED_AT, F.lit(None).cast("timestamp"))
    # Each key's latest row after each load; what was stored comes first.
    versions = Window.partitionBy("key").orderBy(LOADED_AT)
    latest = F.max(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(mart.order())], *names)).over(versions)
    after = per_load.unionByName(held).select("key", F.col(LOADED_AT).alias("loaded_at"), latest.alias("l")).select(
        F.col("key").alias("of"), "loaded_at", *[F.col(f"l.{c}").alias(c) for c in names])
    shown = F.struct(*[c.alias(f"c{i}") for i, c in enumerate(mart.shown())])
    earlier = Window.partitionBy("of").orderBy("loaded_at")
    last = F.row_number().over(earlier) == F.count("*").over(Window.partitionBy("of"))
    return after.select("of", "loaded_at", shown.alias("shown"), F.struct(*names).alias("row")).select(
        "loaded_at", (F.row_number().over(earlier) == 1).alias("new"),
        (~F.lag("shown").over(earlier).eqNullSafe(F.col("shown"))).alias("differs"),
        F.when(last, F.col("row")).alias("row"))


def _changes(versions: DataFrame) -> DataFrame:
    """Per load: keys that the mart gains and keys whose row differs afterwards."""
    return versions.where(F.col("loaded_at").isNotNull()).groupBy("loaded_at").agg(
        F.count_if("new").alias("new_rows"), F.count_if(F.col("differs") & ~F.col("new")).alias("changed_rows"))


class FollowingMarts:
    """Four marts below ``root`` that are brought up to date by each load."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame, countries: DataFrame):
        self.spark, self.root, self.seed, self.countries = spark, root.rstrip("/"), seed, countries

    def _build(self, name: str, state: DataFrame, run_ts: dt.datetime) -> DataFrame:
        if name == "dim_event_classification":
            return marts.dim_event_classification(state, self.seed, run_ts)
        if name == "dim_location":
            return marts.dim_location(state, self.countries, run_ts)
        return {"dim_alert_status": marts.dim_alert_status, "fact_seismic_event": marts.fact_of_latest}[name](
            state, run_ts)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/marts/{name}").drop("bucket")

    def apply(self, raw: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
        """Bring the marts up to date with new raw rows; rows of one load share ``dwh_create_timestamp``.

        Several loads count as applied from the earliest to the latest.  Returns
        a row per load and mart: new, changed and total rows.
        """
        run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
        loads = raw.select(F.col(LOADED_AT).alias("loaded_at")).distinct()
        return reduce(DataFrame.union, [self._apply(mart, raw, loads, run_ts) for mart in FOLLOWED])

    def _apply(self, mart: FollowedMart, raw: DataFrame, loads: DataFrame, run_ts: dt.datetime) -> DataFrame:
        staged = raw.select(*[F.col(c).alias(name) for c, name in mart.staged], LOADED_AT).withColumn("key", mart.key())
        state = KeyedTable(f"{self.root}/state/{mart.name}", staged.drop(LOADED_AT).schema, ("key",))
        held = state.read(self.spark).count()
        touched = state.buckets_of(staged)
        # One pass tells what changes and what the touched folders hold afterwards.
        versions = stored(_versions(mart, staged, state.read(self.spark, touched)), "mart-versions")
        changes = stored(_changes(versions), "mart-changes")
        if touched:
            state.replace(versions.where("row IS NOT NULL").select("row.*"))
            rows = self._build(mart.name, state.read(self.spark, touched), run_ts)
            # Rows of the fact come folder by folder from its state, whose key is the fact's own.
            KeyedTable(f"{self.root}/marts/{mart.name}", rows.schema, (mart.key_column,)).replace(
                rows, gathered=mart.name == "fact_seismic_event")
        counted = loads.join(changes, "loaded_at", "left")
        count = (lambda c: F.coalesce(c, F.lit(0)).cast("long"))
        return counted.select("loaded_at", F.lit(mart.name).alias("mart"), count("new_rows").alias("new_rows"),
                              count("changed_rows").alias("changed_rows"),
                              # One row per load.
                              (F.lit(held) + F.sum(count("new_rows")).over(Window.orderBy("loaded_at"))).alias("total_rows"))
