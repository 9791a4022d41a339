"""Which event ids name the same earthquake.

Networks take events over under new ids, and the feed lists every id an
event has had.  Two ids that meet in such a list, directly or through
others, are one event that the warehouse would count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.operators.components import connected_components
from seisflow.session import stored


def resolve_event_ids(rows: DataFrame) -> DataFrame:
    """Per distinct ``id``: the smallest row id of its earthquake, and how many row ids that has.

    ``rows`` has ``id`` and ``ids``, a comma-separated list.  Blank entries
    are ignored, others taken exactly.  Entries that are no row's id may
    connect ids but are never an answer.
    """
    rows = stored(rows.select("id", "ids").distinct(), "event-names")
    listed = F.filter(F.split(F.coalesce("ids", F.lit("")), ","), lambda x: x != "")
    names = F.array_distinct(F.concat(F.array_compact(F.array("id")), listed))
    links = (rows.select(names.alias("names")).where(F.size("names") > 1)
             .select(F.get("names", F.lit(0)).alias("a"), F.explode("names").alias("b")).where("a != b"))
    ids = rows.where(F.col("id").isNotNull()).select(F.col("id").alias("event_id")).distinct()
    placed = stored(ids.join(connected_components(links), F.col("event_id") == F.col("node"), "left")
                    .select("event_id", F.coalesce("component", "event_id").alias("component")), "event-components")
    earthquakes = placed.groupBy("component").agg(
        F.min("event_id").alias("canonical_id"), F.count(F.lit(1)).alias("same_event_ids"))
    return placed.join(earthquakes, "component").select("event_id", "canonical_id", "same_event_ids")
