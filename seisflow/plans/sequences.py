"""Earthquake sequences: aftershock series and swarms.

A sequence is a run of events in one cell of whole degrees in which each
follows the one before by at most ``gap``.  Events of one cell and one time
span as long as the gap always belong together, so they are aggregated
first: what is ordered in a cell are its spans, few even where a swarm
holds most events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seisflow.session import stored

GAP = dt.timedelta(days=3)
CELL = ["cell_latitude", "cell_longitude"]


def seismic_sequences(fact: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """One row per sequence of two or more events, with its mainshock.

    ``fact`` is the stored event fact.  Events without an id, a time or a
    valid position take no part.  The mainshock is the strongest event, the
    earliest of equals, then the smallest id; its columns are NULL where no
    event has a magnitude.
    """
    length = gap // dt.timedelta(microseconds=1)
    at = F.timestamp_diff("MICROSECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), F.col("event_timestamp"))
    events = (fact.where(F.col("event_id").isNotNull() & F.col("event_timestamp").isNotNull()
                         & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
              .select(F.floor("latitude").cast("int").alias("cell_latitude"),
                      F.floor("longitude").cast("int").alias("cell_longitude"),
                      "event_id", "event_timestamp", "magnitude", at.alias("at"))
              .withColumn("span", F.col("at") - F.pmod("at", F.lit(length))))
    strongest = F.min(F.when(F.col("magnitude").isNotNull(), F.struct(
        (-F.col("magnitude")).alias("order"), "at", "event_id", "magnitude"))).alias("main")
    spans = events.groupBy(*CELL, "span").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("started_at"), F.max("event_timestamp").alias("ended_at"), strongest)

    in_cell = Window.partitionBy(*CELL).orderBy("span")
    parted = F.coalesce(F.col("first") - F.lag("last").over(in_cell) > length, F.lit(True))
    spans = stored(spans.withColumn("parted", parted.cast("int"))
                   .withColumn("sequence", F.sum("parted").over(in_cell)), "event-spans")
    sequences = spans.groupBy(*CELL, "sequence").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"), F.min("main").alias("main")).where("events > 1")

    main_at = spans.select(*CELL, "sequence", "span").join(
        sequences.select(*CELL, "sequence", F.col("main.at").alias("main_at")), [*CELL, "sequence"])
    around = events.select(*CELL, "span", "at").join(main_at, [*CELL, "span"]).groupBy(*CELL, "sequence").agg(
        F.count_if(F.col("at") < F.col("main_at")).alias("foreshocks"),
        F.count_if(F.col("at") > F.col("main_at")).alias("aftershocks"))
    known = F.col("main").isNotNull()
    return sequences.join(around, [*CELL, "sequence"]).select(
        *CELL, "started_at", "ended_at", "events", F.col("main.event_id").alias("mainshock_id"),
        F.col("main.magnitude").alias("max_magnitude"), F.when(known, F.col("foreshocks")).alias("foreshocks"),
        F.when(known, F.col("aftershocks")).alias("aftershocks"))
