"""Staging projections of raw history.

Each staging model is a narrow projection of the raw table.  Kept lazy,
Catalyst prunes the raw scan to exactly these columns; ``write_staging``
materialises one when a layer must be stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Raw column -> analyst name in the event staging model (review status is not carried).
SEISMIC_EVENT_COLUMNS = [
    ("id", "event_id"), ("time", "unix_timestamp"), ("url", "event_url"), ("detail", "detail_url"),
    ("latitude", "latitude"), ("longitude", "longitude"), ("depth", "depth_in_km"),
    ("mag", "magnitude"), ("place", "location"), ("felt", "felt"), ("cdi", "cdi"), ("mmi", "mmi"),
    ("sig", "significance"), ("nst", "num_stations"), ("dmin", "dmin_deg"), ("rms", "rms_sec"),
    ("gap", "azimuthal_gap_deg"), ("type", "type"), ("magtype", "magtype"), ("alert", "alert"),
    ("tsunami", "tsunami"),
]

STAGING_MODELS = ["stg_event_classification", "stg_location", "stg_alert_status", "stg_seismic_event"]


def stg_event_classification(raw: DataFrame) -> DataFrame:
    """Type, magnitude method, magnitude and time of every stored row."""
    return raw.select("type", "magtype", "mag", "time")


def stg_location(raw: DataFrame) -> DataFrame:
    """Place text, coordinates and time of every stored row."""
    return raw.select("place", "latitude", "longitude", "time")


def stg_alert_status(raw: DataFrame) -> DataFrame:
    """Alert level, review status, tsunami flag, felt count and time."""
    return raw.select("alert", "status", "tsunami", "felt", "time")


def stg_seismic_event(raw: DataFrame) -> DataFrame:
    """21 event columns under their analyst names."""
    return raw.select(*[F.col(src).alias(dst) for src, dst in SEISMIC_EVENT_COLUMNS])


def build_staging(raw: DataFrame) -> dict[str, DataFrame]:
    return {
        "stg_event_classification": stg_event_classification(raw),
        "stg_location": stg_location(raw),
        "stg_alert_status": stg_alert_status(raw),
        "stg_seismic_event": stg_seismic_event(raw),
    }


# DuckDB statements stating what each staging model returns over a
# ``quake_history`` view, used by the tests as an independent oracle.
STG_EVENT_CLASSIFICATION_SQL = "SELECT type, magtype, mag, time FROM quake_history"
STG_LOCATION_SQL = "SELECT place, latitude, longitude, time FROM quake_history"
STG_ALERT_STATUS_SQL = "SELECT alert, status, tsunami, felt, time FROM quake_history"
STG_SEISMIC_EVENT_SQL = """
SELECT id AS event_id, time AS unix_timestamp, url AS event_url, detail AS detail_url,
       latitude, longitude, depth AS depth_in_km, mag AS magnitude, place AS location,
       felt, cdi, mmi, sig AS significance, nst AS num_stations, dmin AS dmin_deg,
       rms AS rms_sec, gap AS azimuthal_gap_deg, type, magtype, alert, tsunami
FROM quake_history
"""
