"""Column expressions shared by the warehouse models."""

from seisflow.functions.codes import (
    alert_rank, hemisphere, magnitude_band, normalize_code, review_flag, yes_no_flag,
)
from seisflow.functions.keys import NULL_KEY_PART, surrogate_key
from seisflow.functions.place import (
    clean_region, json_field, null_if_token, parse_direction, parse_distance,
    strip_distance_prefix,
)
from seisflow.functions.time import (
    EXPIRY_SENTINEL, calendar_names, calendar_parts, epoch_ms_to_date,
    epoch_ms_to_timestamp, format_time, next_cursor, ntz_to_epoch_ms,
)

__all__ = [
    "EXPIRY_SENTINEL", "NULL_KEY_PART", "alert_rank", "calendar_names", "calendar_parts",
    "clean_region", "epoch_ms_to_date", "epoch_ms_to_timestamp", "format_time", "hemisphere",
    "json_field", "magnitude_band", "next_cursor", "normalize_code", "ntz_to_epoch_ms",
    "null_if_token", "parse_direction", "parse_distance", "review_flag",
    "strip_distance_prefix", "surrogate_key", "yes_no_flag",
]
