"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open-ended expiry of the current version of a row.
EXPIRY_SENTINEL = "9999-12-31 00:00:00"

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds as UTC wall-clock ``timestamp_ntz``; NULL stays NULL."""
    return F.timestamp_add("MILLISECOND", _col(c), F.expr(_EPOCH_NTZ))


def epoch_ms_to_date(c: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return epoch_ms_to_timestamp(c).cast("date")


def ntz_to_epoch_ms(c: Column | str) -> Column:
    """Milliseconds since 1970-01-01 of a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), _col(c))


def next_cursor(max_time_ms: Column | str) -> Column:
    """Ingest cursor after a batch: latest event time + 1 s, truncated to the second.

    12.000 s and 12.345 s both give 13 s; NULL gives NULL.
    """
    t = _col(max_time_ms)
    return epoch_ms_to_timestamp(t - F.pmod(t, F.lit(1000)) + F.lit(1000))


def expiry_sentinel() -> Column:
    return F.expr(f"timestamp_ntz'{EXPIRY_SENTINEL}'")


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """Day, ISO weekday (Monday 1), weekend flag, ISO week, month, quarter, year."""
    d = _col(d)
    dow = F.weekday(d) + F.lit(1)
    return {
        "day_of_month": F.dayofmonth(d),
        "day_of_week_iso": dow,
        "is_weekend": dow.isin(6, 7),
        "iso_week": F.weekofyear(d),
        "month_number": F.month(d),
        "quarter": F.quarter(d),
        "year": F.year(d),
    }


def calendar_names(d: Column | str) -> dict[str, Column]:
    """Full English day and month names."""
    d = _col(d)
    return {"day_name": F.date_format(d, "EEEE"), "month_name": F.date_format(d, "MMMM")}


def format_time(c: Column | str, pattern: str) -> Column:
    """Format a date or timestamp, e.g. ``yyyy-MM`` or ``yyyy-MM-dd'T'HH:mm:ss``."""
    return F.date_format(_col(c), pattern)
