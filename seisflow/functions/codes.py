"""Code normalisation, banding, ranks and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitude bands: lower bound (inclusive) and label; 9 and above is Extreme.
MAGNITUDE_BANDS = [(5.0, "Moderate"), (6.0, "Strong"), (7.0, "Major"), (8.0, "Great"), (9.0, "Extreme")]
MAGNITUDE_BAND_LABELS = [label for _, label in MAGNITUDE_BANDS]

# Pager alert levels in ascending severity.
ALERT_LEVELS = ["green", "yellow", "orange", "red"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c: Column | str, case: str = "keep") -> Column:
    """Trim outer blanks and optionally change case (``keep``, ``upper``, ``lower``)."""
    c = F.trim(_col(c))
    if case == "upper":
        return F.upper(c)
    if case == "lower":
        return F.lower(c)
    return c


def magnitude_band(mag: Column | str) -> Column:
    """Band label of a magnitude; below 5 or NULL gives NULL."""
    mag = _col(mag)
    expr = None
    bounds = MAGNITUDE_BANDS
    for i, (lo, label) in enumerate(bounds):
        cond = mag >= lo if i + 1 == len(bounds) else (mag >= lo) & (mag < bounds[i + 1][0])
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def alert_rank(alert: Column | str) -> Column:
    """Case-insensitive (not blank-insensitive) rank green 1 .. red 4, else NULL."""
    a = F.lower(_col(alert))
    expr = None
    for rank, level in enumerate(ALERT_LEVELS, start=1):
        expr = F.when(a == level, rank) if expr is None else expr.when(a == level, rank)
    return expr.cast("int")


def review_flag(status: Column | str) -> Column:
    """``reviewed`` gives Y, ``automatic`` N, ignoring case; anything else NULL."""
    s = F.lower(_col(status))
    return F.when(s == "reviewed", "Y").when(s == "automatic", "N")


def yes_no_flag(predicate: Column) -> Column:
    """Y when the predicate holds, N when it is false or NULL."""
    return F.when(predicate, "Y").otherwise("N")


def hemisphere(c: Column | str, positive: str, negative: str) -> Column:
    """Hemisphere letter from a signed coordinate; zero and NULL give NULL."""
    c = _col(c)
    return F.when(c > 0, positive).when(c < 0, negative)
