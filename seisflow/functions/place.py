"""Parsing of free-text place descriptions such as ``10 km NE of Town, Country``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance-and-direction prefix of a feed place text, e.g. "12 km NNE of ".
DISTANCE_PREFIX = r"^\d+ km [NSEW]+ of "
DIRECTION_PATTERN = r"^\d+ km ([NSEW]+) of"
DISTANCE_PATTERN = r"^(\d+ km)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _extract_or_null(c: Column, pattern: str) -> Column:
    # regexp_extract gives "" when nothing matches; a match is never empty here.
    return F.nullif(F.regexp_extract(c, pattern, 1), F.lit(""))


def parse_direction(place: Column | str) -> Column:
    """Compass direction of ``<n> km <DIR> of``; NULL without a match."""
    return _extract_or_null(_col(place), DIRECTION_PATTERN)


def parse_distance(place: Column | str) -> Column:
    """Distance text with its unit, e.g. ``10 km``; NULL without a match."""
    return _extract_or_null(_col(place), DISTANCE_PATTERN)


def strip_distance_prefix(place: Column | str) -> Column:
    """The place text without a leading ``<digits> km <N/S/E/W letters> of ``."""
    return F.regexp_replace(_col(place), DISTANCE_PREFIX, "")


def clean_region(region: Column | str, country: Column | str) -> Column:
    """Remove the country text from the region, then a trailing comma and blanks.

    Without a country the region stays; empty text becomes NULL.
    """
    removed = F.replace(_col(region), F.coalesce(_col(country), F.lit("")), F.lit(""))
    return F.nullif(F.trim(F.regexp_replace(removed, r",\s*$", "")), F.lit(""))


def null_if_token(c: Column | str, token: str = "None") -> Column:
    """Trim the text and turn the given token into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(token))


def json_field(c: Column | str, path: str) -> Column:
    """Text at a JSON path such as ``$.response.region``."""
    return F.get_json_object(_col(c), path)
