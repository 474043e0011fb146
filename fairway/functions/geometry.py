"""Planar geometry in degrees: x is longitude, y is latitude.

Distances are ``sqrt(dx*dx + dy*dy)`` written with native column arithmetic,
so they stay inside whole-stage code generation and give the same doubles as
any SQL engine that evaluates the same expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance between (x1, y1) and (x2, y2) in degrees."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def utc_day(time: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the zone of the session."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def is_number(col: Column | str) -> Column:
    """True when a double is present and not NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def located(lon: str = "lon", lat: str = "lat") -> Column:
    """A row with a usable position."""
    return is_number(lon) & is_number(lat)
