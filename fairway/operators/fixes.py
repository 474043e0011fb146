"""Turning position reports into the fixes the matching jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fairway.functions.geometry import is_number, located

FIX_COLUMNS = ["mmsi", "date_time_utc", "lon", "lat", "true_heading"]


def prepare_fixes(reports: DataFrame, vessel: str = "mmsi") -> DataFrame:
    """Give every report a unique id (at least 1) and keep the matching columns.

    ``vessel="imo_nr"`` keeps the registry number, named ``imo``, instead of
    the radio id.  The id is unique within one evaluation, not stable between
    runs; nothing is dropped.
    """
    vessel_col = F.col(vessel) if vessel == "mmsi" else F.col(vessel).alias("imo")
    return reports.select(
        (F.monotonically_increasing_id() + 1).alias("id"),
        vessel_col, "date_time_utc", "lon", "lat", "true_heading",
    )


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null, or a NaN double, in any of ``subset``.

    The default subset is every column of ``df``, so a fix lacking a value the
    job keeps is removed even when the distance does not use that value.
    """
    cols = subset or df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True)
    for c in cols:
        if isinstance(types[c], (DoubleType, FloatType)):
            cond = cond & is_number(c)
        else:
            cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def complete_fixes(reports: DataFrame, vessel: str = "mmsi") -> DataFrame:
    """Reports with vessel id, time, position and heading all present.

    Returns ``vessel, date_time_utc, lon, lat, true_heading``; a heading of
    511 (not available) is a value and stays.  Repeated reports stay repeated.
    """
    cols = [vessel, "date_time_utc", "lon", "lat", "true_heading"]
    return drop_incomplete(reports.select(*cols))


def located_reports(reports: DataFrame, *extra: str) -> DataFrame:
    """Reports with a usable position, as ``mmsi, date_time_utc, lon, lat``."""
    return reports.where(located()).select("mmsi", "date_time_utc", "lon", "lat", *extra)


def located_waypoints(waypoints: DataFrame) -> DataFrame:
    """Waypoints with both coordinates present."""
    return waypoints.where(located("longitude", "latitude"))
