"""Raw AIS feed lines: filtering, typing and quarantine.

A feed line is ``;``-separated with the 11 fields of a position report.  A
line is kept when it has exactly 11 fields (an empty last field counts) and
is not a header (first field exactly ``mmsi``).  Typing takes field 0 as the
vessel id, field 3 as the time and fields 4 and 5 as longitude and latitude;
a field that is not strictly well-formed rejects the line, and the first
failing check is recorded as the reason.

All checks are column expressions (``split``, ``rlike``, ``try_cast``,
``try_to_timestamp``), so parsing runs inside whole-stage code generation on
any streaming or static DataFrame with a ``line`` column.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_SEP = ";"
FEED_FIELDS = 11
HEADER_FIRST_FIELD = "mmsi"
# Times are UTC whatever the zone of the session, so a Z is put behind them.
FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssX"

# Field shapes: ASCII digits for the vessel id, the fixed time layout, and a
# plain decimal (optional minus, digits, optional fraction) for coordinates.
# \z is the very end; $ would also match before a last line break.
MMSI_PATTERN = r"^[0-9]+\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _fields(line: Column, sep: str) -> Column:
    # A limit of -1 keeps trailing empty fields.
    return F.split(line, _regex_quote(sep), -1)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def typed_mmsi(text: Column) -> Column:
    return F.when(text.rlike(MMSI_PATTERN), text.try_cast("bigint"))


def typed_time(text: Column) -> Column:
    return F.when(text.rlike(TIME_PATTERN),
                  F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(FEED_TIME_FORMAT)))


def typed_decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def classify_lines(lines: DataFrame, sep: str = FEED_SEP, n_fields: int = FEED_FIELDS,
                   line: str = "line") -> DataFrame:
    """Add the typed fix columns and the first failing check to every line.

    Adds ``mmsi, date_time_utc, lon, lat`` (null unless the line is valid) and
    ``reason``: null for a valid line, else the first of 'header',
    'field_count', 'mmsi', 'time', 'position' that fails.
    """
    f = _fields(F.col(line), sep)
    first = _field(f, 0)
    mmsi = typed_mmsi(_field(f, 0))
    ts = typed_time(_field(f, 3))
    lon = typed_decimal(_field(f, 4))
    lat = typed_decimal(_field(f, 5))
    reason = (F.when(first == F.lit(HEADER_FIRST_FIELD), F.lit("header"))
               .when(F.size(f) != F.lit(n_fields), F.lit("field_count"))
               .when(mmsi.isNull(), F.lit("mmsi"))
               .when(ts.isNull(), F.lit("time"))
               .when(lon.isNull() | lat.isNull(), F.lit("position")))
    staged = lines.withColumn("_f", f)
    g = F.col("_f")
    return (staged.withColumn("reason", reason.otherwise(F.lit(None).cast("string")))
                  .withColumn("mmsi", F.when(F.col("reason").isNull(), typed_mmsi(_field(g, 0))))
                  .withColumn("date_time_utc",
                              F.when(F.col("reason").isNull(), typed_time(_field(g, 3))))
                  .withColumn("lon", F.when(F.col("reason").isNull(), typed_decimal(_field(g, 4))))
                  .withColumn("lat", F.when(F.col("reason").isNull(), typed_decimal(_field(g, 5))))
                  .drop("_f"))


def filter_lines(lines: DataFrame, sep: str = FEED_SEP, n_fields: int = FEED_FIELDS,
                 line: str = "line") -> DataFrame:
    """Lines with exactly ``n_fields`` fields that are not a header, unchanged."""
    f = _fields(F.col(line), sep)
    keep = (F.size(f) == F.lit(n_fields)) & (_field(f, 0) != F.lit(HEADER_FIRST_FIELD))
    return lines.where(keep)


def parse_fixes(lines: DataFrame, sep: str = FEED_SEP, keep: list[str] | None = None,
                line: str = "line") -> DataFrame:
    """Valid lines as typed fixes: ``keep`` columns plus mmsi, date_time_utc, lon, lat.

    The lines without a ``reason`` in :func:`classify_lines`; a header has no number
    for a vessel id.  ``inline`` keeps the filter behind the typing, so that a line
    is split and typed once, not again for every check.
    """
    cols = keep if keep is not None else ["file_name", "line_no"]
    f = F.col("_f")
    typed = {"mmsi": F.when(F.size(f) == F.lit(FEED_FIELDS), typed_mmsi(_field(f, 0))), "date_time_utc": typed_time(_field(f, 3)),
             "lon": typed_decimal(_field(f, 4)), "lat": typed_decimal(_field(f, 5))}
    fixes = lines.select(*cols, _fields(F.col(line), sep).alias("_f")).select(
        *cols, F.inline(F.array(F.struct(*(c.alias(name) for name, c in typed.items())))))
    return fixes.where(reduce(and_, [F.col(name).isNotNull() for name in typed]))


def reject_lines(lines: DataFrame, sep: str = FEED_SEP, keep: list[str] | None = None,
                 line: str = "line") -> DataFrame:
    """Lines that do not become fixes: ``keep`` columns, the line and its reason."""
    cols = keep if keep is not None else ["file_name", "line_no"]
    c = classify_lines(lines, sep, line=line)
    return c.where(F.col("reason").isNotNull()).select(*cols, line, "reason")
