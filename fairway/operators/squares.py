"""Traffic per square of the map, and connected areas of busy squares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.operators.areas import connected_groups, staged

#: Squares per degree.
PER_DEGREE = 10
# Half of the eight neighbours; the others find the square from their side.
_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def in_squares(points: DataFrame, per_degree: int = PER_DEGREE) -> DataFrame:
    """Add ``sx, sy``, the square that holds ``lon, lat``."""
    square = lambda c: F.floor(F.col(c) * per_degree).cast("int")
    return points.withColumns({"sx": square("lon"), "sy": square("lat")})


def square_traffic(fixes: DataFrame, per_degree: int = PER_DEGREE) -> DataFrame:
    """``sx, sy, fixes, vessels`` of every square that holds a fix.

    Fixes are first counted per vessel, so a vessel that lies in port for weeks
    is one row when its square is summed up.
    """
    each = in_squares(fixes, per_degree).groupBy("sx", "sy", "mmsi").agg(F.count(F.lit(1)).alias("n"))
    return each.groupBy("sx", "sy").agg(F.sum("n").alias("fixes"), F.count(F.lit(1)).alias("vessels"))


def busy_squares(traffic: DataFrame) -> DataFrame:
    """Squares with more vessels than the mean of all squares in ``traffic``."""
    all_squares = traffic.agg(F.sum("vessels").alias("vessels"), F.count(F.lit(1)).alias("squares"))
    total = all_squares.select(F.struct("vessels", "squares")).scalar()
    return traffic.withColumn("_all", total).where(F.col("vessels") * F.col("_all.squares") > F.col("_all.vessels")).drop("_all")


def _number(sx: Column, sy: Column) -> Column:
    """One number for a square; numbers are in the order of ``sx``, then ``sy``."""
    return F.shiftleft(sx.cast("long"), 32) + sy + (1 << 31)


def connected_areas(squares: DataFrame) -> DataFrame:
    """Add ``area_sx, area_sy``: the first square of the connected area of each square.

    Squares are connected if they touch at a side or a corner.  The first is the
    one of lowest ``sx``, then lowest ``sy``.
    """
    squares = staged(squares.withColumn("_no", _number(F.col("sx"), F.col("sy"))), "squares")
    steps = F.explode(F.array(*(_number(F.col("sx") + x, F.col("sy") + y) for x, y in _NEIGHBOURS)))
    touching = squares.select("_no", steps.alias("_to")).join(squares.select(F.col("_no").alias("_to")), "_to")
    groups = connected_groups(touching, F.col("_no"), F.col("_to"))
    placed = squares.join(groups, F.col("_no") == F.col("node"), "left").withColumn("_first", F.coalesce("lowest", "_no"))
    area_sx = F.shiftright("_first", 32)
    return placed.select(*(c for c in squares.columns if c != "_no"), area_sx.cast("int").alias("area_sx"),
                         (F.col("_first") - F.shiftleft(area_sx, 32) - (1 << 31)).cast("int").alias("area_sy"))
