"""The spatial grid laid over the extent of the position reports.

Cells are numbered ``ix * ny + iy`` so latitude varies fastest.  The extent is
one global aggregate; its four numbers come back to the driver once and enter
every later plan as literals, so cell assignment is plain column arithmetic and
a filter on ``cell`` prunes the partitions of a cell-partitioned store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, StructField, StructType,
)

from fairway.functions.geometry import is_number

# Padding added to both maxima so the extreme report lies inside the last cell.
EXTENT_PADDING = 1e-8

EXTENT_SCHEMA = StructType([
    StructField("min_lon", DoubleType()), StructField("max_lon", DoubleType()),
    StructField("min_lat", DoubleType()), StructField("max_lat", DoubleType()),
])


def extent(reports: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """One-row bounding box of the reports, each column taken alone.

    Nulls and NaN are ignored; both maxima get the padding.
    """
    lon_v = F.when(is_number(lon), F.col(lon))
    lat_v = F.when(is_number(lat), F.col(lat))
    return reports.agg(
        F.min(lon_v).alias("min_lon"),
        (F.max(lon_v) + F.lit(EXTENT_PADDING)).alias("max_lon"),
        F.min(lat_v).alias("min_lat"),
        (F.max(lat_v) + F.lit(EXTENT_PADDING)).alias("max_lat"),
    )


@dataclass(frozen=True)
class Grid:
    """Equal cells over a bounding box."""

    min_lon: float
    max_lon: float
    min_lat: float
    max_lat: float
    nx: int = 3
    ny: int = 3

    @property
    def width(self) -> float:
        return (self.max_lon - self.min_lon) / self.nx

    @property
    def height(self) -> float:
        return (self.max_lat - self.min_lat) / self.ny

    @property
    def n_cells(self) -> int:
        return self.nx * self.ny

    @classmethod
    def over(cls, reports: DataFrame, nx: int = 3, ny: int = 3,
             lon: str = "lon", lat: str = "lat") -> "Grid":
        """Grid over the extent of ``reports`` (runs one aggregate)."""
        row = extent(reports, lon, lat).first()
        if row is None or row["min_lon"] is None or row["min_lat"] is None:
            raise ValueError("no located report to lay a grid over")
        return cls(row["min_lon"], row["max_lon"], row["min_lat"], row["max_lat"], nx, ny)

    def ix(self, lon: Column) -> Column:
        raw = F.floor((lon - F.lit(self.min_lon)) / F.lit(self.width))
        return F.least(F.greatest(raw, F.lit(0)), F.lit(self.nx - 1)).cast("int")

    def iy(self, lat: Column) -> Column:
        raw = F.floor((lat - F.lit(self.min_lat)) / F.lit(self.height))
        return F.least(F.greatest(raw, F.lit(0)), F.lit(self.ny - 1)).cast("int")

    def cell(self, lon: Column, lat: Column) -> Column:
        """Cell id of a point; points outside the box are clamped to it."""
        return (self.ix(lon) * F.lit(self.ny) + self.iy(lat)).cast("int")

    def cells(self, spark: SparkSession) -> DataFrame:
        """One row per cell with its indices and bounds."""
        g = spark.range(self.nx * self.ny).select(F.col("id").cast("int").alias("cell"))
        ix = (F.col("cell") / F.lit(self.ny)).cast("int")
        iy = (F.col("cell") % F.lit(self.ny)).cast("int")
        w, h = F.lit(self.width), F.lit(self.height)
        return g.select(
            "cell", ix.alias("ix"), iy.alias("iy"),
            (F.lit(self.min_lon) + ix * w).alias("cell_min_lon"),
            (F.lit(self.min_lon) + (ix + 1) * w).alias("cell_max_lon"),
            (F.lit(self.min_lat) + iy * h).alias("cell_min_lat"),
            (F.lit(self.min_lat) + (iy + 1) * h).alias("cell_max_lat"),
        )

    def extent_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.min_lon, self.max_lon, self.min_lat, self.max_lat)], EXTENT_SCHEMA)


def assign_cells(points: DataFrame, grid: Grid, lon: str = "lon", lat: str = "lat",
                 name: str = "cell") -> DataFrame:
    """Add the grid cell each point lies in (points need a usable position)."""
    return points.withColumn(name, grid.cell(F.col(lon), F.col(lat)))


def replicate_waypoints(waypoints: DataFrame, grid: Grid) -> DataFrame:
    """Copy each located waypoint into its own and every adjacent cell.

    A corner waypoint gives 4 rows, an edge one 6 and an inner one 9.  Returns
    ``cell, latitude, longitude, route_name, waypoint_id``.
    """
    wp = waypoints.where(is_number("latitude") & is_number("longitude"))
    ix = grid.ix(F.col("longitude"))
    iy = grid.iy(F.col("latitude"))
    return (
        wp.withColumn("_ix", F.explode(F.sequence(
            F.greatest(ix - 1, F.lit(0)), F.least(ix + 1, F.lit(grid.nx - 1)))))
        .withColumn("_iy", F.explode(F.sequence(
            F.greatest(iy - 1, F.lit(0)), F.least(iy + 1, F.lit(grid.ny - 1)))))
        .select(
            (F.col("_ix") * F.lit(grid.ny) + F.col("_iy")).cast("int").alias("cell"),
            "latitude", "longitude", "route_name", "waypoint_id",
        )
    )


def layout_by_cell(df: DataFrame, path: str, cell: str = "cell",
                   mode: str = "errorifexists") -> None:
    """Store rows in one folder per cell so a regional read prunes the rest.

    Rows are gathered by cell into tasks of about the advisory partition size,
    so small cells get few, large files and a busy one is written by several tasks.
    """
    df.hint("rebalance", cell).write.mode(mode).partitionBy(cell).parquet(path)


def read_by_cell(spark: SparkSession, path: str, schema: StructType,
                 cells: list[int] | None = None, cell: str = "cell") -> DataFrame:
    """Read a cell-partitioned store, touching only the folders of ``cells``."""
    df = spark.read.schema(schema).parquet(path)
    if cells is not None:
        df = df.where(F.col(cell).isin([int(c) for c in cells]))
    return df.withColumn(cell, F.col(cell).cast(IntegerType()))
