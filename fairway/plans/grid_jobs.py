"""Jobs on the 3 by 3 grid laid over the extent of the position reports.

The grid is built from one aggregate over the reports.  Waypoints are copied
into their own and adjacent cells (replicas) so that each cell can be matched
on its own; reports can be stored one folder per cell so a regional query
reads only its cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway import schemas
from fairway.operators import grid as G
from fairway.operators import matching as M
from fairway.operators.fixes import complete_fixes, located_reports
from fairway.plans import tables
from fairway.plans.oracle_sql import (
    FIXES_CTE, GRID_CTE, REPLICAS_CTE, WAYPOINTS_CTE, with_ctes,
)
from fairway.session import run_folder
from fairway.sources.csv_io import read_replicas, read_reports, read_waypoints, write_replicas
from pyspark.sql.types import IntegerType, StructField, StructType

CELL_STORE = StructType(schemas.AIS_REPORTS.fields + [StructField("cell", IntegerType())])


def fix_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of all reported positions, maxima padded by 1e-8."""
    return G.extent(tables.reports(spark, folder))


def grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The nine cells of the 3 by 3 grid with their numbering and bounds."""
    return G.Grid.over(tables.reports(spark, folder)).cells(spark)


def assign_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every located report labelled with the grid cell it lies in."""
    reports = tables.reports(spark, folder)
    grid = G.Grid.over(reports)
    return G.assign_cells(located_reports(reports), grid)


def replicas_for(reports: DataFrame, waypoints: DataFrame, nx: int = 3, ny: int = 3
                 ) -> tuple[G.Grid, DataFrame]:
    grid = G.Grid.over(reports, nx, ny)
    return grid, G.replicate_waypoints(waypoints, grid)


def replicate_to_csv(spark: SparkSession, reports_path: str, waypoints_path: str,
                     replicas_path: str, reports_format: str = "parquet") -> DataFrame:
    """Entry point: grid over the reports, replicate the waypoints, export them.

    The export is text with a header, cell first, and refuses an existing
    target.  Returns the replicas as read back from the export.
    """
    reports = read_reports(spark, reports_path, reports_format)
    wp = read_waypoints(spark, waypoints_path,
                        "parquet" if waypoints_path.endswith(".parquet") else "csv")
    _, replicas = replicas_for(reports, wp)
    write_replicas(replicas, replicas_path)
    return read_replicas(spark, replicas_path)


def waypoint_replication(spark: SparkSession, folder: str) -> DataFrame:
    """Waypoints copied into their own and adjacent cells of the report grid."""
    out = run_folder(spark, "replicas")
    return replicate_to_csv(spark, tables.table_path(folder, "ais_reports"),
                            tables.table_path(folder, "route_waypoints"), f"{out}/replicas")


def layout_fixes_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Located reports stored one folder per cell, then read back whole."""
    located = assign_cells(spark, folder)
    path = f"{run_folder(spark, 'cells')}/reports"
    G.layout_by_cell(located, path)
    schema = StructType([f for f in CELL_STORE.fields
                         if f.name in ("mmsi", "date_time_utc", "lon", "lat", "cell")])
    return G.read_by_cell(spark, path, schema).select("mmsi", "date_time_utc", "lon", "lat", "cell")


def cell_load(spark: SparkSession, folder: str) -> DataFrame:
    """Located reports, vessels and replicas per cell, to spot skewed cells."""
    reports = tables.reports(spark, folder)
    grid, replicas = replicas_for(reports, tables.waypoints(spark, folder))
    located = G.assign_cells(located_reports(reports), grid)
    per_cell = located.groupBy("cell").agg(F.count(F.lit(1)).alias("fixes"),
                                           F.count_distinct("mmsi").alias("vessels"))
    reps = replicas.groupBy("cell").agg(F.count(F.lit(1)).alias("replicas"))
    return (grid.cells(spark).select("cell")
            .join(per_cell, "cell", "left").join(reps, "cell", "left")
            .select("cell", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                              for c in ("fixes", "vessels", "replicas")]))


# Distinct-vessel estimates are replaced by exact counts below this estimate,
# so small cells are always exact.
EXACT_BELOW = 1000


def approx_vessels_per_cell(located: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vessels per cell, exact for small cells.

    A HyperLogLog++ sketch per cell is merged map-side; only cells whose
    estimate is under ``EXACT_BELOW`` are recounted exactly, and those have
    few vessels by construction, so the exact pass shuffles little.
    """
    est = located.groupBy("cell").agg(F.approx_count_distinct("mmsi", rsd).alias("est"))
    small = est.where(F.col("est") < EXACT_BELOW).select("cell")
    exact = (located.join(F.broadcast(small), "cell", "left_semi")
             .groupBy("cell").agg(F.count_distinct("mmsi").alias("exact")))
    return (est.join(exact, "cell", "left")
               .select("cell", F.coalesce("exact", "est").cast("double").alias("vessels_approx")))


def vessel_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct vessels reporting in each grid cell."""
    reports = tables.reports(spark, folder)
    grid = G.Grid.over(reports)
    return approx_vessels_per_cell(G.assign_cells(located_reports(reports), grid))


def home_cell_routes(fixes: DataFrame, replicas: DataFrame, grid: G.Grid,
                     theta: float = M.DEFAULT_THETA) -> DataFrame:
    """Dominant route per (vessel, cell) when each fix is matched in its own cell only."""
    nearest = M.nearest_waypoint(fixes, replicas, theta, cells="home", grid=grid)
    return M.dominant_route(M.route_votes(nearest, ["mmsi", "cell"]), ["mmsi", "cell"])


def dominant_route_home_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Route followed per vessel and cell, each report voting once, in its own cell."""
    reports = tables.reports(spark, folder)
    grid, replicas = replicas_for(reports, tables.waypoints(spark, folder))
    return home_cell_routes(complete_fixes(reports), replicas, grid) \
        .select("mmsi", "cell", "route_name", "votes")


def regional_routes(spark: SparkSession, store_path: str, replicas: DataFrame, grid: G.Grid,
                    cells: list[int], theta: float = M.DEFAULT_THETA) -> DataFrame:
    """Home-cell route matching over the chosen cells of a cell-partitioned store.

    Only the folders of ``cells`` are read, and only the replicas of those
    cells take part.
    """
    stored = G.read_by_cell(spark, store_path, CELL_STORE, cells)
    fixes = complete_fixes(stored.drop("cell"))
    reps = replicas.where(F.col("cell").isin(cells))
    return home_cell_routes(fixes, reps, grid, theta).select("mmsi", "cell", "route_name", "votes")


def regional_route_matching(spark: SparkSession, folder: str, cells: tuple[int, ...] = (4,)
                            ) -> DataFrame:
    """Route followed per vessel in the centre cell, reading only that cell's files."""
    reports = tables.reports(spark, folder)
    grid, replicas = replicas_for(reports, tables.waypoints(spark, folder))
    path = f"{run_folder(spark, 'cells')}/reports"
    G.layout_by_cell(G.assign_cells(reports.where(
        F.col("lon").isNotNull() & ~F.isnan("lon") & F.col("lat").isNotNull() & ~F.isnan("lat")),
        grid), path)
    return regional_routes(spark, path, replicas, grid, list(cells))


# Reference SQL: bounding box of the reports.
FIX_EXTENT_SQL = with_ctes(GRID_CTE) + """
SELECT min_lon, max_lon, min_lat, max_lat FROM ext"""

# Reference SQL: the nine grid cells and their bounds.
GRID_CELLS_SQL = with_ctes(GRID_CTE) + """
SELECT cell, CAST(ix AS INTEGER) AS ix, CAST(iy AS INTEGER) AS iy,
       min_lon + ix * w AS cell_min_lon, min_lon + (ix + 1) * w AS cell_max_lon,
       min_lat + iy * h AS cell_min_lat, min_lat + (iy + 1) * h AS cell_max_lat
FROM gcells, grid"""

# Reference SQL: every located report with its cell.
ASSIGN_CELLS_SQL = with_ctes(GRID_CTE) + """
SELECT mmsi, date_time_utc, lon, lat,
       CAST(least(greatest(floor((lon - min_lon) / w), 0), 2) * 3
            + least(greatest(floor((lat - min_lat) / h), 0), 2) AS INTEGER) AS cell
FROM ais_reports, grid
WHERE lon IS NOT NULL AND NOT isnan(lon) AND lat IS NOT NULL AND NOT isnan(lat)"""

# Reference SQL: waypoint replicas.
WAYPOINT_REPLICATION_SQL = with_ctes(WAYPOINTS_CTE, REPLICAS_CTE) + """
SELECT cell, latitude, longitude, route_name, waypoint_id FROM replicas"""

# Reference SQL: reports, vessels and replicas per cell.
CELL_LOAD_SQL = with_ctes(WAYPOINTS_CTE, REPLICAS_CTE) + """,
located AS (
  SELECT mmsi, CAST(least(greatest(floor((lon - min_lon) / w), 0), 2) * 3
                    + least(greatest(floor((lat - min_lat) / h), 0), 2) AS INTEGER) AS cell
  FROM ais_reports, grid
  WHERE lon IS NOT NULL AND NOT isnan(lon) AND lat IS NOT NULL AND NOT isnan(lat)
)
SELECT g.cell,
       (SELECT count(*) FROM located l WHERE l.cell = g.cell) AS fixes,
       (SELECT count(DISTINCT mmsi) FROM located l WHERE l.cell = g.cell) AS vessels,
       (SELECT count(*) FROM replicas r WHERE r.cell = g.cell) AS replicas
FROM gcells g"""

# Reference SQL: dominant route per vessel and home cell.
DOMINANT_ROUTE_HOME_CELL_SQL = with_ctes(FIXES_CTE, WAYPOINTS_CTE, REPLICAS_CTE) + """,
fc AS (
  SELECT fixes.*, CAST(least(greatest(floor((lon - min_lon) / w), 0), 2) * 3
                       + least(greatest(floor((lat - min_lat) / h), 0), 2) AS INTEGER) AS cell
  FROM fixes, grid
), near AS (
  SELECT fid, mmsi, cell, route_name,
         row_number() OVER (PARTITION BY fid ORDER BY d, route_name, waypoint_id) AS rn
  FROM (SELECT fid, mmsi, fc.cell, r.route_name, r.waypoint_id,
               sqrt((lon - r.longitude) * (lon - r.longitude)
                    + (lat - r.latitude) * (lat - r.latitude)) AS d
        FROM fc JOIN replicas r ON r.cell = fc.cell) p
  WHERE d <= 1e-1
), votes AS (
  SELECT mmsi, cell, route_name, count(*) AS votes FROM near WHERE rn = 1
  GROUP BY mmsi, cell, route_name
)
SELECT mmsi, cell, route_name, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi, cell ORDER BY votes DESC, route_name) AS rn
  FROM votes) t
WHERE rn = 1"""

# Reference SQL: the centre cell's rows of the home-cell result.
REGIONAL_ROUTE_MATCHING_SQL = ("SELECT * FROM (" + DOMINANT_ROUTE_HOME_CELL_SQL
                               + ") s WHERE cell = 4")
