"""Shared SQL building blocks for the reference queries of the jobs.

Each job module keeps the SQL that states its own result as a top-level
constant; these fragments are the common definitions (fixes, located
waypoints, the grid) those constants are assembled from.  The SQL is the naive
form of each job (cross joins and ``row_number``), written for DuckDB over the
input tables registered as views under their own names.
"""

# Complete fixes: vessel, time, position and heading present, no NaN.
FIXES_CTE = """fixes AS (
  SELECT row_number() OVER () AS fid, mmsi, date_time_utc, lon, lat, true_heading
  FROM ais_reports
  WHERE mmsi IS NOT NULL AND date_time_utc IS NOT NULL AND true_heading IS NOT NULL
    AND lon IS NOT NULL AND NOT isnan(lon) AND lat IS NOT NULL AND NOT isnan(lat)
)"""

# Located waypoints.
WAYPOINTS_CTE = """wp AS (
  SELECT route_name, waypoint_id, latitude, longitude FROM route_waypoints
  WHERE latitude IS NOT NULL AND NOT isnan(latitude)
    AND longitude IS NOT NULL AND NOT isnan(longitude)
)"""

# The 3 by 3 grid over the located report positions.
GRID_CTE = """ext AS (
  SELECT min(lon) FILTER (WHERE NOT isnan(lon)) AS min_lon,
         max(lon) FILTER (WHERE NOT isnan(lon)) + 1e-8 AS max_lon,
         min(lat) FILTER (WHERE NOT isnan(lat)) AS min_lat,
         max(lat) FILTER (WHERE NOT isnan(lat)) + 1e-8 AS max_lat
  FROM ais_reports
), grid AS (
  SELECT min_lon, min_lat, (max_lon - min_lon) / 3 AS w, (max_lat - min_lat) / 3 AS h FROM ext
), gcells AS (
  SELECT CAST(i * 3 + j AS INTEGER) AS cell, i AS ix, j AS iy
  FROM range(3) a(i), range(3) b(j)
)"""

# Replicas: each located waypoint copied to its own and adjacent cells.
REPLICAS_CTE = GRID_CTE + """, wpc AS (
  SELECT wp.*,
         least(greatest(floor((longitude - min_lon) / w), 0), 2) AS wix,
         least(greatest(floor((latitude - min_lat) / h), 0), 2) AS wiy
  FROM wp, grid
), replicas AS (
  SELECT gcells.cell, latitude, longitude, route_name, waypoint_id
  FROM wpc JOIN gcells ON abs(gcells.ix - wix) <= 1 AND abs(gcells.iy - wiy) <= 1
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes)
