"""Declared schemas of every table fairway reads or writes.

No read infers a schema: report archives, feeds and exports are typed here.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

# AIS position report: the 11 fields of an archive line, in file order.
AIS_COLUMNS = ["mmsi", "imo_nr", "length", "date_time_utc", "lon", "lat", "sog",
               "cog", "true_heading", "nav_status", "message_nr"]

AIS_REPORTS = StructType([
    StructField("mmsi", LongType()),
    StructField("imo_nr", LongType()),
    StructField("length", DoubleType()),
    StructField("date_time_utc", TimestampType()),
    StructField("lon", DoubleType()),
    StructField("lat", DoubleType()),
    StructField("sog", DoubleType()),
    StructField("cog", DoubleType()),
    StructField("true_heading", IntegerType()),
    StructField("nav_status", IntegerType()),
    StructField("message_nr", IntegerType()),
])

# Raw feed lines as delivered, one row per line of a feed file.
AIS_LINES = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("received_at", TimestampType()),
    StructField("line", StringType()),
])

# One row per route vertex, numbered from 1 (latitude before longitude).
WAYPOINTS = StructType([
    StructField("route_name", StringType()),
    StructField("waypoint_id", IntegerType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
])

# A waypoint copied into one grid cell of its 3 by 3 neighbourhood.
REPLICAS = StructType([
    StructField("cell", IntegerType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("route_name", StringType()),
    StructField("waypoint_id", IntegerType()),
])

# Uploaded route plan files.
ROUTE_FILES = StructType([
    StructField("file_name", StringType()),
    StructField("modified_at", TimestampType()),
    StructField("content", StringType()),
])

POSITION = StructType([
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
])

# Nested route catalogue: one row per imported plan.
ROUTE_CATALOG = StructType([
    StructField("file_name", StringType()),
    StructField("route_name", StringType()),
    StructField("validity_start", StringType()),
    StructField("validity_stop", StringType()),
    StructField("vessel_name", StringType()),
    StructField("vessel_voyage", StringType()),
    StructField("waypoints", ArrayType(POSITION, containsNull=False)),
])

ROUTE_IMPORT = StructType(ROUTE_CATALOG.fields + [StructField("corrupt", BooleanType())])

# Dominant-route result of batch matching, as exported.
MATCH_RESULT = StructType([
    StructField("mmsi", LongType()),
    StructField("cell", IntegerType()),
    StructField("route_name", StringType()),
    StructField("votes", LongType()),
])

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
POINTS = ArrayType(POINT, containsNull=False)

# Typed fix parsed from a feed line.
FEED_FIXES = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("mmsi", LongType()),
    StructField("date_time_utc", TimestampType()),
    StructField("lon", DoubleType()),
    StructField("lat", DoubleType()),
])
