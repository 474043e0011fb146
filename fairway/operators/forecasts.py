"""Forecasts of how long a passage takes, from earlier passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.operators.areas import staged

#: Passages on a route after which a vessel's own times count as much as all vessels' times.
OWN_WEIGHT = 1
_MODEL = "mmsi long, route_name string, typical_s double, passages long"


def learn_durations(passages: DataFrame, model: str) -> None:
    """Save the median duration of all passages, of each route, and of each vessel on each route.

    A row without ``mmsi`` stands for all vessels, and one without ``route_name``
    for all routes.
    """
    passages = staged(passages.select("mmsi", "route_name", "duration_s"), "passages")
    typical = (F.median("duration_s").alias("typical_s"), F.count(F.lit(1)).alias("passages"))
    none = lambda kind: F.lit(None).cast(kind)
    each = passages.groupBy("mmsi", "route_name").agg(*typical)
    routes = passages.groupBy("route_name").agg(*typical).withColumn("mmsi", none("long"))
    total = passages.agg(*typical).where("passages > 0").withColumns({"mmsi": none("long"), "route_name": none("string")})
    columns = ["mmsi", "route_name", "typical_s", "passages"]
    each.select(columns).unionByName(routes.select(columns)).unionByName(total.select(columns)).write.parquet(model)


def forecast_durations(spark: SparkSession, departures: DataFrame, model: str) -> DataFrame:
    """Add ``forecast_s`` and ``plain_s`` to ``mmsi, route_name`` rows, from a saved model.

    The plain forecast is the median of the route, or of all routes if nobody has
    sailed it.  A vessel that has sailed the route pulls the forecast to its own
    median, the more so the more often it has.  Both are null if nothing was learned.
    """
    learned = spark.read.schema(_MODEL).parquet(model)
    own = learned.where("mmsi IS NOT NULL").select("mmsi", "route_name", F.col("typical_s").alias("_own"), F.col("passages").alias("_n"))
    routes = learned.where("mmsi IS NULL AND route_name IS NOT NULL").select("route_name", F.col("typical_s").alias("_route"))
    overall = learned.where("mmsi IS NULL AND route_name IS NULL").agg(F.max("typical_s")).scalar()
    known = departures.join(own, ["mmsi", "route_name"], "left").join(routes, "route_name", "left").withColumn("_all", overall)
    plain = known.withColumn("plain_s", F.coalesce("_route", "_all"))
    weight = F.col("_n") / (F.col("_n") + OWN_WEIGHT)
    forecast = F.coalesce(weight * F.col("_own") + (1 - weight) * F.col("plain_s"), "plain_s")
    return plain.select(*departures.columns, forecast.alias("forecast_s"), "plain_s")
