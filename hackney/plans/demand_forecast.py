"""Forecast every pickup zone's demand for each hour of the coming week.

Demand repeats by week, but a single earlier week is a noisy guide, above all in zones
with few trips.  The forecast therefore blends several estimates of an hour's trips:
the same hour of the zone's last week, its mean over recent and over all weeks, and the
city's weekly rhythm at the zone's own level, which lends quiet zones the shape of busy
ones.  How far to trust each is learned from the history itself: every week but the first
few is forecast from the weeks before it, and a linear regression fits the blend to what
happened.  The same estimates, taken from the whole history, then give the coming week.

Trips are counted per zone and hour first.  All later steps work on that grid, whose size
follows from the number of zones and weeks and not from the number of trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney import schema as S
from hackney.functions import trip_fields as TF
from hackney.plans.common import SINGLE_TRIPS_CTE, clean_trip_records, single_trips
from hackney.sources.files import read_parquet, write_parquet
from hackney.sources.workspace import checkpoint_root, run_folder

HISTORY_START, HISTORY_WEEKS = dt.datetime(2016, 1, 1), 12
WEEK_HOURS = 168
ESTIMATES = ["last_week", "recent_weeks", "all_weeks", "city_rhythm"]
#: Earlier weeks that a week needs before it serves as an example.
LEAD_WEEKS = 4


def demand_grid(clean: DataFrame, start: dt.datetime, weeks: int) -> DataFrame:
    """``trips`` for every zone with a pickup in the history, week (``weeks`` is the one to forecast) and hour of the week."""
    first_hour = int((start - dt.datetime(1970, 1, 1)).total_seconds()) // 3600
    hour = TF.clock_hour_number(S.PICKUP) - first_hour
    counts = (
        single_trips(clean.where(F.col(S.PICKUP_ZONE).isNotNull()), S.PICKUP, S.PICKUP_ZONE)
        .select(S.PICKUP_ZONE, hour.alias("hour"))
        .where(F.col("hour").between(0, (weeks + 1) * WEEK_HOURS - 1))
        .groupBy(S.PICKUP_ZONE, "hour")
        .agg(F.count(F.lit(1)).alias("trips"))
        .checkpoint()
    )
    zones = counts.where(F.col("hour") < weeks * WEEK_HOURS).select(S.PICKUP_ZONE).distinct()
    grid = zones.select(S.PICKUP_ZONE, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit((weeks + 1) * WEEK_HOURS - 1).cast("bigint"))).alias("hour"))
    return grid.join(counts, [S.PICKUP_ZONE, "hour"], "left").select(
        S.PICKUP_ZONE,
        F.floor(F.col("hour") / WEEK_HOURS).cast("int").alias("week"),
        F.pmod("hour", F.lit(WEEK_HOURS)).cast("int").alias("week_hour"),
        (F.col("hour") + first_hour).alias("hour"),
        F.coalesce("trips", F.lit(0)).alias("trips"),
    )


def with_estimates(grid: DataFrame) -> DataFrame:
    """Add the estimates of each hour's trips; each uses earlier weeks alone."""
    same_hour = Window.partitionBy(S.PICKUP_ZONE, "week_hour").orderBy("week")
    earlier = Window.unboundedPreceding

    def city_share(rows: DataFrame, key: str, name: str) -> DataFrame:
        """Mean weekly trips so far of every ``key`` value."""
        so_far = Window.partitionBy(key).orderBy("week").rowsBetween(earlier, -1)
        return rows.groupBy(key, "week").agg(F.sum("trips").alias("trips")).select(key, "week", F.avg("trips").over(so_far).alias(name))

    by_zone, by_hour = city_share(grid, S.PICKUP_ZONE, "zone_trips"), city_share(grid, "week_hour", "hour_trips")
    city = by_hour.groupBy("week").agg(F.sum("hour_trips").alias("city_trips"))
    return (
        grid.withColumns(
            {
                "last_week": F.lag("trips").over(same_hour).cast("double"),
                "recent_weeks": F.avg("trips").over(same_hour.rowsBetween(-LEAD_WEEKS, -1)),
                "all_weeks": F.avg("trips").over(same_hour.rowsBetween(earlier, -1)),
            }
        )
        .join(by_zone, [S.PICKUP_ZONE, "week"])
        .join(by_hour, ["week_hour", "week"])
        .join(city, "week")
        .withColumn("city_rhythm", F.try_divide(F.col("zone_trips") * F.col("hour_trips"), F.col("city_trips")))
        .drop("zone_trips", "hour_trips", "city_trips")
    )


def forecast_zone_demand(clean: DataFrame, start: dt.datetime = HISTORY_START, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """``trip_count`` and ``forecast_trips`` for each zone and hour of the week after ``weeks`` weeks of history.

    Zones are those with a pickup in the history.  Trips of the forecast week count only in
    ``trip_count``; nothing is learned from them.  Forecasts are never negative.
    """
    checkpoint_root(clean.sparkSession)
    rows = with_estimates(demand_grid(clean, start, weeks)).checkpoint()
    examples = rows.where(F.col("week").between(LEAD_WEEKS, weeks - 1))
    assemble = VectorAssembler(inputCols=ESTIMATES, outputCol="estimates")
    coming = rows.where(F.col("week") == weeks)
    if examples.isEmpty():
        blend = F.col("all_weeks")
    else:
        blender = LinearRegression(featuresCol="estimates", labelCol="trips", predictionCol="blend", fitIntercept=False, solver="normal")
        coming = blender.fit(assemble.transform(examples)).transform(assemble.transform(coming))
        blend = F.col("blend")
    return coming.select(
        S.PICKUP_ZONE,
        TF.clock_hour_start("hour").alias("hour_start"),
        F.col("trips").alias("trip_count"),
        F.greatest(blend, F.lit(0.0)).alias("forecast_trips"),
    )


def store_forecast(clean: DataFrame, table_path: str) -> DataFrame:
    """Forecast the coming week, store it in place of the earlier forecast, and read it back."""
    forecast = forecast_zone_demand(clean)
    write_parquet(forecast, table_path)
    return read_parquet(clean.sparkSession, table_path, forecast.schema)


def run_zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_forecast(clean_trip_records(spark, tables_dir), f"{run_folder(spark, 'zone_demand_forecast')}/forecast")


# What happened in the forecast week, and the same hour a week earlier as the simplest forecast.
ZONE_DEMAND_SQL = SINGLE_TRIPS_CTE + """
, trips AS (SELECT pickup_zone, date_trunc('hour', tpep_pickup_datetime) AS hour_start FROM single WHERE pickup_zone IS NOT NULL),
zones AS (SELECT DISTINCT pickup_zone FROM trips WHERE hour_start >= '2016-01-01' AND hour_start < '2016-03-25'),
grid AS (
  SELECT pickup_zone, unnest(generate_series(TIMESTAMP '2016-03-25', TIMESTAMP '2016-03-31 23:00', INTERVAL 1 HOUR)) AS hour_start FROM zones
),
counts AS (SELECT pickup_zone, hour_start, count(*) AS n FROM trips GROUP BY 1, 2)
SELECT g.pickup_zone, g.hour_start, coalesce(a.n, 0) AS trip_count, coalesce(b.n, 0) AS week_before
FROM grid g
LEFT JOIN counts a ON a.pickup_zone = g.pickup_zone AND a.hour_start = g.hour_start
LEFT JOIN counts b ON b.pickup_zone = g.pickup_zone AND b.hour_start = g.hour_start - INTERVAL 7 DAY
"""
