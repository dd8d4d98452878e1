"""Checks that compare single trips with what is normal for, or possible between, their zones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney import schema as S
from hackney.functions import trip_fields as TF
from hackney.operators import aggregates as A
from hackney.operators.lookup import attach_zone_attributes, bounded_broadcast, fits_broadcast
from hackney.plans.common import CLEAN_TRIPS_CTE, clean_trip_records
from hackney.sources.tables import zone_points
from hackney.sources.workspace import checkpoint_root

EARTH_RADIUS_MILES = 3958.8


def fare_outliers_by_zone(clean: DataFrame, reach: float = 3.0, accuracy: int = 10_000) -> DataFrame:
    """Trips whose fare per mile lies far outside the quartiles of their pickup zone, with those quartiles.

    With ``r`` the ratio of the quartiles, a trip is listed when its fare per mile is below
    ``lower / r ** reach`` or above ``upper * r ** reach``: a ratio fits prices, which spread
    by factors.  The quartiles come from mergeable sketches, are fares per mile that occur, and
    their ranks are off by at most one in ``accuracy``.  A sketch can differ between two runs of
    the same task, so the quartiles are stored once before any trip is judged by them; all
    trips of a zone see the same two numbers.  Trips without a pickup zone are left out.
    """
    checkpoint_root(clean.sparkSession)
    trips = clean.where(F.col(S.PICKUP_ZONE).isNotNull()).select(
        S.TRIP_ID, S.PICKUP_ZONE, S.DISTANCE, S.FARE, TF.ratio(S.FARE, S.DISTANCE).alias("fare_per_mile")
    )
    quartiles = (
        trips.groupBy(S.PICKUP_ZONE)
        .agg(
            A.approx_quantile("fare_per_mile", 0.25, accuracy).alias("lower_quartile"),
            A.approx_quantile("fare_per_mile", 0.75, accuracy).alias("upper_quartile"),
        )
        .checkpoint()
    )
    factor = F.pow(F.col("upper_quartile") / F.col("lower_quartile"), F.lit(reach))
    far = (F.col("fare_per_mile") < F.col("lower_quartile") / factor) | (F.col("fare_per_mile") > F.col("upper_quartile") * factor)
    return trips.join(bounded_broadcast(quartiles), S.PICKUP_ZONE).where(far).select(*trips.columns, "lower_quartile", "upper_quartile")


def zone_shapes(points: DataFrame) -> DataFrame:
    """Each zone's centre as a point on the unit sphere and the radius in miles of a circle of its area."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return points.select(
        "zone_id",
        (F.cos(latitude) * F.cos(longitude)).alias("x"),
        (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.when(F.col("longitude").isNotNull(), F.sin(latitude)).alias("z"),
        F.sqrt(F.col("area_sq_miles") / math.pi).alias("radius"),
    )


def zone_distance_check(clean: DataFrame, points: DataFrame) -> DataFrame:
    """Per zone pair: trips, their mean distance, the direct distance of the zones, and trips too short to be true.

    Zones count as circles.  A trip is too short when it is shorter than the direct distance
    of the centres less both radii.  The direct distance is 0 within a zone, and NULL if a
    zone's position is unknown; the count is NULL too then, and if an area is unknown.  The
    few zone positions travel to the trips, so one scan and one grouping do all the work.
    """
    shapes = zone_shapes(points)
    fits = fits_broadcast(shapes)
    trips = clean.where(F.col(S.PICKUP_ZONE).isNotNull()).select(S.PICKUP_ZONE, S.DROPOFF_ZONE, S.DISTANCE)
    for zone, end in ((S.PICKUP_ZONE, "from"), (S.DROPOFF_ZONE, "to")):
        trips = attach_zone_attributes(trips, shapes, zone, {c: f"{end}_{c}" for c in ("x", "y", "z", "radius")}, fits=fits)
    # the straight line through the sphere between two close points keeps all digits, unlike their angle's cosine
    line = F.sqrt(sum((F.col(f"from_{c}") - F.col(f"to_{c}")) ** 2 for c in ("x", "y", "z")))
    direct = 2 * EARTH_RADIUS_MILES * F.asin(F.least(line / 2, F.lit(1.0)))
    least = F.col("direct") - F.col("from_radius") - F.col("to_radius")
    return (
        trips.withColumn("direct", F.when(line.isNotNull(), direct))
        .withColumn("short", (F.col(S.DISTANCE) < least).cast("bigint"))
        .groupBy(S.PICKUP_ZONE, S.DROPOFF_ZONE)
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg(S.DISTANCE).alias("avg_trip_distance"),
            F.max("direct").alias("direct_miles"),
            F.sum("short").alias("short_count"),
        )
    )


def run_fare_outliers_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_outliers_by_zone(clean_trip_records(spark, tables_dir))


def run_zone_distance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_distance_check(clean_trip_records(spark, tables_dir), zone_points(spark, tables_dir))


# Exact quartiles; the sketches give the same ones while a zone has fewer than 5,000 trips.
FARE_OUTLIERS_BY_ZONE_SQL = CLEAN_TRIPS_CTE + """
, trips AS (
  SELECT trip_id, pickup_zone, trip_distance, fare_amount, fare_amount / trip_distance AS fare_per_mile
  FROM clean WHERE pickup_zone IS NOT NULL
),
ranked AS (
  SELECT pickup_zone, fare_per_mile, row_number() OVER (PARTITION BY pickup_zone ORDER BY fare_per_mile) AS place,
         count(*) OVER (PARTITION BY pickup_zone) AS n
  FROM trips
),
quartiles AS (
  SELECT pickup_zone, max(fare_per_mile) FILTER (WHERE place = (n + 3) // 4) AS lower_quartile,
         max(fare_per_mile) FILTER (WHERE place = (3 * n + 3) // 4) AS upper_quartile
  FROM ranked GROUP BY 1
)
SELECT trips.*, lower_quartile, upper_quartile
FROM trips JOIN quartiles USING (pickup_zone)
WHERE fare_per_mile < lower_quartile / pow(upper_quartile / lower_quartile, 3)
   OR fare_per_mile > upper_quartile * pow(upper_quartile / lower_quartile, 3)
"""

ZONE_DISTANCE_CHECK_SQL = CLEAN_TRIPS_CTE + """
, trips AS (
  SELECT pickup_zone, dropoff_zone, trip_distance,
         2 * 3958.8 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS direct,
         sqrt(a.area_sq_miles / pi()) + sqrt(b.area_sq_miles / pi()) AS radii
  FROM clean LEFT JOIN zone_points a ON a.zone_id = pickup_zone LEFT JOIN zone_points b ON b.zone_id = dropoff_zone
  WHERE pickup_zone IS NOT NULL
)
SELECT pickup_zone, dropoff_zone, count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance, max(direct) AS direct_miles,
       sum((trip_distance < direct - radii)::BIGINT)::BIGINT AS short_count
FROM trips GROUP BY 1, 2
"""
