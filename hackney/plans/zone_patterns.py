"""Patterns of demand over zones: clusters in place and time, and zones with the same weekly rhythm."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney import schema as S
from hackney.functions import trip_fields as TF
from hackney.operators.lookup import bounded_broadcast
from hackney.plans.common import SINGLE_TRIPS_CTE, clean_trip_records, single_trips
from hackney.plans.zone_checks import EARTH_RADIUS_MILES
from hackney.sources.tables import zone_points
from hackney.sources.workspace import checkpoint_root

WEEK_HOURS = 168


def zones_within(points: DataFrame, reach_miles: float) -> DataFrame:
    """Pairs (``zone_id``, ``near_id``) of zones at most ``reach_miles`` apart by great circle, each zone with itself.

    Centres are put into cubes with an edge of ``reach_miles``.  The straight line between two
    points is no longer than the great circle, so partners lie in the same or a touching cube.
    """
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}
    placed = points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "zone_id", *(axis.alias(name) for name, axis in axes.items())
    )
    cube = {name: F.floor(F.col(name) * F.lit(EARTH_RADIUS_MILES / reach_miles)).cast("bigint") for name in axes}
    homes = placed.select(F.col("zone_id").alias("near_id"), *(F.col(n).alias(f"near_{n}") for n in axes), *(c.alias(f"cube_{n}") for n, c in cube.items()))
    visits = placed
    for name, home in cube.items():
        visits = visits.withColumn(f"cube_{name}", F.explode(F.sequence(home - 1, home + 1)))
    line = F.sqrt(sum((F.col(n) - F.col(f"near_{n}")) ** 2 for n in axes))
    apart = 2 * EARTH_RADIUS_MILES * F.asin(F.least(line / 2, F.lit(1.0)))
    return visits.join(homes, [f"cube_{n}" for n in axes]).where(apart <= reach_miles).select("zone_id", "near_id")


def pickup_hot_spots(
    clean: DataFrame, points: DataFrame, first: dt.date, last: dt.date, reach_miles: float = 0.5, reach_days: int = 1
) -> DataFrame:
    """The Getis-Ord score of every zone with a position on every date from ``first`` to ``last``.

    ``nearby_count`` adds up the pickups of all cells (a zone on a date) within ``reach_miles``
    and ``reach_days``, the cell itself included.  The score says by how many standard
    deviations that differs from what as many cells drawn at random would hold; it is NULL
    where that deviation is 0.  Cells without trips count; a resent trip counts once.

    Trips are only counted per cell; everything after works on cells, whose number does not
    depend on the trips.
    """
    checkpoint_root(clean.sparkSession)
    dates = F.sequence(F.lit(first), F.lit(last))
    near = zones_within(points, reach_miles).checkpoint()
    in_span = clean.where(F.col(S.PICKUP_DATE).between(F.lit(first), F.lit(last)))
    counts = (
        single_trips(in_span, S.PICKUP_ZONE, S.PICKUP_DATE)
        .groupBy(F.col(S.PICKUP_ZONE).cast("bigint").alias("zone_id"), S.PICKUP_DATE)
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    cells = (
        near.select("zone_id").distinct()
        .select("zone_id", F.explode(dates).alias(S.PICKUP_DATE))
        .join(counts, ["zone_id", S.PICKUP_DATE], "left")
        .select("zone_id", S.PICKUP_DATE, F.coalesce("trips", F.lit(0)).cast("bigint").alias("trip_count"))
        .checkpoint()
    )
    around = F.explode(F.sequence(F.date_sub(S.PICKUP_DATE, reach_days), F.date_add(S.PICKUP_DATE, reach_days)))
    nearby = (
        cells.join(near, "zone_id")
        .select(F.col("near_id").alias("zone_id"), around.alias(S.PICKUP_DATE), "trip_count")
        .groupBy("zone_id", S.PICKUP_DATE)
        .agg(F.sum("trip_count").alias("nearby_count"), F.count(F.lit(1)).alias("m"))
    )
    whole = cells.agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.avg("trip_count").alias("mean"), F.stddev_pop("trip_count").alias("spread"))
    ).scalar()
    n, m = F.col("whole.n"), F.col("m")
    by_chance = F.col("whole.spread") * F.sqrt(F.try_divide(n * m - m * m, n - 1))
    score = F.try_divide(F.col("nearby_count") - F.col("whole.mean") * m, by_chance)
    return (
        cells.join(nearby, ["zone_id", S.PICKUP_DATE])
        .withColumn("whole", whole)
        .select("zone_id", S.PICKUP_DATE, "trip_count", "nearby_count", score.alias("score"))
    )


def weekly_profiles(clean: DataFrame) -> DataFrame:
    """Per pickup zone: its trips, and the share of them in each of the 168 hours of a week."""
    trips = single_trips(clean.where(F.col(S.PICKUP_ZONE).isNotNull()), S.PICKUP, S.PICKUP_ZONE)
    hour = (F.weekday(S.PICKUP) * 24 + F.hour(S.PICKUP)).alias("hour")
    counts = trips.groupBy(S.PICKUP_ZONE, hour).agg(F.count(F.lit(1)).alias("trips"))
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "trips")))
    zones = counts.groupBy(S.PICKUP_ZONE).agg(F.sum("trips").alias("trip_count"), by_hour.alias("by_hour"))
    hours = F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))
    share = F.transform(hours, lambda h: F.coalesce(F.try_element_at("by_hour", h), F.lit(0)) / F.col("trip_count"))
    return zones.select(S.PICKUP_ZONE, "trip_count", share.alias("profile"))


def zone_demand_groups(clean: DataFrame, groups: int = 5, starts: int = 12, seed: int = 1) -> DataFrame:
    """Pickup zones in ``groups`` groups of similar weekly rhythm, each with its distance from its group's profile.

    k-means over the zones' profiles, each weighted by its trips, so that a group's centre is
    the profile of all its trips together.  One run of k-means can end in a poor grouping;
    the best of ``starts`` runs is kept, judged by the weighted squared distances.  With
    fewer different profiles than groups, there are as many groups as profiles.
    """
    checkpoint_root(clean.sparkSession)
    zones = weekly_profiles(clean).checkpoint()
    if zones.select("profile").distinct().limit(groups + 1).count() <= groups:
        grouped = zones.withColumn("group_id", F.dense_rank().over(Window.orderBy("profile")) - 1)
    else:
        points = zones.withColumn("features", array_to_vector("profile")).cache()
        means = KMeans(k=groups, weightCol="trip_count", predictionCol="group_id", maxIter=200, tol=0.0, solver="row")
        runs = (means.copy({means.seed: seed + i}).fit(points) for i in range(starts))
        grouped = min(runs, key=lambda run: run.summary.trainingCost).transform(points).drop("features").checkpoint()
        points.unpersist()
    hours = grouped.select("group_id", "trip_count", F.posexplode("profile").alias("hour", "share"))
    centre = hours.groupBy("group_id", "hour").agg((F.sum(F.col("share") * F.col("trip_count")) / F.sum("trip_count")).alias("centre"))
    centres = centre.groupBy("group_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("hour", "centre"))), lambda c: c["centre"]).alias("centre"))
    squares = F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))
    return grouped.join(bounded_broadcast(centres), "group_id").select(S.PICKUP_ZONE, "trip_count", "group_id", distance.alias("profile_distance"))


def run_pickup_hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_trip_records(spark, tables_dir)
    return pickup_hot_spots(clean, zone_points(spark, tables_dir), dt.date(2016, 1, 1), dt.date(2016, 3, 31))


def run_zone_demand_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_demand_groups(clean_trip_records(spark, tables_dir))


PICKUP_HOT_SPOTS_SQL = SINGLE_TRIPS_CTE + """
, zones AS (SELECT zone_id, radians(latitude) AS la, radians(longitude) AS lo FROM zone_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
cells AS (
  SELECT zone_id, day::DATE AS pickup_date, count(trip_id) AS trip_count
  FROM (SELECT zone_id, unnest(generate_series(DATE '2016-01-01', DATE '2016-03-31', INTERVAL 1 DAY)) AS day FROM zones)
  LEFT JOIN single ON pickup_zone = zone_id AND pickup_date = day GROUP BY 1, 2
),
near AS (
  SELECT a.zone_id, b.zone_id AS near_id FROM zones a JOIN zones b
  ON 2 * 3958.8 * asin(sqrt(pow(sin((b.la - a.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2))) <= 0.5
),
nearby AS (
  SELECT n.zone_id, d.pickup_date, sum(c.trip_count) AS nearby_count, count(*) AS m
  FROM near n JOIN cells d ON d.zone_id = n.zone_id
  JOIN cells c ON c.zone_id = n.near_id AND abs(c.pickup_date - d.pickup_date) <= 1 GROUP BY 1, 2
),
whole AS (SELECT count(*) AS n, avg(trip_count) AS a, stddev_pop(trip_count) AS s FROM cells)
SELECT zone_id, pickup_date, trip_count, nearby_count::BIGINT AS nearby_count,
       (nearby_count - a * m) / nullif(s * sqrt((n * m - m * m) / nullif(n - 1, 0)), 0) AS score
FROM cells JOIN nearby USING (zone_id, pickup_date), whole
"""
