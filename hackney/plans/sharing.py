"""Trip data to hand on: counts that single out nobody, and a small sample that keeps rare zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney import schema as S
from hackney.functions import trip_fields as TF
from hackney.operators.lookup import attach_zone_attributes, bounded_broadcast, fits_broadcast
from hackney.plans.common import SINGLE_TRIPS_CTE, clean_trip_records, single_trips
from hackney.sources.tables import taxi_zones

FLOW_COLUMNS = [S.PICKUP_ZONE, S.DROPOFF_ZONE, "pickup_borough", "dropoff_borough"]


def publishable_trip_flows(clean: DataFrame, zones: DataFrame, least: int = 10) -> DataFrame:
    """Trip counts and mean fares, as fine by place and time as groups of at least ``least`` trips allow.

    Level 1 groups trips by both zones and clock hour, level 2 by both districts and clock
    hour, level 3 by both districts and date.  A group below ``least`` is not published; its
    trips move on to the next level, and are withheld after the last.  NULL zones and
    districts are values of their own.  A resent trip counts once.

    Only the first level groups trips.  The others add up its small leftover groups, whose
    number per district pair and date is bounded by zones and hours, not by trips.
    """
    trips = single_trips(clean, S.PICKUP, S.PICKUP_ZONE, S.DROPOFF_ZONE, S.FARE)
    groups = trips.groupBy(S.PICKUP_ZONE, S.DROPOFF_ZONE, TF.clock_hour_number(S.PICKUP).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(S.FARE).alias("fares")
    )
    fits = fits_broadcast(zones)
    for zone, name in ((S.PICKUP_ZONE, "pickup_borough"), (S.DROPOFF_ZONE, "dropoff_borough")):
        groups = attach_zone_attributes(groups, zones, zone, {"borough": name}, fits=fits)

    published = []
    midnight = F.floor(F.col("hour") / 24).cast("bigint") * 24
    for level, hour in ((1, None), (2, F.col("hour")), (3, midnight)):
        if hour is not None:
            groups = groups.where(F.col("trips") < least).groupBy("pickup_borough", "dropoff_borough", hour.alias("hour")).agg(
                F.sum("trips").alias("trips"), F.sum("fares").alias("fares")
            )
            groups = groups.withColumns({zone: F.lit(None).cast("int") for zone in (S.PICKUP_ZONE, S.DROPOFF_ZONE)})
        published.append(
            groups.where(F.col("trips") >= least).select(
                F.lit(level).alias("level"),
                *FLOW_COLUMNS,
                TF.clock_hour_start("hour").alias("period_start"),
                F.col("trips").alias("trip_count"),
                (F.col("fares") / F.col("trips")).alias("avg_fare"),
            )
        )
    return published[0].unionByName(published[1]).unionByName(published[2])


def stratified_trip_sample(clean: DataFrame, seed: int = 1, one_in: int = 100) -> DataFrame:
    """A random ``one_in``-th of the trips of every pickup zone, rounded up, with ``sample_weight`` trips per drawn one.

    Trips are ordered by a hash of ``seed`` and their id, and each zone gives its first ones.
    The draw therefore depends on the seed and the ids alone, not on how rows are stored.
    Every column passes through; a resent trip counts once; NULL is a zone of its own.

    No zone is ever sorted as a whole: trips are counted per zone and hash range, which shows
    the range that holds the zone's last drawn trip, and only that range is sorted.  The
    full records are filtered by each zone's last drawn hash, so only drawn ones are shuffled.
    """
    place = F.xxhash64(F.lit(seed), F.col(S.TRIP_ID))
    span = F.shiftright(place, 52)
    ids = clean.select(S.PICKUP_ZONE, S.TRIP_ID).distinct().select(S.PICKUP_ZONE, S.TRIP_ID, place.alias("place"), span.alias("span"))
    zone, so_far = Window.partitionBy(S.PICKUP_ZONE), Window.partitionBy(S.PICKUP_ZONE).orderBy("span")
    wanted = F.ceil(F.col("zone_trips") / F.lit(one_in)).cast("bigint")
    last_spans = (
        ids.groupBy(S.PICKUP_ZONE, "span")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            F.col(S.PICKUP_ZONE).alias("zone"),
            F.col("span").alias("last_span"),
            F.sum("trips").over(zone).alias("zone_trips"),
            F.sum("trips").over(so_far).alias("reached"),
            "trips",
        )
        .withColumn("rest", wanted - F.col("reached") + F.col("trips"))
        .where((F.col("rest") > 0) & (F.col("rest") <= F.col("trips")))
        .select("zone", "last_span", "rest", "zone_trips", (F.col("zone_trips") / wanted).alias("sample_weight"))
    )
    in_span = Window.partitionBy("zone").orderBy("place", S.TRIP_ID)
    last_drawn = (
        ids.join(last_spans, F.col(S.PICKUP_ZONE).eqNullSafe(F.col("zone")) & (F.col("span") == F.col("last_span")))
        .withColumn("number", F.row_number().over(in_span))
        .where(F.col("number") == F.col("rest"))
        .select("zone", F.struct("place", S.TRIP_ID).alias("last"), "sample_weight")
    )
    drawn = F.col(S.PICKUP_ZONE).eqNullSafe(F.col("zone")) & (F.struct(place.alias("place"), F.col(S.TRIP_ID)) <= F.col("last"))
    return clean.join(bounded_broadcast(last_drawn), drawn).select(*clean.columns, "sample_weight").dropDuplicates([S.TRIP_ID])


def run_publishable_trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publishable_trip_flows(clean_trip_records(spark, tables_dir), taxi_zones(spark, tables_dir))


def run_stratified_trip_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_trip_sample(clean_trip_records(spark, tables_dir))


# Every level looks at single trips again, by the sizes of the groups they are in.
PUBLISHABLE_TRIP_FLOWS_SQL = SINGLE_TRIPS_CTE + """
, trips AS (
  SELECT pickup_zone, dropoff_zone, a.borough AS pickup_borough, b.borough AS dropoff_borough, fare_amount,
         date_trunc('hour', tpep_pickup_datetime) AS hour, pickup_date::TIMESTAMP AS day
  FROM single LEFT JOIN taxi_zones a ON a.zone_id = pickup_zone LEFT JOIN taxi_zones b ON b.zone_id = dropoff_zone
),
first AS (SELECT *, count(*) OVER (PARTITION BY pickup_zone, dropoff_zone, hour) AS n1 FROM trips),
second AS (SELECT *, count(*) OVER (PARTITION BY pickup_borough, dropoff_borough, hour) AS n2 FROM first WHERE n1 < 10),
third AS (SELECT *, count(*) OVER (PARTITION BY pickup_borough, dropoff_borough, day) AS n3 FROM second WHERE n2 < 10)
SELECT 1 AS level, pickup_zone, dropoff_zone, pickup_borough, dropoff_borough, hour AS period_start, count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM first WHERE n1 >= 10 GROUP BY ALL
UNION ALL SELECT 2, NULL, NULL, pickup_borough, dropoff_borough, hour, count(*), avg(fare_amount) FROM second WHERE n2 >= 10 GROUP BY ALL
UNION ALL SELECT 3, NULL, NULL, pickup_borough, dropoff_borough, day, count(*), avg(fare_amount) FROM third WHERE n3 >= 10 GROUP BY ALL
"""
