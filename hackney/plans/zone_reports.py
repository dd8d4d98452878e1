"""Reports that name zones and districts through the zone lookup.

The trips are aggregated by zone id first (partial aggregation collapses a hot
zone map-side), and only the aggregated rows, at most one per zone or zone pair,
are joined with the lookup.  The lookup is broadcast after a row-count check, so
no join ever shuffles the trips.  Lookup values are used exactly as stored:
case, trailing spaces and accents are kept; a missing or unmatched zone gives
NULL attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney import schema as S
from hackney.operators import aggregates as A
from hackney.functions import trip_fields as TF
from hackney.operators.lookup import attach_zone_attributes, bounded_broadcast, fits_broadcast
from hackney.plans.common import CLEAN_TRIPS_CTE, clean_trip_records
from hackney.plans.trip_reports import top_pickup_zones
from hackney.sources.tables import taxi_zones, trip_records


def _partial_fare_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Trips and fare sum/count per key: mergeable pieces of a mean."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(S.FARE).alias("_fare_sum"),
        F.count(S.FARE).alias("_fare_n"),
        F.sum(S.TOTAL).alias("_total_sum"),
    )


def _mean_from_parts() -> Column:
    return F.try_divide(F.sum("_fare_sum"), F.sum("_fare_n"))


def borough_pair_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean fare between each pickup district and drop-off district (NULL is a district)."""
    pairs = _partial_fare_sums(trips, [S.PICKUP_ZONE, S.DROPOFF_ZONE])
    fits = fits_broadcast(zones)
    named = attach_zone_attributes(pairs, zones, S.PICKUP_ZONE, {"borough": "pickup_borough"}, fits=fits)
    named = attach_zone_attributes(named, zones, S.DROPOFF_ZONE, {"borough": "dropoff_borough"}, fits=fits)
    return (
        named.groupBy("pickup_borough", "dropoff_borough")
        .agg(F.sum("trip_count").alias("trip_count"), _mean_from_parts().alias("avg_fare"))
        .transform(A.sorted_small, "pickup_borough", "dropoff_borough")
    )


def borough_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue charged and mean fare per pickup district (NULL for unknown zones)."""
    per_zone = _partial_fare_sums(trips, [S.PICKUP_ZONE])
    named = attach_zone_attributes(per_zone, zones, S.PICKUP_ZONE, {"borough": "borough"})
    return (
        named.groupBy("borough")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum("_total_sum").alias("total_revenue"),
            _mean_from_parts().alias("avg_fare"),
        )
        .transform(A.sorted_small, "borough")
    )


def top_pickup_zones_named(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones with their district and zone names; names play no part in ranking."""
    top = top_pickup_zones(trips, k)
    named = attach_zone_attributes(top, zones, S.PICKUP_ZONE, {"borough": "borough", "zone_name": "zone_name"})
    return named.select(S.PICKUP_ZONE, "trip_count", "borough", "zone_name").transform(A.sorted_small, 
        F.desc("trip_count"), F.asc(S.PICKUP_ZONE)
    )


def unmatched_zone_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Per side (pickup, dropoff) and zone value missing from the lookup or NULL: how many records.

    Both sides are counted in one pass (``stack`` turns each record into its two
    zone values), the few per-zone counts are then anti-joined with the lookup.
    """
    sides = raw.select(
        F.expr(f"stack(2, 'pickup', {S.PICKUP_ZONE}, 'dropoff', {S.DROPOFF_ZONE}) AS (side, zone)")
    )
    counts = sides.groupBy("side", "zone").agg(F.count(F.lit(1)).alias("trip_count"))
    known = zones.select(F.col("zone_id").alias("zone")).where(F.col("zone").isNotNull())
    return counts.join(bounded_broadcast(known), "zone", "left_anti").select("side", "zone", "trip_count").transform(A.sorted_small, 
        "side", "zone"
    )


def airport_trip_summary(trips: DataFrame, zones: DataFrame, service: str = "Airport") -> DataFrame:
    """Per pickup date: trips from or to a zone of the given service class, their mean fare and tolls.

    The lookup's zones of that class are broadcast (after a size check) and
    left-joined on both ends, so the trips are filtered without a shuffle.
    """
    marked = zones.where(F.col("service_zone") == service).select(F.col("zone_id"), F.lit(True).alias("_hit"))
    side = bounded_broadcast(marked, fits=fits_broadcast(zones))
    flagged = (
        trips.join(side.withColumnsRenamed({"zone_id": "_pz", "_hit": "_from"}), F.col(S.PICKUP_ZONE) == F.col("_pz"), "left")
        .join(side.withColumnsRenamed({"zone_id": "_dz", "_hit": "_to"}), F.col(S.DROPOFF_ZONE) == F.col("_dz"), "left")
        .where(F.col("_from").isNotNull() | F.col("_to").isNotNull())
    )
    return (
        flagged.groupBy(S.PICKUP_DATE)
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count(F.when(F.col("_from").isNotNull(), 1)).alias("from_airport_count"),
            F.count(F.when(F.col("_to").isNotNull(), 1)).alias("to_airport_count"),
            F.avg(S.FARE).alias("avg_fare"),
            F.avg("tolls_amount").alias("avg_tolls"),
        )
        .transform(A.sorted_small, S.PICKUP_DATE)
    )


def zone_revenue_share_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per district and pickup zone: trips, revenue and the zone's percent of its district's revenue.

    Trips are aggregated by zone first; the share is a window over those zone
    rows within each district (at most a few hundred rows), never over trips.
    """
    per_zone = trips.where(F.col(S.PICKUP_ZONE).isNotNull()).groupBy(S.PICKUP_ZONE).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum(S.TOTAL).alias("total_revenue")
    )
    named = attach_zone_attributes(per_zone, zones, S.PICKUP_ZONE, {"borough": "borough"})
    district_total = F.sum("total_revenue").over(Window.partitionBy("borough"))
    return (
        named.withColumn("revenue_percent", TF.share_percent("total_revenue", district_total))
        .select("borough", S.PICKUP_ZONE, "trip_count", "total_revenue", "revenue_percent")
        .transform(A.sorted_small, "borough", S.PICKUP_ZONE)
    )


def tip_percent_by_borough_pair(trips: DataFrame, zones: DataFrame, card_payment: int = 1) -> DataFrame:
    """Card trips and their mean per-trip tip percent of fare between each pickup and drop-off district.

    Only card tips are recorded, so only card payments with a recorded,
    non-negative tip count.  Sums and counts of the per-trip ratio are taken per
    zone pair first, named, and combined per district pair, so the mean is the
    mean of per-trip ratios.
    """
    card = trips.where((F.col("payment_type") == card_payment) & (F.col(S.TIP) >= 0))
    pairs = card.groupBy(S.PICKUP_ZONE, S.DROPOFF_ZONE).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(TF.ratio(S.TIP, S.FARE)).alias("_ratio_sum"),
        F.count(TF.ratio(S.TIP, S.FARE)).alias("_ratio_n"),
    )
    fits = fits_broadcast(zones)
    named = attach_zone_attributes(pairs, zones, S.PICKUP_ZONE, {"borough": "pickup_borough"}, fits=fits)
    named = attach_zone_attributes(named, zones, S.DROPOFF_ZONE, {"borough": "dropoff_borough"}, fits=fits)
    return (
        named.groupBy("pickup_borough", "dropoff_borough")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.round(F.try_divide(F.sum("_ratio_sum"), F.sum("_ratio_n")) * 100.0, 2).alias("avg_tip_percent"),
        )
        .transform(A.sorted_small, "pickup_borough", "dropoff_borough")
    )


def run_borough_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_pair_flows(clean_trip_records(spark, tables_dir), taxi_zones(spark, tables_dir))


def run_borough_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_revenue(clean_trip_records(spark, tables_dir), taxi_zones(spark, tables_dir))


def run_top_pickup_zones_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_pickup_zones_named(clean_trip_records(spark, tables_dir), taxi_zones(spark, tables_dir))


def run_airport_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_trip_summary(clean_trip_records(spark, tables_dir), taxi_zones(spark, tables_dir))


def run_zone_revenue_share_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_revenue_share_by_borough(clean_trip_records(spark, tables_dir), taxi_zones(spark, tables_dir))


def run_tip_percent_by_borough_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_percent_by_borough_pair(clean_trip_records(spark, tables_dir), taxi_zones(spark, tables_dir))


def run_unmatched_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_zone_trips(trip_records(spark, tables_dir), taxi_zones(spark, tables_dir))


BOROUGH_PAIR_FLOWS_SQL = CLEAN_TRIPS_CTE + """
SELECT pz.borough AS pickup_borough, dz.borough AS dropoff_borough,
       count(*) AS trip_count, avg(c.fare_amount) AS avg_fare
FROM clean c
LEFT JOIN taxi_zones pz ON c.pickup_zone = pz.zone_id
LEFT JOIN taxi_zones dz ON c.dropoff_zone = dz.zone_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

BOROUGH_REVENUE_SQL = CLEAN_TRIPS_CTE + """
SELECT z.borough, count(*) AS trip_count, sum(c.total_amount) AS total_revenue, avg(c.fare_amount) AS avg_fare
FROM clean c LEFT JOIN taxi_zones z ON c.pickup_zone = z.zone_id
GROUP BY 1 ORDER BY 1
"""

TOP_PICKUP_ZONES_NAMED_SQL = CLEAN_TRIPS_CTE + """
, top AS (
  SELECT pickup_zone, count(*) AS trip_count FROM clean WHERE pickup_zone IS NOT NULL
  GROUP BY 1 ORDER BY trip_count DESC, pickup_zone LIMIT 10
)
SELECT t.pickup_zone, t.trip_count, z.borough, z.zone_name
FROM top t LEFT JOIN taxi_zones z ON t.pickup_zone = z.zone_id
ORDER BY t.trip_count DESC, t.pickup_zone
"""

UNMATCHED_ZONE_TRIPS_SQL = """
WITH sides AS (
  SELECT 'pickup' AS side, pickup_zone AS zone FROM trip_records
  UNION ALL
  SELECT 'dropoff' AS side, dropoff_zone AS zone FROM trip_records
)
SELECT side, zone, count(*) AS trip_count FROM sides
WHERE zone IS NULL OR zone NOT IN (SELECT zone_id FROM taxi_zones WHERE zone_id IS NOT NULL)
GROUP BY 1, 2 ORDER BY 1, 2
"""

AIRPORT_TRIP_SUMMARY_SQL = CLEAN_TRIPS_CTE + """
, airport AS (SELECT zone_id FROM taxi_zones WHERE service_zone = 'Airport'),
flagged AS (
  SELECT c.*, c.pickup_zone IN (SELECT zone_id FROM airport) AS from_airport,
         c.dropoff_zone IN (SELECT zone_id FROM airport) AS to_airport
  FROM clean c
)
SELECT pickup_date, count(*) AS trip_count,
       count(*) FILTER (WHERE from_airport) AS from_airport_count,
       count(*) FILTER (WHERE to_airport) AS to_airport_count,
       avg(fare_amount) AS avg_fare, avg(tolls_amount) AS avg_tolls
FROM flagged WHERE coalesce(from_airport, false) OR coalesce(to_airport, false)
GROUP BY 1 ORDER BY 1
"""

ZONE_REVENUE_SHARE_BY_BOROUGH_SQL = CLEAN_TRIPS_CTE + """
, per_zone AS (
  SELECT pickup_zone, count(*) AS trip_count, sum(total_amount) AS total_revenue
  FROM clean WHERE pickup_zone IS NOT NULL GROUP BY 1
)
SELECT z.borough, p.pickup_zone, p.trip_count, p.total_revenue,
       round(p.total_revenue * 100.0 / sum(p.total_revenue) OVER (PARTITION BY z.borough), 2) AS revenue_percent
FROM per_zone p LEFT JOIN taxi_zones z ON p.pickup_zone = z.zone_id
ORDER BY 1, 2
"""

TIP_PERCENT_BY_BOROUGH_PAIR_SQL = CLEAN_TRIPS_CTE + """
SELECT pz.borough AS pickup_borough, dz.borough AS dropoff_borough, count(*) AS trip_count,
       round(avg(c.tip_amount / c.fare_amount) * 100, 2) AS avg_tip_percent
FROM clean c
LEFT JOIN taxi_zones pz ON c.pickup_zone = pz.zone_id
LEFT JOIN taxi_zones dz ON c.dropoff_zone = dz.zone_id
WHERE c.payment_type = 1 AND c.tip_amount >= 0
GROUP BY 1, 2 ORDER BY 1, 2
"""
