"""Summaries of the clean trips beyond the six published reports.

Every summary is a ``DataFrame -> DataFrame`` function of the clean trips, and a
``run_*`` function computes it from a table folder.  All are one scan (cleaning
pushed into it), a partial aggregate in every map task, one shuffle of partial
rows and a final aggregate; the sketches (quantiles, distinct counts) are
mergeable, so they take the same path.  Keys with few values (hours, days of
week, months, bands) keep the shuffle tiny; a hot key such as one busy zone is
collapsed map-side before the shuffle.  The ``*_SQL`` constants state the same
results in standard SQL over ``trip_records``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney import schema as S
from hackney.functions import trip_fields as TF
from hackney.operators import aggregates as A
from hackney.operators import cleaning as C
from hackney.plans.common import CLEAN_TRIPS_CTE, DURATION_SQL, clean_trip_records

# Rank error of a quantile sketch is at most n / accuracy.  Sketch memory grows with the
# accuracy, and per-hour reports hold 24 sketches per task, so these stay at a few
# times the bound the reports promise (1e-4 n for medians, 1e-3 n for fare quantiles).
MEDIAN_ACCURACY = 20_000
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _trip_count() -> Column:
    return F.count(F.lit(1)).alias("trip_count")


def _tip_percent() -> Column:
    return A.mean_ratio(S.TIP, S.FARE, scale=100.0).alias("avg_tip_percent")


def tip_percent_by_hour(trips: DataFrame) -> DataFrame:
    """Trips with a recorded tip and their mean tip percent of fare, per pickup hour."""
    return C.with_tip(trips).groupBy(S.PICKUP_HOUR).agg(_trip_count(), _tip_percent()).transform(A.sorted_small, S.PICKUP_HOUR)


def tip_percent_by_payment_type(trips: DataFrame) -> DataFrame:
    """Mean tip percent per payment type; cash tips are recorded as zero."""
    return C.with_tip(trips).groupBy("payment_type").agg(_trip_count(), _tip_percent()).transform(A.sorted_small, "payment_type")


def tip_percent_by_passenger_count(trips: DataFrame) -> DataFrame:
    """Mean tip percent per party size, the unknown size (NULL) first."""
    return (
        C.with_tip(trips)
        .groupBy(S.PASSENGERS)
        .agg(_trip_count(), _tip_percent())
        .transform(A.sorted_small, F.col(S.PASSENGERS).asc_nulls_first())
    )


def fare_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Weekly demand grid: trips and mean fare per ISO day of week (1 = Monday) and hour."""
    return (
        trips.withColumn("day_of_week", TF.iso_weekday())
        .groupBy("day_of_week", S.PICKUP_HOUR)
        .agg(_trip_count(), F.avg(S.FARE).alias("avg_fare"))
        .transform(A.sorted_small, "day_of_week", S.PICKUP_HOUR)
    )


def fare_by_date_and_hour(trips: DataFrame) -> DataFrame:
    """Trips and mean fare for every pickup date and hour."""
    return (
        trips.groupBy(S.PICKUP_DATE, S.PICKUP_HOUR)
        .agg(_trip_count(), F.avg(S.FARE).alias("avg_fare"))
        .transform(A.sorted_small, S.PICKUP_DATE, S.PICKUP_HOUR)
    )


def avg_speed_by_hour(trips: DataFrame, lo: float = 0.0, hi: float = 240.0) -> DataFrame:
    """Mean per-trip speed (mph) per pickup hour over trips lasting strictly between lo and hi minutes."""
    kept = C.duration_between(trips, lo, hi)
    return (
        kept.groupBy(S.PICKUP_HOUR)
        .agg(_trip_count(), F.avg(TF.speed_mph()).alias("avg_speed_mph"))
        .transform(A.sorted_small, S.PICKUP_HOUR)
    )


def fare_per_minute_by_hour(trips: DataFrame, lo: float = 0.0, hi: float = 240.0) -> DataFrame:
    """Per pickup hour: trips lasting strictly between lo and hi minutes and their mean fare per minute.

    Time-based metering shows here: in slow traffic the fare per minute falls
    while the fare per mile rises.
    """
    kept = C.duration_between(trips, lo, hi)
    return (
        kept.groupBy(S.PICKUP_HOUR)
        .agg(_trip_count(), F.avg(TF.ratio(S.FARE, "duration_minutes")).alias("avg_fare_per_minute"))
        .transform(A.sorted_small, S.PICKUP_HOUR)
    )


def passenger_count_by_hour(trips: DataFrame) -> DataFrame:
    """Mean party size per pickup hour over occupied trips."""
    return (
        C.occupied(trips)
        .groupBy(S.PICKUP_HOUR)
        .agg(_trip_count(), F.avg(S.PASSENGERS).alias("avg_passengers"))
        .transform(A.sorted_small, S.PICKUP_HOUR)
    )


def monthly_summary(trips: DataFrame) -> DataFrame:
    """Trips, revenue charged and mean fare per pickup month (``yyyy-MM`` of the pickup)."""
    return (
        trips.withColumn("pickup_month", TF.month_text())
        .groupBy("pickup_month")
        .agg(_trip_count(), F.sum(S.TOTAL).alias("total_revenue"), F.avg(S.FARE).alias("avg_fare"))
        .transform(A.sorted_small, "pickup_month")
    )


def vendor_summary(trips: DataFrame) -> DataFrame:
    """Trips, mean fare and percent of records held in the vehicle before sending, per vendor."""
    flag = F.col("store_and_fwd_flag")
    return (
        trips.groupBy("vendor_id")
        .agg(
            _trip_count(),
            F.avg(S.FARE).alias("avg_fare"),
            TF.share_percent(F.count(F.when(flag == "Y", 1)), F.count(flag)).alias("stored_percent"),
        )
        .transform(A.sorted_small, "vendor_id")
    )


def payment_type_distribution(trips: DataFrame) -> DataFrame:
    """Trips per payment type and each type's percent of all clean trips."""
    return A.with_share_of_total(A.count_by(trips, "payment_type")).transform(A.sorted_small, "payment_type")


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Clean trips per pickup hour."""
    return A.count_by(trips, S.PICKUP_HOUR).transform(A.sorted_small, S.PICKUP_HOUR)


def hourly_share_of_trips(trips: DataFrame) -> DataFrame:
    """Clean trips per pickup hour and each hour's percent of all clean trips."""
    return A.with_share_of_total(A.count_by(trips, S.PICKUP_HOUR)).transform(A.sorted_small, S.PICKUP_HOUR)


def daily_trip_summary(trips: DataFrame) -> DataFrame:
    """Trips, revenue charged, mean fare and mean distance per pickup date."""
    return (
        trips.groupBy(S.PICKUP_DATE)
        .agg(
            _trip_count(),
            F.sum(S.TOTAL).alias("total_revenue"),
            F.avg(S.FARE).alias("avg_fare"),
            F.avg(S.DISTANCE).alias("avg_trip_distance"),
        )
        .transform(A.sorted_small, S.PICKUP_DATE)
    )


def distance_histogram(trips: DataFrame, bands: int = 30) -> DataFrame:
    """Trips and mean fare per one-mile distance band; one open band from ``bands`` miles up."""
    d = F.col(S.DISTANCE)
    band = F.when(d >= bands, F.lit(bands)).otherwise(F.floor(d).try_cast("int"))
    return (
        trips.withColumn("band_start", band.cast("int"))
        .groupBy("band_start")
        .agg(_trip_count(), F.avg(S.FARE).alias("avg_fare"))
        .transform(A.sorted_small, "band_start")
    )


def top_pickup_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with most trips, ties to the smaller zone; NULL zones left out."""
    counts = A.count_by(trips.where(F.col(S.PICKUP_ZONE).isNotNull()), S.PICKUP_ZONE)
    return A.top_k(counts, [F.desc("trip_count"), F.asc(S.PICKUP_ZONE)], k)


def distance_fare_correlation(trips: DataFrame) -> DataFrame:
    """Pearson correlation of distance and fare over trips having both; NULL when undefined."""
    both = trips.where(F.col(S.DISTANCE).isNotNull() & F.col(S.FARE).isNotNull())
    return both.agg(_trip_count(), A.guarded_correlation(S.DISTANCE, S.FARE).alias("correlation"))


def distance_fare_correlation_by_hour(trips: DataFrame) -> DataFrame:
    """Pearson correlation of distance and fare per pickup hour; NULL when undefined."""
    return (
        trips.groupBy(S.PICKUP_HOUR)
        .agg(_trip_count(), A.guarded_correlation(S.DISTANCE, S.FARE).alias("correlation"))
        .transform(A.sorted_small, S.PICKUP_HOUR)
    )


def fare_distance_fit(trips: DataFrame) -> DataFrame:
    """Least-squares line of fare on distance with its coefficient of determination."""
    return trips.agg(_trip_count(), *A.least_squares(S.DISTANCE, S.FARE))


def duration_stats_by_hour(trips: DataFrame, lo: float = 0.0, hi: float = 240.0, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per pickup hour: count, min, mean, approximate median and max of durations inside (lo, hi)."""
    m = F.col("duration_minutes")
    return (
        C.duration_between(trips, lo, hi)
        .groupBy(S.PICKUP_HOUR)
        .agg(
            _trip_count(),
            F.min(m).alias("min_minutes"),
            F.avg(m).alias("mean_minutes"),
            A.approx_quantile(m, 0.5, accuracy).alias("median_minutes"),
            F.max(m).alias("max_minutes"),
        )
        .transform(A.sorted_small, S.PICKUP_HOUR)
    )


def fare_quantiles_by_hour(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile fare per pickup hour, from one sketch per hour."""
    q = F.percentile_approx(S.FARE, [0.1, 0.5, 0.9], accuracy)
    return (
        trips.groupBy(S.PICKUP_HOUR)
        .agg(_trip_count(), q.alias("_q"))
        .select(
            S.PICKUP_HOUR,
            "trip_count",
            F.col("_q")[0].alias("fare_p10"),
            F.col("_q")[1].alias("fare_p50"),
            F.col("_q")[2].alias("fare_p90"),
        )
        .transform(A.sorted_small, S.PICKUP_HOUR)
    )


def approx_distinct_zones_per_day(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact trips and estimated distinct pickup zones per pickup date (HyperLogLog++)."""
    return (
        trips.groupBy(S.PICKUP_DATE)
        .agg(_trip_count(), F.approx_count_distinct(S.PICKUP_ZONE, rsd).alias("zone_count"))
        .transform(A.sorted_small, S.PICKUP_DATE)
    )


def top_zone_pairs(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent (pickup, drop-off) zone pairs with their mean fare."""
    both = trips.where(F.col(S.PICKUP_ZONE).isNotNull() & F.col(S.DROPOFF_ZONE).isNotNull())
    pairs = both.groupBy(S.PICKUP_ZONE, S.DROPOFF_ZONE).agg(_trip_count(), F.avg(S.FARE).alias("avg_fare"))
    return A.top_k(pairs, [F.desc("trip_count"), F.asc(S.PICKUP_ZONE), F.asc(S.DROPOFF_ZONE)], k)


def zone_hour_demand(trips: DataFrame) -> DataFrame:
    """Trips and mean fare for every pickup zone and hour."""
    return (
        trips.where(F.col(S.PICKUP_ZONE).isNotNull())
        .groupBy(S.PICKUP_ZONE, S.PICKUP_HOUR)
        .agg(_trip_count(), F.avg(S.FARE).alias("avg_fare"))
        .transform(A.sorted_small, S.PICKUP_ZONE, S.PICKUP_HOUR)
    )


def hourly_occupancy_by_zone(trips: DataFrame) -> DataFrame:
    """Per pickup zone and hour: trips, mean party size, and the percent of trips without a passenger count.

    A count keyed as 0 is not missing, but is no party either.
    """
    passengers = F.col(S.PASSENGERS)
    missing = TF.share_percent(F.count(F.when(passengers.isNull(), 1)), F.count(F.lit(1)))
    return (
        trips.where(F.col(S.PICKUP_ZONE).isNotNull())
        .groupBy(S.PICKUP_ZONE, S.PICKUP_HOUR)
        .agg(_trip_count(), F.avg(F.when(passengers >= 1, passengers)).alias("avg_passengers"), missing.alias("missing_percent"))
        .transform(A.sorted_small, S.PICKUP_ZONE, S.PICKUP_HOUR)
    )


def revenue_per_mile_by_zone(trips: DataFrame) -> DataFrame:
    """Per pickup zone: trips and the mean per-trip total per mile, to 2 places."""
    return (
        trips.where(F.col(S.PICKUP_ZONE).isNotNull())
        .groupBy(S.PICKUP_ZONE)
        .agg(_trip_count(), A.mean_ratio(S.TOTAL, S.DISTANCE).alias("avg_revenue_per_mile"))
        .transform(A.sorted_small, S.PICKUP_ZONE)
    )


def daily_trips_rolling_7d(trips: DataFrame, days: int = 7) -> DataFrame:
    """Trips per pickup date and the total over that date and the six before it."""
    daily = A.count_by(trips, S.PICKUP_DATE)
    return A.trailing_day_totals(daily, S.PICKUP_DATE, "trip_count", days).transform(A.sorted_small, S.PICKUP_DATE)


def duration_anomalies_by_date(trips: DataFrame, long_minutes: float = 240.0) -> DataFrame:
    """Per pickup date: trips, and those with negative, zero or long durations or no drop-off."""
    m = TF.duration_minutes()
    return (
        trips.groupBy(S.PICKUP_DATE)
        .agg(
            _trip_count(),
            F.count(F.when(m < 0, 1)).alias("negative_count"),
            F.count(F.when(m == 0, 1)).alias("zero_count"),
            F.count(F.when(m >= long_minutes, 1)).alias("long_count"),
            F.count(F.when(F.col(S.DROPOFF).isNull(), 1)).alias("missing_dropoff_count"),
        )
        .transform(A.sorted_small, S.PICKUP_DATE)
    )


def vendor_duration_faults(trips: DataFrame, long_minutes: float = 240.0) -> DataFrame:
    """Per meter vendor and pickup hour: trips, clock faults (zero or negative durations, missing drop-offs) and mean normal duration.

    Faults concentrated in one vendor point at its meters' clocks rather than at
    traffic.  The mean covers durations strictly between 0 and ``long_minutes``.
    """
    m = TF.duration_minutes()
    return (
        trips.groupBy("vendor_id", S.PICKUP_HOUR)
        .agg(
            _trip_count(),
            F.count(F.when(m <= 0, 1)).alias("nonpositive_count"),
            F.count(F.when(F.col(S.DROPOFF).isNull(), 1)).alias("missing_dropoff_count"),
            F.avg(F.when((m > 0) & (m < long_minutes), m)).alias("mean_minutes"),
        )
        .transform(A.sorted_small, "vendor_id", S.PICKUP_HOUR)
    )


def distinct_pickup_dates(trips: DataFrame) -> DataFrame:
    """Every distinct pickup date."""
    return trips.select(S.PICKUP_DATE).distinct().transform(A.sorted_small, S.PICKUP_DATE)


def first_k_dates(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` earliest distinct pickup dates, ascending."""
    return A.top_k(trips.select(S.PICKUP_DATE).distinct(), [F.asc(S.PICKUP_DATE)], k)


def run_tip_percent_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_percent_by_hour(clean_trip_records(spark, tables_dir))


def run_tip_percent_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_percent_by_payment_type(clean_trip_records(spark, tables_dir))


def run_tip_percent_by_passenger_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_percent_by_passenger_count(clean_trip_records(spark, tables_dir))


def run_fare_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_by_weekday_hour(clean_trip_records(spark, tables_dir))


def run_fare_by_date_and_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_by_date_and_hour(clean_trip_records(spark, tables_dir))


def run_avg_speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_speed_by_hour(clean_trip_records(spark, tables_dir))


def run_fare_per_minute_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_per_minute_by_hour(clean_trip_records(spark, tables_dir))


def run_passenger_count_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passenger_count_by_hour(clean_trip_records(spark, tables_dir))


def run_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_summary(clean_trip_records(spark, tables_dir))


def run_vendor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_summary(clean_trip_records(spark, tables_dir))


def run_payment_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_type_distribution(clean_trip_records(spark, tables_dir))


def run_trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_by_hour(clean_trip_records(spark, tables_dir))


def run_hourly_share_of_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_share_of_trips(clean_trip_records(spark, tables_dir))


def run_daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_trip_summary(clean_trip_records(spark, tables_dir))


def run_distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_histogram(clean_trip_records(spark, tables_dir))


def run_top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_pickup_zones(clean_trip_records(spark, tables_dir))


def run_distance_fare_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_fare_correlation(clean_trip_records(spark, tables_dir))


def run_distance_fare_correlation_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_fare_correlation_by_hour(clean_trip_records(spark, tables_dir))


def run_fare_distance_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_distance_fit(clean_trip_records(spark, tables_dir))


def run_duration_stats_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_stats_by_hour(clean_trip_records(spark, tables_dir))


def run_fare_quantiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_quantiles_by_hour(clean_trip_records(spark, tables_dir))


def run_approx_distinct_zones_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_zones_per_day(clean_trip_records(spark, tables_dir))


def run_top_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_zone_pairs(clean_trip_records(spark, tables_dir))


def run_zone_hour_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_hour_demand(clean_trip_records(spark, tables_dir))


def run_hourly_occupancy_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_occupancy_by_zone(clean_trip_records(spark, tables_dir))


def run_revenue_per_mile_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_per_mile_by_zone(clean_trip_records(spark, tables_dir))


def run_daily_trips_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_trips_rolling_7d(clean_trip_records(spark, tables_dir))


def run_duration_anomalies_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_anomalies_by_date(clean_trip_records(spark, tables_dir))


def run_vendor_duration_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_duration_faults(clean_trip_records(spark, tables_dir))


def run_distinct_pickup_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_pickup_dates(clean_trip_records(spark, tables_dir))


def run_first_k_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_k_dates(clean_trip_records(spark, tables_dir))


_TIP_PERCENT = "round(avg(tip_amount / fare_amount) * 100, 2) AS avg_tip_percent"

TIP_PERCENT_BY_HOUR_SQL = CLEAN_TRIPS_CTE + f"""
SELECT pickup_hour, count(*) AS trip_count, {_TIP_PERCENT}
FROM clean WHERE tip_amount >= 0 GROUP BY pickup_hour ORDER BY pickup_hour
"""

TIP_PERCENT_BY_PAYMENT_TYPE_SQL = CLEAN_TRIPS_CTE + f"""
SELECT payment_type, count(*) AS trip_count, {_TIP_PERCENT}
FROM clean WHERE tip_amount >= 0 GROUP BY payment_type ORDER BY payment_type
"""

TIP_PERCENT_BY_PASSENGER_COUNT_SQL = CLEAN_TRIPS_CTE + f"""
SELECT passenger_count, count(*) AS trip_count, {_TIP_PERCENT}
FROM clean WHERE tip_amount >= 0 GROUP BY passenger_count ORDER BY passenger_count NULLS FIRST
"""

FARE_BY_WEEKDAY_HOUR_SQL = CLEAN_TRIPS_CTE + """
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_of_week, pickup_hour,
       count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM clean GROUP BY 1, 2 ORDER BY 1, 2
"""

FARE_BY_DATE_AND_HOUR_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_date, pickup_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM clean GROUP BY 1, 2 ORDER BY 1, 2
"""

AVG_SPEED_BY_HOUR_SQL = CLEAN_TRIPS_CTE + f"""
, kept AS (SELECT pickup_hour, trip_distance, {DURATION_SQL} AS m FROM clean)
SELECT pickup_hour, count(*) AS trip_count, avg(trip_distance / (m / 60.0)) AS avg_speed_mph
FROM kept WHERE m > 0 AND m < 240 GROUP BY pickup_hour ORDER BY pickup_hour
"""

FARE_PER_MINUTE_BY_HOUR_SQL = CLEAN_TRIPS_CTE + f"""
, kept AS (SELECT pickup_hour, fare_amount, {DURATION_SQL} AS m FROM clean)
SELECT pickup_hour, count(*) AS trip_count, avg(fare_amount / m) AS avg_fare_per_minute
FROM kept WHERE m > 0 AND m < 240 GROUP BY pickup_hour ORDER BY pickup_hour
"""

PASSENGER_COUNT_BY_HOUR_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_hour, count(*) AS trip_count, avg(passenger_count) AS avg_passengers
FROM clean WHERE passenger_count >= 1 GROUP BY pickup_hour ORDER BY pickup_hour
"""

MONTHLY_SUMMARY_SQL = CLEAN_TRIPS_CTE + """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trip_count,
       sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare
FROM clean GROUP BY 1 ORDER BY 1
"""

VENDOR_SUMMARY_SQL = CLEAN_TRIPS_CTE + """
SELECT vendor_id, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
       round(count(*) FILTER (WHERE store_and_fwd_flag = 'Y') * 100.0
             / nullif(count(store_and_fwd_flag), 0), 2) AS stored_percent
FROM clean GROUP BY vendor_id ORDER BY vendor_id
"""

PAYMENT_TYPE_DISTRIBUTION_SQL = CLEAN_TRIPS_CTE + """
SELECT payment_type, count(*) AS trip_count,
       round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS percent
FROM clean GROUP BY payment_type ORDER BY payment_type
"""

TRIPS_BY_HOUR_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_hour, count(*) AS trip_count FROM clean GROUP BY 1 ORDER BY 1
"""

HOURLY_SHARE_OF_TRIPS_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_hour, count(*) AS trip_count,
       round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS percent
FROM clean GROUP BY pickup_hour ORDER BY pickup_hour
"""

DAILY_TRIP_SUMMARY_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_date, count(*) AS trip_count, sum(total_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_trip_distance
FROM clean GROUP BY 1 ORDER BY 1
"""

DISTANCE_HISTOGRAM_SQL = CLEAN_TRIPS_CTE + """
SELECT CAST(CASE WHEN trip_distance >= 30 THEN 30 ELSE floor(trip_distance) END AS INTEGER) AS band_start,
       count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM clean GROUP BY 1 ORDER BY 1
"""

TOP_PICKUP_ZONES_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_zone, count(*) AS trip_count FROM clean WHERE pickup_zone IS NOT NULL
GROUP BY 1 ORDER BY trip_count DESC, pickup_zone LIMIT 10
"""

_GUARDED_CORR = (
    "CASE WHEN count(*) >= 2 AND stddev_samp(trip_distance) > 0 AND stddev_samp(fare_amount) > 0 "
    "THEN corr(trip_distance, fare_amount) END"
)

DISTANCE_FARE_CORRELATION_SQL = CLEAN_TRIPS_CTE + f"""
SELECT count(*) AS trip_count, {_GUARDED_CORR} AS correlation
FROM clean WHERE trip_distance IS NOT NULL AND fare_amount IS NOT NULL
"""

DISTANCE_FARE_CORRELATION_BY_HOUR_SQL = CLEAN_TRIPS_CTE + f"""
SELECT pickup_hour, count(*) AS trip_count, {_GUARDED_CORR} AS correlation
FROM clean GROUP BY pickup_hour ORDER BY pickup_hour
"""

FARE_DISTANCE_FIT_SQL = CLEAN_TRIPS_CTE + """
SELECT count(*) AS trip_count,
       CASE WHEN count(*) >= 2 AND var_samp(trip_distance) > 0 THEN regr_slope(fare_amount, trip_distance) END AS slope,
       CASE WHEN count(*) >= 2 AND var_samp(trip_distance) > 0 THEN regr_intercept(fare_amount, trip_distance) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_samp(trip_distance) > 0 AND var_samp(fare_amount) > 0
            THEN power(corr(trip_distance, fare_amount), 2) END AS r_squared
FROM clean
"""

DURATION_STATS_BY_HOUR_SQL = CLEAN_TRIPS_CTE + f"""
, kept AS (SELECT pickup_hour, {DURATION_SQL} AS m FROM clean)
SELECT pickup_hour, count(*) AS trip_count, min(m) AS min_minutes, avg(m) AS mean_minutes,
       quantile_disc(m, 0.5) AS median_minutes, max(m) AS max_minutes
FROM kept WHERE m > 0 AND m < 240 GROUP BY pickup_hour ORDER BY pickup_hour
"""

# The value at position ceil(q * n) of each hour's ascending fares, in integer arithmetic.
FARE_QUANTILES_BY_HOUR_SQL = CLEAN_TRIPS_CTE + """
, ranked AS (
  SELECT pickup_hour, fare_amount,
         row_number() OVER (PARTITION BY pickup_hour ORDER BY fare_amount) AS pos,
         count(*) OVER (PARTITION BY pickup_hour) AS n
  FROM clean
)
SELECT pickup_hour, max(n) AS trip_count,
       max(fare_amount) FILTER (WHERE pos = (n + 9) // 10) AS fare_p10,
       max(fare_amount) FILTER (WHERE pos = (n + 1) // 2) AS fare_p50,
       max(fare_amount) FILTER (WHERE pos = (9 * n + 9) // 10) AS fare_p90
FROM ranked GROUP BY pickup_hour ORDER BY pickup_hour
"""

# Exact distinct zones per date: the estimate must lie within 5% of these counts.
EXACT_DISTINCT_ZONES_PER_DAY_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_date, count(*) AS trip_count, count(DISTINCT pickup_zone) AS zone_count
FROM clean GROUP BY 1 ORDER BY 1
"""

TOP_ZONE_PAIRS_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_zone, dropoff_zone, count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM clean WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
GROUP BY 1, 2 ORDER BY trip_count DESC, pickup_zone, dropoff_zone LIMIT 20
"""

ZONE_HOUR_DEMAND_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_zone, pickup_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM clean WHERE pickup_zone IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

HOURLY_OCCUPANCY_BY_ZONE_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_zone, pickup_hour, count(*) AS trip_count,
       avg(passenger_count) FILTER (WHERE passenger_count >= 1) AS avg_passengers,
       round(100.0 * count(*) FILTER (WHERE passenger_count IS NULL) / count(*), 2) AS missing_percent
FROM clean WHERE pickup_zone IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

REVENUE_PER_MILE_BY_ZONE_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_zone, count(*) AS trip_count, round(avg(total_amount / trip_distance), 2) AS avg_revenue_per_mile
FROM clean WHERE pickup_zone IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DAILY_TRIPS_ROLLING_7D_SQL = CLEAN_TRIPS_CTE + """
, daily AS (SELECT pickup_date, count(*) AS trip_count FROM clean GROUP BY 1)
SELECT pickup_date, trip_count,
       sum(trip_count) OVER (ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
         ::BIGINT AS trips_7d
FROM daily ORDER BY pickup_date
"""

DURATION_ANOMALIES_BY_DATE_SQL = CLEAN_TRIPS_CTE + f"""
, d AS (SELECT pickup_date, tpep_dropoff_datetime, {DURATION_SQL} AS m FROM clean)
SELECT pickup_date, count(*) AS trip_count,
       count(*) FILTER (WHERE m < 0) AS negative_count,
       count(*) FILTER (WHERE m = 0) AS zero_count,
       count(*) FILTER (WHERE m >= 240) AS long_count,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS missing_dropoff_count
FROM d GROUP BY 1 ORDER BY 1
"""

VENDOR_DURATION_FAULTS_SQL = CLEAN_TRIPS_CTE + f"""
, d AS (SELECT vendor_id, pickup_hour, tpep_dropoff_datetime, {DURATION_SQL} AS m FROM clean)
SELECT vendor_id, pickup_hour, count(*) AS trip_count,
       count(*) FILTER (WHERE m <= 0) AS nonpositive_count,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS missing_dropoff_count,
       avg(m) FILTER (WHERE m > 0 AND m < 240) AS mean_minutes
FROM d GROUP BY 1, 2 ORDER BY 1, 2
"""

DISTINCT_PICKUP_DATES_SQL = CLEAN_TRIPS_CTE + """
SELECT DISTINCT pickup_date FROM clean ORDER BY 1
"""

FIRST_K_DATES_SQL = CLEAN_TRIPS_CTE + """
SELECT DISTINCT pickup_date FROM clean ORDER BY 1 LIMIT 20
"""
