"""The cleaning rule for trip records and the filters the reports apply on top.

The rule keeps a trip when its pickup time is present and both its distance and
fare are above zero.  Predicates are plain comparisons on stored columns so that
Catalyst pushes them into the Parquet scan (row groups whose statistics cannot
match are skipped).  NaN compares above every number in Spark, so a NaN distance
or fare passes, as the rule intends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney import schema as S
from hackney.functions import trip_fields as TF

# Reasons a record fails cleaning, in the order they are checked.
MISSING_PICKUP = "missing_pickup"
BAD_DISTANCE = "bad_distance"
BAD_FARE = "bad_fare"


def clean_condition(
    pickup: str = S.PICKUP, distance: str = S.DISTANCE, fare: str = S.FARE
) -> Column:
    """Pickup present, distance > 0 and fare > 0; a NULL distance or fare fails."""
    return F.col(pickup).isNotNull() & (F.col(distance) > 0) & (F.col(fare) > 0)


def failure_reason(
    pickup: str = S.PICKUP, distance: str = S.DISTANCE, fare: str = S.FARE
) -> Column:
    """First failed check of ``clean_condition``, or NULL for a clean record."""
    return (
        F.when(F.col(pickup).isNull(), F.lit(MISSING_PICKUP))
        .when(~F.coalesce(F.col(distance) > 0, F.lit(False)), F.lit(BAD_DISTANCE))
        .when(~F.coalesce(F.col(fare) > 0, F.lit(False)), F.lit(BAD_FARE))
    )


def with_pickup_parts(df: DataFrame, ts: str = S.PICKUP) -> DataFrame:
    """Add ``pickup_date`` and ``pickup_hour`` from the pickup time."""
    return df.withColumns({S.PICKUP_DATE: TF.pickup_date(ts), S.PICKUP_HOUR: TF.pickup_hour(ts)})


def clean_trips(raw: DataFrame) -> DataFrame:
    """Keep valid trips and add their pickup date and hour.

    Every input column passes through unchanged, repeated records stay repeated
    and nothing else is filtered.  Cleaning a clean table returns it unchanged.
    """
    return with_pickup_parts(raw.where(clean_condition()))


def quarantine(raw: DataFrame) -> DataFrame:
    """The records cleaning drops, each with the first reason it fails.

    Together with ``clean_trips`` this partitions the input: every record lands
    in exactly one of the two.
    """
    return raw.withColumn("reason", failure_reason()).where(F.col("reason").isNotNull())


def with_tip(df: DataFrame) -> DataFrame:
    """Trips whose tip is recorded and not negative; zero tips (cash) count."""
    return df.where(F.col(S.TIP) >= 0)


def occupied(df: DataFrame, minimum: int = 1) -> DataFrame:
    """Trips with at least ``minimum`` passengers; NULL counts are left out."""
    return df.where(F.col(S.PASSENGERS) >= minimum)


def positive_distance(df: DataFrame) -> DataFrame:
    """Trips with distance above zero (guards per-mile ratios)."""
    return df.where(F.col(S.DISTANCE) > 0)


def with_duration(df: DataFrame, name: str = "duration_minutes") -> DataFrame:
    """Add the trip duration in minutes from whole-second ends."""
    return df.withColumn(name, TF.duration_minutes())


def duration_between(df: DataFrame, lo: float = 0.0, hi: float = 240.0, name: str = "duration_minutes") -> DataFrame:
    """Trips whose duration lies strictly between ``lo`` and ``hi`` minutes (both ends open)."""
    if name not in df.columns:
        df = with_duration(df, name)
    return df.where((F.col(name) > lo) & (F.col(name) < hi))
