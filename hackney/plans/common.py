"""Pieces shared by the job modules: the clean-trip input and its SQL definition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney import schema as S
from hackney.operators.cleaning import clean_trips
from hackney.sources.tables import trip_records


def clean_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips straight from the raw records; the rule is pushed into the scan."""
    return clean_trips(trip_records(spark, tables_dir))


def single_trips(clean: DataFrame, *columns: str) -> DataFrame:
    """One row per trip id with the given columns; resent copies are equal, so any of them will do."""
    return clean.select(S.TRIP_ID, *columns).dropDuplicates([S.TRIP_ID])


# Clean trips in standard SQL, as a WITH clause over a ``trip_records`` table.
CLEAN_TRIPS_CTE = """
WITH clean AS (
  SELECT *,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance > 0 AND fare_amount > 0
)
"""

# Whole-second trip duration in minutes, in SQL over the ``clean`` rows.
DURATION_SQL = (
    "date_diff('second', date_trunc('second', tpep_pickup_datetime), "
    "date_trunc('second', tpep_dropoff_datetime)) / 60.0"
)

# Clean trips with one row per trip id, to follow ``CLEAN_TRIPS_CTE``.
SINGLE_TRIPS_CTE = CLEAN_TRIPS_CTE + """
, single AS (SELECT DISTINCT ON (trip_id) * FROM clean)
"""
