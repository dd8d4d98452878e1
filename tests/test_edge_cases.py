"""The reports on thirteen hand-built trips covering every filter boundary.

The rows are made up for the test.  Trips 8 to 13 must be dropped by cleaning
(zero distance, zero fare, negative fare, missing pickup, malformed pickup,
malformed distance); the rest probe midnight, leap day, exact hour ends, the
open ends of the duration range, NULL and negative tips and totals, and ties.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from hackney.plans import trip_reports as TR
from hackney.plans.text_feed import clean_trip_text

FIELDS = [
    "trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "fare_amount", "tip_amount", "total_amount", "pickup_zone",
]
LINES = [
    "1,2016-01-01 00:00:00,2016-01-01 00:10:00,1,2.0,10.0,2.0,12.0,1",
    "2,2016-01-01 00:59:59,2016-01-01 01:00:00,2,0.5,4.0,0.0,5.0,2",
    "3,2016-01-01 23:50:00,2016-01-02 00:10:00,1,4.0,20.0,-1.0,20.0,1",
    "4,2016-02-29 12:00:00,2016-02-29 16:00:00,0,10.0,40.0,10.0,50.0,2",
    "5,2016-02-29 12:30:00,2016-02-29 12:30:00,,1.0,5.0,,,3",
    "6,2016-02-29 23:00:00,2016-03-01 02:59:45,1,8.0,2.0,6.0,8.0,",
    "7,2016-03-01 08:00:00,2016-03-01 07:59:00,9,1.0,6.0,-2.0,-3.0,4",
    "8,2016-01-01 05:00:00,2016-01-01 05:05:00,1,0.0,5.0,1.0,6.0,1",
    "9,2016-01-01 05:00:00,2016-01-01 05:05:00,1,1.0,0.0,1.0,1.0,1",
    "10,2016-01-01 05:00:00,2016-01-01 05:05:00,1,1.0,-5.0,0.0,-5.0,1",
    "11,,2016-01-01 05:05:00,1,1.0,5.0,1.0,6.0,1",
    "12,not-a-time,2016-01-01 05:05:00,1,3.0,5.0,1.0,6.0,1",
    "13,2016-01-01 05:00:00,2016-01-01 05:05:00,1,abc,5.0,1.0,6.0,1",
]


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "no-ansi"])
def trips(spark, tmp_path_factory, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    folder = tmp_path_factory.mktemp("edge")
    (folder / "trips.csv").write_text(",".join(FIELDS) + "\n" + "\n".join(LINES) + "\n")
    text = spark.read.option("header", True).schema(", ".join(f"{c} string" for c in FIELDS)).csv(str(folder))
    clean = clean_trip_text(text).withColumn("pickup_zone", F.col("pickup_zone").cast("int")).cache()
    yield clean
    clean.unpersist()
    spark.conf.set("spark.sql.ansi.enabled", before)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_keeps_seven_trips_over_three_dates(trips):
    assert sorted(int(r[0]) for r in trips.select("trip_id").collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert trips.select("pickup_date").distinct().count() == 3


def test_top_zones_break_ties_by_smaller_zone(trips):
    assert rows(TR.top_pickup_zones(trips, k=3)) == [(1, 2), (2, 2), (3, 1)]


def test_correlation_over_all_clean_trips(trips):
    (n, r), = rows(TR.distance_fare_correlation(trips))
    assert n == 7
    assert r == pytest.approx(0.649449, abs=1e-6)


def test_correlation_is_null_for_a_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "trip_distance double, fare_amount double")
    assert rows(TR.distance_fare_correlation(df)) == [(3, None)]
    one = spark.createDataFrame([(1.0, 2.0)], "trip_distance double, fare_amount double")
    assert rows(TR.distance_fare_correlation(one)) == [(1, None)]


def test_fit_of_an_exact_line(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 7.0), (4.0, 11.0)], "trip_distance double, fare_amount double")
    (n, slope, intercept, r2), = rows(TR.fare_distance_fit(df))
    assert (n, slope, intercept, r2) == (3, pytest.approx(2.0), pytest.approx(3.0), pytest.approx(1.0))
