"""Summaries, zone reports and record checks on a few made-up rows, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from hackney import schema as S
from hackney.operators.cleaning import clean_trips
from hackney.plans import quality as Q
from hackney.plans import text_feed as TX
from hackney.plans import trip_reports as TR
from hackney.plans import zone_reports as Z

FIELDS = (
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count int, trip_distance double, "
    "fare_amount double, tip_amount double, total_amount double, pickup_zone int, dropoff_zone int, vendor_id int, "
    "payment_type int, store_and_fwd_flag string, tolls_amount double"
)
MON, SUN, TUE = dt.date(2016, 2, 1), dt.date(2016, 2, 7), dt.date(2016, 3, 8)


def _at(day, hour, minute=0):
    return dt.datetime(day.year, day.month, day.day, hour, minute)


TRIPS = [
    (_at(MON, 8), _at(MON, 8, 30), 1, 10.0, 30.0, 6.0, 40.0, 1, 2, 1, 1, "N", 4.0),
    (_at(MON, 8, 15), _at(MON, 8, 25), 3, 2.0, 10.0, 1.0, 12.0, 1, 2, 1, 1, "Y", 0.0),
    (_at(MON, 9), _at(MON, 9), None, 30.0, 50.0, None, 60.0, 2, 3, 2, 2, None, 6.0),  # no duration
    (_at(SUN, 8, 45), _at(SUN, 12, 45), 0, 0.5, 5.0, 0.0, 5.0, 1, None, 2, 2, "Y", 0.0),  # four hours
    (_at(TUE, 9, 30), _at(TUE, 9, 10), 2, 45.5, 100.0, 25.0, 130.0, 9, 1, 2, 1, "Y", 12.0),  # ends before it starts
    (_at(TUE, 9, 30), None, 1, 1.0, 8.0, -1.0, None, None, 3, 1, 3, None, 0.0),
]
ZONES = [(1, "East", "Field", "Airport"), (2, "West", "Mill", "Core Zone"), (3, None, None, "Core Zone")]


@pytest.fixture(scope="module")
def trips(spark):
    clean = clean_trips(spark.createDataFrame(TRIPS, FIELDS)).cache()
    yield clean
    clean.unpersist()


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame(ZONES, "zone_id int, borough string, zone_name string, service_zone string")


def rows(df):
    return [tuple(r) for r in df.collect()]


BY_HAND = {
    TR.tip_percent_by_hour: [(8, 3, 10.0), (9, 1, 25.0)],
    TR.tip_percent_by_payment_type: [(1, 3, 18.33), (2, 1, 0.0)],
    TR.tip_percent_by_passenger_count: [(0, 1, 0.0), (1, 1, 20.0), (2, 1, 25.0), (3, 1, 10.0)],
    TR.fare_by_weekday_hour: [(1, 8, 2, 20.0), (1, 9, 1, 50.0), (2, 9, 2, 54.0), (7, 8, 1, 5.0)],
    TR.fare_by_date_and_hour: [(MON, 8, 2, 20.0), (MON, 9, 1, 50.0), (SUN, 8, 1, 5.0), (TUE, 9, 2, 54.0)],
    TR.avg_speed_by_hour: [(8, 2, 16.0)],  # 20 and 12 miles an hour; together 12 miles in 40 minutes would be 18
    TR.fare_per_minute_by_hour: [(8, 2, 1.0)],
    TR.passenger_count_by_hour: [(8, 2, 2.0), (9, 2, 1.5)],
    TR.monthly_summary: [("2016-02", 4, 117.0, 23.75), ("2016-03", 2, 130.0, 54.0)],
    TR.vendor_summary: [(1, 3, 16.0, 50.0), (2, 3, 155 / 3, 100.0)],  # records without a flag do not count in the percent
    TR.payment_type_distribution: [(1, 3, 50.0), (2, 2, 33.33), (3, 1, 16.67)],
    TR.trips_by_hour: [(8, 3), (9, 3)],
    TR.hourly_share_of_trips: [(8, 3, 50.0), (9, 3, 50.0)],
    TR.daily_trip_summary: [(MON, 3, 112.0, 30.0, 14.0), (SUN, 1, 5.0, 5.0, 0.5), (TUE, 2, 130.0, 54.0, 23.25)],
    TR.distance_histogram: [(0, 1, 5.0), (1, 1, 8.0), (2, 1, 10.0), (10, 1, 30.0), (30, 2, 75.0)],
    TR.duration_stats_by_hour: [(8, 2, 10.0, 20.0, 10.0, 30.0)],
    TR.fare_quantiles_by_hour: [(8, 3, 5.0, 10.0, 30.0), (9, 3, 8.0, 50.0, 100.0)],
    TR.top_zone_pairs: [(1, 2, 2, 20.0), (2, 3, 1, 50.0), (9, 1, 1, 100.0)],
    TR.zone_hour_demand: [(1, 8, 3, 15.0), (2, 9, 1, 50.0), (9, 9, 1, 100.0)],
    TR.revenue_per_mile_by_zone: [(1, 3, 6.67), (2, 1, 2.0), (9, 1, 2.86)],
    TR.daily_trips_rolling_7d: [(MON, 3, 3), (SUN, 1, 4), (TUE, 2, 2)],
    TR.duration_anomalies_by_date: [(MON, 3, 0, 1, 0, 0), (SUN, 1, 0, 0, 1, 0), (TUE, 2, 1, 0, 0, 1)],
    TR.vendor_duration_faults: [(1, 8, 2, 0, 0, 20.0), (1, 9, 1, 0, 1, None), (2, 8, 1, 0, 0, None), (2, 9, 2, 2, 0, None)],
    TR.first_k_dates: [(MON,), (SUN,), (TUE,)],
}


@pytest.mark.parametrize("report", BY_HAND, ids=lambda report: report.__name__)
def test_summary(trips, report):
    got = rows(report(trips))
    assert len(got) == len(BY_HAND[report])
    for row, expected in zip(got, BY_HAND[report]):
        assert row == tuple(pytest.approx(v) if isinstance(v, float) else v for v in expected)


NAMED_BY_HAND = {
    Z.borough_pair_flows: [(None, None, 1, 8.0), (None, "East", 1, 100.0), ("East", None, 1, 5.0), ("East", "West", 2, 20.0), ("West", None, 1, 50.0)],
    Z.borough_revenue: [(None, 2, 130.0, 54.0), ("East", 3, 57.0, 15.0), ("West", 1, 60.0, 50.0)],
    Z.top_pickup_zones_named: [(1, 3, "East", "Field"), (2, 1, "West", "Mill"), (9, 1, None, None)],
    Z.unmatched_zone_trips: [("dropoff", None, 1), ("pickup", None, 1), ("pickup", 9, 1)],
    Z.airport_trip_summary: [(MON, 2, 2, 0, 20.0, 2.0), (SUN, 1, 1, 0, 5.0, 0.0), (TUE, 1, 0, 1, 100.0, 12.0)],
    Z.tip_percent_by_borough_pair: [(None, "East", 1, 25.0), ("East", "West", 2, 15.0)],
}


@pytest.mark.parametrize("report", NAMED_BY_HAND, ids=lambda report: report.__name__)
def test_zone_report(trips, zones, report):
    assert rows(report(trips, zones)) == NAMED_BY_HAND[report]


def test_zone_shares_are_of_their_own_district(spark, trips):
    zones = spark.createDataFrame([(1, "East"), (2, "East"), (9, "West")], "zone_id int, borough string")
    expected = [("East", 1, 3, 57.0, 48.72), ("East", 2, 1, 60.0, 51.28), ("West", 9, 1, 130.0, 100.0)]
    assert rows(Z.zone_revenue_share_by_borough(trips, zones)) == expected


def test_correlation_by_hour_follows_each_hours_line(spark):
    points = [(8, 1.0, 5.0), (8, 2.0, 7.0), (8, 4.0, 11.0), (9, 1.0, 9.0), (9, 2.0, 8.0), (10, 3.0, 3.0)]
    got = rows(TR.distance_fare_correlation_by_hour(spark.createDataFrame(points, "pickup_hour int, trip_distance double, fare_amount double")))
    assert got == [(8, 3, pytest.approx(1.0)), (9, 2, pytest.approx(-1.0)), (10, 1, None)]


def test_null_profile_counts_nulls_only(spark):
    raw = spark.createDataFrame([(1, None, ""), (None, None, "x"), (3, float("nan"), None)], "a int, b double, c string")
    assert rows(Q.null_profile(raw)) == [("a", 1, 3), ("b", 2, 3), ("c", 1, 3)]


def test_late_records_are_measured_from_the_first_of_the_files_month(spark):
    days = [dt.date(2016, 1, 31), dt.date(2016, 1, 1), dt.date(2015, 12, 31), dt.date(2016, 2, 5), dt.date(2016, 3, 1)]
    raw = spark.createDataFrame([(_at(d, 23, 59), "trips_2016-02_000.csv") for d in days], "tpep_pickup_datetime timestamp_ntz, source_file string")
    assert rows(Q.late_record_lag(raw)) == [("trips_2016-02_000.csv", 3, 1, 2, 1, 32)]


def test_totals_may_miss_their_parts_by_rounding_only(spark):
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount"]
    raw = spark.createDataFrame(
        [
            (1, 10.0, 0.5, 0.5, 2.0, 0.0, 0.3, 13.3),
            (2, 10.0, 0.5, 0.5, 2.0, 0.0, 0.3, 13.31),
            (3, -10.0, 0.0, -0.5, 0.0, 0.0, -0.3, 10.8),
            (4, 10.0, 0.5, 0.5, None, 0.0, 0.3, 99.0),
        ],
        "trip_id long, " + ", ".join(f"{p} double" for p in parts),
    )
    got = {r.trip_id: r.difference for r in Q.total_amount_mismatches(raw).collect()}
    assert got == {2: pytest.approx(0.01), 3: pytest.approx(21.6)}


def test_unparsable_fields_are_told_from_empty_ones(spark):
    times, numbers = S.TEXT_TIME_FIELDS, S.TEXT_INTEGER_FIELDS + S.TEXT_NUMBER_FIELDS
    good, bad = ["2016-02-29T08:00:00", "2016-02-29 08:00:00.123456"], ["2016-02-30 08:00:00", "01/15/2016 08:12:00 AM", "0000-01-01 00:00:00"]
    lines = [(t, n) for t, n in zip([*good, *bad, "", None], [" 2 ", "3", "abc", "1,5", "2-", "  ", None])]
    text = spark.createDataFrame([(t,) * len(times) + (n,) * len(numbers) for t, n in lines], ", ".join(f"{c} string" for c in times + numbers))
    assert rows(TX.text_parse_failures(text)) == [(c, 2, 3) for c in times + numbers]
