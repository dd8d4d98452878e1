"""Results stay exact when one key holds a third of all rows.

The records are made up for the test: a third are copies of one resent trip,
and a third of the clean trips start in one zone.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from collections import Counter

from pyspark.sql import functions as F

from hackney.operators.cleaning import clean_trips
from hackney.plans import quality as Q
from hackney.plans import trip_reports as TR

SCHEMA = (
    "trip_id bigint, tpep_pickup_datetime timestamp_ntz, trip_distance double, fare_amount double, "
    "pickup_zone int, dropoff_zone int, source_file string"
)


def _rows(n: int = 3000):
    rows = []
    for i in range(n):
        if i % 3 == 0:
            # the hot resent record: identical copies
            rows.append((7, dt.datetime(2016, 1, 5, 8), 2.0, 9.5, 119, 119, "trips_2016-01_000.csv"))
        else:
            zone = 119 if i % 3 == 1 else 1 + i % 50
            rows.append((1000 + i, dt.datetime(2016, 1, 1 + i % 28, i % 24), 1.0 + i % 7, 5.0 + i % 11, zone, 1 + i % 9,
                         f"trips_2016-0{1 + i % 3}_000.csv"))
    return rows


def test_dedup_and_duplicate_ids_with_one_id_holding_a_third(spark):
    rows = _rows()
    raw = spark.createDataFrame(rows, SCHEMA).repartition(16)
    dups = {r.trip_id: r.copies for r in Q.duplicate_trip_ids(raw).collect()}
    assert dups == {7: 1000}
    unique = Q.deduplicate_trips(raw)
    assert Counter(map(tuple, unique.collect())) == Counter(set(rows))


def test_zone_reports_with_one_zone_holding_a_third(spark):
    rows = _rows()
    clean = clean_trips(spark.createDataFrame(rows, SCHEMA).repartition(16))
    want = Counter((r[4], r[1].hour) for r in rows)
    got = {(r.pickup_zone, r.pickup_hour): r.trip_count for r in TR.zone_hour_demand(clean).collect()}
    assert got == dict(want)
    top = TR.top_pickup_zones(clean, k=1).collect()
    assert [(r.pickup_zone, r.trip_count) for r in top] == [(119, sum(1 for r in rows if r[4] == 119))]


def test_hot_key_aggregates_are_combined_map_side(spark):
    clean = clean_trips(spark.createDataFrame(_rows(), SCHEMA))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        clean.groupBy("pickup_zone").agg(F.count(F.lit(1))).explain()
    assert "partial_count" in out.getvalue()
