"""Operators checked against brute-force answers computed in plain Python on small built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hackney.operators import aggregates as A
from hackney.operators import cleaning as C
from hackney.plans import quality as Q
from hackney.plans import trip_reports as TR
from hackney.plans.clean_table import limit_rows


def test_any_rows_are_exactly_as_many_as_asked_for(spark):
    plain = spark.range(0, 1000, numPartitions=7).withColumn("v", F.col("id") % 13)
    for df in (plain, plain.repartition("id")):  # a scan, and a shuffle whose partitions adaptive execution merges
        for n in (0, 1, 142, 1000, 5000):
            out = limit_rows(df, n)
            got = {tuple(r) for r in out.collect()}
            assert len(got) == out.count() == min(n, 1000)
            assert got <= {tuple(r) for r in df.collect()}


def test_wanted_rows_are_not_gathered_in_one_task(spark):
    wanted = limit_rows(spark.range(0, 10_000, numPartitions=8).toDF("id"), 6000)
    sizes = [r["count"] for r in wanted.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 6000 and max(sizes) < 2000


def test_percent_midpoints_round_away_from_zero(spark):
    counts = spark.createDataFrame([(1, 29), (2, 771)], "passenger_count int, trip_count long")
    got = {r.passenger_count: r.percent for r in A.with_share_of_total(counts).collect()}
    assert got == {1: 3.63, 2: 96.38}


def test_occupancy_tells_missing_counts_from_zero(spark):
    rows = [(1, 8, None), (1, 8, 0), (1, 8, 2), (1, 8, 5), (1, 9, 0), (None, 8, 1)]
    trips = spark.createDataFrame(rows, "pickup_zone int, pickup_hour int, passenger_count int")
    assert [tuple(r) for r in TR.hourly_occupancy_by_zone(trips).collect()] == [(1, 8, 4, 3.5, 25.0), (1, 9, 1, None, 0.0)]


def test_constant_columns_have_no_correlation_or_line(spark):
    rows = [(7.7, 5.0 + i % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "x double, y double").repartition(3)
    got = df.agg(A.guarded_correlation("x", "y").alias("r"), A.guarded_correlation("y", "x").alias("q"), *A.least_squares("x", "y")).first()
    assert tuple(got) == (None,) * 5
    line = df.agg(*A.least_squares("y", "x")).first()
    assert abs(line.slope) < 1e-9 and abs(line.intercept - 7.7) < 1e-9 and line.r_squared is None


def test_trailing_day_totals_match_brute_force(spark):
    rnd = random.Random(7)
    days = sorted(rnd.sample(range(0, 60), 25)) + [400, 401]
    base = dt.date(2016, 1, 1)
    counts = {base + dt.timedelta(d): rnd.randint(1, 50) for d in days}
    daily = spark.createDataFrame(list(counts.items()), "pickup_date date, trip_count bigint")
    got = {r[0]: r[2] for r in A.trailing_day_totals(daily, "pickup_date", "trip_count").collect()}
    for day in counts:
        want = sum(c for d, c in counts.items() if 0 <= (day - d).days <= 6)
        assert got[day] == want


def test_share_of_total_rounds_each_share(spark):
    counts = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "k int, trip_count bigint")
    assert sorted(r[2] for r in A.with_share_of_total(counts).collect()) == [33.33, 33.33, 33.33]


def _trip_rows():
    """Made-up trips with repeated ids, NULLs and boundary values."""
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        pickup = None if i % 29 == 0 else dt.datetime(2016, 1, 1 + i % 20, i % 24, i % 60, i % 7)
        dist = None if i % 31 == 0 else [0.0, -1.0, 0.5, 2.0, 45.0][i % 5] + rnd.random()
        fare = [0.0, 5.0, -2.0, 12.5][i % 4] if i % 37 else None
        zone = None if i % 11 == 0 else [119, 119, 119, 7, 264, 265][i % 6]
        rows.append((i % 250, pickup, dist, fare, zone, f"trips_2016-{1 + i % 3:02d}_000.csv"))
    return rows


SCHEMA = "trip_id bigint, tpep_pickup_datetime timestamp_ntz, trip_distance double, fare_amount double, pickup_zone int, source_file string"


def test_clean_and_quarantine_split_the_input(spark):
    raw = spark.createDataFrame(_trip_rows(), SCHEMA)
    clean = C.clean_trips(raw).drop("pickup_date", "pickup_hour")
    quarantined = C.quarantine(raw)
    assert clean.count() + quarantined.count() == raw.count()
    assert Counter(map(tuple, clean.unionByName(quarantined.drop("reason")).collect())) == Counter(map(tuple, raw.collect()))
    for r in quarantined.collect():
        d = r.asDict()
        if d["tpep_pickup_datetime"] is None:
            assert d["reason"] == "missing_pickup"
        elif d["trip_distance"] is None or d["trip_distance"] <= 0:
            assert d["reason"] == "bad_distance"
        else:
            assert d["reason"] == "bad_fare"


def test_cleaning_is_idempotent(spark):
    clean = C.clean_trips(spark.createDataFrame(_trip_rows(), SCHEMA))
    again = C.clean_trips(clean.drop("pickup_date", "pickup_hour"))
    assert Counter(map(tuple, clean.collect())) == Counter(map(tuple, again.collect()))


def test_zone_counts_with_a_hot_zone_match_brute_force(spark):
    raw = spark.createDataFrame(_trip_rows(), SCHEMA)
    clean_rows = [r for r in _trip_rows() if r[1] is not None and r[2] is not None and r[2] > 0 and r[3] is not None and r[3] > 0]
    want = Counter(r[4] for r in clean_rows if r[4] is not None)
    ranked = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert [tuple(r) for r in TR.top_pickup_zones(C.clean_trips(raw), k=3).collect()] == ranked


def test_duplicate_ids_and_deduplication(spark):
    rows = [r for r in _trip_rows()]
    by_id = defaultdict(list)
    for r in rows:
        by_id[r[0]].append(r)
    # copies of a resent record are identical: keep the first row seen per id
    same = [by_id[r[0]][0] for r in rows]
    raw = spark.createDataFrame(same, SCHEMA)
    dups = {r[0]: r[1] for r in Q.duplicate_trip_ids(raw).collect()}
    assert dups == {k: len(v) for k, v in by_id.items() if len(v) > 1}
    unique = Q.deduplicate_trips(raw)
    assert unique.count() == len(by_id)
    assert Counter(map(tuple, Q.deduplicate_trips(unique).collect())) == Counter(map(tuple, unique.collect()))


def test_late_arrivals_sum_to_the_file_rows(spark):
    raw = spark.createDataFrame(_trip_rows(), SCHEMA)
    for r in Q.late_arrivals_by_file(raw).collect():
        assert r.on_time_rows + r.earlier_rows + r.later_rows + r.null_pickup_rows == r.row_count


def test_approx_distinct_counts_stay_within_five_percent(spark, tables_root):
    from trip_checks import sql_engine

    tables = f"{tables_root}/sf0.01"
    from hackney.plans.common import clean_trip_records
    from hackney.sources.tables import trip_records

    got = {r[0]: (r[1], r[2]) for r in TR.approx_distinct_zones_per_day(clean_trip_records(spark, tables)).collect()}
    exact = sql_engine(tables).execute(TR.EXACT_DISTINCT_ZONES_PER_DAY_SQL).fetchall()
    assert len(got) == len(exact)
    for day, trips, zones in exact:
        assert got[day][0] == trips
        assert abs(got[day][1] - zones) <= 0.05 * zones
    ids = Q.approx_distinct_trip_ids_by_file(trip_records(spark, tables)).collect()
    truth = dict(
        sql_engine(tables)
        .execute("SELECT source_file, count(DISTINCT trip_id) FROM trip_records GROUP BY 1")
        .fetchall()
    )
    for r in ids:
        assert abs(r.distinct_ids - truth[r.source_file]) <= 0.05 * truth[r.source_file]


def test_quantiles_lie_within_their_rank_bound(spark, tables_root):
    from hackney.plans.common import clean_trip_records

    clean = clean_trip_records(spark, f"{tables_root}/sf0.1")
    got = {r[0]: r for r in TR.fare_quantiles_by_hour(clean).collect()}
    fares = defaultdict(list)
    for h, f in clean.select("pickup_hour", "fare_amount").collect():
        fares[h].append(f)
    for h, values in fares.items():
        values.sort()
        n = len(values)
        for q, v in ((0.1, got[h].fare_p10), (0.5, got[h].fare_p50), (0.9, got[h].fare_p90)):
            target = -(-int(q * 10) * n // 10)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
