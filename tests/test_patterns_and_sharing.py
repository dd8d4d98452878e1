"""Cab reuse, hot spots, demand groups, publishable flows and samples, by plain recomputation.

All trips in this file are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hackney import schema as S
from hackney.operators.cleaning import clean_trips
from hackney.plans import fleet, sharing, zone_patterns
from hackney.plans.common import clean_trip_records

DAY = dt.datetime(2016, 1, 4)  # a Monday
TRIPS = "trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pickup_zone int, dropoff_zone int, fare_amount double"


def _clean(spark, rows):
    """Trips from (id, begin, end, from zone, to zone[, fare]), with times as seconds after midnight."""
    def at(seconds):
        return None if seconds is None else DAY + dt.timedelta(seconds=seconds)

    trips = [(i, at(b), at(e), p, d, *(rest or [5.0])) for i, b, e, p, d, *rest in rows]
    return clean_trips(spark.createDataFrame(trips, TRIPS).withColumn(S.DISTANCE, F.lit(1.0)).repartition(4))


def _most_pairs(pickups, emptied, wait):
    """Size of the largest matching of pickups to cabs emptied up to ``wait`` before, by augmenting paths."""
    cab_of = {}

    def serve(p, tried):
        for c, end in enumerate(emptied):
            if end <= pickups[p] <= end + wait and c not in tried:
                tried.add(c)
                if c not in cab_of or serve(cab_of[c], tried):
                    cab_of[c] = p
                    return True
        return False

    return sum(serve(p, set()) for p in range(len(pickups)))


@pytest.mark.parametrize("seed", range(4))
def test_reused_cabs_are_a_largest_matching_however_time_is_cut(spark, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(240):
        begin = draw.choice([draw.randint(0, 4000), draw.randint(0, 40) * 100, draw.randint(9000, 9900)])
        zones = (1, 1) if draw.random() < 0.6 else (draw.randint(1, 3), draw.randint(1, 3))
        rows.append((i, begin, begin + draw.choice([60, 300, 900, 2500]), *zones))
    want = []
    for zone in (1, 2, 3):
        pickups, emptied = [r[1] for r in rows if r[3] == zone], [r[2] for r in rows if r[4] == zone]
        want.append((zone, len(pickups), len(emptied), _most_pairs(pickups, emptied, 600)))
    assert want[0][3] > 50
    odd = [rows[0], (900, 5, 5, 1, 1), (901, 9, None, 1, 1), (902, 0, 14400, 1, 1), (903, 5, 9, None, 1)]
    for slice_seconds in (300, 700, 21600):
        got = fleet.emptied_cab_reuse_by_zone(_clean(spark, rows + odd), slice_seconds=slice_seconds)
        assert sorted(map(tuple, got.collect())) == want


def test_reuse_waits_exactly_ten_minutes_and_crosses_midnight(spark):
    rows = [(1, 86000, 86399, 1, 2), (2, 86999, 87100, 2, 3), (3, 87700, 88000, 3, 4), (4, 88601, 88700, 4, 5)]
    got = fleet.emptied_cab_reuse_by_zone(_clean(spark, rows))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 0, 0), (2, 1, 1, 1), (3, 1, 1, 1), (4, 1, 1, 0), (5, 0, 1, 0)]


def test_flows_publish_each_trip_once_and_no_small_group(spark):
    zones = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "zone_id int, borough string")
    groups = [(12, 60, 1, 3), (6, 3700, 1, 3), (5, 3800, 2, 3), (9, 7300, 1, 3), (1, 11000, 2, 3), (9, 90000, 1, 3), (10, 0, None, 9)]
    rows, number = [], 0
    for trips, second, start, end in groups:
        for fare in range(trips):
            number += 1
            rows.append((number, second + fare, second + 600, start, end, 1.0 + fare))
    got = sharing.publishable_trip_flows(_clean(spark, rows + rows[:30]), zones)
    hour = dt.timedelta(hours=1)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, 1, 3, "A", "B", DAY, 12, 6.5),
        (1, None, 9, None, None, DAY, 10, 5.5),
        (2, None, None, "A", "B", DAY + hour, 11, pytest.approx((21 + 15) / 11)),
        (3, None, None, "A", "B", DAY, 10, pytest.approx(4.6)),
    ], key=str)


def test_sample_is_exact_per_zone_and_depends_on_the_seed_alone(spark):
    sizes = {1: 5000, 2: 250, 3: 100, 4: 1, None: 101}
    rows = [(1000 * (zone or 9) * 7 + i, i, i + 60, zone, 1) for zone, n in sizes.items() for i in range(n)]
    trips = _clean(spark, rows + rows[:3000])
    drawn = sharing.stratified_trip_sample(trips, seed=3).collect()
    assert Counter(r.pickup_zone for r in drawn) == {zone: math.ceil(n / 100) for zone, n in sizes.items()}
    assert len({r.trip_id for r in drawn}) == len(drawn)
    weights = defaultdict(float)
    for r in drawn:
        weights[r.pickup_zone] += r.sample_weight
    assert weights == pytest.approx(sizes)
    again = sharing.stratified_trip_sample(trips.repartition(7).orderBy(F.desc(S.TRIP_ID)), seed=3)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, drawn), key=str)
    assert {r.trip_id for r in sharing.stratified_trip_sample(trips, seed=4).collect()} != {r.trip_id for r in drawn}
    assert sharing.stratified_trip_sample(trips.where("false")).count() == 0


def test_sample_gives_every_trip_the_same_chance(spark):
    trips = _clean(spark, [(i, i, i + 60, 1, 1) for i in range(20_000)])
    drawn = [r.trip_id for r in sharing.stratified_trip_sample(trips, one_in=4).collect()]
    assert len(drawn) == 5000
    # 1,250 expected from every quarter of the ids, with a standard deviation of 27
    assert all(abs(n - 1250) < 130 for n in Counter(i // 5000 for i in drawn).values())
    assert all(abs(n - 1250) < 130 for n in Counter(i % 4 for i in drawn).values())


def test_hot_spots_by_hand(spark):
    # zones 1 and 2 are 0.35 miles apart, zone 3 far away, zone 4 has no position
    points = spark.createDataFrame([(1, 0.0, 179.9975), (2, 0.0, -179.9975), (3, 50.0, 0.0), (4, None, 0.0)], "zone_id long, latitude double, longitude double")
    day = 86400
    rows = [(i, i, i + 9, 1, 1) for i in range(6)] + [(10, day, day + 9, 2, 1), (11, 3 * day, 3 * day + 1, 3, 1), (12, 9 * day, 9 * day + 1, 3, 1), (13, 0, 5, 4, 1), (14, 0, 5, None, 1)]
    got = zone_patterns.pickup_hot_spots(_clean(spark, rows + rows[:3]), points, DAY.date(), DAY.date() + dt.timedelta(3))
    counts = {(1, 0): 6, (2, 1): 1, (3, 3): 1}
    cells = [(zone, date) for zone in (1, 2, 3) for date in range(4)]
    values = [counts.get(cell, 0) for cell in cells]
    want = []
    for zone, date in cells:
        near = [counts.get((z, d), 0) for z, d in cells if (z == zone or {z, zone} == {1, 2}) and abs(d - date) <= 1]
        n, m = len(cells), len(near)
        chance = np.std(values) * math.sqrt((n * m - m * m) / (n - 1))
        want.append((zone, DAY.date() + dt.timedelta(date), counts.get((zone, date), 0), sum(near), pytest.approx((sum(near) - np.mean(values) * m) / chance)))
    assert sorted(map(tuple, got.collect())) == want

    one = zone_patterns.pickup_hot_spots(_clean(spark, rows), points.where("zone_id = 3"), DAY.date(), DAY.date())
    assert [tuple(r) for r in one.collect()] == [(3, DAY.date(), 0, 0, None)]


def test_demand_groups_are_settled_and_near_the_best(spark, tables_root):
    clean = clean_trip_records(spark, f"{tables_root}/sf0.01")
    profiles = {r.pickup_zone: (r.trip_count, np.array(r.profile)) for r in zone_patterns.weekly_profiles(clean).collect()}
    got = zone_patterns.zone_demand_groups(clean).collect()
    assert {r.pickup_zone: r.trip_count for r in got} == {zone: trips for zone, (trips, _) in profiles.items()}
    members = defaultdict(list)
    for r in got:
        members[r.group_id].append(profiles[r.pickup_zone])
    assert sorted(members) == [0, 1, 2, 3, 4]
    centres = {g: np.average([p for _, p in m], axis=0, weights=[t for t, _ in m]) for g, m in members.items()}
    for r in got:
        distances = {g: np.linalg.norm(profiles[r.pickup_zone][1] - c) for g, c in centres.items()}
        assert r.profile_distance == pytest.approx(distances[r.group_id], abs=1e-9)
        assert r.profile_distance <= min(distances.values()) + 1e-6

    x, w = np.array([p for _, p in profiles.values()]), np.array([t for t, _ in profiles.values()], float)
    draw, best = np.random.default_rng(1), math.inf
    for _ in range(200):
        c = x[draw.choice(len(x), 5, replace=False, p=w / w.sum())]
        for _ in range(60):
            nearest = ((x[:, None] - c) ** 2).sum(2).argmin(1)
            c = np.array([np.average(x[nearest == g], axis=0, weights=w[nearest == g]) if (nearest == g).any() else c[g] for g in range(5)])
        best = min(best, (w * ((x - c[nearest]) ** 2).sum(1)).sum())
    assert sum(r.trip_count * r.profile_distance**2 for r in got) <= 1.03 * best


def test_demand_groups_of_few_profiles(spark):
    rows = [(i, 3600 * (i % 3), 3600 * (i % 3) + 60, i % 6, 1) for i in range(60)]
    got = zone_patterns.zone_demand_groups(_clean(spark, rows), starts=2).collect()
    assert len({r.group_id for r in got}) == 3 and all(r.profile_distance < 1e-9 for r in got)
    assert zone_patterns.zone_demand_groups(_clean(spark, rows).where("false")).count() == 0
