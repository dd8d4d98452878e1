"""Streaming jobs: after stops and restarts they give the batch answers, with nothing lost or doubled."""

from __future__ import annotations

import glob
import os
import shutil
from collections import Counter

import pytest

from hackney import schema as S
from hackney.plans import quality as Q
from hackney.plans import trip_reports as TR
from hackney.plans.common import clean_trip_records
from hackney.sources.files import read_parquet
from hackney.sources.tables import trip_records
from hackney.streaming import jobs as SJ


@pytest.fixture(scope="module")
def arrivals(spark, tables_root, tmp_path_factory):
    """The odd trip records split into six files, to be released into a watched folder."""
    staged = str(tmp_path_factory.mktemp("staged"))
    trip_records(spark, f"{tables_root}/odd").repartition(6).write.mode("overwrite").parquet(staged)
    return sorted(glob.glob(f"{staged}/part-*.parquet"))


def _release(files, watched):
    os.makedirs(watched, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(watched, os.path.basename(f)))


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _two_waves(arrivals, root, start):
    watched = f"{root}/watched"
    _release(arrivals[:2], watched)
    start(watched).awaitTermination()
    start(watched).awaitTermination()
    _release(arrivals[2:], watched)
    start(watched).awaitTermination()


def test_stream_clean_trips_equals_batch_cleaning(spark, tables_root, arrivals, scratch):
    _two_waves(arrivals, scratch, lambda w: SJ.stream_clean_trips(spark, w, f"{scratch}/out", f"{scratch}/cp", files_per_batch=1))
    got = read_parquet(spark, f"{scratch}/out").select(*S.CLEAN_COLUMNS)
    assert _rows(got) == _rows(clean_trip_records(spark, f"{tables_root}/odd").select(*S.CLEAN_COLUMNS))


def test_stream_dedup_equals_batch_dedup(spark, tables_root, arrivals, scratch):
    _two_waves(arrivals, scratch, lambda w: SJ.stream_dedup_trips(spark, w, f"{scratch}/out", f"{scratch}/cp"))
    got = read_parquet(spark, f"{scratch}/out").select(*S.TRIP_COLUMNS)
    want = Q.deduplicate_trips(trip_records(spark, f"{tables_root}/odd"))
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize(
    "job,batch,key",
    [
        (SJ.stream_zone_counts, lambda c: TR.top_pickup_zones(c, k=1000), "pickup_zone"),
    ],
)
def test_running_aggregates_equal_batch_reports(spark, tables_root, arrivals, scratch, job, batch, key):
    _two_waves(arrivals, scratch, lambda w: job(spark, w, f"{scratch}/out", f"{scratch}/cp", files_per_batch=2))
    got = {r[0]: tuple(r) for r in read_parquet(spark, f"{scratch}/out").collect()}
    want = {r[0]: tuple(r) for r in batch(clean_trip_records(spark, f"{tables_root}/odd")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k]) if isinstance(want[k][1], float) else got[k] == want[k]


def test_windows_count_every_clean_trip_once(spark, tables_root, arrivals, scratch):
    _two_waves(arrivals, scratch, lambda w: SJ.stream_trips_per_window(spark, w, f"{scratch}/out", f"{scratch}/cp"))
    out = read_parquet(spark, f"{scratch}/out")
    assert out.columns == ["window_start", "window_end", "trip_count", "total_fare"]
    rows = out.collect()
    clean = clean_trip_records(spark, f"{tables_root}/odd")
    assert sum(r.trip_count for r in rows) == clean.count()
    for r in rows:
        assert (r.window_end - r.window_start).total_seconds() == 900
        assert r.window_start.minute % 15 == 0 and r.window_start.second == 0


def test_stateful_start_leaves_the_session_setting_alone(spark, scratch, arrivals):
    before = spark.conf.get(SJ.STATE_STORE_CONF, None)
    _release(arrivals[:1], f"{scratch}/watched")
    SJ.stream_zone_counts(spark, f"{scratch}/watched", f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    assert spark.conf.get(SJ.STATE_STORE_CONF, None) == before


def test_windows_with_a_late_limit_are_final_and_counted_once(spark, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    # made-up trips: the second file arrives later and holds one record far behind the watermark
    first = [(1, dt.datetime(2016, 1, 1, 8, 1), 1.0, 5.0), (2, dt.datetime(2016, 1, 1, 8, 14), 2.0, 7.0),
             (3, dt.datetime(2016, 1, 1, 9, 20), 1.0, 6.0)]
    second = [(4, dt.datetime(2016, 1, 1, 12, 5), 3.0, 9.0), (5, dt.datetime(2016, 1, 1, 8, 10), 1.0, 4.0)]
    cols = ["trip_id", "tpep_pickup_datetime", "trip_distance", "fare_amount"]
    watched = f"{scratch}/watched"

    def land(rows):
        df = spark.createDataFrame(rows, "trip_id bigint, tpep_pickup_datetime timestamp_ntz, trip_distance double, fare_amount double")
        full = df.select(*[F.col(c) if c in cols else F.lit(None).cast(t).alias(c) for c, t in S.TRIP_FIELDS])
        full.coalesce(1).write.mode("append").parquet(watched)

    land(first)
    run = lambda: SJ.stream_trips_per_window(spark, watched, f"{scratch}/out", f"{scratch}/cp", late_limit="1 hour").awaitTermination()
    run()
    land(second)
    run()
    run()
    got = {(r.window_start.hour, r.window_start.minute): (r.trip_count, r.total_fare) for r in read_parquet(spark, f"{scratch}/out").collect()}
    # 08:00 and 09:15 are final once the 12:05 pickup moves the watermark past them; trip 5 came too late
    assert got[(8, 0)] == (2, 12.0)
    assert got[(9, 15)] == (1, 6.0)
    assert (12, 0) not in got
    out = read_parquet(spark, f"{scratch}/out")
    assert [f.dataType.simpleString() for f in out.schema.fields[:2]] == ["timestamp_ntz", "timestamp_ntz"]
