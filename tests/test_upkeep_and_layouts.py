"""Upkeep of the stored table with stops midway, files of changed layouts, and bursts of resent records.

All trips, lines and arrivals in this file are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hackney import schema as S
from hackney.plans import clean_table, table_upkeep, text_feed
from hackney.streaming import jobs

DAY = dt.datetime(2016, 2, 1)


def _raw(spark, rows):
    """Raw records from (id, day, source file[, fare])."""
    def record(i, day, file, fare=5.0):
        values = {S.TRIP_ID: i, S.PICKUP: DAY + dt.timedelta(day), S.DISTANCE: 1.0, S.FARE: fare, S.SOURCE_FILE: file}
        return tuple(values.get(name) for name in S.TRIP_COLUMNS)

    return spark.createDataFrame([record(*row) for row in rows], S.TRIP_SCHEMA)


def _files(table):
    """Every data file of the table with the time of its last change."""
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{table}/*/*.parquet")}


def _trips(df):
    return Counter((r.trip_id, (r.pickup_date - DAY.date()).days, r.source_file, r.fare_amount) for r in df.collect())


@pytest.fixture
def stop(monkeypatch):
    """Makes the next call of a function of the upkeep module fail, as a lost driver would."""
    def arm(name):
        def fail(*args, **kwargs):
            monkeypatch.undo()
            raise KeyboardInterrupt(name)

        monkeypatch.setattr(table_upkeep, name, fail)

    return arm


def test_compacting_fills_files_and_leaves_tidy_dates_alone(spark, scratch, stop):
    table, journal = f"{scratch}/trips", f"{scratch}/journal"
    loads = [[(100 * load + i, 0, "a") for i in range(7)] + [(1000 + load, 1, "a")] * 2 for load in range(5)]
    loads[0] += [(5000 + i, 2, "b") for i in range(10)]
    for load in loads:
        clean = clean_table.clean_trips(_raw(spark, load)).coalesce(1)
        clean.write.mode("append").partitionBy(S.PICKUP_DATE).parquet(table)
    before, files = _trips(clean_table.read_clean_table(spark, table)), _files(table)

    for step in ("_note_pending", "write_full_files"):  # before and after the dates are noted as pending
        stop(step)
        with pytest.raises(KeyboardInterrupt):
            table_upkeep.compact_clean_table(spark, table, journal, file_rows=10)
        assert _trips(clean_table.read_clean_table(spark, table)) == before
    got = table_upkeep.compact_clean_table(spark, table, journal, file_rows=10)
    assert sorted((r.pickup_date.day, r.row_count, r.file_count) for r in got.collect()) == [(1, 35, 4), (2, 10, 1), (3, 10, 1)]
    sizes = table_upkeep.rows_by_file(clean_table.read_clean_table(spark, table)).collect()
    assert max(r.rows for r in sizes) == 10
    assert _trips(clean_table.read_clean_table(spark, table)) == before

    after = _files(table)
    assert {f for f in files if "2016-02-03" in f} == {f for f in after if "2016-02-03" in f}
    table_upkeep.compact_clean_table(spark, table, journal, file_rows=10)
    assert _files(table) == after


def test_a_half_replaced_table_is_put_right_by_the_next_run(spark, scratch, stop):
    table, journal = f"{scratch}/trips", f"{scratch}/journal"
    raw = _raw(spark, [(1, 0, "a"), (2, 0, "b"), (2, 0, "b"), (3, 1, "b"), (4, 2, "a"), (5, 3, "b"), (6, 0, None)])
    clean_table.store_clean_trips(raw, table)
    untouched = {f: t for f, t in _files(table).items() if "2016-02-03" in f}
    new = _raw(spark, [(2, 0, "b", 7.0), (3, 4, "b"), (3, 4, "b"), (9, 1, "a"), (5, 3, "b", -1.0)])  # 9 is of another file
    want = Counter({(1, 0, "a", 5.0): 1, (6, 0, None, 5.0): 1, (2, 0, "b", 7.0): 1, (3, 4, "b", 5.0): 2, (4, 2, "a", 5.0): 1})

    stop("write_full_files")
    with pytest.raises(KeyboardInterrupt):
        table_upkeep.replace_files(new, ["b"], table, journal)
    # as if the stop had come while a date's folder was being exchanged
    spark.createDataFrame([], clean_table.read_clean_table(spark, table).drop(S.PICKUP_DATE).schema).write.mode("overwrite").parquet(f"{table}/pickup_date=2016-02-01")
    for _ in range(2):
        assert _trips(table_upkeep.replace_files(new, ["b"], table, journal)) == want
    assert {f: t for f, t in _files(table).items() if "2016-02-03" in f} == untouched

    gone = table_upkeep.replace_files(new.where("false"), ["b"], table, journal)
    assert _trips(gone) == Counter({key: n for key, n in want.items() if key[2] != "b"})


def _write(folder, name, text):
    os.makedirs(f"{folder}/source_file={name}")
    with open(f"{folder}/source_file={name}/part.csv", "w") as out:
        out.write(text)


def test_values_land_under_their_own_column(spark, scratch):
    _write(f"{scratch}/in", "a b.csv", "id,fare,flag\n1, 2.50 ,\n1, 2.50 ,\n2\n")
    _write(f"{scratch}/in", "b.csv", ' FLAG ,"Id"\nY,3\n')
    _write(f"{scratch}/in", "c.csv", "flag,fee,id\nN,9,4\n")
    _write(f"{scratch}/in", "d.csv", "flag,fee,id\n")
    _write(f"{scratch}/in", "e.csv", "")
    for _ in range(2):
        got = text_feed.ingest_changed_layouts(spark, f"{scratch}/in", f"{scratch}/out", ["id", "fare", "flag", "fee"])
    assert got.columns == ["source_file", "id", "fare", "flag", "fee"]
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("a b.csv", "1", " 2.50 ", None, None),
        ("a b.csv", "1", " 2.50 ", None, None),
        ("a b.csv", "2", None, None, None),
        ("b.csv", "3", None, "Y", None),
        ("c.csv", "4", None, "N", "9"),
    ]
    with pytest.raises(ValueError, match="fee"):
        text_feed.ingest_changed_layouts(spark, f"{scratch}/in", f"{scratch}/out", ["id", "fare", "flag"])
    _write(f"{scratch}/in", "f.csv", "id,ID \n1,2\n")
    with pytest.raises(ValueError, match="twice"):
        text_feed.ingest_changed_layouts(spark, f"{scratch}/in", f"{scratch}/out", ["id", "fare", "flag", "fee"])


def test_late_copies_lengthen_and_join_bursts(spark, scratch):
    def arrive(rows):
        copies = [(i, 1, "f", None if minutes is None else DAY + dt.timedelta(minutes=minutes)) for i, minutes in rows]
        spark.createDataFrame(copies, S.ARRIVAL_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        jobs.stream_resend_bursts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        found = spark.read.parquet(f"{scratch}/out").collect()
        return sorted((r.trip_id, *((t - DAY).total_seconds() / 60 for t in (r.burst_start, r.burst_end)), r.copy_count) for r in found)

    second = 1 / 60
    assert arrive([(1, 0), (1, 30), (1, 60), (1, 120), (1, 150), (2, 5), (2, 5), (2, 5), (3, 0), (3, 30), (3, 60 + second), (2, None)]) == [
        (1, 0, 60, 3), (2, 5, 5, 3),
    ]
    assert arrive([(1, 90), (3, 31), (2, 1000)]) == [(1, 0, 150, 6), (2, 5, 5, 3), (3, 0, pytest.approx(60 + second), 4)]
