"""The nightly chain over a small CSV folder, and the fare model's held-out accuracy."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from test_trip_copies import first_reduction

from hackney import schema as S
from hackney.plans import fare_model as FM
from hackney.plans.common import clean_trip_records

HEADER = ",".join(S.TEXT_FIELDS)
# Made-up CSV lines: three good trips, a padded number, a decimal comma, an impossible date,
# a NaN distance, a short line and an exact repeat.
JAN = [
    "1,1,2016-01-04 08:00:00,2016-01-04 08:10:00,1,2.0,1,N,119,7,1,10.0,0.5,0.5,2.0,0.0,0.3,13.3",
    "2,2,2016-01-04 08:30:00,2016-01-04 08:31:00,2,  0.5 ,1,n,7,119,2,4.0,0.5,0.5,0.0,0.0,0.3,5.3",
    "3,1,2016-01-05T23:59:59.25,2016-01-06 00:20:00,1,5.0,1,Ｙ,264,265,1,20.0,0.5,0.5,4.0,0.0,0.3,25.3",
    "4,2,2016-02-30 01:00:00,2016-02-30 01:10:00,1,1.0,1,N,1,2,1,5.0,0,0,0,0,0,5",
    '5,1,2016-01-06 10:00:00,2016-01-06 10:05:00,1,"1,5",1,N,1,2,1,5.0,0,0,0,0,0,5',
    "6,1,2016-01-06 11:00:00,2016-01-06 11:05:00,1,NaN,1,N,1,2,1,5.0,0,0,1.0,0,0,6",
    "7,1,2016-01-06 12:00:00,2016-01-06 12:04:00,3,1.2",
    "1,1,2016-01-04 08:00:00,2016-01-04 08:10:00,1,2.0,1,N,119,7,1,10.0,0.5,0.5,2.0,0.0,0.3,13.3",
]


def test_fare_model_beats_the_mean_on_held_out_trips(spark, tables_root, scratch):
    clean = clean_trip_records(spark, f"{tables_root}/sf0.01")
    result = FM.train_fare_model(clean, f"{scratch}/model")
    report = {r.split: r for r in result.report.collect()}
    assert report["test"].trip_count > 0 and report["train"].trip_count > 3 * report["test"].trip_count
    assert report["test"].mae < 0.5 * report["test_mean_baseline"].mae
    assert report["test"].r2 > 0.3
    assert os.path.isdir(f"{scratch}/model")


def test_holdout_split_is_stable_and_keeps_copies_together(spark, tables_root):
    rows = FM.model_rows(clean_trip_records(spark, f"{tables_root}/odd")).withColumn("h", FM.holdout_flag())
    first = {r[0]: r[1] for r in rows.select("trip_id", "h").collect()}
    second = {r[0]: r[1] for r in rows.select("trip_id", "h").collect()}
    assert first == second
    share = sum(first.values()) / len(first)
    assert 0.15 < share < 0.25
    assert rows.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").count() == 0


def test_model_rows_meet_before_they_are_reduced(spark, tables_root):
    assert "Aggregate" not in first_reduction(FM.model_rows(clean_trip_records(spark, f"{tables_root}/sf0.001")))
