"""Whole records are reduced by trip id in small tasks, and trips with very many copies apart from the rest."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from hackney.operators.trip_copies import reduce_by_trip, tasks_for
from hackney.plans import quality as Q
from hackney.sources.tables import trip_records

from test_plans import plan_text


def first_reduction(df: DataFrame) -> str:
    """The part of the plan below its first exchange."""
    return plan_text(df).split("\n\n")[0].split("Exchange", 1)[1]


def test_often_resent_trips_are_reduced_apart(spark):
    # made-up trips: one sent 300 times, one without an id sent twice, the others once
    rows = [(7, "a")] * 300 + [(None, "b")] * 2 + [(i, "c") for i in range(100, 200)]
    trips = spark.createDataFrame(rows, "trip_id bigint, flag string").repartition(4)
    for copies in (50, 1000):
        assert Counter(map(tuple, reduce_by_trip(trips, DataFrame.distinct, copies).collect())) == Counter(set(rows))


def test_tasks_follow_the_number_of_rows(spark):
    assert tasks_for(spark, 1_000_000_000) == 2000
    assert tasks_for(spark, 0) == spark.sparkContext.defaultParallelism


def test_records_meet_before_they_are_deduplicated(spark, tables_root):
    assert "Aggregate" not in first_reduction(Q.deduplicate_trips(trip_records(spark, f"{tables_root}/sf0.001")))
