"""Aggregates of whole records by trip id.

Few trips are resent, so reducing rows where they are scanned hardly shrinks them, and a
task would hold nearly all of its input in memory.  Rows are therefore brought together by
trip id first, in as many tasks as keep each one small.  Only trips with very many copies, which
would gather in one task, are reduced where they are scanned.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney import schema as S

# Copies of one trip from which on they are reduced before they meet.
MANY_COPIES = 100_000


# Whole records that one task should hold.
TASK_ROWS = 500_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks over which to spread ``rows`` records: all cores get work, and none holds much more than ``TASK_ROWS``."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))


def reduce_by_trip(trips: DataFrame, reduce: Callable[[DataFrame], DataFrame], copies: int = MANY_COPIES) -> DataFrame:
    """``reduce(trips)``, for a ``reduce`` that treats every trip id by itself.

    Ids with more than ``copies`` rows are found by a sketch of bounded size, which may add a few others.
    """
    frequent = F.expr(f"approx_top_k({S.TRIP_ID}, 1000, 10000)")
    found = trips.agg(F.count(F.lit(1)).alias("rows"), frequent.alias("frequent")).first()
    tasks = tasks_for(trips.sparkSession, found["rows"])
    often = [trip["item"] for trip in found["frequent"] or [] if trip["count"] > copies]
    if not often:
        return reduce(trips.repartition(tasks, S.TRIP_ID))
    resent = F.coalesce(F.col(S.TRIP_ID).isin(often), F.lit(False))
    return reduce(trips.where(~resent).repartition(tasks, S.TRIP_ID)).unionAll(reduce(trips.where(resent)))
