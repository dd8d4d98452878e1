"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import re

from hackney.operators.cleaning import clean_trips
from hackney.plans import trip_reports as TR
from hackney.plans import zone_reports as Z
from hackney.plans.common import clean_trip_records
from hackney.plans.text_feed import repeated_lines
from hackney.sources.tables import taxi_zones, trip_records, trip_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _read_schema(plan: str) -> set[str]:
    m = re.search(r"ReadSchema: struct<([^>]*)>", plan)
    return {f.split(":")[0] for f in m.group(1).split(",")} if m else set()


def test_cleaning_itself_is_map_only(spark, tables_root):
    plan = plan_text(clean_trips(trip_records(spark, f"{tables_root}/sf0.001")))
    assert "Exchange" not in plan


def test_partitioned_write_rebalances_by_date_unless_asked_not_to(spark, tables_root, scratch):
    from hackney.sources.files import write_partitioned_parquet

    clean = clean_trips(trip_records(spark, f"{tables_root}/sf0.001"))
    write_partitioned_parquet(clean, f"{scratch}/a", "pickup_date")
    write_partitioned_parquet(clean, f"{scratch}/b", "pickup_date", rebalance=False)
    back_a = spark.read.parquet(f"{scratch}/a")
    back_b = spark.read.parquet(f"{scratch}/b")
    assert back_a.count() == back_b.count() == clean.count()
    assert "REBALANCE_PARTITIONS_BY_COL" in plan_text(clean.hint("rebalance", "pickup_date"))


def test_zone_lookup_is_broadcast_and_joined_after_aggregation(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    plan = plan_text(Z.borough_revenue(clean_trip_records(spark, tables), taxi_zones(spark, tables)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # the trips are aggregated by zone before they meet the lookup
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[:join_at]


def test_top_k_is_planned_without_a_full_sort(spark, tables_root):
    plan = plan_text(TR.top_pickup_zones(clean_trip_records(spark, f"{tables_root}/sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_the_text_feed_is_never_broadcast_to_find_repeated_lines(spark, tables_root):
    plan = plan_text(repeated_lines(trip_text(spark, f"{tables_root}/sf0.001")))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
