"""Writers, readers and the stored tables: round trips, overwrite behaviour and resumable loads."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from hackney.plans import clean_table as CT
from hackney.plans import text_feed as TXT
from hackney.plans.common import clean_trip_records
from hackney.sources.tables import trip_records


def test_csv_landing_keeps_text_exactly(spark, scratch):
    # made-up lines: padded, empty, quoted-empty, comma-carrying, non-ASCII and long values, and a short line
    src = f"{scratch}/csv"
    os.makedirs(src)
    long_value = "x" * 5000
    with open(f"{src}/a.csv", "w", encoding="utf-8") as f:
        f.write("a,b,c\n")
        f.write(f' 1 ,,"1,5"\n')
        f.write(f'Ｙ,"",{long_value}\n')
        f.write("short\n")
    landed = TXT.ingest_csv_to_parquet(spark, src, f"{scratch}/landed")
    assert landed.table.columns == ["a", "b", "c"]
    assert [tuple(r) for r in landed.table.collect()] == [(" 1 ", None, "1,5"), ("Ｙ", None, long_value), ("short", None, None)]
    again = TXT.ingest_csv_to_parquet(spark, src, f"{scratch}/landed")
    assert again.table.count() == 3


def test_stored_clean_table_has_one_folder_per_date_and_the_clean_rows(spark, tables_root, scratch):
    raw = trip_records(spark, f"{tables_root}/odd")
    CT.store_clean_trips(raw, scratch)
    folders = {p for p in os.listdir(scratch) if p.startswith("pickup_date=")}
    stored = CT.read_clean_table(spark, scratch)
    dates = {str(r[0]) for r in stored.select("pickup_date").distinct().collect()}
    assert folders == {f"pickup_date={d}" for d in dates}
    assert [f.name for f in stored.schema.fields][-2:] == ["pickup_hour", "pickup_date"]
    want = clean_trip_records(spark, f"{tables_root}/odd")
    assert CT.in_clean_order(stored).exceptAll(want).count() == 0
    assert want.exceptAll(CT.in_clean_order(stored)).count() == 0


def test_storing_again_replaces_the_whole_table(spark, tables_root, scratch):
    raw = trip_records(spark, f"{tables_root}/sf0.001")
    CT.store_clean_trips(raw, scratch)
    CT.store_clean_trips(raw.where(F.col("source_file").endswith("01_000.csv")), scratch)
    stored = CT.read_clean_table(spark, scratch)
    assert {r[0] for r in stored.select("source_file").distinct().collect()} == {"trips_2016-01_000.csv"}


def test_file_by_file_load_survives_a_stop_between_write_and_ledger(spark, tables_root, scratch):
    raw = trip_records(spark, f"{tables_root}/odd")
    table, ledger = f"{scratch}/table", f"{scratch}/ledger"
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    # first run stops after writing the second file but before recording it
    CT.load_trips_by_file(raw, table, ledger, files=names[:1])
    CT.load_file(raw, names[1], table)
    loaded = CT.load_trips_by_file(raw, table, ledger)
    assert loaded == names[1:]
    assert CT.load_trips_by_file(raw, table, ledger, files=names) == []
    got = CT.read_file_loaded_table(spark, table)
    want = clean_trip_records(spark, f"{tables_root}/odd")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, CT.in_clean_order(want).collect()))


def test_describe_schema_lists_stored_columns(spark, tables_root, scratch):
    CT.store_clean_trips(trip_records(spark, f"{tables_root}/sf0.001"), scratch)
    rows = [tuple(r) for r in CT.describe_schema(CT.read_clean_table(spark, scratch)).collect()]
    assert rows[0] == (1, "trip_id", "bigint") and rows[2] == (3, "tpep_pickup_datetime", "timestamp_ntz")
    assert rows[-2:] == [(20, "pickup_hour", "int"), (21, "pickup_date", "date")]


def test_verify_dataset_of_an_empty_table(spark, tables_root, scratch):
    raw = trip_records(spark, f"{tables_root}/sf0.001").where(F.lit(False))
    CT.store_clean_trips(raw, scratch)
    profile = CT.verify_dataset(spark, scratch)
    assert [tuple(r) for r in profile.summary.collect()] == [(0, 0, None, None)]
    assert profile.sample.count() == 0 and profile.first_dates.count() == 0


def test_schema_check_stops_on_a_missing_column(spark, tables_root):
    from hackney.plans.quality import SchemaMismatch, require_trip_schema, validate_trip_schema

    raw = trip_records(spark, f"{tables_root}/sf0.001")
    require_trip_schema(raw)
    broken = raw.drop("fare_amount").withColumn("Extra_Col", F.lit(1)).withColumnRenamed("trip_id", "TRIP_ID")
    with pytest.raises(SchemaMismatch):
        require_trip_schema(broken)
    rows = {r.column_name: r for r in validate_trip_schema(broken).collect()}
    assert rows["fare_amount"].found_type is None and rows["fare_amount"].ok is False
    assert rows["trip_id"].ok is True
    assert rows["Extra_Col"].expected_type is None and rows["Extra_Col"].found_type == "int"


def test_landing_with_a_schema_rejects_a_reordered_header(spark, scratch):
    from pyspark.sql import types as T

    src = f"{scratch}/csv"
    os.makedirs(src)
    with open(f"{src}/a.csv", "w") as f:
        f.write("x,y\n1,2\n")
    with open(f"{src}/b.csv", "w") as f:
        f.write("y,x\n3,4\n")
    schema = T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.StringType())])
    with pytest.raises(Exception):
        TXT.ingest_csv_to_parquet(spark, src, f"{scratch}/landed", schema=schema)


def test_storing_a_table_without_trip_columns_writes_nothing(spark, tables_root, scratch):
    from hackney.plans.quality import SchemaMismatch

    raw = trip_records(spark, f"{tables_root}/sf0.001").drop("trip_distance")
    with pytest.raises(SchemaMismatch):
        CT.store_clean_trips(raw, f"{scratch}/table")
    assert not os.path.exists(f"{scratch}/table")
