"""Loaders for the input tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(``trip_records``, ``trip_text``, ``taxi_zones``, ``zone_points``,
``record_arrivals``).  Reads are lazy: Catalyst
prunes columns and pushes filters into the scan of whatever query follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.schema import ZONE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trip records as landed from the meter feed (uncleaned)."""
    return read_table(spark, tables_dir, "trip_records")


def trip_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV lines of the text feed: ``source_file``, ``line_no`` and 18 text fields."""
    return read_table(spark, tables_dir, "trip_text")


def taxi_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup: ``zone_id``, ``borough``, ``zone_name``, ``service_zone``, with declared types."""
    return spark.read.schema(ZONE_SCHEMA).parquet(table_path(tables_dir, "taxi_zones"))


def zone_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone positions: ``zone_id``, ``latitude``, ``longitude``, ``area_sq_miles``."""
    return read_table(spark, tables_dir, "zone_points")


def record_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per received copy of a trip record: ``trip_id``, ``vendor_id``, ``source_file``, ``received_at``."""
    return read_table(spark, tables_dir, "record_arrivals")
