"""Checks on the raw trip records before and around cleaning.

Profiles are single-pass aggregates: one scan computes every column's counts at
once and ``unpivot`` turns the one result row into one row per column.
Duplicate ids are counted with a partial aggregate, and whole records are
deduplicated by ``reduce_by_trip``, so a heavily resent id never lands whole on
one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney import schema as S
from hackney.operators import aggregates as A
from hackney.functions import trip_fields as TF
from hackney.operators import cleaning as C
from hackney.operators.trip_copies import reduce_by_trip
from hackney.sources.files import read_parquet, write_parquet
from hackney.sources.tables import trip_records
from hackney.sources.workspace import run_folder

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# A total may differ from its parts by up to half a cent (binary rounding).
CENT_TOLERANCE = 0.005


def null_profile(raw: DataFrame) -> DataFrame:
    """NULL count of every column, with the table's row count (NaN and empty text are not NULL)."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in raw.columns],
    )
    return counts.unpivot(["row_count"], raw.columns, "column_name", "null_count").select(
        "column_name", "null_count", "row_count"
    )


def duplicate_trip_ids(raw: DataFrame) -> DataFrame:
    """Trip ids carried by two or more records, with their number of copies."""
    return (
        raw.groupBy(S.TRIP_ID)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .orderBy(S.TRIP_ID)
    )


def deduplicate_trips(raw: DataFrame) -> DataFrame:
    """One record per trip id, nothing else filtered.

    Copies of a resent record are equal in every column, so equal rows are all there is to collapse.
    """
    return reduce_by_trip(raw, DataFrame.distinct)


def late_arrivals_by_file(raw: DataFrame) -> DataFrame:
    """Per monthly source file: records on time, from earlier or later months, and without pickup."""
    file_month = TF.file_month_number(S.SOURCE_FILE)
    row_month = TF.month_number(S.PICKUP)
    return (
        raw.groupBy(S.SOURCE_FILE)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(row_month == file_month, 1)).alias("on_time_rows"),
            F.count(F.when(row_month < file_month, 1)).alias("earlier_rows"),
            F.count(F.when(row_month > file_month, 1)).alias("later_rows"),
            F.count(F.when(F.col(S.PICKUP).isNull(), 1)).alias("null_pickup_rows"),
        )
        .transform(A.sorted_small, S.SOURCE_FILE)
    )


def late_record_lag(raw: DataFrame) -> DataFrame:
    """Per monthly source file: its records from earlier months and how many days before the file's month they lie.

    The lag is the number of days from a record's pickup date to the first day
    of the file's month; clock faults years back show as very large lags.
    """
    year = F.regexp_extract(F.col(S.SOURCE_FILE), r"(\d{4})-(\d{2})", 1)
    month = F.regexp_extract(F.col(S.SOURCE_FILE), r"(\d{4})-(\d{2})", 2)
    month_start = F.make_date(year.cast("int"), month.cast("int"), F.lit(1))
    lag = F.datediff(month_start, TF.pickup_date())
    late = raw.where(TF.month_number(S.PICKUP) < TF.file_month_number(S.SOURCE_FILE))
    return (
        late.withColumn("_lag", lag)
        .groupBy(S.SOURCE_FILE)
        .agg(
            F.count(F.lit(1)).alias("late_count"),
            F.count(F.when(F.col("_lag") <= 7, 1)).alias("within_7_days"),
            F.count(F.when(F.col("_lag") <= 31, 1)).alias("within_31_days"),
            F.min("_lag").alias("min_lag_days"),
            F.max("_lag").alias("max_lag_days"),
        )
        .transform(A.sorted_small, S.SOURCE_FILE)
    )


def total_amount_mismatches(raw: DataFrame, tolerance: float = CENT_TOLERANCE) -> DataFrame:
    """Records whose total differs from fare + surcharges + tax + tip + tolls by more than ``tolerance``."""
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", S.TOTAL]
    complete = raw.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in parts)))
    diffed = complete.select(
        S.TRIP_ID, S.TOTAL, TF.parts_sum().alias("parts_sum")
    ).withColumn("difference", F.col(S.TOTAL) - F.col("parts_sum"))
    return diffed.where(F.abs(F.col("difference")) > tolerance)


def approx_distinct_trip_ids_by_file(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact records and estimated distinct trip ids per source file (HyperLogLog++)."""
    return (
        raw.groupBy(S.SOURCE_FILE)
        .agg(F.count(F.lit(1)).alias("row_count"), F.approx_count_distinct(S.TRIP_ID, rsd).alias("distinct_ids"))
        .transform(A.sorted_small, S.SOURCE_FILE)
    )


class SchemaMismatch(ValueError):
    """A landed table lacks expected columns."""


def validate_trip_schema(df: DataFrame, expected: list[tuple[str, T.DataType]] = S.TRIP_FIELDS) -> DataFrame:
    """Compare a landed table's columns with the expected trip columns and types.

    One row per expected column and one per unexpected extra column; names match
    case-insensitively and types are compared by their SQL names.  Only the
    table's schema is read, never its rows.
    """
    found = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in df.schema.fields}
    want = {name.lower() for name, _ in expected}
    rows = []
    for name, dtype in expected:
        got = found.get(name.lower())
        found_type = got[1] if got else None
        rows.append((name, dtype.simpleString(), found_type, found_type == dtype.simpleString()))
    for key, (name, found_type) in found.items():
        if key not in want:
            rows.append((name, None, found_type, False))
    out_schema = "column_name string, expected_type string, found_type string, ok boolean"
    return df.sparkSession.createDataFrame(rows, out_schema)


def require_trip_schema(df: DataFrame, expected: list[tuple[str, T.DataType]] = S.TRIP_FIELDS) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaMismatch`` when an expected column is missing."""
    have = {f.name.lower() for f in df.schema.fields}
    missing = [name for name, _ in expected if name.lower() not in have]
    if missing:
        raise SchemaMismatch(f"landed table lacks columns: {', '.join(missing)}")
    return df


def store_quarantine(raw: DataFrame, path: str) -> DataFrame:
    """Write the records cleaning drops, with their reason, to their own table (replaced each run)."""
    write_parquet(C.quarantine(raw), path)
    return read_parquet(raw.sparkSession, path)


def store_deduplicated(raw: DataFrame, path: str) -> DataFrame:
    """Write one record per trip id to a table (replaced each run) and read it back."""
    write_parquet(deduplicate_trips(raw), path)
    return read_parquet(raw.sparkSession, path)


def run_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(trip_records(spark, tables_dir))


def run_duplicate_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_trip_ids(trip_records(spark, tables_dir))


def run_deduplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'deduplicate_trips')}/trips_deduplicated"
    return store_deduplicated(trip_records(spark, tables_dir), path).select(*S.TRIP_COLUMNS)


def run_late_arrivals_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals_by_file(trip_records(spark, tables_dir))


def run_late_record_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_record_lag(trip_records(spark, tables_dir))


def run_total_amount_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_amount_mismatches(trip_records(spark, tables_dir))


def run_approx_distinct_trip_ids_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_trip_ids_by_file(trip_records(spark, tables_dir))


def run_quarantine_invalid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'quarantine_invalid_trips')}/trips_quarantined"
    return store_quarantine(trip_records(spark, tables_dir), path).select(*S.TRIP_COLUMNS, "reason")


def run_validate_trip_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_trip_schema(trip_records(spark, tables_dir))


_ALL_COLUMNS = ", ".join(S.TRIP_COLUMNS)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS row_count "
    "FROM trip_records"
    for c in S.TRIP_COLUMNS
)

DUPLICATE_TRIP_IDS_SQL = """
SELECT trip_id, count(*) AS copies FROM trip_records GROUP BY trip_id HAVING count(*) >= 2 ORDER BY trip_id
"""

DEDUPLICATE_TRIPS_SQL = f"SELECT DISTINCT ON (trip_id) {_ALL_COLUMNS} FROM trip_records"

LATE_ARRIVALS_BY_FILE_SQL = """
WITH m AS (
  SELECT source_file, tpep_pickup_datetime,
         year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) - 1 AS row_month,
         CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1) AS INTEGER) * 12
           + CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2) AS INTEGER) - 1 AS file_month
  FROM trip_records
)
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (WHERE row_month = file_month) AS on_time_rows,
       count(*) FILTER (WHERE row_month < file_month) AS earlier_rows,
       count(*) FILTER (WHERE row_month > file_month) AS later_rows,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup_rows
FROM m GROUP BY source_file ORDER BY source_file
"""

TOTAL_AMOUNT_MISMATCHES_SQL = """
WITH p AS (
  SELECT trip_id, total_amount,
         fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge AS parts_sum
  FROM trip_records
  WHERE total_amount IS NOT NULL AND fare_amount IS NOT NULL AND extra IS NOT NULL AND mta_tax IS NOT NULL
    AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND improvement_surcharge IS NOT NULL
)
SELECT trip_id, total_amount, parts_sum, total_amount - parts_sum AS difference
FROM p WHERE abs(total_amount - parts_sum) > 0.005
"""

QUARANTINE_INVALID_TRIPS_SQL = f"""
SELECT {_ALL_COLUMNS},
       CASE WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
            WHEN NOT coalesce(trip_distance > 0, false) THEN 'bad_distance'
            ELSE 'bad_fare' END AS reason
FROM trip_records
WHERE NOT (tpep_pickup_datetime IS NOT NULL AND coalesce(trip_distance > 0, false) AND coalesce(fare_amount > 0, false))
"""

_TYPE_NAME = """CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
  WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DATE' THEN 'date'
  ELSE lower(data_type) END"""

VALIDATE_TRIP_SCHEMA_SQL = (
    "WITH expected(column_name, expected_type) AS (VALUES "
    + ", ".join(f"('{n}', '{t.simpleString()}')" for n, t in S.TRIP_FIELDS)
    + f"""),
found AS (
  SELECT column_name, {_TYPE_NAME} AS found_type
  FROM information_schema.columns WHERE table_name = 'trip_records'
)
SELECT coalesce(e.column_name, f.column_name) AS column_name, e.expected_type, f.found_type,
       coalesce(e.expected_type = f.found_type, false) AS ok
FROM expected e FULL OUTER JOIN found f ON lower(e.column_name) = lower(f.column_name)
"""
)

LATE_RECORD_LAG_SQL = """
WITH m AS (
  SELECT source_file, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) - 1 AS row_month,
         CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1) AS INTEGER) AS fy,
         CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2) AS INTEGER) AS fm
  FROM trip_records
), late AS (
  SELECT source_file, date_diff('day', pickup_date, make_date(fy, fm, 1)) AS lag
  FROM m WHERE row_month < fy * 12 + fm - 1
)
SELECT source_file, count(*) AS late_count,
       count(*) FILTER (WHERE lag <= 7) AS within_7_days,
       count(*) FILTER (WHERE lag <= 31) AS within_31_days,
       CAST(min(lag) AS INTEGER) AS min_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM late GROUP BY 1 ORDER BY 1
"""
