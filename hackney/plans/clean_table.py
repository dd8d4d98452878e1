"""The stored clean trip table: build it, inspect it, read reports back from it.

``store_clean_trips`` cleans raw records and writes them partitioned by pickup
date, replacing the whole table.  The cleaning rule is pushed into the Parquet
scan; one rebalancing shuffle by date then lets adaptive execution size the
write tasks, so every date folder holds a few full files (a hot date is split
over several tasks) rather than one small file per input task.

``load_trips_by_file`` builds the same table one source file at a time and can
be stopped and rerun at any point: each file's rows live in their own leaf
folders (``pickup_date=D/source_file=F``), a file's load replaces exactly its own
leaves through dynamic partition overwrite, and a ledger records the files that
are fully loaded.  Rerunning a file therefore never doubles or loses rows, and
never rewrites another file's data or a date the file does not touch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney import schema as S
from hackney.operators import aggregates as A
from hackney.operators.cleaning import clean_trips
from hackney.plans import reports as R
from hackney.plans.common import CLEAN_TRIPS_CTE, DURATION_SQL, clean_trip_records
from hackney.plans.quality import require_trip_schema
from hackney.sources.files import load_report, read_parquet, write_partitioned_parquet
from hackney.sources.tables import trip_records
from hackney.sources.workspace import run_folder

# Lots into which rows are dealt when only some are wanted.
LIMIT_LOTS = 1000


def store_clean_trips(raw: DataFrame, table_path: str, rebalance: bool = True) -> None:
    """Clean ``raw`` and store it partitioned by pickup date, replacing the whole table.

    The landed table's columns are checked first: a missing trip column stops the
    job before anything is written.
    """
    require_trip_schema(raw)
    write_partitioned_parquet(clean_trips(raw), table_path, S.PICKUP_DATE, rebalance=rebalance)


def read_clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored clean table with its date folders; the date column comes last."""
    return read_parquet(spark, table_path, S.STORED_CLEAN_SCHEMA)


def in_clean_order(df: DataFrame) -> DataFrame:
    """Columns in record order followed by ``pickup_date`` and ``pickup_hour``."""
    return df.select(*S.CLEAN_COLUMNS)


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, stored name, SQL type name.  Reads no rows."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def table_summary(clean: DataFrame) -> DataFrame:
    """One row: stored rows, distinct pickup dates, first and last date (0, 0, NULL, NULL when empty)."""
    d = F.col(S.PICKUP_DATE)
    return clean.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(d).alias("date_count"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )


@dataclass
class DatasetProfile:
    """What an inspection of the stored table shows."""

    schema: DataFrame
    sample: DataFrame
    first_dates: DataFrame
    summary: DataFrame

    def show(self) -> None:
        """Print the schema, the sample rows, the earliest dates and the summary."""
        self.schema.show(100, truncate=False)
        self.sample.show(truncate=False)
        self.first_dates.show(truncate=False)
        self.summary.show(truncate=False)


def verify_dataset(spark: SparkSession, table_path: str, sample_rows: int = 10, dates: int = 20) -> DatasetProfile:
    """Schema, a sample of rows, the earliest dates and a one-row summary of the stored table."""
    clean = read_clean_table(spark, table_path)
    first = A.top_k(clean.select(S.PICKUP_DATE).distinct(), [F.asc(S.PICKUP_DATE)], dates)
    return DatasetProfile(describe_schema(clean), clean.limit(sample_rows), first, table_summary(clean))


def preview_rows(clean: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` clean rows for inspection."""
    return clean.limit(n)


def limit_rows(clean: DataFrame, n: int = 2_000_000) -> DataFrame:
    """Any ``n`` clean rows, or all if there are fewer.

    Rows are dealt into lots by a hash of their values, and whole lots are taken, the smallest
    first.  Only the last one is cut, so no task has to gather the rows.
    """
    lot = F.pmod(F.xxhash64(*clean.columns), F.lit(LIMIT_LOTS))
    sizes = clean.groupBy(lot.alias("lot")).agg(F.count(F.lit(1)).alias("rows")).collect()
    whole, taken = [], 0
    for size in sorted(sizes, key=lambda size: (size["rows"], size["lot"])):
        if taken + size["rows"] > n:
            return clean.where(lot.isin(whole)).unionAll(clean.where(lot == size["lot"]).limit(n - taken))
        whole.append(size["lot"])
        taken += size["rows"]
    return clean


def unpivot_duration_stats(stats: DataFrame) -> DataFrame:
    """The one-row duration statistics as four (metric, minutes) rows; NULL values are kept."""
    return stats.unpivot([], stats.columns, "metric", "minutes")


# --- resumable load, one source file at a time ---------------------------------------------

LOADED_SCHEMA = T.StructType([T.StructField(S.SOURCE_FILE, T.StringType())])


def _loaded_files(spark: SparkSession, ledger_path: str) -> set[str]:
    try:
        rows = spark.read.schema(LOADED_SCHEMA).parquet(ledger_path).collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise
    return {r[0] for r in rows}


def load_file(raw: DataFrame, name: str, table_path: str) -> None:
    """Clean one source file's records into the table, replacing only that file's leaf folders."""
    batch = clean_trips(raw.where(F.col(S.SOURCE_FILE) == name)).hint("rebalance", S.PICKUP_DATE)
    (
        batch.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(S.PICKUP_DATE, S.SOURCE_FILE)
        .parquet(table_path)
    )


def mark_loaded(spark: SparkSession, name: str, ledger_path: str) -> None:
    """Record in the ledger that ``name`` is fully loaded."""
    spark.createDataFrame([(name,)], LOADED_SCHEMA).write.mode("append").parquet(ledger_path)


def load_trips_by_file(
    raw: DataFrame, table_path: str, ledger_path: str, files: list[str] | None = None
) -> list[str]:
    """Clean and add raw records to the stored table one source file at a time, in name order.

    Files already in the ledger are skipped.  Each load overwrites only the
    ``pickup_date/source_file`` leaves of that file (late rows land in their own
    date's folder next to other files' rows), then the file is appended to the
    ledger.  A stop at any point is repaired by running again: a file whose load
    was cut short is not in the ledger, so it is loaded again and its partial
    leaves are replaced.  Returns the files loaded by this call.

    Each load filters ``raw`` by ``source_file``; on a landed table whose Parquet
    files follow the source files, row-group statistics skip every other file's
    data, so a load reads about one file's worth of rows.
    """
    spark = raw.sparkSession
    if files is None:
        names = raw.select(S.SOURCE_FILE).distinct().where(F.col(S.SOURCE_FILE).isNotNull())
        files = sorted(r[0] for r in names.collect())
    done = _loaded_files(spark, ledger_path)
    loaded = []
    for name in sorted(set(files)):
        if name in done:
            continue
        load_file(raw, name, table_path)
        mark_loaded(spark, name, ledger_path)
        done.add(name)
        loaded.append(name)
    return loaded


def read_file_loaded_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The table ``load_trips_by_file`` builds, in clean-table column order."""
    schema = T.StructType(
        [f for f in S.TRIP_SCHEMA.fields if f.name != S.SOURCE_FILE]
        + [T.StructField(S.PICKUP_HOUR, T.IntegerType()), T.StructField(S.PICKUP_DATE, T.DateType()),
           T.StructField(S.SOURCE_FILE, T.StringType())]
    )
    return in_clean_order(read_parquet(spark, table_path, schema))


# --- registered runs -----------------------------------------------------------------------


def _stored(spark: SparkSession, tables_dir: str, job: str) -> str:
    path = f"{run_folder(spark, job)}/trips_clean"
    store_clean_trips(trip_records(spark, tables_dir), path)
    return path


def run_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_clean_order(read_clean_table(spark, _stored(spark, tables_dir, "clean_trips")))


def run_count_clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = read_clean_table(spark, _stored(spark, tables_dir, "count_clean_rows"))
    return clean.agg(F.count(F.lit(1)).alias("row_count"))


def run_verify_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    profile = verify_dataset(spark, _stored(spark, tables_dir, "verify_dataset"))
    profile.show()
    return profile.summary


def run_describe_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_schema(read_clean_table(spark, _stored(spark, tables_dir, "describe_schema")))


def run_preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_clean_order(preview_rows(clean_trip_records(spark, tables_dir)))


def run_limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_clean_order(limit_rows(clean_trip_records(spark, tables_dir)))


def run_unpivot_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpivot_duration_stats(R.trip_duration_stats(clean_trip_records(spark, tables_dir)))


def run_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "load_report")
    R.publish(spark, "fare_by_hour", R.fare_by_hour(clean_trip_records(spark, tables_dir)), root)
    path = R.report_destinations(root, "fare_by_hour")[0]
    return load_report(spark, path, S.REPORT_SCHEMAS["fare_by_hour"], S.REPORT_KEYS["fare_by_hour"])


def run_load_trips_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "load_trips_by_file")
    raw = trip_records(spark, tables_dir)
    load_trips_by_file(raw, f"{root}/trips_clean", f"{root}/loaded_files")
    return read_file_loaded_table(spark, f"{root}/trips_clean")


CLEAN_TRIPS_SQL = CLEAN_TRIPS_CTE + "SELECT * FROM clean"

COUNT_CLEAN_ROWS_SQL = CLEAN_TRIPS_CTE + "SELECT count(*) AS row_count FROM clean"

VERIFY_DATASET_SQL = CLEAN_TRIPS_CTE + """
SELECT count(*) AS row_count, count(DISTINCT pickup_date) AS date_count,
       min(pickup_date) AS first_date, max(pickup_date) AS last_date
FROM clean
"""

DESCRIBE_SCHEMA_SQL = (
    "SELECT * FROM (VALUES "
    + ", ".join(
        f"({i + 1}, '{f.name}', '{f.dataType.simpleString()}')" for i, f in enumerate(S.STORED_CLEAN_SCHEMA.fields)
    )
    + ") AS t(position, column_name, data_type)"
)

LIMIT_ROWS_SQL = CLEAN_TRIPS_CTE + "SELECT * FROM clean LIMIT 2000000"

UNPIVOT_DURATION_STATS_SQL = CLEAN_TRIPS_CTE + f"""
, kept AS (SELECT {DURATION_SQL} AS m FROM clean),
stats AS (
  SELECT min(m) AS a, avg(m) AS b, quantile_disc(m, 0.5) AS c, max(m) AS d FROM kept WHERE m > 0 AND m < 240
)
SELECT 'min_trip_duration_minutes' AS metric, a AS minutes FROM stats
UNION ALL SELECT 'mean_trip_duration_minutes', b FROM stats
UNION ALL SELECT 'median_trip_duration_minutes', c FROM stats
UNION ALL SELECT 'max_trip_duration_minutes', d FROM stats
"""

LOAD_REPORT_SQL = R.FARE_BY_HOUR_SQL

LOAD_TRIPS_BY_FILE_SQL = CLEAN_TRIPS_SQL
