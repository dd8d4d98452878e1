"""Upkeep of the stored clean table: merge small files, and replace the trips of republished files.

Both jobs replace whole dates of the table, and both can be stopped at any point.  The new
content of the dates is first written to a journal beside the table, then noted as
pending, and only then put in place.  A stop before the note leaves the table as it was; after a
stop behind it, the next run of either job puts the noted dates in place before it does anything
else.  The journal keeps the rows of the last replacement until the next one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney import schema as S
from hackney.operators.cleaning import clean_trips
from hackney.operators.lookup import bounded_broadcast
from hackney.operators.trip_copies import tasks_for
from hackney.plans.clean_table import read_clean_table
from hackney.sources.files import rows_to_table

#: Rows that one data file of the table holds at most.
FILE_ROWS = 1_000_000

PENDING_SCHEMA = T.StructType([T.StructField(S.PICKUP_DATE, T.DateType())])


def rows_by_file(stored: DataFrame) -> DataFrame:
    """Per date and data file of a stored table: its rows."""
    files = stored.select(S.PICKUP_DATE, F.col("_metadata.file_path").alias("file"))
    return files.groupBy(S.PICKUP_DATE, "file").agg(F.count(F.lit(1)).alias("rows"))


def write_full_files(stored: DataFrame, table_path: str, file_rows: int = FILE_ROWS) -> None:
    """Write the dates of ``stored`` into the table, each in as few files of ``file_rows`` rows as it takes.

    A row's place within its date is the number of rows in the date's earlier files plus its
    place in its own file, so no date is sorted or gathered.  Rows travel in lots of exactly
    ``file_rows``, the last one smaller, and a date of many lots is written by many tasks.
    The number of tasks follows the number of rows, as each task sorts what it writes.
    """
    earlier = Window.partitionBy(S.PICKUP_DATE).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows_by_file(stored).select("file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    placed = stored.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    lot = F.floor((F.col("start") + F.col("place")) / file_rows)
    (
        placed.join(bounded_broadcast(starts), "file")
        .repartition(tasks_for(stored.sparkSession, stored.count()), S.PICKUP_DATE, lot)
        .select(*stored.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", file_rows)
        .partitionBy(S.PICKUP_DATE)
        .parquet(table_path)
    )


def _note_pending(spark: SparkSession, dates: Sequence[dt.date], journal: str) -> None:
    note = rows_to_table(spark, [(date,) for date in dates], PENDING_SCHEMA)
    note.coalesce(1).write.mode("overwrite").parquet(f"{journal}/pending")


def _pending(spark: SparkSession, journal: str) -> set[dt.date]:
    try:
        return {r[0] for r in spark.read.schema(PENDING_SCHEMA).parquet(f"{journal}/pending").collect()}
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise


def finish_replacement(spark: SparkSession, table_path: str, journal: str, file_rows: int = FILE_ROWS) -> None:
    """Put the dates in place that the journal notes as pending, if any; doing so twice changes nothing."""
    pending = _pending(spark, journal)
    if not pending:
        return
    rows = read_clean_table(spark, f"{journal}/rows")
    write_full_files(rows, table_path, file_rows)
    filled = {r[0] for r in rows.select(S.PICKUP_DATE).distinct().collect()}
    no_rows = spark.createDataFrame([], rows.drop(S.PICKUP_DATE).schema).coalesce(1)
    for date in sorted(pending - filled):  # dates that lose their last row, which no written row can replace
        no_rows.write.mode("overwrite").parquet(f"{table_path}/{S.PICKUP_DATE}={date}")
    _note_pending(spark, [], journal)


def replace_dates(rows: DataFrame, dates: Sequence[dt.date], table_path: str, journal: str, file_rows: int = FILE_ROWS) -> None:
    """Make ``rows`` the whole content of ``dates`` in the stored table; other dates are not touched."""
    spark = rows.sparkSession
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(S.PICKUP_DATE).parquet(f"{journal}/rows")
    _note_pending(spark, dates, journal)
    finish_replacement(spark, table_path, journal, file_rows)


def compact_clean_table(spark: SparkSession, table_path: str, journal: str, file_rows: int = FILE_ROWS) -> DataFrame:
    """Rewrite dates held in more files than needed, or in files above ``file_rows``; returns rows and files per date."""
    finish_replacement(spark, table_path, journal, file_rows)

    def dates() -> DataFrame:
        counts = (F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("file_count"), F.max("rows").alias("largest"))
        return rows_by_file(read_clean_table(spark, table_path)).groupBy(S.PICKUP_DATE).agg(*counts)

    needed = F.ceil(F.col("row_count") / file_rows)
    untidy = [r[0] for r in dates().where((F.col("file_count") > needed) | (F.col("largest") > file_rows)).collect()]
    if untidy:
        stored = read_clean_table(spark, table_path)
        replace_dates(stored.where(F.col(S.PICKUP_DATE).isin(untidy)), untidy, table_path, journal, file_rows)
    return dates().drop("largest")


def replace_files(
    new_versions: DataFrame, files: Sequence[str], table_path: str, journal: str, file_rows: int = FILE_ROWS
) -> DataFrame:
    """Put the clean trips of republished ``files`` in place of the stored ones; returns the stored table.

    ``new_versions`` holds raw records; those of other files are ignored.  A file's old and
    new trips may lie on different dates.  Dates with neither are not read or written, and
    trips of other files stay as they are.  A file without records loses its trips.
    """
    spark = new_versions.sparkSession
    finish_replacement(spark, table_path, journal, file_rows)
    republished = F.coalesce(F.col(S.SOURCE_FILE).isin(list(files)), F.lit(False))
    fresh = clean_trips(new_versions.where(republished))
    stored = read_clean_table(spark, table_path)
    touched = stored.where(republished).select(S.PICKUP_DATE).union(fresh.select(S.PICKUP_DATE)).distinct()
    dates = [r[0] for r in touched.collect()]
    if dates:
        others = stored.where(F.col(S.PICKUP_DATE).isin(dates) & ~republished)
        replace_dates(others.unionByName(fresh), dates, table_path, journal, file_rows)
    return read_clean_table(spark, table_path)
