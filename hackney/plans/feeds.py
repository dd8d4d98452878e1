"""Jobs across feeds and files: one clean table from two feeds, and how late repeated records arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney import schema as S
from hackney.functions import text_parsing as P
from hackney.functions import trip_fields as TF
from hackney.operators.cleaning import clean_trips
from hackney.operators.trip_copies import reduce_by_trip
from hackney.plans.clean_table import in_clean_order, read_clean_table
from hackney.plans.common import CLEAN_TRIPS_CTE
from hackney.plans.text_feed import PARSED_TRIP_TEXT_SQL
from hackney.sources.files import write_partitioned_parquet
from hackney.sources.tables import record_arrivals, trip_records, trip_text
from hackney.sources.workspace import run_folder


def stored_flag(text: str | Column) -> Column:
    """``Y`` or ``N`` from either letter in any case or width, white space ignored; anything else is NULL."""
    letter = F.regexp_extract(TF.col(text), r"^\s*([YyNnＹｙＮｎ])\s*\z", 1)
    return F.when(letter.isin(*"YyＹｙ"), "Y").when(letter.isin(*"NnＮｎ"), "N")


def typed_trip_text(text: DataFrame) -> DataFrame:
    """Lines of the text feed with the types of trip records; whatever does not parse is NULL.

    Lines whose ``trip_id`` is no whole number are left out.  ``line_no`` stays.
    """
    parsers = {T.TimestampNTZType(): P.parse_time, T.IntegerType(): P.parse_integer, T.DoubleType(): P.parse_number}
    trip_id = F.when(F.col(S.TRIP_ID).rlike(P.INTEGER_PATTERN), F.col(S.TRIP_ID).try_cast("bigint"))
    fields = [parsers[kind](name).alias(name) for name, kind in S.TRIP_FIELDS if kind in parsers]
    typed = text.select(trip_id.alias(S.TRIP_ID), *fields, stored_flag("store_and_fwd_flag").alias("store_and_fwd_flag"), S.SOURCE_FILE, "line_no")
    return typed.where(F.col(S.TRIP_ID).isNotNull())


def merge_trip_feeds(records: DataFrame, text: DataFrame) -> DataFrame:
    """Clean trips of both feeds, each trip id once.

    A typed record goes before any line of text; among lines the first by file name and line
    number.  One grouping by trip id decides; a trip that was resent very often does not gather
    in one place.
    """
    typed = clean_trips(records).select(*S.CLEAN_COLUMNS, F.lit(0).cast("bigint").alias("line_no"), F.lit(0).alias("feed"))
    lines = clean_trips(typed_trip_text(text)).select(*S.CLEAN_COLUMNS, "line_no", F.lit(1).alias("feed"))
    rank = F.struct("feed", F.when(F.col("feed") == 1, F.col(S.SOURCE_FILE)), "line_no")
    best = F.min_by(F.struct(*S.CLEAN_COLUMNS), rank).alias("trip")
    return reduce_by_trip(typed.unionAll(lines), lambda trips: trips.groupBy(S.TRIP_ID).agg(best).select("trip.*"))


def store_merged_feeds(records: DataFrame, text: DataFrame, table_path: str) -> DataFrame:
    """Merge both feeds, store the trips by pickup date in place of the earlier table, and read them back."""
    write_partitioned_parquet(merge_trip_feeds(records, text), table_path, S.PICKUP_DATE)
    return in_clean_order(read_clean_table(records.sparkSession, table_path))


def resend_delay_by_file(arrivals: DataFrame) -> DataFrame:
    """Per file of the first copy and file of a repeated one: repeated copies, mean and longest delay in hours.

    A record's first copy is the earliest, of equally early ones that of the first file name.
    Copies without an arrival time are left out.  The copies of a record are summed up per
    file before they meet, so a record sent a million times is a few rows when its first copy
    is looked up.  Sums are exact: microseconds in decimals.
    """
    micros = TF.epoch_micros("received_at").cast("decimal(20,0)")
    per_file = (
        arrivals.where(F.col("received_at").isNotNull())
        .groupBy(S.TRIP_ID, S.SOURCE_FILE)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(micros).alias("earliest"), F.max(micros).alias("latest"), F.sum(micros).alias("total"))
    )
    first = F.min(F.struct("earliest", F.col(S.SOURCE_FILE).alias("file"))).over(Window.partitionBy(S.TRIP_ID))
    is_first = (F.col(S.SOURCE_FILE) == F.col("first.file")).cast("int")
    repeats = per_file.withColumn("first", first).select(
        F.col("first.file").alias("first_file"),
        F.col(S.SOURCE_FILE).alias("repeat_file"),
        (F.col("copies") - is_first).alias("repeats"),
        (F.col("total") - F.col("first.earliest") * F.col("copies")).alias("delay"),
        (F.col("latest") - F.col("first.earliest")).alias("longest"),
    )
    micros_per_hour = F.lit(3.6e9)
    return (
        repeats.where("repeats > 0")
        .groupBy("first_file", "repeat_file")
        .agg(
            F.sum("repeats").alias("repeat_count"),
            (F.sum("delay").cast("double") / F.sum("repeats") / micros_per_hour).alias("avg_delay_hours"),
            (F.max("longest").cast("double") / micros_per_hour).alias("max_delay_hours"),
        )
    )


def run_merge_trip_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'merge_trip_feeds')}/trips_merged"
    return store_merged_feeds(trip_records(spark, tables_dir), trip_text(spark, tables_dir), path)


def run_resend_delay_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resend_delay_by_file(record_arrivals(spark, tables_dir))


def _typed_sql(name: str, kind: T.DataType) -> str:
    if name == "store_and_fwd_flag":
        flag = f"regexp_replace({name}, '^\\s+|\\s+$', '', 'g')"
        return f"CASE WHEN {flag} IN ('Y', 'y', 'Ｙ', 'ｙ') THEN 'Y' WHEN {flag} IN ('N', 'n', 'Ｎ', 'ｎ') THEN 'N' END AS {name}"
    return f"try_cast({name} AS {kind.simpleString().replace('timestamp_ntz', 'timestamp')}) AS {name}"


_LINE_FIELDS = ", ".join(_typed_sql(name, kind) for name, kind in S.TRIP_FIELDS)

MERGE_TRIP_FEEDS_SQL = CLEAN_TRIPS_CTE + f"""
, parsed AS (
{PARSED_TRIP_TEXT_SQL}
),
typed AS (SELECT {_LINE_FIELDS}, line_no FROM parsed),
both_feeds AS (
  SELECT *, 0 AS feed, 0 AS line_no FROM clean
  UNION ALL BY NAME
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, 1 AS feed
  FROM typed WHERE trip_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND trip_distance > 0 AND fare_amount > 0
)
SELECT DISTINCT ON (trip_id) * EXCLUDE (feed, line_no) FROM both_feeds ORDER BY trip_id, feed, source_file, line_no
"""

RESEND_DELAY_BY_FILE_SQL = """
WITH copies AS (
  SELECT trip_id, source_file, received_at, first_value(source_file) OVER trip AS first_file, first_value(received_at) OVER trip AS first_at,
         row_number() OVER trip AS place
  FROM record_arrivals WHERE received_at IS NOT NULL
  WINDOW trip AS (PARTITION BY trip_id ORDER BY received_at, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT first_file, source_file AS repeat_file, count(*) AS repeat_count,
       avg((epoch_us(received_at) - epoch_us(first_at)) / 3.6e9) AS avg_delay_hours,
       max((epoch_us(received_at) - epoch_us(first_at)) / 3.6e9) AS max_delay_hours
FROM copies WHERE place > 1 GROUP BY 1, 2
"""
