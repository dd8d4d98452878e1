"""The CSV text feed: land files, parse fields strictly, clean, and run the nightly chain.

Text fields are parsed by JVM-side expressions (a regular-expression gate and a
``try_cast``), so a malformed value becomes NULL and never fails a task.  The
same rule as for typed records then decides which lines are trips.

``nightly_trip_reports`` is the whole batch chain: land every CSV file of a
folder as Parquet, clean the landed rows, store them by pickup date, and compute
and publish the six reports from the stored table.  Each step replaces its
previous output, so a rerun after a stop anywhere gives the same results.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney import schema as S
from hackney.operators import aggregates as A
from hackney.functions import text_parsing as P
from hackney.operators.cleaning import clean_condition, clean_trips
from hackney.plans import reports as R
from hackney.plans.clean_table import describe_schema
from hackney.sources.files import read_csv, read_parquet, write_parquet, write_partitioned_parquet
from hackney.sources.tables import trip_text
from hackney.sources.workspace import checkpoint_root, run_folder

# Columns of a cleaned text line, in output order.
CLEAN_TEXT_COLUMNS = [S.SOURCE_FILE, "line_no"] + S.TEXT_FIELDS + [S.PICKUP_DATE, S.PICKUP_HOUR]


def parse_trip_text(text: DataFrame) -> DataFrame:
    """Parse the typed fields of raw CSV lines; other fields and columns keep their text.

    Times become ``timestamp_ntz``, ``passenger_count`` an int, distance, fare,
    tip and total doubles.  Anything that does not parse is NULL.
    """
    typed: dict[str, Column] = {}
    for c in S.TEXT_TIME_FIELDS:
        typed[c] = P.parse_time(c)
    for c in S.TEXT_INTEGER_FIELDS:
        typed[c] = P.parse_integer(c)
    for c in S.TEXT_NUMBER_FIELDS:
        typed[c] = P.parse_number(c)
    return text.withColumns(typed)


def clean_trip_text(text: DataFrame) -> DataFrame:
    """Parsed lines that are trips (pickup parsed, distance and fare above 0), with pickup date and hour."""
    return clean_trips(parse_trip_text(text))


def text_parse_failures(text: DataFrame) -> DataFrame:
    """Per parsed field: values that are empty (NULL or blank) and values that fail to parse.

    One pass computes all fourteen counts; ``stack`` then gives one row per field.
    """
    fields = (
        [(c, P.parse_time) for c in S.TEXT_TIME_FIELDS]
        + [(c, P.parse_integer) for c in S.TEXT_INTEGER_FIELDS]
        + [(c, P.parse_number) for c in S.TEXT_NUMBER_FIELDS]
    )
    aggs = []
    for c, parse in fields:
        blank = P.is_blank(c)
        aggs.append(F.count(F.when(blank, 1)).alias(f"{c}__empty"))
        aggs.append(F.count(F.when(~blank & parse(c).isNull(), 1)).alias(f"{c}__bad"))
    counts = text.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__empty`, `{c}__bad`" for c, _ in fields)
    return counts.select(F.expr(f"stack({len(fields)}, {stack}) AS (column_name, empty_count, bad_count)"))


def line_content(fields: list[str] = S.TEXT_FIELDS) -> Column:
    """A line's exact content as one value: a missing trailing field differs from an empty one."""
    return F.to_json(F.struct(*fields))


def repeated_lines(text: DataFrame) -> DataFrame:
    """Lines that repeat an earlier line of the same file word for word, with the line they repeat.

    Identical lines are grouped by file and content with a partial aggregate
    (a line repeated a million times still leaves one row per task), and each
    repeat is matched to its group's first line by an equi-join on that key;
    adaptive execution splits a heavily repeated key across tasks.  The join is
    a merge join: Spark takes a line's content for a few bytes and would send
    the whole feed through the driver to broadcast it.
    """
    keyed = text.select(S.SOURCE_FILE, "line_no", line_content().alias("_content"))
    firsts = (
        keyed.groupBy(S.SOURCE_FILE, "_content")
        .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
    )
    return (
        keyed.join(firsts.hint("merge"), [S.SOURCE_FILE, "_content"])
        .where(F.col("line_no") > F.col("first_line_no"))
        .select(S.SOURCE_FILE, "line_no", "first_line_no")
        .orderBy(S.SOURCE_FILE, "line_no")
    )


def text_feed_balance(text: DataFrame) -> DataFrame:
    """Per source file: lines, lines that clean into trips, lines without a parsable pickup, and repeated lines.

    One scan: equal lines of a file are grouped first, so each distinct line is parsed
    once and counts as often as it occurs.
    """
    fields = F.first(F.struct(*S.TEXT_FIELDS)).alias("_fields")
    lines = text.groupBy(S.SOURCE_FILE, line_content().alias("_content")).agg(F.count(F.lit(1)).alias("_copies"), fields)
    parsed = parse_trip_text(lines.select(S.SOURCE_FILE, "_copies", "_fields.*"))

    def counted(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_copies")).otherwise(0))

    return (
        parsed.groupBy(S.SOURCE_FILE)
        .agg(
            F.sum("_copies").alias("line_count"),
            counted(clean_condition()).alias("clean_count"),
            counted(F.col(S.PICKUP).isNull()).alias("bad_pickup_count"),
            F.sum(F.col("_copies") - 1).alias("repeated_line_count"),
        )
        .transform(A.sorted_small, S.SOURCE_FILE)
    )


def store_clean_text(text: DataFrame, table_path: str) -> DataFrame:
    """Clean parsed lines, store them partitioned by pickup date (replacing the table), read back."""
    clean = clean_trip_text(text)
    write_partitioned_parquet(clean, table_path, S.PICKUP_DATE)
    # a table without a single clean line has no file to take the schema from
    fields = sorted(clean.schema.fields, key=lambda field: field.name == S.PICKUP_DATE)
    return read_parquet(text.sparkSession, table_path, T.StructType(fields))


@dataclass
class Landing:
    """A landed CSV folder: the table as stored, its schema and a preview."""

    table: DataFrame
    schema: DataFrame
    preview: DataFrame

    def show(self) -> None:
        """Print the landed schema and the preview rows."""
        self.schema.show(100, truncate=False)
        self.preview.show(truncate=False)


def ingest_csv_to_parquet(
    spark: SparkSession,
    csv_dir: str,
    parquet_dir: str,
    preview_rows: int = 20,
    schema: T.StructType | None = None,
) -> Landing:
    """Land every CSV file of ``csv_dir`` as one Parquet table, all rows and columns, as text.

    Column names come from the header; values keep their exact text (spaces,
    case, long values); empty and missing trailing fields are NULL.  The output
    replaces any earlier one.  No schema-inference pass is made over the data.
    With ``schema`` (text columns in file order) every file's header is checked
    against it, so a file with reordered columns fails instead of landing
    shifted values.
    """
    write_parquet(read_csv(spark, csv_dir, schema), parquet_dir)
    landed = read_parquet(spark, parquet_dir)
    return Landing(landed, describe_schema(landed), landed.limit(preview_rows))


def plain_name(name: str) -> str:
    """A header name without surrounding white space, in lower case."""
    return name.strip().lower()


def files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files below ``folder``, grouped by their header of plain names.

    Spark reads the first line of each file only.  A header that names a column twice is an error.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for uri in sorted(spark.read.text(folder).inputFiles()):
        path = unquote(uri)
        line = spark.read.text(path).limit(1)
        header = tuple(plain_name(name) for name in read_csv_line(line))
        if len(set(header)) < len(header):
            raise ValueError(f"{path} names a column twice: {header}")
        if header:
            groups.setdefault(header, []).append(path)
    return groups


def read_csv_line(line: DataFrame) -> list[str]:
    """The fields of a one-row text table's CSV line; none if the table is empty."""
    rows = line.collect()
    return next(csv.reader([rows[0][0]])) if rows else []


def ingest_changed_layouts(spark: SparkSession, folder: str, table_path: str, columns: Sequence[str]) -> DataFrame:
    """Land CSV files of differing layouts as one Parquet table of text columns, replacing earlier output.

    ``folder`` holds a folder ``source_file=NAME`` per file.  Each value lands in the column
    that its file's header names, whatever the name's case, white space around it, or place.
    ``columns`` come out in their order after ``source_file``; a column that a file
    lacks is NULL there, as are empty fields.  A header name outside ``columns`` is an error, so
    that a new column is noticed instead of lost.  Files of one layout are read together, in a single scan.
    """
    landed = None
    for header, paths in files_by_header(spark, folder).items():
        unknown = set(header) - set(columns)
        if unknown:
            raise ValueError(f"{paths[0]} has columns that are not expected: {sorted(unknown)}")
        schema = T.StructType([T.StructField(name, T.StringType()) for name in (*header, S.SOURCE_FILE)])
        lines = spark.read.schema(schema).option("header", True).option("basePath", folder).csv(paths)
        missing = [F.lit(None).cast("string").alias(name) for name in columns if name not in header]
        lines = lines.select(S.SOURCE_FILE, *header, *missing).select(S.SOURCE_FILE, *columns)
        landed = lines if landed is None else landed.union(lines)
    if landed is None:
        raise FileNotFoundError(f"no CSV files with a header under {folder}")
    write_parquet(landed, table_path)
    return read_parquet(spark, table_path, landed.schema)


def nightly_trip_reports(spark: SparkSession, csv_dir: str, out_root: str) -> DataFrame:
    """Land, clean, store and report: the whole chain; one row per published report with its size.

    Outputs under ``out_root``: ``landed`` (Parquet), ``trips_clean`` (by pickup
    date), and each report under ``reports/`` and ``reports_archive/``.  The
    mean distance, mean fare and revenue-per-mile reports come from one
    aggregation by pickup hour, so the stored table is scanned four times for
    six reports.
    """
    landing = ingest_csv_to_parquet(spark, csv_dir, f"{out_root}/landed", schema=S.TEXT_SCHEMA)
    landing.show()
    clean = store_clean_text(landing.table, f"{out_root}/trips_clean")
    # the three hour-keyed reports share one scan of the stored table
    checkpoint_root(spark)
    hourly = R.split_hourly_means(R.hourly_trip_means(clean).checkpoint(eager=True))
    sizes = []
    for name, build in R.REPORTS.items():
        report = hourly[name] if name in hourly else build(clean)
        published = R.publish(spark, name, report, out_root)
        sizes.append(published.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count"))
    out = sizes[0]
    for s in sizes[1:]:
        out = out.unionByName(s)
    return out


def run_clean_trip_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'clean_trip_text')}/trips_text_clean"
    return store_clean_text(trip_text(spark, tables_dir), path).select(*CLEAN_TEXT_COLUMNS)


def run_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_lines(trip_text(spark, tables_dir))


def run_text_feed_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_feed_balance(trip_text(spark, tables_dir))


def run_text_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_parse_failures(trip_text(spark, tables_dir))


# SQL forms of the parsing rules over a ``trip_text`` table.
_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
    "AND substr({c}, 1, 4) <> '0000' THEN try_cast({c} AS TIMESTAMP) END"
)
_NUMBER_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?|[Nn][Aa][Nn])\\s*') "
    "THEN try_cast(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)
_INTEGER_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\s*[+-]?\\d+\\s*') "
    "THEN try_cast(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS INTEGER) END"
)


def _parsed_select() -> str:
    cols = []
    for c in [S.SOURCE_FILE, "line_no"] + S.TEXT_FIELDS:
        if c in S.TEXT_TIME_FIELDS:
            cols.append(_TIME_SQL.format(c=c) + f" AS {c}")
        elif c in S.TEXT_INTEGER_FIELDS:
            cols.append(_INTEGER_SQL.format(c=c) + f" AS {c}")
        elif c in S.TEXT_NUMBER_FIELDS:
            cols.append(_NUMBER_SQL.format(c=c) + f" AS {c}")
        else:
            cols.append(c)
    return ",\n  ".join(cols)


# Parsed lines of a ``trip_text`` table, every field in file order.
PARSED_TRIP_TEXT_SQL = f"SELECT {_parsed_select()}\nFROM trip_text"

CLEAN_TRIP_TEXT_SQL = f"""
WITH parsed AS (
{PARSED_TRIP_TEXT_SQL}
)
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour
FROM parsed
WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance > 0 AND fare_amount > 0
"""


def _failure_rows() -> str:
    parts = []
    for c in S.TEXT_TIME_FIELDS + S.TEXT_INTEGER_FIELDS + S.TEXT_NUMBER_FIELDS:
        if c in S.TEXT_TIME_FIELDS:
            parsed = _TIME_SQL.format(c=c)
        elif c in S.TEXT_INTEGER_FIELDS:
            parsed = _INTEGER_SQL.format(c=c)
        else:
            parsed = _NUMBER_SQL.format(c=c)
        blank = f"({c} IS NULL OR regexp_full_match({c}, '\\s*'))"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {blank}) AS empty_count, "
            f"count(*) FILTER (WHERE NOT {blank} AND ({parsed}) IS NULL) AS bad_count FROM trip_text"
        )
    return "\nUNION ALL\n".join(parts)


TEXT_PARSE_FAILURES_SQL = _failure_rows()


_ALL_FIELDS = ", ".join(S.TEXT_FIELDS)

REPEATED_LINES_SQL = f"""
WITH firsts AS (
  SELECT source_file, line_no, min(line_no) OVER (PARTITION BY source_file, {_ALL_FIELDS}) AS first_line_no
  FROM trip_text
)
SELECT source_file, line_no, first_line_no FROM firsts WHERE line_no > first_line_no ORDER BY 1, 2
"""

TEXT_FEED_BALANCE_SQL = f"""
WITH parsed AS (
{PARSED_TRIP_TEXT_SQL}
),
counts AS (
  SELECT source_file, count(*) AS line_count,
         count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance > 0 AND fare_amount > 0) AS clean_count,
         count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS bad_pickup_count
  FROM parsed GROUP BY 1
),
repeats AS (
  SELECT source_file, count(*) AS repeated_line_count FROM ({REPEATED_LINES_SQL.strip().rsplit("ORDER BY", 1)[0]}) GROUP BY 1
)
SELECT c.source_file, c.line_count, c.clean_count, c.bad_pickup_count, coalesce(r.repeated_line_count, 0) AS repeated_line_count
FROM counts c LEFT JOIN repeats r USING (source_file) ORDER BY 1
"""
