"""Structured Streaming versions of the landing, cleaning and report jobs.

Every stream reads new files from a folder with a declared schema (no inference,
no surprise columns) and keeps its progress in a checkpoint folder, so a stopped
query restarts where it left off without losing or doubling rows:

* appending jobs write through Spark's file sink, whose commit log makes each
  micro-batch land exactly once;
* running aggregates keep their state in the checkpoint (RocksDB state store,
  which spills to local disk and snapshots to the checkpoint, so state can grow
  past memory) and, after every micro-batch, replace a small result table with
  the complete current answer.  Rewriting the same epoch after a failure writes
  the same answer again.

No watermark is set on the aggregates: a record counts for its own hour, date or
window however late it arrives.  Their state holds one row per key (hours,
dates, 15-minute windows, zones), which grows with the time span covered, not
with the number of records.  Deduplication keeps one state row per trip id; that
is inherent to exact deduplication against arbitrarily late repeats, and it is
spread over the shuffle partitions by id hash.

``available_now=True`` processes everything present and stops (batch-style
scheduling of a streaming job); otherwise the query keeps watching the folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hackney import schema as S
from hackney.functions import trip_fields as TF
from hackney.operators import aggregates as A
from hackney.operators import cleaning as C
from hackney.plans.common import CLEAN_TRIPS_CTE
from hackney.sources.files import write_parquet

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def _trigger(writer: DataStreamWriter, available_now: bool, interval: str) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _start_stateful(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` with the RocksDB state store unless the session names another one.

    A query copies the session's settings when it starts and records its state
    store in the checkpoint, so the setting is put back right after the start.
    """
    previous = spark.conf.get(STATE_STORE_CONF, None)
    default = previous is None or previous.endswith("HDFSBackedStateStoreProvider")
    if default:
        spark.conf.set(STATE_STORE_CONF, STATE_STORE)
    try:
        return writer.start()
    finally:
        if default:
            if previous is None:
                spark.conf.unset(STATE_STORE_CONF)
            else:
                spark.conf.set(STATE_STORE_CONF, previous)


def read_trip_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Trip records as a stream of new Parquet files in ``source_dir``, with the declared trip schema."""
    reader = spark.readStream.schema(S.TRIP_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def stream_ingest_csv(
    spark: SparkSession,
    watched_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int = 1,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Land CSV trip files as they appear in ``watched_dir``, each exactly once, into one Parquet table.

    Files are read with a declared schema of 18 text columns; each file's header
    line is checked against it.  Values keep their exact text and empty fields
    are NULL.
    """
    lines = (
        spark.readStream.schema(S.TEXT_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(watched_dir)
    )
    writer = lines.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer.outputMode("append"), available_now, interval).start()


def stream_clean_trips(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Clean trip records as files arrive and append them to a table partitioned by pickup date."""
    clean = C.clean_trips(read_trip_stream(spark, source_dir, files_per_batch))
    writer = (
        clean.writeStream.format("parquet")
        .partitionBy(S.PICKUP_DATE)
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def stream_dedup_trips(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Pass each trip id on once, however late a resent copy arrives; ids seen are kept in state."""
    unique = read_trip_stream(spark, source_dir, files_per_batch).dropDuplicates([S.TRIP_ID])
    writer = (
        unique.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _start_stateful(spark, _trigger(writer, available_now, interval))


def _complete_result(
    spark: SparkSession,
    aggregated: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    finish: Callable[[DataFrame], DataFrame],
    available_now: bool,
    interval: str,
) -> StreamingQuery:
    """Keep ``result_dir`` equal to the complete current answer after every micro-batch."""

    def replace_result(batch: DataFrame, epoch_id: int) -> None:
        write_parquet(finish(batch), result_dir)

    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(replace_result)
    )
    return _start_stateful(spark, _trigger(writer, available_now, interval))


def stream_fare_by_hour(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
    available_now: bool = True, files_per_batch: int | None = None, interval: str = "1 minute",
) -> StreamingQuery:
    """Running mean fare per pickup hour over clean trips."""
    clean = C.clean_trips(read_trip_stream(spark, source_dir, files_per_batch))
    agg = clean.groupBy(S.PICKUP_HOUR).agg(F.avg(S.FARE).alias("avg_fare"))
    return _complete_result(spark, agg, result_dir, checkpoint_dir, lambda b: b, available_now, interval)


def stream_daily_tip_percent(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
    available_now: bool = True, files_per_batch: int | None = None, interval: str = "1 minute",
) -> StreamingQuery:
    """Running mean per-trip tip percent of fare per pickup date, to 2 places."""
    clean = C.with_tip(C.clean_trips(read_trip_stream(spark, source_dir, files_per_batch)))
    agg = clean.groupBy(S.PICKUP_DATE).agg(A.mean_ratio(S.TIP, S.FARE, scale=100.0).alias("avg_tip_percent"))
    return _complete_result(spark, agg, result_dir, checkpoint_dir, lambda b: b, available_now, interval)


def stream_zone_counts(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
    available_now: bool = True, files_per_batch: int | None = None, interval: str = "1 minute",
) -> StreamingQuery:
    """Running clean-trip count per pickup zone; a hot zone is pre-aggregated in every task."""
    clean = C.clean_trips(read_trip_stream(spark, source_dir, files_per_batch))
    agg = clean.where(F.col(S.PICKUP_ZONE).isNotNull()).groupBy(S.PICKUP_ZONE).agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    return _complete_result(spark, agg, result_dir, checkpoint_dir, lambda b: b, available_now, interval)


def stream_trips_per_window(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
    available_now: bool = True, files_per_batch: int | None = None, interval: str = "1 minute",
    window: str = "15 minutes", late_limit: str | None = None,
) -> StreamingQuery:
    """Clean trips and fare total per pickup-time window (aligned to the wall clock).

    Without ``late_limit`` every record counts however late it arrives: window
    state is kept for all time and ``result_dir`` is replaced with the complete
    answer after each micro-batch.  With ``late_limit`` (for example
    ``"2 hours"``) a watermark trails the latest pickup seen by that much; a
    window is appended to ``result_dir`` once, when the watermark passes its
    end, and its state is dropped.  Records older than the watermark are then
    ignored, which bounds state for a long-running feed.
    """
    clean = C.clean_trips(read_trip_stream(spark, source_dir, files_per_batch))
    if late_limit is None:
        event, bound = F.col(S.PICKUP), (lambda c: c)
    else:
        # watermarks need an instant; the wall-clock reading is taken as UTC, which
        # keeps order, distances and quarter-hour alignment in every session zone
        clean = clean.withColumn("_event", TF.as_instant(S.PICKUP)).withWatermark("_event", late_limit)
        event, bound = F.col("_event"), TF.as_wall_clock
    agg = clean.groupBy(F.window(event, window).alias("w")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum(S.FARE).alias("total_fare")
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            bound(F.col("w.start")).alias("window_start"),
            bound(F.col("w.end")).alias("window_end"),
            "trip_count",
            "total_fare",
        )

    if late_limit is None:
        return _complete_result(spark, agg, result_dir, checkpoint_dir, finish, available_now, interval)
    writer = (
        finish(agg).writeStream.format("parquet")
        .option("path", result_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _start_stateful(spark, _trigger(writer, available_now, interval))


def stream_resend_bursts(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
    available_now: bool = True, files_per_batch: int | None = None, interval: str = "1 minute",
    pause_minutes: int = 30, least: int = 3,
) -> StreamingQuery:
    """Bursts of ``least`` or more copies of one record, each at most ``pause_minutes`` after the one before.

    Every run of copies is a session kept in state, also a single copy, as a late one may
    lengthen a run or join two.  Copies without an arrival time are ignored.  The state grows
    with the records, not with their copies, and is spread by record id.
    """
    reader = spark.readStream.schema(S.ARRIVAL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    copies = reader.parquet(source_dir).where(F.col("received_at").isNotNull())
    # a session ends before its pause is over; one more microsecond lets a copy at the very end still join
    pause = f"{pause_minutes} minutes 1 microsecond"
    runs = copies.groupBy(S.TRIP_ID, F.session_window("received_at", pause)).agg(
        F.min("received_at").alias("burst_start"), F.max("received_at").alias("burst_end"), F.count(F.lit(1)).alias("copy_count")
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("copy_count") >= least).select(S.TRIP_ID, "burst_start", "burst_end", "copy_count")

    return _complete_result(spark, runs, result_dir, checkpoint_dir, finish, available_now, interval)


# Final answers of the running aggregates in SQL over ``trip_records`` (the batch reports cover the rest).
TRIPS_PER_WINDOW_SQL = CLEAN_TRIPS_CTE + """
SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) + INTERVAL 15 MINUTE AS window_end,
       count(*) AS trip_count, sum(fare_amount) AS total_fare
FROM clean GROUP BY 1, 2 ORDER BY 1
"""

ZONE_COUNTS_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_zone, count(*) AS trip_count FROM clean WHERE pickup_zone IS NOT NULL GROUP BY 1 ORDER BY 1
"""

RESEND_BURSTS_SQL = """
WITH copies AS (
  SELECT trip_id, received_at,
         coalesce(received_at - lag(received_at) OVER (PARTITION BY trip_id ORDER BY received_at) > INTERVAL 30 MINUTE, true) AS opens
  FROM record_arrivals WHERE received_at IS NOT NULL
),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY trip_id ORDER BY received_at ROWS UNBOUNDED PRECEDING) AS run FROM copies)
SELECT trip_id, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS copy_count
FROM runs GROUP BY trip_id, run HAVING count(*) >= 3
"""
