"""Reports on how the fleet is used: cabs in use, cabs per zone, trips that could have shared a cab.

Every report counts a resent trip once.  Trips become small events (a cab gets busy, a
cab arrives), and equal events are counted together before any ordering, so windows run
over distinct moments rather than over trips and stay short for the busiest zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney import schema as S
from hackney.functions import trip_fields as TF
from hackney.plans.common import SINGLE_TRIPS_CTE, clean_trip_records, single_trips

HOUR = 3600


def cabs_in_use_by_hour(clean: DataFrame, max_seconds: int = 4 * HOUR) -> DataFrame:
    """Per clock hour: trips underway at its start, on average, and at its busiest moment.

    A trip is underway from its pickup, included, to its drop-off, excluded.  Trips that do
    not last longer than 0 and less than ``max_seconds`` are left out.  A trip is split over
    the hours it touches; in each it gives one moment where the count rises and, if it ends
    there, one where it falls.  Changes at the same second are added up first, so the running
    count of an hour has at most 3,600 steps whatever the number of trips.
    """
    trips = single_trips(clean, S.PICKUP, S.DROPOFF).select(
        TF.epoch_seconds(S.PICKUP).alias("begin"), TF.epoch_seconds(S.DROPOFF).alias("end")
    )
    trips = trips.where((F.col("end") > F.col("begin")) & (F.col("end") - F.col("begin") < max_seconds))
    first, last = (F.floor(second / HOUR).cast("bigint") for second in (F.col("begin"), F.col("end") - 1))
    parts = trips.select("begin", "end", F.explode(F.sequence(first, last)).alias("hour"))
    rise = F.struct(F.greatest(F.col("begin") - F.col("hour") * HOUR, F.lit(0)).alias("second"), F.lit(1).alias("change"))
    fall = F.struct((F.col("end") - F.col("hour") * HOUR).alias("second"), F.lit(-1).alias("change"))
    changes = (
        parts.select("hour", F.explode(F.array(rise, fall)).alias("event"))
        .where(F.col("event.second") < HOUR)
        .groupBy("hour", "event.second")
        .agg(F.sum("event.change").alias("change"))
    )
    so_far = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_start = F.sum(F.when(F.col("second") == 0, F.col("change")).otherwise(0))
    return (
        changes.withColumn("in_use", F.sum("change").over(so_far))
        .groupBy("hour")
        .agg(
            at_start.alias("in_use_at_start"),
            (F.sum(F.col("change") * (HOUR - F.col("second"))) / F.lit(float(HOUR))).alias("avg_in_use"),
            F.max("in_use").alias("peak_in_use"),
        )
        .select(TF.clock_hour_start("hour").alias("hour_start"), "in_use_at_start", "avg_in_use", "peak_in_use")
    )


def cab_balance_by_zone_hour(clean: DataFrame) -> DataFrame:
    """Per zone and clock hour: occupied cabs that leave, occupied cabs that arrive, and the difference.

    A trip leaves its pickup zone in the hour of its pickup and arrives in its drop-off zone
    in the hour of its drop-off.  Trips without a pickup zone or drop-off time are left out.
    """
    complete = clean.where(F.col(S.PICKUP_ZONE).isNotNull() & F.col(S.DROPOFF).isNotNull())
    trips = single_trips(complete, S.PICKUP, S.DROPOFF, S.PICKUP_ZONE, S.DROPOFF_ZONE)

    def event(zone: str, time: str, leaves: int):
        return F.struct(F.col(zone).alias("zone"), TF.clock_hour_number(time).alias("hour"), F.lit(leaves).alias("leaves"))

    both = F.explode(F.array(event(S.PICKUP_ZONE, S.PICKUP, 1), event(S.DROPOFF_ZONE, S.DROPOFF, 0)))
    counted = (
        trips.select(both.alias("event"))
        .groupBy("event.zone", "event.hour")
        .agg(F.sum("event.leaves").alias("departures"), F.sum(1 - F.col("event.leaves")).alias("arrivals"))
    )
    return counted.select(
        "zone",
        TF.clock_hour_start("hour").alias("hour_start"),
        "departures",
        "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_arrivals"),
    )


def shareable_trips_by_date(clean: DataFrame, reach_seconds: int = 300, slice_seconds: int = 6 * HOUR) -> DataFrame:
    """Per pickup date: trips, and those that another trip between the same zones starts within ``reach_seconds`` of.

    Trips of one zone pair are counted per pickup instant first.  The instants are then cut
    into time slices, and those within reach of a slice's edge also visit the neighbouring
    slice, so each slice finds the nearest instant before and after without seeing the rest.
    A zone pair that holds most of all trips is therefore spread over as many tasks as it has
    slices.  Trips without a pickup zone are left out; one without a drop-off zone shares none.
    """
    reach, slice_length = reach_seconds * 1_000_000, slice_seconds * 1_000_000
    trips = single_trips(clean.where(F.col(S.PICKUP_ZONE).isNotNull()), S.PICKUP, S.PICKUP_ZONE, S.DROPOFF_ZONE)
    instants = trips.groupBy(S.PICKUP_ZONE, S.DROPOFF_ZONE, S.PICKUP).agg(F.count(F.lit(1)).alias("trips"))

    def slice_of(micros):
        return F.floor(micros / slice_length).cast("bigint")

    at = F.col("at")
    visited = F.explode(F.sequence(slice_of(at - reach), slice_of(at + reach)))
    placed = instants.withColumn("at", TF.epoch_micros(S.PICKUP)).withColumn("slice", visited)
    in_time = Window.partitionBy(S.PICKUP_ZONE, S.DROPOFF_ZONE, "slice").orderBy("at")
    near = (F.col("trips") > 1) | (at - F.lag("at").over(in_time) <= reach) | (F.lead("at").over(in_time) - at <= reach)
    shared = F.coalesce(near & F.col(S.DROPOFF_ZONE).isNotNull(), F.lit(False))
    return (
        placed.withColumn("shared", shared)
        .where(F.col("slice") == slice_of(at))
        .groupBy(TF.pickup_date().alias(S.PICKUP_DATE))
        .agg(F.sum("trips").alias("trip_count"), F.sum(F.when(F.col("shared"), F.col("trips")).otherwise(0)).alias("shareable_count"))
    )


def emptied_cab_reuse_by_zone(
    clean: DataFrame, wait_seconds: int = 600, max_seconds: int = 4 * HOUR, slice_seconds: int = 6 * HOUR
) -> DataFrame:
    """Per zone: pickups, drop-offs, and the most pickups that cabs emptied there up to ``wait_seconds`` before can serve.

    A cab serves one pickup and a pickup takes one cab.  All cabs wait equally long, so it is
    best to send the one that has waited longest, and the number of waiting cabs is all
    there is to know about a moment: those that still wait, plus the drop-offs, less the pickups.

    A zone is cut into time slices, which are worked on apart.  How many cabs wait when a
    slice begins is unknown then, but it matters in a simple way only: each further cab gives one
    more served pickup until some number is reached, and the cabs left at the end follow
    from those at the start by adding a constant and keeping within two bounds.  Running a slice with
    no cab and with any number of cabs finds these numbers.  A last pass strings the slices of a
    zone together.  Events of the same second are added up first, so a slice has at most
    ``slice_seconds`` steps however busy its zone is.  Trips that do not last longer than 0
    and less than ``max_seconds`` are left out, as are those without a pickup zone.
    """
    trips = single_trips(clean.where(F.col(S.PICKUP_ZONE).isNotNull()), S.PICKUP, S.DROPOFF, S.PICKUP_ZONE, S.DROPOFF_ZONE).select(
        S.PICKUP_ZONE, S.DROPOFF_ZONE, TF.epoch_seconds(S.PICKUP).alias("begin"), TF.epoch_seconds(S.DROPOFF).alias("end")
    )
    trips = trips.where((F.col("end") > F.col("begin")) & (F.col("end") - F.col("begin") < max_seconds))

    def event(zone: str, second: str, emptied: int):
        return F.struct(F.col(zone).alias("zone"), F.col(second).alias("second"), F.lit(emptied).alias("emptied"))

    moments = (
        trips.select(F.explode(F.array(event(S.PICKUP_ZONE, "begin", 0), event(S.DROPOFF_ZONE, "end", 1))).alias("event"))
        .groupBy("event.zone", "event.second")
        .agg(F.sum("event.emptied").alias("emptied"), F.sum(1 - F.col("event.emptied")).alias("pickups"))
    )

    def slice_of(second):
        return F.floor(second / slice_seconds).cast("bigint")

    second = F.col("second")
    # drop-offs shortly before a slice also visit it, to show how many cabs can still be waiting
    visited = moments.withColumn("slice", F.explode(F.sequence(slice_of(second), slice_of(second + wait_seconds))))
    before = Window.partitionBy("zone", "slice").orderBy("second").rangeBetween(-wait_seconds, -1)
    slices = (
        visited.withColumn("recent", F.coalesce(F.sum("emptied").over(before), F.lit(0)).cast("bigint"))
        .where(F.col("slice") == slice_of(second))
        .groupBy("zone", "slice")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("emptied").alias("emptied"),
            F.array_sort(F.collect_list(F.struct("second", "recent", "emptied", "pickups"))).alias("steps"),
        )
    )

    def run_slice(waiting):
        """Cabs left and pickups served when ``waiting`` cabs are there at the start."""
        def step(state, now):
            cabs = F.least(state["waiting"], now["recent"]) + now["emptied"]
            served = F.least(cabs, now["pickups"])
            return F.struct((cabs - served).alias("waiting"), (state["served"] + served).alias("served"))

        return F.aggregate("steps", F.struct(waiting.cast("bigint").alias("waiting"), F.lit(0).cast("bigint").alias("served")), step)

    ends = slices.select("zone", "slice", "pickups", "emptied", run_slice(F.lit(0)).alias("none"), run_slice(F.lit(2**62)).alias("any"))

    def string_together(state, part):
        left = state["waiting"] + part["emptied"] - part["pickups"]
        gained = F.least(state["waiting"], part["any"]["served"] - part["none"]["served"])
        return F.struct(
            F.greatest(part["none"]["waiting"], F.least(part["any"]["waiting"], left)).alias("waiting"),
            (state["served"] + part["none"]["served"] + gained).alias("served"),
        )

    nothing = F.struct(F.lit(0).cast("bigint").alias("waiting"), F.lit(0).cast("bigint").alias("served"))
    parts = F.array_sort(F.collect_list(F.struct("slice", "pickups", "emptied", "none", "any")))
    return ends.groupBy("zone").agg(
        F.sum("pickups").alias("pickup_count"),
        F.sum("emptied").alias("dropoff_count"),
        F.aggregate(parts, nothing, string_together, lambda state: state["served"]).alias("reuse_count"),
    )


def run_cabs_in_use_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cabs_in_use_by_hour(clean_trip_records(spark, tables_dir))


def run_cab_balance_by_zone_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cab_balance_by_zone_hour(clean_trip_records(spark, tables_dir))


def run_shareable_trips_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shareable_trips_by_date(clean_trip_records(spark, tables_dir))


def run_emptied_cab_reuse_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emptied_cab_reuse_by_zone(clean_trip_records(spark, tables_dir))


# The peak of an hour is reached at its start or at some pickup within it.
CABS_IN_USE_BY_HOUR_SQL = SINGLE_TRIPS_CTE + """
, trips AS (
  SELECT epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT AS b, epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT AS e
  FROM single WHERE tpep_dropoff_datetime IS NOT NULL
),
used AS (SELECT b, e FROM trips WHERE e > b AND e - b < 14400),
parts AS (
  SELECT greatest(b, h * 3600) AS b, least(e, (h + 1) * 3600) AS e, h
  FROM (SELECT b, e, unnest(generate_series(b // 3600, (e - 1) // 3600)) AS h FROM used)
),
steps AS (SELECT h, b AS t, 1 AS d FROM parts UNION ALL SELECT h, e, -1 FROM parts),
running AS (SELECT h, t, sum(d) OVER (PARTITION BY h ORDER BY t RANGE UNBOUNDED PRECEDING) AS in_use FROM steps)
SELECT make_timestamp(p.h * 3600000000) AS hour_start, p.at_start AS in_use_at_start, p.avg_in_use, r.peak::BIGINT AS peak_in_use
FROM (SELECT h, count(*) FILTER (WHERE b = h * 3600) AS at_start, sum(e - b) / 3600.0 AS avg_in_use FROM parts GROUP BY h) p
JOIN (SELECT h, max(in_use) AS peak FROM running GROUP BY h) r USING (h)
"""

CAB_BALANCE_BY_ZONE_HOUR_SQL = SINGLE_TRIPS_CTE + """
, used AS (SELECT * FROM single WHERE pickup_zone IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL),
events AS (
  SELECT pickup_zone AS zone, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS d, 0 AS a FROM used
  UNION ALL SELECT dropoff_zone, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM used
)
SELECT zone, hour_start, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals, (sum(a) - sum(d))::BIGINT AS net_arrivals
FROM events GROUP BY 1, 2
"""

SHAREABLE_TRIPS_BY_DATE_SQL = SINGLE_TRIPS_CTE + """
, trips AS (
  SELECT pickup_date, tpep_pickup_datetime AS t,
         lag(tpep_pickup_datetime) OVER pair AS before, lead(tpep_pickup_datetime) OVER pair AS after
  FROM single WHERE pickup_zone IS NOT NULL
  WINDOW pair AS (PARTITION BY pickup_zone, dropoff_zone ORDER BY tpep_pickup_datetime)
)
SELECT pickup_date, count(*) AS trip_count,
       count(*) FILTER (WHERE t - before <= INTERVAL 5 MINUTE OR after - t <= INTERVAL 5 MINUTE) AS shareable_count
FROM trips GROUP BY 1
"""
