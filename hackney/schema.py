"""Column names and types of the trip feeds, the clean table and the reports."""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DISTANCE = "trip_distance"
FARE = "fare_amount"
TIP = "tip_amount"
TOTAL = "total_amount"
PASSENGERS = "passenger_count"
PICKUP_ZONE = "pickup_zone"
DROPOFF_ZONE = "dropoff_zone"
PICKUP_DATE = "pickup_date"
PICKUP_HOUR = "pickup_hour"
SOURCE_FILE = "source_file"
TRIP_ID = "trip_id"

# The typed trip record as the meter feed lands it, in table order.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("trip_id", T.LongType()),
    ("vendor_id", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("ratecode_id", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pickup_zone", T.IntegerType()),
    ("dropoff_zone", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("source_file", T.StringType()),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]
TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

# Columns that cleaning adds.
DERIVED_FIELDS: list[tuple[str, T.DataType]] = [
    (PICKUP_DATE, T.DateType()),
    (PICKUP_HOUR, T.IntegerType()),
]
CLEAN_COLUMNS = TRIP_COLUMNS + [n for n, _ in DERIVED_FIELDS]

# The clean table as read back from its date folders: the folder column comes last.
STORED_CLEAN_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in TRIP_FIELDS]
    + [T.StructField(PICKUP_HOUR, T.IntegerType(), True), T.StructField(PICKUP_DATE, T.DateType(), True)]
)

# The 18 fields of a raw CSV trip line, in file order (all but source_file).
TEXT_FIELDS = TRIP_COLUMNS[:-1]
TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in TEXT_FIELDS])

# Typed fields of a parsed CSV line; the rest keep their text.
TEXT_TIME_FIELDS = [PICKUP, DROPOFF]
TEXT_INTEGER_FIELDS = [PASSENGERS]
TEXT_NUMBER_FIELDS = [DISTANCE, FARE, TIP, TOTAL]

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.IntegerType(), True),
        T.StructField("borough", T.StringType(), True),
        T.StructField("zone_name", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

# One received copy of a trip record.
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType(), True),
        T.StructField("vendor_id", T.IntegerType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

# Published reports: schema used to read a report back from CSV.
REPORT_SCHEMAS: dict[str, T.StructType] = {
    "avg_trip_distance_by_hour": T.StructType(
        [T.StructField("pickup_hour", T.IntegerType()), T.StructField("avg_trip_distance", T.DoubleType())]
    ),
    "fare_by_hour": T.StructType(
        [T.StructField("pickup_hour", T.IntegerType()), T.StructField("avg_fare", T.DoubleType())]
    ),
    "daily_tip_percent": T.StructType(
        [T.StructField("pickup_date", T.DateType()), T.StructField("avg_tip_percent", T.DoubleType())]
    ),
    "passenger_count_distribution": T.StructType(
        [
            T.StructField("passenger_count", T.IntegerType()),
            T.StructField("trip_count", T.LongType()),
            T.StructField("percent", T.DoubleType()),
        ]
    ),
    "revenue_per_mile": T.StructType(
        [T.StructField("pickup_hour", T.IntegerType()), T.StructField("avg_revenue_per_mile", T.DoubleType())]
    ),
    "trip_duration_stats": T.StructType(
        [
            T.StructField("min_trip_duration_minutes", T.DoubleType()),
            T.StructField("mean_trip_duration_minutes", T.DoubleType()),
            T.StructField("median_trip_duration_minutes", T.DoubleType()),
            T.StructField("max_trip_duration_minutes", T.DoubleType()),
        ]
    ),
}

# Sort key of each report, used when a report is read back.
REPORT_KEYS: dict[str, list[str]] = {
    "avg_trip_distance_by_hour": ["pickup_hour"],
    "fare_by_hour": ["pickup_hour"],
    "daily_tip_percent": ["pickup_date"],
    "passenger_count_distribution": ["passenger_count"],
    "revenue_per_mile": ["pickup_hour"],
    "trip_duration_stats": [],
}
