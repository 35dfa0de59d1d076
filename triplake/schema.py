"""Schemas, column names and fixed parameters shared by every layer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The eight trip fields in bronze order; every layer keeps this order.
TRIP_FIELDS = [
    "key",
    "fare_amount",
    "pickup_datetime",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
]
TEXT_FIELDS = ["key", "pickup_datetime"]
DOUBLE_FIELDS = [f for f in TRIP_FIELDS if f not in TEXT_FIELDS]
COORDINATE_FIELDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]

TRIP_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType() if f in TEXT_FIELDS else T.DoubleType(), True) for f in TRIP_FIELDS]
)
# Every trip field read as text, for sources whose cells need strict conversion.
TRIP_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in TRIP_FIELDS])

# Silver partition columns: the UTC date on which a row was ingested.
PROCESS_COLUMNS = ["PROCESS_YEAR", "PROCESS_MONTH", "PROCESS_DAY"]
SILVER_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields + [T.StructField(c, T.IntegerType(), True) for c in PROCESS_COLUMNS]
)

GOLD_FIELDS = ["week_of_year", "total_rides", "total_revenue", "avg_ticket", "avg_passenger"]

# Record layout of a ride topic, as Kafka's source exposes it; a topic
# folder stores the same columns in Parquet files.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Untyped server feed: one JSON object of CSV cell texts per event.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("data", T.StringType(), True),
        T.StructField("sent_at", T.TimestampType(), True),
    ]
)

RIDE_TOPIC = "taxi-fares"
TAXI_EVENT = "taxi_event"

# Quality rule names, in the order reasons are listed.
QUALITY_RULES = ["bad_time", "bad_fare", "bad_passengers", "bad_coords"]


@dataclass(frozen=True)
class Box:
    """An inclusive longitude/latitude rectangle."""

    min_lon: float
    max_lon: float
    min_lat: float
    max_lat: float


# The city box used by the location filters: longitude -74.00 to -73.95,
# latitude 40.70 to 40.80, bounds included.
CITY_BOX = Box(-74.00, -73.95, 40.70, 40.80)

# Outlines of three parts of the city, as (longitude, latitude) corners. North
# and south share a border, whose points belong to the zone listed first.
CITY_ZONES = {
    "north": [(-74.0207, 40.7611), (-73.9504, 40.7408), (-73.9301, 40.8013), (-73.9906, 40.8209)],
    "south": [(-74.0302, 40.6807), (-73.9409, 40.6804), (-73.9504, 40.7408), (-73.9803, 40.7102), (-74.0207, 40.7611)],
    "airport": [(-73.8903, 40.7602), (-73.8604, 40.7607), (-73.8601, 40.7804), (-73.8906, 40.7801)],
}
