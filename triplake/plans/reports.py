"""Named reports over a lake root.

A lake root holds the raw tables by name: ``ride_records`` (bronze trips,
typed), ``fare_messages`` (a dump of the ride topic in Kafka's record
layout), ``feed_events`` (the untyped server feed) and ``landed_rides``
(silver rows with their processing-date columns). Each report takes
``(spark, root)``, reads what it needs (Parquet, with column pruning and
filter pushdown into the scan) and returns a DataFrame. Reports that the
lake keeps as tables (clean trips, quarantine, star schema, gold) write
them under a fresh work folder of the session's shared checkpoint root and
return what was written, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.dates import ride_date
from triplake.operators import events as ev
from triplake.operators import fares, periods, profile, quality, revenue, star, summaries, trips, zones
from triplake.plans import jobs
from triplake.schema import CITY_BOX, CITY_ZONES, PROCESS_COLUMNS, SILVER_SCHEMA, TRIP_SCHEMA
from triplake.session import work_dir
from triplake.sources import lake
from triplake.sources.transport import Transport, publish, read_topic

# Parameters of the scheduled ingest and of the reports' examples.
PICKUP_START = "2013-01-01"
PICKUP_END = "2013-06-30"
RUN_DATE = dt.date(2015, 1, 5)


def _table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def ride_records(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips, typed, under the declared trip schema."""
    return spark.read.schema(TRIP_SCHEMA).parquet(_table(root, "ride_records"))


def fare_messages(spark: SparkSession, root: str) -> DataFrame:
    """The ride topic's records (Kafka's record layout) as a batch."""
    return read_topic(spark, Transport.folder(_table(root, "fare_messages")))


def feed_events(spark: SparkSession, root: str) -> DataFrame:
    """The untyped server feed: event number, type, JSON data, send time."""
    return spark.read.parquet(_table(root, "feed_events"))


def landed_rides(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows as landed, with their processing-date columns."""
    return spark.read.schema(SILVER_SCHEMA).parquet(_table(root, "landed_rides"))


# Event codecs and the transport


def encode_events(spark: SparkSession, root: str) -> DataFrame:
    """Each bronze trip as one JSON event value, null fields left out."""
    return ev.encode_events(ride_records(spark, root))


def publish_events(spark: SparkSession, root: str) -> DataFrame:
    """Publish bronze trips to a fresh topic folder and read back what it holds."""
    topic = Transport.folder(work_dir(spark, "topic"))
    publish(ev.encode_events(ride_records(spark, root)), topic)
    return read_topic(spark, topic).select(F.col("value").cast("string").alias("value"))


def publish_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Publish bronze trips to a fresh topic folder and report events, bytes and failure."""
    topic = Transport.folder(work_dir(spark, "topic"))
    return publish(ev.encode_events(ride_records(spark, root)), topic).to_frame(spark)


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed trip rows decoded from every topic message, with partition and offset."""
    return ev.decode_events(fare_messages(spark, root))


def decode_events_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the messages that do not fit the trip schema to a quarantine table."""
    out = work_dir(spark, "message-quarantine")
    ev.quarantine_events(fare_messages(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def decode_feed_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed trips from the feed's all-string taxi events (other event types dropped)."""
    return ev.decode_feed_events(feed_events(spark, root))


def feed_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Append the feed's taxi events in the pickup range to a silver layout, stamped 2015-01-05."""
    silver = work_dir(spark, "silver-feed")
    jobs.feed_to_silver(feed_events(spark, root), silver, PICKUP_START, PICKUP_END, RUN_DATE)
    return lake.read_silver(spark, silver)


# Trip transforms


def filter_pickup_range_text(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips with pickup text between 2013-01-01 and 2013-06-30, compared as text."""
    return trips.filter_pickup_range(ride_records(spark, root), PICKUP_START, PICKUP_END, "text")


def filter_pickup_range_date(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips whose written ride date lies in 2013-01-01 .. 2013-06-30, both days whole."""
    return trips.filter_pickup_range(ride_records(spark, root), PICKUP_START, PICKUP_END, "date")


def stamp_processing_date(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips stamped with the ingestion date 2015-01-05."""
    return trips.stamp_processing_date(ride_records(spark, root), RUN_DATE)


def label_week_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips with the calendar-year week label (2012-12-31 is 2012-1)."""
    return trips.label_week(ride_records(spark, root), "calendar")


def label_week_iso(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips with the ISO week label (2012-12-31 is 2013-01)."""
    return trips.label_week(ride_records(spark, root), "iso")


def filter_location_pickup(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips picked up inside the city box."""
    return trips.filter_location(ride_records(spark, root), CITY_BOX, "pickup")


def filter_location_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips dropped off inside the city box."""
    return trips.filter_location(ride_records(spark, root), CITY_BOX, "dropoff")


def filter_location_both(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips with both points inside the city box."""
    return trips.filter_location(ride_records(spark, root), CITY_BOX, "both")


def filter_location_either(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips with either point inside the city box."""
    return trips.filter_location(ride_records(spark, root), CITY_BOX, "either")


# Revenue


def weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rides, revenue, mean fare and mean passengers of all bronze trips (calendar label)."""
    return revenue.weekly_revenue(ride_records(spark, root), "calendar")


def weekly_revenue_iso(spark: SparkSession, root: str) -> DataFrame:
    """Weekly revenue of all bronze trips by ISO week."""
    return revenue.weekly_revenue(ride_records(spark, root), "iso")


def rank_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Weekly revenue rows numbered by revenue, then mean passengers, then label."""
    return revenue.rank_weeks(revenue.weekly_revenue(ride_records(spark, root), "calendar"))


def revenue_by_ride_day(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of bronze trips by the date of the ride."""
    return revenue.revenue_by_ride_day(ride_records(spark, root))


def revenue_by_ride_hour(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of bronze trips by the UTC hour the ride started."""
    return revenue.revenue_by_ride_hour(ride_records(spark, root))


def revenue_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of bronze trips by 0.01-degree pickup grid cell."""
    return revenue.revenue_by_location(ride_records(spark, root), 0.01)


def weekly_revenue_in_box(spark: SparkSession, root: str) -> DataFrame:
    """Weekly revenue (calendar label) of bronze trips picked up inside the city box."""
    boxed = trips.filter_location(ride_records(spark, root), CITY_BOX, "pickup")
    return revenue.weekly_revenue(boxed, "calendar")


def clean_weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Weekly revenue by ISO week of the bronze trips that pass every quality rule."""
    return revenue.weekly_revenue(quality.clean_trips(ride_records(spark, root)), "iso")


def revenue_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Clean-trip revenue by straight-line distance in whole kilometres."""
    return revenue.revenue_by_distance(quality.clean_trips(ride_records(spark, root)), 1.0)


def route_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Clean-trip weekly revenue per pickup-cell to dropoff-cell route."""
    return revenue.route_revenue(quality.clean_trips(ride_records(spark, root)), 0.01)


def route_fare_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips whose fare per kilometre is over 3 standard deviations from their route's mean."""
    return revenue.route_fare_outliers(quality.clean_trips(ride_records(spark, root)))


def route_fare_bands(spark: SparkSession, root: str) -> DataFrame:
    """Median and quartiles of the fare per kilometre per route and hour of day."""
    return revenue.route_fare_bands(ride_records(spark, root))


def week_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each ride week's revenue as restated on every day on which more of its rides landed."""
    return revenue.week_restatements(landed_rides(spark, root))


def zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of bronze trips by the drawn city zone of their pickup."""
    return zones.zone_revenue(ride_records(spark, root), CITY_ZONES)


def busy_periods(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of bronze rides at each pickup place, with start, end and size."""
    return periods.busy_periods(periods.ride_slots(ride_records(spark, root)))


def ride_day_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Write a summary of each ride day to gold, then answer every month and year from the summaries."""
    out = work_dir(spark, "gold-day-summaries")
    summaries.summarise_days(ride_records(spark, root)).write.parquet(out)
    return summaries.months_and_years(spark.read.parquet(out))


def predict_fares(spark: SparkSession, root: str) -> DataFrame:
    """Predict the fares of the rides of 2014, learning from those of earlier years."""
    return fares.predict_fares(ride_records(spark, root), "2014-01-01", "2015-01-01")


# Quality


def profile_trips(spark: SparkSession, root: str) -> DataFrame:
    """How complete, varied and spread out each field of the bronze trips is."""
    return profile.profile_trips(ride_records(spark, root))


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean trips as a silver table and return it."""
    out = work_dir(spark, "silver-clean")
    quality.clean_trips(ride_records(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def reject_trips(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejected trips, with reasons, to a quarantine table and return it."""
    out = work_dir(spark, "quarantine")
    quality.reject_trips(ride_records(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def validate_trips(spark: SparkSession, root: str) -> DataFrame:
    """Number of bronze trips failing each quality rule."""
    return quality.validate_trips(ride_records(spark, root))


def validate_by_process_day(spark: SparkSession, root: str) -> DataFrame:
    """Quality rule failures per silver processing day, with the day's row count."""
    return quality.validate_by_process_day(landed_rides(spark, root))


def drop_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips with exact repeated rows collapsed to one."""
    return quality.drop_exact_duplicates(ride_records(spark, root))


def latest_trip_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The last-sent version of each ride key on the topic."""
    return quality.latest_per_key(ev.decode_events(fare_messages(spark, root), ["timestamp", "partition", "offset"]))


def replayed_events(spark: SparkSession, root: str) -> DataFrame:
    """Topic payloads sent more than once, byte for byte, with copy counts and send times."""
    return quality.replayed_events(fare_messages(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per silver processing date: rows, rows landed over a day late, largest lag."""
    return quality.late_arrivals(landed_rides(spark, root))


# Star schema


def trip_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write the trip fact to gold and return it."""
    out = work_dir(spark, "gold-trip-fact")
    star.trip_fact(quality.clean_trips(ride_records(spark, root))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write the calendar dimension to gold and return it."""
    out = work_dir(spark, "gold-calendar")
    dim = star.calendar_dimension(quality.clean_trips(ride_records(spark, root)))
    dim.repartition(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def weekly_revenue_from_star(spark: SparkSession, root: str) -> DataFrame:
    """Build the star schema in gold, then query it."""
    base = work_dir(spark, "gold-star")
    jobs.gold_star_schema(ride_records(spark, root), f"{base}/trip_fact", f"{base}/calendar")
    fact = spark.read.parquet(f"{base}/trip_fact")
    calendar = spark.read.parquet(f"{base}/calendar")
    return star.weekly_revenue_from_star(fact, calendar)


# Spark SQL over the lake

# Monthly revenue by processing month, over the silver rows registered as
# the view ``silver``: rides, revenue, mean fare and the share of rows whose
# pickup text has no readable ride date.
LAKE_MONTHLY_SQL = """
SELECT PROCESS_YEAR, PROCESS_MONTH,
       count(*) AS total_rides,
       sum(fare_amount) AS total_revenue,
       avg(fare_amount) AS avg_ticket,
       avg(CASE WHEN ride_date IS NULL THEN 1.0 ELSE 0.0 END) AS unreadable_share
FROM silver
GROUP BY PROCESS_YEAR, PROCESS_MONTH
"""


def query_lake(spark: SparkSession, root: str) -> DataFrame:
    """Run Spark SQL over the silver rows registered as a view."""
    silver = landed_rides(spark, root).withColumn("ride_date", ride_date(F.col("pickup_datetime")))
    return jobs.query_lake(spark, {"silver": silver}, LAKE_MONTHLY_SQL)


# Silver and gold layers


def gold_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Write every processing day's weekly report to gold and read all back."""
    gold = work_dir(spark, "gold-weekly")
    jobs.gold_backfill(landed_rides(spark, root), gold)
    cols = [*PROCESS_COLUMNS, "week_of_year", "total_rides", "total_revenue", "avg_ticket", "avg_passenger"]
    return lake.read_gold(spark, gold).select(*cols)


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the topic's pickup range into silver and account for every message per partition."""
    return jobs.ingest_audit(fare_messages(spark, root), work_dir(spark, "silver-audited"), PICKUP_START, PICKUP_END, RUN_DATE)


def silver_extend_range(spark: SparkSession, root: str) -> DataFrame:
    """Land the first half of 2013 in silver, then extend it by June to December a week later."""
    silver, topic = work_dir(spark, "silver-extended"), fare_messages(spark, root)
    jobs.extend_silver(topic, silver, PICKUP_START, PICKUP_END, RUN_DATE)
    later = RUN_DATE + dt.timedelta(days=7)
    jobs.extend_silver(topic, silver, "2013-06-01", "2013-12-31", later, landed=[(PICKUP_START, PICKUP_END)])
    return lake.read_silver(spark, silver)


def lake_format_migration(spark: SparkSession, root: str) -> DataFrame:
    """Copy silver into an ORC lake with its weekly gold, and count lost or added rides per day."""
    base = work_dir(spark, "lake-orc")
    return jobs.migrate_lake(landed_rides(spark, root), f"{base}/silver", f"{base}/gold", "orc")


def silver_by_ride_date(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite silver partitioned by ride date and read the table back."""
    out = work_dir(spark, "silver-by-ride-date")
    silver = landed_rides(spark, root).withColumn("ride_date", ride_date(F.col("pickup_datetime")))
    lake.write_by_ride_date(silver, out)
    return lake.read_by_ride_date(spark, out).select(*SILVER_SCHEMA.fieldNames(), "ride_date")


