"""End-to-end jobs of the lake.

- ``bronze_to_events``: bronze CSV folder -> JSON ride events on the
  transport, with send counts.
- ``events_to_silver``: transport -> silver, one pickup range, stamped with
  the ingestion date (a streaming query).
- ``silver_to_gold``: one processing day of silver -> that day's ranked
  weekly report in gold.
- ``gold_backfill``: every processing day -> its gold report, in one job.
- ``bronze_to_silver`` and ``messages_to_gold`` chain the above as the
  scheduled flow runs them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators import events as ev
from triplake.operators import quality, revenue, star
from triplake.operators.trips import filter_pickup_range, label_week, stamp_processing_date
from triplake.schema import GOLD_FIELDS, PROCESS_COLUMNS, SILVER_SCHEMA, TAXI_EVENT, TRIP_FIELDS, TRIP_TEXT_SCHEMA
from triplake.sources import lake
from triplake.sources.bronze import read_bronze_cells, read_bronze_csv
from triplake.sources.transport import PublishReport, Transport, publish, read_topic
from triplake.streaming.common import path_exists
from triplake.streaming.ingest import start_events_to_silver


def _day(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def bronze_to_events(spark: SparkSession, bronze_path: str, transport: Transport) -> PublishReport:
    """Publish every data row of the bronze folder as one JSON trip event."""
    return publish(ev.encode_events(read_bronze_csv(spark, bronze_path)), transport)


def csv_to_raw_events(
    spark: SparkSession, bronze_path: str, transport: Transport | None = None, event_type: str = TAXI_EVENT
) -> DataFrame:
    """Untyped events from the bronze folder: each row a JSON object of its
    cells as text under the header's names, tagged with ``event_type``.

    With a transport, the events are published (the type as message key)
    and the published events are returned, read back.
    """
    raw = ev.raw_events(read_bronze_cells(spark, bronze_path), event_type)
    if transport is None:
        return raw
    publish(raw.withColumnRenamed("event_type", "key"), transport)
    back = read_topic(spark, transport)
    return back.select(F.col("key").cast("string").alias("event_type"), F.col("value").cast("string").alias("value"))


def events_to_silver(
    spark: SparkSession,
    transport: Transport,
    silver_root: str,
    checkpoint: str,
    start: str,
    end: str,
    run_date: dt.date | str | None = None,
    compare: str = "text",
    max_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Ingest what the transport holds into silver, then return.

    Reruns on the same checkpoint only take offsets not yet committed.
    """
    query = start_events_to_silver(
        spark, transport, silver_root, checkpoint, start, end, run_date, compare, None, max_per_trigger, fmt
    )
    query.awaitTermination()


def bronze_to_silver(
    spark: SparkSession,
    bronze_path: str,
    transport: Transport,
    silver_root: str,
    checkpoint: str,
    start: str,
    end: str,
    run_date: dt.date | str | None = None,
    fmt: str = "parquet",
) -> PublishReport:
    """The scheduled flow: publish all bronze rows, then ingest them."""
    report = bronze_to_events(spark, bronze_path, transport)
    events_to_silver(spark, transport, silver_root, checkpoint, start, end, run_date, fmt=fmt)
    return report


def weekly_report(trips: DataFrame, style: str = "calendar") -> DataFrame:
    """Ranked weekly revenue rows (no position column), as gold stores them."""
    return revenue.rank_weeks(revenue.weekly_revenue(trips, style), position=False).select(*GOLD_FIELDS)


def silver_to_gold(
    spark: SparkSession, silver_root: str, gold_root: str, day: dt.date | str, style: str = "calendar", fmt: str = "parquet"
) -> str:
    """Build one processing day's weekly report and replace that day in gold.

    Reads only that day's silver partition. Raises before writing when the
    day has no rows, so a missing day never empties an existing report.
    Returns the gold directory written.
    """
    day = _day(day)
    trips = lake.read_silver_day(spark, silver_root, day, fmt)
    if trips.isEmpty():
        raise ValueError(f"silver has no rows for processing day {day.isoformat()}")
    return lake.write_gold_day(weekly_report(trips, style), gold_root, day, fmt)


def daily_weekly_reports(silver: DataFrame, style: str = "calendar") -> DataFrame:
    """Weekly revenue per processing day: each day's rows grouped alone."""
    labelled = label_week(silver, style)
    return revenue.revenue_by(labelled, *PROCESS_COLUMNS, "week_of_year")


def gold_backfill(silver: DataFrame, gold_root: str, style: str = "calendar", fmt: str = "parquet") -> None:
    """Write the gold report of every processing day present in ``silver``.

    One aggregate over all days, then a dynamic-overwrite write: each day's
    directory is replaced and days absent from ``silver`` are untouched.
    """
    lake.write_gold_days(daily_weekly_reports(silver, style), gold_root, fmt)


def migrate_lake(silver: DataFrame, silver_root: str, gold_root: str, fmt: str) -> DataFrame:
    """Copy silver into a new table of another format, build its weekly gold
    there, and compare the copy with the original.

    Returns one row per processing day with the copy's rows, its gold weeks
    and revenue, and the rows that the copy lacks (``missing_rows``) or has
    beyond the original (``extra_rows``). Rows are compared on all columns as
    multisets: both sides are counted per distinct row in one aggregate,
    which needs no join and combines repeated rows before the shuffle. A
    table that already exists is refused, since its rows would count twice.
    """
    spark = silver.sparkSession
    if path_exists(spark, silver_root):
        raise ValueError(f"{silver_root} already exists; migrate to a new path")
    lake.append_silver_batch(silver, silver_root, fmt)
    moved = lake.read_silver(spark, silver_root, fmt)
    gold_backfill(moved, gold_root, fmt=fmt)

    columns = SILVER_SCHEMA.fieldNames()
    side = lambda rows, old, new: rows.select(*columns, F.lit(old).alias("old"), F.lit(new).alias("new"))
    counted = side(silver, 1, 0).unionByName(side(moved, 0, 1)).groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    beyond = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    days = counted.groupBy(*PROCESS_COLUMNS).agg(
        F.sum("new").alias("silver_rows"), beyond("old", "new").alias("missing_rows"), beyond("new", "old").alias("extra_rows")
    )
    weeks = lake.read_gold(spark, gold_root, fmt).groupBy(*PROCESS_COLUMNS)
    gold = weeks.agg(F.count(F.lit(1)).alias("gold_weeks"), F.sum("total_revenue").alias("total_revenue"))
    return days.join(gold, PROCESS_COLUMNS, "left").select(
        *PROCESS_COLUMNS, "silver_rows", F.coalesce("gold_weeks", F.lit(0)).alias("gold_weeks"), "total_revenue", "missing_rows", "extra_rows"
    )


def extend_silver(
    messages: DataFrame,
    silver_root: str,
    start: str,
    end: str,
    run_date: dt.date | str,
    landed: list[tuple[str, str]] | None = None,
    fmt: str = "parquet",
) -> None:
    """Land the topic's rides of one pickup range that no earlier run took.

    ``landed`` lists the ranges of the earlier runs; a ride in one of them is
    left to that run. A run owns its processing day in silver: repeating it
    replaces that day with the same rows and touches no other day. A day that
    already holds rides of another range is refused, and so is a repeat that
    finds fewer rides than landed before: the topic no longer has them all.
    """
    spark, day = messages.sparkSession, _day(run_date)
    pickup = F.col("pickup_datetime")
    taken = lambda ranges: F.exists(F.array(*[pickup.between(F.lit(a), F.lit(b)) for a, b in ranges]), lambda x: x)
    rows = filter_pickup_range(ev.decode_events(messages, keep=[]), start, end)
    if landed:
        rows = rows.where(~taken(landed))
    if path_exists(spark, lake.day_path(silver_root, day)):
        held = lake.read_silver_day(spark, silver_root, day, fmt)
        own = taken([(start, end)]) & (~taken(landed) if landed else F.lit(True))
        if not held.where(~F.coalesce(own, F.lit(False))).isEmpty():
            raise ValueError(f"silver's processing day {day.isoformat()} holds rides of another pickup range")
        if rows.count() < held.count():
            raise ValueError(f"the topic has fewer rides than silver's processing day {day.isoformat()} holds")
    lake.replace_silver_days(stamp_processing_date(rows, day), silver_root, fmt)


def ingest_audit(
    messages: DataFrame, silver_root: str, start: str, end: str, run_date: dt.date | str, fmt: str = "parquet"
) -> DataFrame:
    """Ingest a topic's rides of one pickup range into a new silver table and
    account for every message, per topic partition.

    Outcomes: ``landed`` (counted in the silver table, whose rows keep their
    topic partition and offset), ``out_of_range``, ``no_pickup_time`` (the
    field is missing or null) and ``unreadable`` (not one JSON object).
    Reading the result fails if they do not add up to the messages.
    """
    trips = filter_pickup_range(ev.decode_events(messages), start, end)
    stamped = stamp_processing_date(trips, run_date)
    stamped.write.partitionBy(*PROCESS_COLUMNS).format(fmt).save(silver_root)
    silver = messages.sparkSession.read.format(fmt).load(silver_root)

    trip = ev.parse_object(F.col("value").cast("string"), TRIP_TEXT_SCHEMA)
    read = messages.select("partition", F.inline(F.array(F.struct(trip.isNotNull().alias("readable"), trip["pickup_datetime"].alias("pickup")))))
    outcome = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("pickup").isNull(), "no_pickup_time")
        .when(~F.col("pickup").between(F.lit(start), F.lit(end)), "out_of_range")
    )
    others = ["out_of_range", "no_pickup_time", "unreadable"]
    seen = read.select("partition", outcome.alias("outcome")).groupBy("partition")
    seen = seen.agg(F.count(F.lit(1)).alias("messages"), *[F.count_if(F.col("outcome") == o).alias(o) for o in others])
    landed = silver.groupBy(F.col("partition").alias("_landed_in")).agg(F.count(F.lit(1)).alias("landed"))
    joined = seen.join(landed, F.col("partition").eqNullSafe(F.col("_landed_in")), "left")
    joined = joined.withColumn("landed", F.coalesce("landed", F.lit(0)))
    adds_up = F.col("landed") + sum((F.col(o) for o in others), F.lit(0)) == F.col("messages")
    wrong = F.raise_error(F.concat(F.lit("messages unaccounted for in topic partition "), F.col("partition").cast("string")))
    checked = F.when(adds_up, F.col("landed")).otherwise(wrong.cast("bigint"))
    return joined.select("partition", "messages", checked.alias("landed"), *others)


def messages_to_gold(
    spark: SparkSession,
    transport: Transport,
    silver_root: str,
    gold_root: str,
    checkpoint: str,
    start: str,
    end: str,
    run_date: dt.date | str,
    fmt: str = "parquet",
) -> str:
    """Ingest the topic into silver for a pickup range, then report that
    ingestion day into gold."""
    events_to_silver(spark, transport, silver_root, checkpoint, start, end, run_date, fmt=fmt)
    return silver_to_gold(spark, silver_root, gold_root, run_date, fmt=fmt)


def feed_to_silver_rows(
    feed: DataFrame, start: str, end: str, run_date: dt.date | str | None = None, compare: str = "text"
) -> DataFrame:
    """Untyped feed events -> stamped silver rows for one pickup range."""
    trips = ev.decode_feed_events(feed, keep=[])
    return stamp_processing_date(filter_pickup_range(trips, start, end, compare), run_date).select(
        *SILVER_SCHEMA.fieldNames()
    )


def feed_to_silver(
    feed: DataFrame, silver_root: str, start: str, end: str, run_date: dt.date | str | None = None, fmt: str = "parquet"
) -> None:
    """Append the feed's trips for a pickup range to a silver layout."""
    lake.append_silver_batch(feed_to_silver_rows(feed, start, end, run_date), silver_root, fmt)


def quality_split(trips: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Write clean and rejected trips in one scan and one write.

    Rows land under ``status=clean`` and ``status=rejected`` of
    ``out_root``; returns (clean trips with ``pickup_ts``, rejected trips
    with ``reasons``), read back from those two partitions.
    """
    quality.split_trips(trips).write.partitionBy("status").mode("overwrite").parquet(out_root)
    spark = trips.sparkSession
    table = spark.read.parquet(out_root)
    clean = table.where(F.col("status") == "clean").select(*TRIP_FIELDS, "pickup_ts")
    rejected = table.where(F.col("status") == "rejected").select(*TRIP_FIELDS, "reasons")
    return clean, rejected


def gold_star_schema(trips: DataFrame, fact_path: str, calendar_path: str) -> None:
    """Write the gold trip fact and calendar dimension from bronze trips.

    The rules run once, for the fact; the calendar is then derived from the
    written fact, reading only its ``pickup_ts`` column.
    """
    star.trip_fact(quality.clean_trips(trips)).write.mode("overwrite").parquet(fact_path)
    fact = trips.sparkSession.read.parquet(fact_path)
    star.calendar_dimension(fact).repartition(1).write.mode("overwrite").parquet(calendar_path)


def query_lake(spark: SparkSession, tables: dict[str, str | DataFrame], sql: str, fmt: str = "parquet") -> DataFrame:
    """Run Spark SQL over lake tables, given as paths or DataFrames, that are
    registered as temporary views by name."""
    for name, table in tables.items():
        rows = table if isinstance(table, DataFrame) else spark.read.format(fmt).load(table)
        rows.createOrReplaceTempView(name)
    return spark.sql(sql)
