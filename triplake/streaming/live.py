"""Near-real-time reports over streams.

The live aggregates keep one running row per group (a week label or a ride
date) in the state store and emit the whole table on each trigger
(complete mode). They use no watermark: replayed and late rides arrive in
no time order, and dropping late rows would make the live table differ
from the batch report. The state stays bounded because the groups are
calendar units, not rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.functions.dates import ride_date
from triplake.functions.geo import grid_cell, has_position, in_box
from triplake.operators.events import decode_events
from triplake.operators.revenue import revenue_by_ride_day, weekly_revenue
from triplake.schema import CITY_BOX, SILVER_SCHEMA, Box
from triplake.streaming.common import guard_sink_checkpoint, with_trigger


def live_weekly_revenue(messages: DataFrame, style: str = "calendar") -> DataFrame:
    """Streaming weekly revenue from raw topic records."""
    return weekly_revenue(decode_events(messages, keep=[]), style)


def live_revenue_by_ride_day(messages: DataFrame) -> DataFrame:
    """Streaming daily revenue by ride date from raw topic records."""
    return revenue_by_ride_day(decode_events(messages, keep=[]))


def live_location_rows(messages: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Decoded messages picked up inside ``box``, with partition and offset."""
    return decode_events(messages).where(in_box(box, "pickup"))


PLACE = ["cell_lon", "cell_lat"]


def live_rides_by_place(messages: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Streaming number of rides of each ride day and pickup grid cell.

    Rides without a readable date or a position are left out. Late rides
    count on their own day. The state holds a row for each day and place.
    """
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    day = ride_date(F.col("pickup_datetime"))
    placed = decode_events(messages, keep=[]).where(has_position(lon, lat) & day.isNotNull())
    cells = [grid_cell(c, cell_degrees).alias(name) for c, name in zip((lon, lat), PLACE)]
    return placed.groupBy(day.alias("ride_date"), *cells).agg(F.count(F.lit(1)).alias("total_rides"))


def busiest_places(rides: DataFrame, top: int = 10) -> DataFrame:
    """The places of each ride day with rank ``top`` or better by their rides;
    equal numbers share a rank, so there can be more than ``top``."""
    rank = F.rank().over(Window.partitionBy("ride_date").orderBy(F.col("total_rides").desc()))
    ranked = rides.withColumn("place_rank", rank).where(F.col("place_rank") <= top)
    return ranked.select("ride_date", *PLACE, "place_rank", "total_rides")


def live_drop_resent(messages: DataFrame, remember: str = "3 hours") -> DataFrame:
    """Messages without their re-sent copies, decided as they arrive.

    A payload is remembered by its hash for ``remember`` after it arrived;
    choose more than producers take to re-send one. What counts is the time
    of arrival, so messages with old or disordered timestamps are neither
    dropped nor forgotten early. Null and empty payloads are never copies.
    """
    filled = F.length("value") > 0
    own = F.when(~F.coalesce(filled, F.lit(False)), F.struct("partition", "offset"))
    keyed = messages.select(
        "partition", "offset", F.col("timestamp").alias("sent_at"), "value",
        F.when(filled, F.sha2("value", 256)).alias("payload"), own.alias("own"), F.current_timestamp().alias("arrived"),
    )
    once = keyed.withWatermark("arrived", remember).dropDuplicatesWithinWatermark(["payload", "own"])
    return once.select("partition", "offset", "sent_at", "value")


def start_append_files(
    spark: SparkSession, rows: DataFrame, out_path: str, checkpoint: str, trigger: str | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Append a stateless stream to a file sink with its own checkpoint."""
    guard_sink_checkpoint(spark, out_path, checkpoint)
    writer = rows.writeStream.format(fmt).option("path", out_path).option("checkpointLocation", checkpoint)
    return with_trigger(writer.outputMode("append"), trigger).start()


def read_silver_stream(spark: SparkSession, silver_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Silver as a stream of landed files.

    When silver was written by the file sink, the source follows the sink's
    commit log and picks up each file once it is committed.
    """
    reader = spark.readStream.schema(SILVER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(silver_root)
