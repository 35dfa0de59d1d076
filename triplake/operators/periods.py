"""Busy periods of pickup places: unbroken runs of rides.

Two rides at one place within the same half hour always belong to one run, so
rides are first summed up by place and half-hour slot. These sums can be kept by
a stream as well as made by a batch, they spread a busy place over its slots,
and a run is then found from its slots alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.dates import pickup_timestamp
from triplake.functions.geo import grid_cell, has_position
from triplake.functions.numbers import strip_ws

PLACE = ["cell_lon", "cell_lat"]
GAP_MINUTES = 30


def ride_slots(trips: DataFrame, gap_minutes: int = GAP_MINUTES, cell_degrees: float = 0.01) -> DataFrame:
    """First and last pickup and the ride keys of every place and time slot.

    Slots are as long as the longest gap within a run. Rides without a full
    pickup time (a date alone has none) or a position are left out. Works on
    streams; a slot's keys are bounded by the rides of one place in that time.
    """
    text, lon, lat = strip_ws(F.col("pickup_datetime")), F.col("pickup_longitude"), F.col("pickup_latitude")
    time = F.when(F.length(text) >= len("yyyy-MM-dd HH:mm:ss"), pickup_timestamp(text))
    cells = [grid_cell(c, cell_degrees).alias(name) for c, name in zip((lon, lat), PLACE)]
    rides = trips.where(has_position(lon, lat)).select(*cells, time.alias("time"), "key").where("time is not null")
    slot = F.floor(F.unix_seconds("time") / (60 * gap_minutes))
    return rides.groupBy(*PLACE, slot.alias("slot")).agg(F.min("time").alias("first"), F.max("time").alias("last"), F.collect_set("key").alias("keys"))


def busy_periods(slots: DataFrame, gap_minutes: int = GAP_MINUTES, min_rides: int = 2) -> DataFrame:
    """Runs of at least ``min_rides`` different rides at a place in which each
    pickup follows the one before by at most ``gap_minutes``."""
    by_time = Window.partitionBy(*PLACE).orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    begins = slots.withColumn("begins", F.coalesce(pause > F.lit(gap_minutes * 60_000_000), F.lit(False)).cast("int"))
    runs = begins.withColumn("run", F.sum("begins").over(by_time))
    rides = runs.select(*PLACE, "run", "first", "last", F.explode_outer("keys").alias("key"))
    sums = rides.groupBy(*PLACE, "run").agg(F.min("first").alias("period_start"), F.max("last").alias("period_end"), F.count_distinct("key").alias("total_rides"))
    return sums.where(F.col("total_rides") >= min_rides).select(*PLACE, "period_start", "period_end", "total_rides")
