"""Revenue reports: rides, revenue, mean fare and mean passengers per group.

Every report is one hash aggregate. Spark runs it as a partial aggregate
on each input partition followed by a shuffle of at most one row per group
per partition, so a hot group (one week, day or taxi-rank cell holding a
large share of all rows) is combined on the map side and never lands in a
single task. Sums and means are over non-null values; a NaN makes its sum
or mean NaN.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.dates import iso_week_label, pickup_timestamp, ride_date, utc_date
from triplake.functions.geo import trip_distance_km
from triplake.operators.quality import process_date, rule_columns
from triplake.operators.trips import label_week

MEASURES = ["total_rides", "total_revenue", "avg_ticket", "avg_passenger"]


def revenue_measures() -> list[Column]:
    """Rides (all rows), revenue, mean fare and mean passengers (non-null values)."""
    return [
        F.count(F.lit(1)).alias("total_rides"),
        F.sum("fare_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("avg_ticket"),
        F.avg("passenger_count").alias("avg_passenger"),
    ]


def revenue_by(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """The four revenue measures grouped by ``keys``; empty groups are absent."""
    return trips.groupBy(*keys).agg(*revenue_measures())


def weekly_revenue(trips: DataFrame, style: str = "calendar") -> DataFrame:
    """One row per week label present (see ``label_week`` for the styles)."""
    return revenue_by(label_week(trips, style), "week_of_year")


def revenue_by_ride_day(trips: DataFrame) -> DataFrame:
    """Revenue by the written ride date; unreadable dates form a null row."""
    return revenue_by(trips, ride_date(F.col("pickup_datetime")).alias("ride_date"))


def hour_of(ts: Column) -> Column:
    """Truncate an instant to its UTC hour, independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def revenue_by_ride_hour(trips: DataFrame) -> DataFrame:
    """Revenue by the UTC hour in which the ride started; unreadable times
    form a null row."""
    return revenue_by(trips, hour_of(pickup_timestamp(F.col("pickup_datetime"))).alias("ride_hour"))


def revenue_by_ride_time(trips: DataFrame, grain: str = "day") -> DataFrame:
    """Revenue by the ride's own time: ``grain="day"`` (written ride date) or
    ``"hour"`` (UTC hour of the readable pickup time)."""
    if grain == "day":
        return revenue_by_ride_day(trips)
    if grain == "hour":
        return revenue_by_ride_hour(trips)
    raise ValueError(f"grain must be day or hour, not {grain!r}")


def revenue_by_location(trips: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Revenue by pickup grid cell: ``floor(coordinate / cell_degrees)``.

    Null coordinates give a null cell value; (0, 0) and out-of-range points
    keep their own cells.
    """
    def cell(c: str) -> Column:
        return F.floor(F.col(c) / F.lit(cell_degrees)).cast("bigint")

    return revenue_by(trips, cell("pickup_longitude").alias("cell_lon"), cell("pickup_latitude").alias("cell_lat"))


def revenue_by_distance(trips: DataFrame, band_km: float = 1.0) -> DataFrame:
    """Revenue by straight-line trip distance band: ``floor(km / band_km)``.

    Adds the mean distance of each band. Meant for clean trips (valid
    coordinates); a null coordinate gives a null band.
    """
    km = trip_distance_km()
    banded = trips.withColumn("_km", km).withColumn("distance_band", F.floor(F.col("_km") / F.lit(band_km)).cast("bigint"))
    return banded.groupBy("distance_band").agg(*revenue_measures(), F.avg("_km").alias("avg_distance_km"))


def route_revenue(clean: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Weekly revenue per route: ISO week of the pickup, pickup grid cell and
    dropoff grid cell. Expects clean trips (with ``pickup_ts``).

    The group count grows with the data (routes by weeks), so this is a
    full hash shuffle; the partial aggregate still collapses a busy route,
    such as the taxi rank's, before it.
    """

    def cell(c: str) -> Column:
        return F.floor(F.col(c) / F.lit(cell_degrees)).cast("bigint")

    return revenue_by(
        clean,
        iso_week_label(utc_date(F.col("pickup_ts"))).alias("week_of_year"),
        cell("pickup_longitude").alias("pickup_cell_lon"),
        cell("pickup_latitude").alias("pickup_cell_lat"),
        cell("dropoff_longitude").alias("dropoff_cell_lon"),
        cell("dropoff_latitude").alias("dropoff_cell_lat"),
    )


ROUTE_COLUMNS = ["pickup_cell_lon", "pickup_cell_lat", "dropoff_cell_lon", "dropoff_cell_lat"]


# Parts into which the trips of every route are dealt for the outlier join.
ROUTE_PARTS = 16


def route_fare_outliers(clean: DataFrame, cell_degrees: float = 0.01, z: float = 3.0) -> DataFrame:
    """Clean trips whose fare per kilometre lies more than ``z`` sample
    standard deviations from the mean of their route (pickup cell to
    dropoff cell). Trips without any distance have no such fare and are left
    out. ``route_trips`` tells how many trips the route's figures rest on.

    Route statistics are one hash aggregate. For the join back, the trips of
    each route are dealt into ``ROUTE_PARTS`` parts and the statistics are
    repeated for each, so a very busy route spreads over several tasks.
    """

    def cell(c: str) -> Column:
        return F.floor(F.col(c) / F.lit(cell_degrees)).cast("bigint")

    trips = clean.select(
        "key",
        "fare_amount",
        *[cell(c).alias(r) for c, r in zip(["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"], ROUTE_COLUMNS)],
        trip_distance_km().alias("distance_km"),
    ).where(F.col("distance_km") > 0)
    trips = trips.withColumn("fare_per_km", F.col("fare_amount") / F.col("distance_km"))
    stats = (
        trips.groupBy(*ROUTE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("route_trips"), F.avg("fare_per_km").alias("route_mean"), F.stddev_samp("fare_per_km").alias("route_std"))
        .where(F.col("route_std") > 0)
    )
    dealt = trips.withColumn("part", F.pmod(F.xxhash64("key", "fare_amount", "distance_km"), F.lit(ROUTE_PARTS)))
    repeated = stats.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(ROUTE_PARTS - 1).cast("bigint"))))
    joined = dealt.join(repeated, [*ROUTE_COLUMNS, "part"])
    scored = joined.withColumn("z_score", (F.col("fare_per_km") - F.col("route_mean")) / F.col("route_std"))
    return scored.where(F.abs(F.col("z_score")) > F.lit(z)).select(
        "key", *ROUTE_COLUMNS, "fare_amount", "distance_km", "fare_per_km", "route_trips", "route_mean", "route_std", "z_score"
    )


# Width of a value band: fares per kilometre within a band differ by at most this share.
BAND = 0.0005


def route_fare_bands(trips: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Median and quartiles of the fare per kilometre of each route (pickup
    cell to dropoff cell) by UTC hour of the pickup, within 0.1% of exact.

    Judges every trip with a finite fare of at least 0, a readable time and
    two different valid points. The values of a group are first counted in
    bands of ``BAND`` relative width, on the map side too. The quantiles are
    then read off these counts, so a busy route costs its number of bands
    and not its number of trips.
    """
    rules = rule_columns()
    cells = [
        F.floor(F.col(c) / F.lit(cell_degrees)).cast("bigint").alias(r)
        for c, r in zip(["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"], ROUTE_COLUMNS)
    ]
    usable = ~rules["bad_time"] & ~rules["bad_fare"] & ~rules["bad_coords"] & (F.col("fare_amount") < F.lit(float("inf")))
    hour = F.pmod(F.floor(F.unix_seconds(pickup_timestamp(F.col("pickup_datetime"))) / 3600), F.lit(24)).cast("int")
    fares = trips.where(usable).select(*cells, hour.alias("hour_of_day"), "fare_amount", trip_distance_km().alias("km")).where("km > 0")
    fares = fares.withColumn("value", F.col("fare_amount") / F.col("km"))
    band = F.when(F.col("value") > 0, F.floor(F.log("value") / F.lit(math.log1p(BAND))))

    keys = [*ROUTE_COLUMNS, "hour_of_day"]
    bands = fares.groupBy(*keys, band.alias("band")).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("value"))
    group = Window.partitionBy(*keys)
    so_far = group.orderBy(F.col("band").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = bands.withColumns({"upto": F.sum("n").over(so_far), "trips": F.sum("n").over(group)})

    def quantile(p: float) -> Column:
        place = F.lit(p) * (F.col("trips") - 1)
        at = lambda rank: F.min(F.when(F.col("upto") > rank, F.col("value")))
        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + F.max(place - F.floor(place)) * (high - low)

    return ranked.groupBy(*keys).agg(
        F.max("trips").alias("trips"), quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3")
    )


def week_restatements(silver: DataFrame) -> DataFrame:
    """How each ride week's revenue grew as its rides landed in silver.

    One row per week label and processing date on which rides of that week
    landed: the rides new on that day, and the week's revenue measures over
    all that had landed by then. Trips are first summed per week and day, so
    the running totals go over at most one row per day.
    """
    total = lambda c: F.sum(c).over(Window.partitionBy("week_of_year").orderBy("process_date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = (
        label_week(silver)
        .groupBy("week_of_year", process_date().alias("process_date"))
        .agg(
            F.count(F.lit(1)).alias("new_rides"),
            F.sum("fare_amount").alias("fares"),
            F.count("fare_amount").alias("fare_rows"),
            F.sum("passenger_count").alias("passengers"),
            F.count("passenger_count").alias("passenger_rows"),
        )
    )
    return days.select(
        "week_of_year",
        "process_date",
        "new_rides",
        total("new_rides").alias("total_rides"),
        total("fares").alias("total_revenue"),
        F.try_divide(total("fares"), total("fare_rows")).alias("avg_ticket"),
        F.try_divide(total("passengers"), total("passenger_rows")).alias("avg_passenger"),
    )


def rank_order() -> list[Column]:
    """Revenue first, then mean passengers, both descending with NaN first
    and null last, then the label ascending so that full ties are stable."""
    return [
        F.col("total_revenue").desc_nulls_last(),
        F.col("avg_passenger").desc_nulls_last(),
        F.col("week_of_year").asc_nulls_first(),
    ]


def rank_weeks(weekly: DataFrame, position: bool = True) -> DataFrame:
    """Sort weekly rows by ``rank_order``; optionally number them from 1.

    The position is a ``row_number`` over one global ordering. Its input is
    the weekly aggregate, whose size is bounded by the calendar (at most 54
    labels per year plus the empty label), not by the number of trips, so
    the single ordered partition it needs stays small at any scale.
    """
    if not position:
        return weekly.orderBy(*rank_order())
    numbered = weekly.withColumn("position", F.row_number().over(Window.orderBy(*rank_order())).cast("int"))
    return numbered.select("position", *weekly.columns).orderBy("position")
