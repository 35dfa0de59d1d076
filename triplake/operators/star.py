"""Gold star schema: a trip fact table and a calendar dimension.

The fact keeps one row per clean trip with an integer ``date_key``
(yyyymmdd of the UTC pickup date). The calendar holds one row per pickup
date present. Because the calendar has one row per day, it stays small
however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.dates import iso_week_label, utc_date


def date_key(d: Column) -> Column:
    """A date as the integer yyyymmdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def trip_fact(clean: DataFrame) -> DataFrame:
    """Fact rows from clean trips (which carry ``pickup_ts``). A passenger count
    beyond the integer range becomes null."""
    return clean.select(
        "key",
        date_key(utc_date(F.col("pickup_ts"))).alias("date_key"),
        "pickup_ts",
        "fare_amount",
        F.col("passenger_count").try_cast("int").alias("passenger_count"),
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
    )


def calendar_rows(dates: DataFrame) -> DataFrame:
    """Calendar attributes for a DataFrame with one ``ride_date`` column."""
    d = F.col("ride_date")
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("ride_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"),
        F.weekofyear(d).alias("iso_week"),
        # dayofweek is 1 on Sunday; shift to 1 Monday .. 7 Sunday.
        ((F.dayofweek(d) + 5) % 7 + 1).alias("day_of_week"),
        iso_week_label(d).alias("week_label"),
    )


def calendar_dimension(clean: DataFrame) -> DataFrame:
    """One row per distinct pickup date of the clean trips (or of fact rows:
    anything with ``pickup_ts``)."""
    return calendar_rows(clean.select(utc_date(F.col("pickup_ts")).alias("ride_date")).distinct())


def weekly_revenue_from_star(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly revenue by ISO year and week, from the fact joined to the calendar.

    The fact is first reduced to one row per ``date_key`` (a partial
    aggregate, so no trip row is shuffled), and only those daily totals
    are joined. Clean trips have no null fares; the mean of passengers is
    over the counts that the fact holds.
    """
    daily = fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("fare_amount").alias("revenue"),
        F.sum("passenger_count").alias("passengers"),
        F.count("passenger_count").alias("counted"),
    )
    joined = daily.join(calendar.select("date_key", "iso_year", "iso_week"), "date_key")
    totals = joined.groupBy("iso_year", "iso_week").agg(
        F.sum("rides").alias("total_rides"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("passengers").alias("passengers"),
        F.sum("counted").alias("counted"),
    )
    return totals.select(
        "iso_year",
        "iso_week",
        "total_rides",
        "total_revenue",
        (F.col("total_revenue") / F.col("total_rides")).alias("avg_ticket"),
        F.try_divide("passengers", "counted").alias("avg_passenger"),
    )
