"""Data quality: rule flags, clean/reject split, rule counts, duplicates,
latest versions, producer replays and late arrivals.

Rules (a row may fail several):

- ``bad_time``: the pickup text is not a readable time (see
  ``functions.dates.pickup_timestamp``).
- ``bad_fare``: fare null, NaN or negative. Zero and large fares pass.
- ``bad_passengers``: count null, NaN, infinite, below 1 or not whole.
- ``bad_coords``: a coordinate null, a longitude outside [-180, 180], a
  latitude outside [-90, 90] (NaN is outside), or a point at (0, 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.dates import pickup_timestamp, ride_date
from triplake.schema import COORDINATE_FIELDS, PROCESS_COLUMNS, QUALITY_RULES, TRIP_FIELDS


def _no(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _lon_ok(c: str) -> Column:
    return _no(F.col(c).between(-180.0, 180.0))


def _lat_ok(c: str) -> Column:
    return _no(F.col(c).between(-90.0, 90.0))


def _at_origin(lon: str, lat: str) -> Column:
    return _no((F.col(lon) == 0.0) & (F.col(lat) == 0.0))


def rule_columns() -> dict[str, Column]:
    """Rule name -> boolean column (never null) over a trip row."""
    fare = F.col("fare_amount")
    pax = F.col("passenger_count")
    whole = ~F.isnan(pax) & (F.abs(pax) < F.lit(float("inf"))) & (pax == F.rint(pax))
    coords_bad = (
        F.greatest(*[F.col(c).isNull() for c in COORDINATE_FIELDS])
        | ~_lon_ok("pickup_longitude")
        | ~_lat_ok("pickup_latitude")
        | ~_lon_ok("dropoff_longitude")
        | ~_lat_ok("dropoff_latitude")
        | _at_origin("pickup_longitude", "pickup_latitude")
        | _at_origin("dropoff_longitude", "dropoff_latitude")
    )
    return {
        "bad_time": pickup_timestamp(F.col("pickup_datetime")).isNull(),
        "bad_fare": fare.isNull() | F.isnan(fare) | _no(fare < 0),
        "bad_passengers": pax.isNull() | ~_no(whole) | _no(pax < 1),
        "bad_coords": coords_bad,
    }


def flag_trips(trips: DataFrame) -> DataFrame:
    """Add ``pickup_ts`` and one boolean column per rule."""
    return trips.withColumn("pickup_ts", pickup_timestamp(F.col("pickup_datetime"))).withColumns(rule_columns())


def _any_rule() -> Column:
    return F.greatest(*[F.col(r) for r in QUALITY_RULES])


def clean_trips(trips: DataFrame) -> DataFrame:
    """Rows failing no rule: the eight fields plus ``pickup_ts``."""
    return flag_trips(trips).where(~_any_rule()).select(*TRIP_FIELDS, "pickup_ts")


def reject_trips(trips: DataFrame) -> DataFrame:
    """Rows failing a rule, with ``reasons``: the failed rule names in rule order."""
    reasons = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in QUALITY_RULES]))
    return flag_trips(trips).where(_any_rule()).select(*TRIP_FIELDS, reasons.alias("reasons"))


def split_trips(trips: DataFrame) -> DataFrame:
    """Every row once, with ``status`` (``clean`` or ``rejected``),
    ``pickup_ts`` and ``reasons`` (empty for clean rows): the clean and
    rejected sets in one pass."""
    reasons = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in QUALITY_RULES]))
    status = F.when(_any_rule(), F.lit("rejected")).otherwise(F.lit("clean"))
    return flag_trips(trips).select(*TRIP_FIELDS, "pickup_ts", reasons.alias("reasons"), status.alias("status"))


def _unpivot_rules(counts: DataFrame, ids: list[str]) -> DataFrame:
    return counts.unpivot(ids, QUALITY_RULES, "rule", "failed_rows")


def validate_trips(trips: DataFrame) -> DataFrame:
    """One row per rule with the number of rows failing it (all four present).

    A single global aggregate of four ``count_if`` measures, then an
    unpivot of its one row: one scan, no shuffle of trip rows.
    """
    flags = trips.select(*[c.alias(r) for r, c in rule_columns().items()])
    counts = flags.agg(*[F.count_if(F.col(r)).alias(r) for r in QUALITY_RULES]).withColumn("_one", F.lit(1))
    return _unpivot_rules(counts, ["_one"]).select("rule", "failed_rows")


def validate_by_process_day(silver: DataFrame) -> DataFrame:
    """Rule failures per silver processing day and rule, with the day's row count."""
    flags = silver.select(*PROCESS_COLUMNS, *[c.alias(r) for r, c in rule_columns().items()])
    counts = flags.groupBy(*PROCESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("total_rows"), *[F.count_if(F.col(r)).alias(r) for r in QUALITY_RULES]
    )
    return _unpivot_rules(counts, [*PROCESS_COLUMNS, "total_rows"]).select(
        *PROCESS_COLUMNS, "rule", "failed_rows", "total_rows"
    )


def drop_exact_duplicates(trips: DataFrame) -> DataFrame:
    """One row per distinct trip; null equals null and NaN equals NaN.

    Spark's distinct aggregates partially before the shuffle, so a row
    repeated very many times collapses on the map side.
    """
    return trips.select(*TRIP_FIELDS).dropDuplicates()


def latest_per_key(decoded: DataFrame) -> DataFrame:
    """Latest version of each ride key: the message with the greatest
    (timestamp, partition, offset) wins; null keys are dropped.

    ``max_by`` is an ordinary aggregate with a partial phase, so a key with
    very many versions is reduced on the map side instead of being sorted
    in one task as a window would. Null keys are dropped after the
    aggregate, through a per-group flag: a filter on the key itself would
    be pushed below the decoder and make Spark parse every payload twice.
    """
    order = F.struct("timestamp", "partition", "offset")
    payload = F.struct(*[F.col(f) for f in TRIP_FIELDS if f != "key"])
    latest = decoded.groupBy("key").agg(
        F.max_by(payload, order).alias("t"), F.max(F.col("key").isNotNull()).alias("_keyed")
    )
    return latest.where(F.col("_keyed")).select("key", *[F.col(f"t.{f}").alias(f) for f in TRIP_FIELDS if f != "key"])


def replayed_events(messages: DataFrame) -> DataFrame:
    """Payloads carried by two or more messages, compared byte for byte,
    with the number of copies and the first and last send times."""
    present = messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
    groups = present.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_sent"), F.max("timestamp").alias("last_sent")
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("value").cast("string").alias("value"), "copies", "first_sent", "last_sent"
    )


def process_date() -> Column:
    """The processing date from the three silver partition columns."""
    return F.make_date(*[F.col(c) for c in PROCESS_COLUMNS])


def late_arrivals(silver: DataFrame) -> DataFrame:
    """Per processing date: rows, rows landed more than a day after the ride
    date, and the largest lag in days (null when no ride date is readable)."""
    lag = F.datediff(process_date(), ride_date(F.col("pickup_datetime")))
    rows = silver.select(process_date().alias("process_date"), lag.alias("lag"))
    return rows.groupBy("process_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("lag") > 1).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )
