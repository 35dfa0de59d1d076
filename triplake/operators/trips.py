"""Row-level trip transforms: pickup range, processing date, week labels
and the location box. All are narrow (no shuffle) and stream-safe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.dates import ride_date, utc_date, week_label
from triplake.functions.geo import in_box
from triplake.schema import CITY_BOX, PROCESS_COLUMNS, Box


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def filter_pickup_range(trips: DataFrame, start: str, end: str, compare: str = "text") -> DataFrame:
    """Keep trips picked up between ``start`` and ``end``.

    ``compare="text"`` compares ``pickup_datetime`` with the bounds as
    strings, by code point (the ingest's default): a time on a
    date-only end day sorts after the end and drops, padded text sorts
    before digits. ``compare="date"`` compares the ride date with the two
    dates and keeps both end days whole. Null pickups drop in both.
    """
    if compare == "text":
        p = F.col("pickup_datetime")
        return trips.where((p >= F.lit(start)) & (p <= F.lit(end)))
    if compare == "date":
        d = ride_date(F.col("pickup_datetime"))
        return trips.where(d.between(F.lit(_as_date(start)), F.lit(_as_date(end))))
    raise ValueError(f"compare must be text or date, not {compare!r}")


def utc_today() -> Column:
    """Today's UTC date, evaluated per query (per micro-batch in a stream)."""
    return utc_date(F.current_timestamp())


def stamp_processing_date(trips: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Add PROCESS_YEAR, PROCESS_MONTH and PROCESS_DAY of the ingestion date.

    ``run_date`` fixes the date (backfills, reruns, tests); by default it is
    the UTC date at which each batch or micro-batch runs.
    """
    d = F.lit(_as_date(run_date)) if run_date is not None else utc_today()
    parts = [F.year(d), F.month(d), F.dayofmonth(d)]
    return trips.withColumns({name: p.cast("int") for name, p in zip(PROCESS_COLUMNS, parts)})


def add_ride_date(trips: DataFrame, name: str = "ride_date") -> DataFrame:
    """Add the written ride date (see ``functions.dates.ride_date``)."""
    return trips.withColumn(name, ride_date(F.col("pickup_datetime")))


def label_week(trips: DataFrame, style: str = "calendar") -> DataFrame:
    """Add ``week_of_year`` from the written ride date.

    ``calendar`` (the gold report's label) joins the calendar year to
    the unpadded ISO week, so 2012-12-31 is ``2012-1`` and a null date is
    ``''``; ``iso`` uses the ISO week-numbering year and a two-digit week
    (``2013-01``) and leaves null dates null.
    """
    return trips.withColumn("week_of_year", week_label(ride_date(F.col("pickup_datetime")), style))


def filter_location(trips: DataFrame, box: Box = CITY_BOX, on: str = "pickup") -> DataFrame:
    """Keep trips whose pickup, dropoff, both or either point lies in ``box``."""
    return trips.where(in_box(box, on))
