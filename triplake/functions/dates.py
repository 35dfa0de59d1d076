"""Ride dates, pickup timestamps and week labels from pickup text.

Pickup times arrive as text (normally ``yyyy-MM-dd HH:mm:ss UTC``) with
dirt: padding, ``T``/``Z`` forms, fractions, lower-case zones, day-first
dates, month 13 and junk words. Two readings are offered:

- ``ride_date``: the written calendar date, whatever follows it. This is
  what the weekly report groups by.
- ``pickup_timestamp``: a full, validated UTC instant, used by the
  quality rules, hourly revenue and the star schema.

Both are built from fixed-position substrings after one regular
expression check, so they run in codegen and never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.functions.numbers import strip_ws

# A date at the start, followed by nothing, a space or T.
_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)"

# Readable pickup time: a date, optionally a space or T and a time with an
# optional fraction, optionally ' UTC' (any letter case) or Z.
_READABLE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?"
    r"( (?i:utc)|Z)?$"
)


def ride_date(pickup_text: Column) -> Column:
    """Calendar date written at the start of the pickup text, else null.

    The text is trimmed; it must begin with a valid ``yyyy-MM-dd`` date
    followed by nothing, a space or ``T``. Zone suffixes are ignored.
    """
    t = strip_ws(pickup_text)
    return F.when(t.rlike(_DATE_PREFIX), F.substring(t, 1, 10).try_cast("date"))


def pickup_timestamp(pickup_text: Column) -> Column:
    """Validated pickup instant in UTC, or null when the text is not readable.

    After the format check the parts sit at fixed positions, so the text is
    rebuilt as ``yyyy-MM-dd HH:mm:ss.ffffffZ`` and cast: the cast rejects
    impossible dates (such as February 30) and the explicit ``Z`` makes the
    instant UTC whatever the session zone. A date alone is midnight;
    fractions beyond microseconds are truncated.
    """
    t = strip_ws(pickup_text)
    clock = F.when(F.length(t) >= 19, F.substring(t, 12, 8)).otherwise(F.lit("00:00:00"))
    fraction = F.regexp_extract(t, r"^.{19}(\.[0-9]{1,6})", 1)
    canonical = F.concat(F.substring(t, 1, 10), F.lit(" "), clock, fraction, F.lit("Z"))
    return F.when(t.rlike(_READABLE_TIME), canonical.try_cast("timestamp"))


def calendar_week_label(d: Column) -> Column:
    """Calendar year, ``-``, unpadded ISO week; ``''`` for a null date.

    The halves can disagree near New Year: 2012-12-31 is ``2012-1``.
    """
    return F.concat_ws("-", F.year(d), F.weekofyear(d))


def iso_week_label(d: Column) -> Column:
    """ISO week-numbering year, ``-``, two-digit ISO week; null for a null date."""
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
        F.lit("-"),
        F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
    )


def week_label(d: Column, style: str = "calendar") -> Column:
    if style == "calendar":
        return calendar_week_label(d)
    if style == "iso":
        return iso_week_label(d)
    raise ValueError(f"style must be calendar or iso, not {style!r}")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
