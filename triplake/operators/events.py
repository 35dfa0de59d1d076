"""Ride event codecs: trips to JSON events and back.

Events carry one JSON object per trip. In the typed decoder names match
exactly, unknown names are ignored, a field of the wrong type becomes null,
and a payload that is not one JSON object gives a row of nulls. The quarantine check names the messages whose
payload would lose data that way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.functions.numbers import strict_double
from triplake.schema import DOUBLE_FIELDS, TAXI_EVENT, TEXT_FIELDS, TRIP_FIELDS, TRIP_SCHEMA, TRIP_TEXT_SCHEMA


def encode_trip(cols: list[str] | None = None) -> Column:
    """JSON object of a row's non-null trip fields, in schema order.

    Doubles are JSON numbers; NaN is written as the string ``"NaN"``; an
    all-null row gives ``{}``.
    """
    return F.to_json(F.struct(*[F.col(c) for c in (cols or TRIP_FIELDS)]))


def encode_events(trips: DataFrame) -> DataFrame:
    """One ``value`` string per trip row, repeats kept."""
    return trips.select(encode_trip().alias("value"))


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = T.StructField("_end", T.LongType(), True)


def parse_object(text: Column, schema: T.StructType) -> Column:
    """The payload as one JSON object of ``schema``; null if it is anything else.

    Spark's reader ignores what follows a complete value. The payload is
    therefore read as the first of two array elements, and only counts when
    the second one is found right behind it. That one holds a hash of the
    payload, which no payload can contain.
    """
    mark = F.xxhash64(text)
    marked = F.concat(F.lit("["), text, F.lit(',{"_end":'), mark.cast("string"), F.lit("}]"))
    pair = F.from_json(marked, T.ArrayType(T.StructType([*schema.fields, _END])), _STRICT)
    whole = F.filter(F.array(pair), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1))["_end"] == mark))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def decode_trip(text: Column) -> Column:
    """Parse one JSON payload into a trip struct (null unless it is one object).

    In a double field the quoted text ``"NaN"`` counts as a number and any
    other quoted text as null. The parsed payload is bound to a lambda's
    variable: a generator would parse it again for every field otherwise.
    """
    bound = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    nan = lambda trip, plain, f: F.coalesce(trip[f], F.when(plain[f] == "NaN", F.lit(float("nan"))))

    def fields(trip: Column) -> Column:
        read = F.struct(*[trip[f].alias(f) for f in TRIP_FIELDS])
        repaired = lambda plain: F.struct(*[(nan(trip, plain, f) if f in DOUBLE_FIELDS else trip[f]).alias(f) for f in TRIP_FIELDS])
        return F.when(trip.isNotNull(), F.when(text.contains('"NaN"'), bound(parse_object(text, TRIP_TEXT_SCHEMA), repaired)).otherwise(read))

    return bound(parse_object(text, TRIP_SCHEMA), fields)


def decode_events(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed trip rows from topic records, carrying the ``keep`` columns.

    ``messages`` may hold ``value`` as binary (raw records) or text.
    """
    keep = ["partition", "offset"] if keep is None else keep
    text = F.col("value").cast("string")
    # A generator keeps later filters above the parser, so it runs once per row.
    return messages.select(*keep, F.inline(F.array(decode_trip(text))))


def _fields_as(fields: list[str], kind: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(f, kind, True) for f in fields])


def payload_faults(text: Column) -> Column:
    """True when a non-empty payload does not fit the trip schema.

    Faults: not a single JSON object (cut off, not JSON, an array), a JSON
    string other than ``"NaN"``, an object or an array in a double field,
    or an object or array in a text field. Null and empty payloads and
    unknown or differently cased names are no fault.
    """
    trip, plain = parse_object(text, TRIP_SCHEMA), parse_object(text, TRIP_TEXT_SCHEMA)
    any_of = lambda tests: F.coalesce(F.array_contains(F.array(*[F.coalesce(t, F.lit(False)) for t in tests]), True), F.lit(False))
    # Only texts and nested values lose a double; true and false are no fault.
    flags = parse_object(text, _fields_as(DOUBLE_FIELDS, T.BooleanType()))
    lost = any_of([trip[f].isNull() & (plain[f] != "NaN") for f in DOUBLE_FIELDS])
    wrong = any_of([trip[f].isNull() & (plain[f] != "NaN") & flags[f].isNull() for f in DOUBLE_FIELDS])
    objects = parse_object(text, _fields_as(TEXT_FIELDS, T.MapType(T.StringType(), T.StringType())))
    arrays = parse_object(text, _fields_as(TEXT_FIELDS, T.ArrayType(T.StringType())))
    bracket = any_of([F.substring(plain[f], 1, 1).isin("{", "[") for f in TEXT_FIELDS])
    nested = any_of([objects[f].isNotNull() | arrays[f].isNotNull() for f in TEXT_FIELDS])
    misfit = F.when(lost, wrong).otherwise(F.lit(False)) | F.when(bracket, nested).otherwise(F.lit(False))
    return (F.length(text) > 0) & (plain.isNull() | misfit)


def quarantine_events(messages: DataFrame) -> DataFrame:
    """Messages whose payload does not fit the trip schema, with the raw text."""
    text = F.col("value").cast("string")
    return messages.select("partition", "offset", text.alias("value")).where(payload_faults(F.col("value")))


def decode_feed_events(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed trips from the untyped feed's all-string ``taxi_event`` objects.

    Text fields keep their text (``''`` included); numeric fields must be a
    plain decimal number or ``NaN`` once trimmed, else null. Other names in
    the object, such as the ``"null"`` list of extra cells, are ignored.
    """
    keep = ["feed_seq"] if keep is None else keep
    cells = F.from_json(F.col("data"), TRIP_TEXT_SCHEMA)
    parsed = feed.where(F.col("event_type") == F.lit(TAXI_EVENT)).select(*keep, cells.alias("c"))
    return parsed.select(
        *keep,
        *[
            (F.col(f"c.{f}") if f in TEXT_FIELDS else strict_double(F.col(f"c.{f}"))).alias(f)
            for f in TRIP_FIELDS
        ],
    )


def raw_events(cells: DataFrame, event_type: str = TAXI_EVENT) -> DataFrame:
    """Untyped events from string cells: ``event_type`` and a JSON object
    mapping every column name to its cell text, ``''`` for missing cells."""
    value = F.to_json(F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cells.columns]))
    return cells.select(F.lit(event_type).alias("event_type"), value.alias("value"))
