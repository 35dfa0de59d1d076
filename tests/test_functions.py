import datetime as dt
import math

from pyspark.sql import functions as F

from triplake.functions.dates import calendar_week_label, iso_week_label, pickup_timestamp, ride_date
from triplake.functions.numbers import strict_double


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_strict_double_accepts_plain_decimals_only(spark):
    cases = {
        " 12.5 ": 12.5,
        "\xa09.5": 9.5,
        "7": 7.0,
        "-3.": -3.0,
        ".5": 0.5,
        "1e3": 1000.0,
        "+2.5E-1": 0.25,
        "12,5": None,
        "$7.00": None,
        "one": None,
        "-": None,
        "": None,
        "\uff11\uff12": None,
        "-73.98.1": None,
        "1d": None,
        "Infinity": None,
        None: None,
    }
    for text, want in cases.items():
        got = _one(spark, strict_double, text)
        assert got == want, (text, got)
    assert math.isnan(_one(spark, strict_double, "NaN"))


def test_ride_date_reads_the_written_date(spark):
    cases = {
        "2012-12-31 23:00:00 UTC": dt.date(2012, 12, 31),
        "  2011-01-05 01:15:19 UTC ": dt.date(2011, 1, 5),
        "2011-01-04T14:51:59Z": dt.date(2011, 1, 4),
        "2011-01-02": dt.date(2011, 1, 2),
        "2012-13-08 08:42:19 UTC": None,
        "2013-02-30 10:00:00 UTC": None,
        "01/02/2013 14:53:34": None,
        "2013-01-0512:00": None,
        "not-a-date": None,
        "": None,
        None: None,
    }
    for text, want in cases.items():
        assert _one(spark, ride_date, text) == want, text


def test_pickup_timestamp_is_strict_and_utc(spark):
    utc = dt.timezone.utc
    cases = {
        "2012-01-02 00:00:00 UTC": dt.datetime(2012, 1, 2, tzinfo=utc),
        "2011-06-25 04:08:25 utc": dt.datetime(2011, 6, 25, 4, 8, 25, tzinfo=utc),
        "2011-01-04T14:51:59Z": dt.datetime(2011, 1, 4, 14, 51, 59, tzinfo=utc),
        "2011-01-31 15:28:51.250 UTC": dt.datetime(2011, 1, 31, 15, 28, 51, 250000, tzinfo=utc),
        "2011-01-31 15:28:51.1234567": dt.datetime(2011, 1, 31, 15, 28, 51, 123456, tzinfo=utc),
        "2011-01-02": dt.datetime(2011, 1, 2, tzinfo=utc),
        " 2011-01-05 01:15:19 UTC ": dt.datetime(2011, 1, 5, 1, 15, 19, tzinfo=utc),
        "2011-01-05 24:00:00 UTC": None,
        "2011-01-05 10:00:60 UTC": None,
        "2013-02-30 10:00:00 UTC": None,
        "2012-13-08 08:42:19 UTC": None,
        "2011-01-05 10:00 UTC": None,
        "2011-01-05 10:00:00 EST": None,
        "01/02/2013 14:53:34": None,
        "NULL": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["ts"] for r in df.select("v", F.unix_micros(pickup_timestamp(F.col("v"))).alias("ts")).collect()}
    for text, want in cases.items():
        micros = None if want is None else round(want.timestamp() * 1_000_000)
        assert got[text] == micros, text


def test_pickup_timestamp_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = _one(spark, lambda c: F.unix_micros(pickup_timestamp(c)), "2012-01-02 00:00:00 UTC")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == round(dt.datetime(2012, 1, 2, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_week_labels_near_new_year(spark):
    dates = [dt.date(2012, 12, 31), dt.date(2012, 1, 1), dt.date(2012, 1, 2), None]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    rows = df.select(calendar_week_label(F.col("d")).alias("c"), iso_week_label(F.col("d")).alias("i")).collect()
    assert [(r["c"], r["i"]) for r in rows] == [
        ("2012-1", "2013-01"),
        ("2012-52", "2011-52"),
        ("2012-1", "2012-01"),
        ("", None),
    ]
