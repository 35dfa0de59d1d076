"""Small trip rows built for the tests, with the odd cases the reports must
handle: ISO-year crossings, week edges, missing, negative and malformed
values. All values are made up for the tests."""

from pyspark.sql import SparkSession

from triplake.schema import TRIP_TEXT_SCHEMA

# key, fare, pickup, pickup lon/lat, dropoff lon/lat, passengers (as CSV text)
EDGE_CSV = """key,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,passenger_count
t01,10.0,2012-01-01 08:00:00 UTC,-73.98,40.75,-73.96,40.77,1
t02,20.0,2012-01-02 00:00:00 UTC,-73.99,40.74,-73.78,40.64,2
t03,5.5,2012-01-08 23:59:59 UTC,-74.00,40.70,-73.98,40.75,4
t04,,2012-01-09 12:00:00 UTC,-73.97,40.76,-73.95,40.78,1
t05,30.0,2012-01-31 00:00:00 UTC,-73.78,40.64,-73.98,40.75,3
t06,30.0,2012-03-05 09:30:00 UTC,-73.87,40.77,-73.99,40.73,5
t07,8.0,2012-12-30 18:00:00 UTC,-73.98,40.75,-73.97,40.76,
t08,12.0,2012-12-31 23:00:00 UTC,-73.96,40.78,-73.98,40.75,1
t09,-2.5,2012-01-03 10:00:00 UTC,0,0,0,0,0
t10,7.0,,-73.98,40.75,-73.96,40.77,1
t11,abc,2012-03-06 07:00:00 UTC,-73.98,40.75,-73.96,40.77,5
t12,9.0,not-a-date,-73.98,40.75,-73.96,40.77,2
"""


def edge_trips(spark: SparkSession):
    """The edge rows typed under the trip schema (bad numbers become null)."""
    from pyspark.sql import functions as F

    from triplake.functions.numbers import strict_double
    from triplake.schema import TEXT_FIELDS, TRIP_FIELDS

    lines = EDGE_CSV.strip().splitlines()[1:]
    rows = [tuple((c if c != "" else None) for c in line.split(",")) for line in lines]
    text = spark.createDataFrame(rows, TRIP_TEXT_SCHEMA)
    return text.select(*[(F.col(f) if f in TEXT_FIELDS else strict_double(F.col(f))).alias(f) for f in TRIP_FIELDS])
