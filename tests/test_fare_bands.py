"""Fare bands against numpy's quantiles of the same trips' fares per kilometre."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from triplake.functions.dates import pickup_timestamp
from triplake.functions.geo import trip_distance_km
from triplake.operators import revenue
from triplake.schema import TRIP_SCHEMA

KEYS = [*revenue.ROUTE_COLUMNS, "hour_of_day"]


def _trip(fare, time="2013-02-03 07:10:00 UTC", lon=-73.981, lat=40.751, to_lon=-73.951, to_lat=40.771):
    return ("k", fare, time, lon, lat, to_lon, to_lat, 0.0)


def test_bands_are_within_a_thousandth_of_exact(spark):
    rng = np.random.default_rng(5)
    fares = [0.0, 0.0, *rng.lognormal(2.5, 1.0, 3000).tolist()]
    unusable = [
        _trip(None), _trip(-1.0), _trip(float("nan")), _trip(float("inf")), _trip(5.0, time="7 o'clock"), _trip(5.0, time=None),
        _trip(5.0, lon=0.0, lat=0.0), _trip(5.0, to_lat=95.0), _trip(5.0, lon=None), _trip(5.0, to_lon=-73.981, to_lat=40.751),
    ]
    evening = [_trip(f, time="2013-02-03T19:59:59Z") for f in (3.0, 4.0)]
    trips = spark.createDataFrame([*map(_trip, fares), *unusable, *evening], TRIP_SCHEMA)
    morning, late = revenue.route_fare_bands(trips).orderBy("hour_of_day").collect()
    km = trips.limit(1).select(trip_distance_km()).first()[0]
    assert (morning["hour_of_day"], morning["trips"], late["hour_of_day"], late["trips"]) == (7, len(fares), 19, 2)
    for row, values in ((morning, fares), (late, [3.0, 4.0])):
        want = np.percentile(np.array(values) / km, [25, 50, 75])
        assert [row["q1"], row["median"], row["q3"]] == pytest.approx(want.tolist(), rel=1e-3)


def test_bands_of_all_trips(spark):
    trips = spark.read.parquet(os.path.join(data_dir(), "sf0.01", "ride_records.parquet"))
    got = {tuple(r[k] for k in KEYS): r for r in revenue.route_fare_bands(trips).collect()}
    hour = F.hour(pickup_timestamp(F.col("pickup_datetime"))).alias("hour")
    rows = trips.select("*", hour, trip_distance_km().alias("km")).toPandas()
    fields = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    at = rows[fields]
    ok = rows.hour.notna() & (rows.fare_amount >= 0) & np.isfinite(rows.fare_amount) & (rows.km > 0)
    ok &= (at[fields[::2]].abs() <= 180).all(axis=1) & (at[fields[1::2]].abs() <= 90).all(axis=1)
    ok &= (at[fields[:2]] != 0).any(axis=1) & (at[fields[2:]] != 0).any(axis=1)
    rows = rows[ok]
    cells = [np.floor(rows[c] / 0.01).astype("int64") for c in fields]
    groups = (rows.fare_amount / rows.km).groupby([*cells, rows.hour.astype(int)])
    want = {key: values.to_numpy() for key, values in groups}
    assert got.keys() == want.keys()
    for key, values in want.items():
        row = got[key]
        assert row["trips"] == len(values)
        assert [row["q1"], row["median"], row["q3"]] == pytest.approx(np.percentile(values, [25, 50, 75]).tolist(), rel=1e-3)
