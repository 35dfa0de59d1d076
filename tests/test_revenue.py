import math

from pyspark.sql import functions as F

from tests.edge_rows import edge_trips
from triplake.operators import revenue, trips
from triplake.schema import CITY_BOX


def _by_label(df):
    return {r["week_of_year"]: tuple(r)[1:] for r in df.collect()}


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-12)


def test_weekly_revenue_calendar_labels(spark):
    got = _by_label(revenue.weekly_revenue(edge_trips(spark), "calendar"))
    want = {
        "2012-1": (4, 35.0, 8.75, 1.75),
        "2012-10": (2, 30.0, 30.0, 5.0),
        "2012-5": (1, 30.0, 30.0, 3.0),
        "2012-52": (2, 18.0, 9.0, 1.0),
        "": (2, 16.0, 8.0, 1.5),
        "2012-2": (1, None, None, 1.0),
    }
    assert set(got) == set(want)
    for label, row in want.items():
        assert all(_close(a, b) for a, b in zip(got[label], row)), label


def test_weekly_revenue_iso_labels(spark):
    got = _by_label(revenue.weekly_revenue(edge_trips(spark), "iso"))
    want = {
        "2012-10": (2, 30.0, 30.0, 5.0),
        "2012-05": (1, 30.0, 30.0, 3.0),
        "2012-01": (3, 23.0, 23 / 3, 2.0),
        None: (2, 16.0, 8.0, 1.5),
        "2013-01": (1, 12.0, 12.0, 1.0),
        "2011-52": (1, 10.0, 10.0, 1.0),
        "2012-52": (1, 8.0, 8.0, None),
        "2012-02": (1, None, None, 1.0),
    }
    assert set(got) == set(want)
    for label, row in want.items():
        assert all(_close(a, b) for a, b in zip(got[label], row)), label


def test_rank_weeks_positions_break_ties(spark):
    rows = revenue.rank_weeks(revenue.weekly_revenue(edge_trips(spark), "calendar")).collect()
    assert [r["position"] for r in rows] == list(range(1, 7))
    # 2012-10 and 2012-5 tie on revenue; the higher mean passenger count wins.
    assert [r["week_of_year"] for r in rows] == ["2012-1", "2012-10", "2012-5", "2012-52", "", "2012-2"]


def test_rank_weeks_nan_first_null_last(spark):
    df = spark.createDataFrame(
        [("a", 1, float("nan"), 1.0, 1.0), ("b", 1, None, 1.0, 1.0), ("c", 1, 5.0, 2.0, 2.0), ("d", 1, 5.0, 2.0, 2.0)],
        "week_of_year string, total_rides bigint, total_revenue double, avg_ticket double, avg_passenger double",
    )
    assert [r["week_of_year"] for r in revenue.rank_weeks(df).collect()] == ["a", "c", "d", "b"]


def test_nan_fare_propagates(spark):
    df = spark.createDataFrame(
        [("k1", float("nan"), "2012-01-02 00:00:00 UTC", 1.0), ("k2", 3.0, "2012-01-03 00:00:00 UTC", 1.0)],
        "key string, fare_amount double, pickup_datetime string, passenger_count double",
    )
    row = revenue.weekly_revenue(df).first()
    assert row["total_rides"] == 2 and math.isnan(row["total_revenue"]) and math.isnan(row["avg_ticket"])


def test_pickup_range_text_and_date(spark):
    t = edge_trips(spark)
    text = {r["key"] for r in trips.filter_pickup_range(t, "2012-01-01", "2012-01-31", "text").collect()}
    date = {r["key"] for r in trips.filter_pickup_range(t, "2012-01-01", "2012-01-31", "date").collect()}
    assert text == {"t01", "t02", "t03", "t04", "t09"}
    assert date == {"t01", "t02", "t03", "t04", "t05", "t09"}


def test_location_filters(spark):
    t = edge_trips(spark)
    everyone = {f"t{i:02d}" for i in range(1, 13)}
    kept = {on: {r["key"] for r in trips.filter_location(t, CITY_BOX, on).collect()} for on in ["pickup", "dropoff", "both", "either"]}
    assert kept["pickup"] == everyone - {"t05", "t06", "t09"}
    assert kept["dropoff"] == everyone - {"t02", "t09"}
    assert kept["both"] == everyone - {"t02", "t05", "t06", "t09"}
    assert kept["either"] == everyone - {"t09"}


def test_null_coordinates_are_outside_the_box(spark):
    df = spark.createDataFrame([("k", None, 40.75, -73.98, 40.75)], "key string, pickup_longitude double, pickup_latitude double, dropoff_longitude double, dropoff_latitude double")
    assert trips.filter_location(df, CITY_BOX, "pickup").count() == 0
    assert trips.filter_location(df, CITY_BOX, "either").count() == 1


def test_stamp_processing_date(spark):
    row = trips.stamp_processing_date(edge_trips(spark), "2015-01-05").select("PROCESS_YEAR", "PROCESS_MONTH", "PROCESS_DAY").distinct().collect()
    assert [tuple(r) for r in row] == [(2015, 1, 5)]


def test_revenue_by_location_cells(spark):
    df = spark.createDataFrame(
        [(-73.98, 40.75, 1.0), (0.0, 0.0, 2.0), (None, 40.7, 3.0)], "pickup_longitude double, pickup_latitude double, fare_amount double"
    ).withColumn("passenger_count", F.lit(1.0))
    cells = {(r["cell_lon"], r["cell_lat"]) for r in revenue.revenue_by_location(df).collect()}
    assert cells == {(-7398, 4075), (0, 0), (None, 4070)}


def test_distance_bands_match_haversine(spark):
    from triplake.functions.geo import EARTH_RADIUS_KM

    points = [(-73.98, 40.75, -73.96, 40.77), (-73.99, 40.74, -73.78, 40.64), (-74.0, 40.7, -74.0, 40.7)]
    rows = [(f"k{i}", 10.0, "2012-01-02 00:00:00 UTC", *p, 1.0) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, edge_trips(spark).schema)

    def km(lon1, lat1, lon2, lat2):
        p1, p2 = math.radians(lat1), math.radians(lat2)
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
        return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(a))

    want = {}
    for p in points:
        want.setdefault(math.floor(km(*p)), []).append(km(*p))
    got = {r["distance_band"]: r for r in revenue.revenue_by_distance(df).collect()}
    assert set(got) == set(want)
    for band, kms in want.items():
        assert got[band]["total_rides"] == len(kms)
        assert math.isclose(got[band]["avg_distance_km"], sum(kms) / len(kms), rel_tol=1e-9, abs_tol=1e-12)


def test_route_revenue_groups_by_week_and_cells(spark):
    from triplake.operators import quality

    routes = revenue.route_revenue(quality.clean_trips(edge_trips(spark))).collect()
    assert sum(r["total_rides"] for r in routes) == 6
    keyed = {(r["week_of_year"], r["pickup_cell_lon"], r["pickup_cell_lat"]): r["total_rides"] for r in routes}
    assert keyed[("2013-01", -7396, 4078)] == 1


def test_route_fare_outliers_flags_the_odd_fare(spark):
    from triplake.operators import quality

    # Made-up trips: 24 ordinary fares on one route and one fare ten times higher.
    base = ("2012-01-02 10:00:00 UTC", -73.981, 40.751, -73.961, 40.771, 1.0)
    rows = [(f"n{i}", 10.0 + (i % 5) * 0.5, *base) for i in range(24)] + [("odd", 120.0, *base)]
    df = spark.createDataFrame(rows, "key string, fare_amount double, pickup_datetime string, pickup_longitude double, pickup_latitude double, dropoff_longitude double, dropoff_latitude double, passenger_count double")
    out = revenue.route_fare_outliers(quality.clean_trips(df)).collect()
    assert [r["key"] for r in out] == ["odd"] and out[0]["route_trips"] == 25 and out[0]["z_score"] > 3
    few = revenue.route_fare_outliers(quality.clean_trips(df.where("key in ('odd') or key < 'n19'"))).collect()
    assert [(r["key"], r["route_trips"]) for r in few] == [("odd", 12)]
