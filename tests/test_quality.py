import math

from pyspark.sql import functions as F

from tests.edge_rows import edge_trips
from triplake.operators import quality, star


def test_rules_on_edge_rows(spark):
    rejected = {r["key"]: r["reasons"] for r in quality.reject_trips(edge_trips(spark)).collect()}
    assert rejected == {
        "t04": ["bad_fare"],
        "t07": ["bad_passengers"],
        "t09": ["bad_fare", "bad_passengers", "bad_coords"],
        "t10": ["bad_time"],
        "t11": ["bad_fare"],
        "t12": ["bad_time"],
    }
    clean = sorted(r["key"] for r in quality.clean_trips(edge_trips(spark)).collect())
    assert clean == ["t01", "t02", "t03", "t05", "t06", "t08"]


def test_clean_and_rejected_partition_the_input(spark):
    t = edge_trips(spark)
    assert quality.clean_trips(t).count() + quality.reject_trips(t).count() == t.count()


def test_validate_counts_every_rule(spark):
    got = {r["rule"]: r["failed_rows"] for r in quality.validate_trips(edge_trips(spark)).collect()}
    assert got == {"bad_time": 2, "bad_fare": 3, "bad_passengers": 2, "bad_coords": 1}


def test_validate_on_empty_input_keeps_all_rules(spark):
    got = {r["rule"]: r["failed_rows"] for r in quality.validate_trips(edge_trips(spark).limit(0)).collect()}
    assert got == {"bad_time": 0, "bad_fare": 0, "bad_passengers": 0, "bad_coords": 0}


def test_passenger_and_coordinate_edges(spark):
    rows = [
        ("a", 5.0, "2012-01-02 10:00:00 UTC", -73.9, 40.7, -73.9, 40.7, 1.5),
        ("b", 5.0, "2012-01-02 10:00:00 UTC", -73.9, 40.7, -73.9, 40.7, float("nan")),
        ("c", 5.0, "2012-01-02 10:00:00 UTC", -73.9, 407.0, -73.9, 40.7, 1.0),
        ("d", 0.0, "2012-01-02 10:00:00 UTC", -73.9, 40.7, 73.9, 40.7, 208.0),
        ("e", 5.0, "2012-01-02 10:00:00 UTC", -73.9, 40.7, None, None, 1.0),
        ("f", float("nan"), "2012-01-02 10:00:00 UTC", -73.9, 40.7, -73.9, 40.7, 1.0),
    ]
    df = spark.createDataFrame(rows, edge_trips(spark).schema)
    got = {r["key"]: r["reasons"] for r in quality.reject_trips(df).collect()}
    assert got == {"a": ["bad_passengers"], "b": ["bad_passengers"], "c": ["bad_coords"], "e": ["bad_coords"], "f": ["bad_fare"]}


def test_drop_exact_duplicates_treats_nan_and_null_as_equal(spark):
    nan = float("nan")
    rows = [("k", nan, None, 1.0, 1.0, 1.0, 1.0, 1.0)] * 3 + [("k", 2.0, None, 1.0, 1.0, 1.0, 1.0, 1.0), ("K", nan, None, 1.0, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, edge_trips(spark).schema)
    assert quality.drop_exact_duplicates(df).count() == 3


def test_latest_per_key_breaks_ties_on_partition_then_offset(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2020, 1, 1, 10), dt.datetime(2020, 1, 1, 11)
    rows = [("a", 1.0, t1, 0, 5), ("a", 2.0, t2, 0, 1), ("b", 3.0, t2, 1, 1), ("b", 4.0, t2, 2, 0), ("b", 5.0, t2, 2, 7), (None, 9.0, t2, 9, 9)]
    df = spark.createDataFrame(rows, "key string, fare_amount double, timestamp timestamp, partition int, offset bigint")
    for f in ["pickup_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "passenger_count"]:
        df = df.withColumn(f, df["fare_amount"].cast("string" if f == "pickup_datetime" else "double"))
    got = {r["key"]: r["fare_amount"] for r in quality.latest_per_key(df).collect()}
    assert got == {"a": 2.0, "b": 5.0}


def test_late_arrivals(spark):
    rows = [("2014-01-01 10:00:00 UTC", 2014, 1, 2), ("2013-12-20 10:00:00 UTC", 2014, 1, 2), ("junk", 2014, 1, 2), ("junk", 2014, 1, 3)]
    df = spark.createDataFrame(rows, "pickup_datetime string, PROCESS_YEAR int, PROCESS_MONTH int, PROCESS_DAY int")
    got = {str(r["process_date"]): (r["total_rows"], r["late_rows"], r["max_lag_days"]) for r in quality.late_arrivals(df).collect()}
    assert got == {"2014-01-02": (3, 1, 13), "2014-01-03": (1, 0, None)}


def test_star_schema_joins_back_to_weekly_revenue(spark):
    clean = quality.clean_trips(edge_trips(spark))
    fact = star.trip_fact(clean)
    calendar = star.calendar_dimension(clean)
    assert fact.join(calendar, "date_key", "left_anti").count() == 0
    cal = {r["date_key"]: r for r in calendar.collect()}
    assert cal[20121231]["iso_year"] == 2013 and cal[20121231]["iso_week"] == 1 and cal[20121231]["day_of_week"] == 1
    assert cal[20120101]["week_label"] == "2011-52" and cal[20120101]["day_of_week"] == 7
    weeks = {(r["iso_year"], r["iso_week"]): r for r in star.weekly_revenue_from_star(fact, calendar).collect()}
    assert weeks[(2012, 1)]["total_rides"] == 2 and math.isclose(weeks[(2012, 1)]["total_revenue"], 25.5)
    assert weeks[(2013, 1)]["avg_passenger"] == 1.0


def test_star_keeps_a_trip_with_a_huge_passenger_count(spark):
    t = edge_trips(spark)
    large = quality.clean_trips(t).limit(1).drop("pickup_ts").withColumn("passenger_count", F.lit(3e9)).withColumn("key", F.lit("large"))
    clean = quality.clean_trips(t.unionByName(large.select(*t.columns)))
    fact = star.trip_fact(clean)
    assert fact.where("key = 'large'").first()["passenger_count"] is None
    weeks = star.weekly_revenue_from_star(fact, star.calendar_dimension(clean)).collect()
    assert sum(r["total_rides"] for r in weeks) == clean.count()


def test_quality_split_writes_both_sets_in_one_pass(spark, tmp_dir):
    import os

    from triplake.plans import jobs

    t = edge_trips(spark)
    clean, rejected = jobs.quality_split(t, os.path.join(tmp_dir, "split"))
    assert sorted(tuple(r) for r in clean.collect()) == sorted(tuple(r) for r in quality.clean_trips(t).collect())
    got = {r["key"]: list(r["reasons"]) for r in rejected.collect()}
    assert got == {r["key"]: list(r["reasons"]) for r in quality.reject_trips(t).collect()}
