"""Profiles, day summaries, zones and fare prediction against plain Python, on
made-up trips with odd values."""

import math
import random
import statistics

import numpy as np

from tests.edge_rows import edge_trips
from triplake.operators.fares import fit_fares, predict_fares
from triplake.operators.profile import profile_trips
from triplake.operators.zones import zone_of, zone_revenue
from triplake.schema import CITY_ZONES, DOUBLE_FIELDS, TRIP_SCHEMA

NAN, INF = float("nan"), float("inf")


def _trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA).repartition(5)


def _made_up(n, seed=1):
    rng = random.Random(seed)
    odd = [None, NAN, INF, -INF, 0.0, -0.0, 1e300, -5.0]
    value = lambda: rng.choice(odd) if rng.random() < 0.2 else round(rng.gauss(10, 5), 1)
    day = lambda: f"201{rng.randrange(2, 5)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02} 08:00:00 UTC"
    return [(f"k{rng.randrange(n)}", value(), rng.choice([day(), day(), day(), None, "é", ""]), *[value() for _ in range(5)]) for _ in range(n)]


def test_profile_matches_numpy(spark):
    rows = _made_up(3000)
    got = {r["column_name"]: r for r in profile_trips(_trips(spark, rows)).collect()}
    assert len(got) == 8
    for i, field in enumerate(TRIP_SCHEMA.fieldNames()):
        r, values = got[field], [row[i] for row in rows if row[i] is not None]
        assert (r["total_rows"], r["null_rows"]) == (3000, 3000 - len(values))
        if field not in DOUBLE_FIELDS:
            assert (r["distinct_values"], r["min_length"], r["max_length"], r["mean"], r["not_finite_rows"]) == (len(set(values)), min(map(len, values)), max(map(len, values)), None, None)
            continue
        finite = [v for v in values if math.isfinite(v)]
        assert r["distinct_values"] == len({v for v in values if v == v}) + any(v != v for v in values)
        assert r["not_finite_rows"] == len(values) - len(finite)
        assert (r["min_value"], r["max_value"]) == (min(finite), max(finite))
        assert np.allclose([r["q1"], r["median"], r["q3"]], np.quantile(finite, [0.25, 0.5, 0.75]))
        assert np.isclose(r["mean"], statistics.fmean(finite))
    empty = profile_trips(_trips(spark, rows).limit(0)).collect()
    assert len(empty) == 8 and all(r["total_rows"] == r["distinct_values"] == 0 and r["median"] is None for r in empty)


def _zone(x, y):
    """Plain test of one point: corners and edges first, then crossings."""
    if x is None or y is None or x != x or y != y:
        return "none"
    for zone, corners in CITY_ZONES.items():
        edges, inside = list(zip(corners, corners[1:] + corners[:1])), (x, y) in corners
        for (x1, y1), (x2, y2) in edges:
            if (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1):
                inside = not inside if (x, y) not in corners else True
        if inside:
            return zone
    return "none"


def test_zones_match_a_plain_point_test(spark):
    rng = random.Random(3)
    points = [(round(rng.uniform(-74.05, -73.84), 4), round(rng.uniform(40.66, 40.84), 4)) for _ in range(4000)]
    points += [c for corners in CITY_ZONES.values() for c in corners]
    points += [(None, 40.75), (-73.98, None), (NAN, 40.75), (-73.98, NAN), (0.0, 0.0), (INF, 40.75)]
    trips = _trips(spark, [(str(i), 1.0, None, x, y, None, None, None) for i, (x, y) in enumerate(points)])
    got = {int(r["key"]): r["zone"] for r in zone_of(trips, CITY_ZONES).collect()}
    assert got == {i: _zone(x, y) for i, (x, y) in enumerate(points)}
    square = {"square": [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]}
    border = _trips(spark, [(str(i), 1.0, None, x, y, None, None, None) for i, (x, y) in enumerate([(0.5, 0.0), (1.0, 0.5), (0.5, 1.0), (0.0, 0.5), (1.01, 0.5), (-0.001, 0.0)])])
    assert {r["zone"]: r["total_rides"] for r in zone_revenue(border, square).collect()} == {"square": 4, "none": 2}
    assert {r["zone"]: r["total_rides"] for r in zone_revenue(trips.limit(0), CITY_ZONES).collect()} == {"north": 0, "south": 0, "airport": 0, "none": 0}


def test_fares_are_learnt_from_earlier_rides_only(spark):
    # Made-up fares: three dollars and two for each kilometre, and some absurd ones.
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        km = rng.uniform(0.5, 15)
        fare = 3 + 2 * km + rng.gauss(0, 0.3) if i % 20 else rng.choice([499.0, NAN, 1e9, None, -3.0])
        rows.append((str(i), fare, f"201{2 + i % 3}-03-05 10:00:00 UTC", -73.9, 40.7, -73.9, 40.7 + km / 111.195, 1.0))
    rows += [("odd", 1.0, "2014-01-01", None, NAN, INF, 1e300, NAN), ("odd", None, " 2014-12-31T", *[None] * 5)]
    got = predict_fares(_trips(spark, rows), "2014-01-01", "2015-01-01").collect()
    assert len(got) == 1002 and all(math.isfinite(r["predicted_fare"]) and r["predicted_fare"] >= 0 for r in got)
    errors = [abs(r["predicted_fare"] - r["fare_amount"]) for r in got if r["fare_amount"] is not None and r["key"] != "odd"]
    assert statistics.median(errors) < 0.5
    other = [r if "2014" not in r[2] else (r[0], 77.0, *r[2:]) for r in rows]
    again = predict_fares(_trips(spark, other), "2014-01-01", "2015-01-01").collect()
    by_key = lambda rows_: sorted((r["key"], round(r["predicted_fare"], 6)) for r in rows_)
    assert by_key(got) == by_key(again)
    assert fit_fares(edge_trips(spark).limit(0)).base == 0.0
