"""Revenue by drawn city zones.

Zones are polygons. A grid index lists, for every grid cell, the zones whose
bounding box touches it, with their edges. A ride looks up its own cell and is
tested against those few zones only. The index grows with the zones' area and
not with the rides, and a ride finds one row of it at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.geo import grid_cell
from triplake.operators.revenue import revenue_measures

Zones = dict[str, list[tuple[float, float]]]
OUTSIDE = "none"
_INDEX = "cell_lon bigint, cell_lat bigint, zones array<struct<zone: string, edges: array<struct<x1: double, y1: double, x2: double, y2: double>>>>"


def zone_index(spark: SparkSession, zones: Zones, cell_degrees: float = 0.01) -> DataFrame:
    """Grid cells with the zones near them, in the order in which zones are listed."""
    cells: dict[tuple[int, int], list] = {}
    for zone, corners in zones.items():
        edges = [(*a, *b) for a, b in zip(corners, corners[1:] + corners[:1])]
        span = lambda axis: range(*(math.floor(f(c[axis] for c in corners) / cell_degrees) + extra for f, extra in ((min, 0), (max, 1))))
        for lon in span(0):
            for lat in span(1):
                cells.setdefault((lon, lat), []).append((zone, edges))
    return spark.createDataFrame([(*cell, near) for cell, near in cells.items()], _INDEX)


def in_polygon(x: Column, y: Column, edges: Column) -> Column:
    """Whether a point lies in a polygon, borders included.

    A point on an edge is inside. Otherwise a line from the point to the
    east crosses the border an odd number of times.
    """
    turn = lambda e: (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])
    on_edge = F.exists(
        edges,
        lambda e: (turn(e) == 0) & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])) & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])),
    )
    crossed = F.filter(edges, lambda e: ((e["y1"] > y) != (e["y2"] > y)) & ((turn(e) > 0) == (e["y2"] > e["y1"])))
    return on_edge | (F.size(crossed) % 2 == 1)


def zone_of(trips: DataFrame, zones: Zones, cell_degrees: float = 0.01) -> DataFrame:
    """Trips with the ``zone`` of their pickup: the first listed one that holds
    it, or ``none``."""
    x, y = F.col("pickup_longitude"), F.col("pickup_latitude")
    index = zone_index(trips.sparkSession, zones, cell_degrees)
    # NaN belongs to no cell.
    cell = lambda c: F.when(~F.isnan(c), grid_cell(c, cell_degrees))
    near = trips.join(index, (cell(x) == F.col("cell_lon")) & (cell(y) == F.col("cell_lat")), "left")
    found = F.get(F.filter("zones", lambda z: in_polygon(x, y, z["edges"])), F.lit(0))["zone"]
    return near.withColumn("zone", F.coalesce(found, F.lit(OUTSIDE))).drop("cell_lon", "cell_lat", "zones")


def zone_revenue(trips: DataFrame, zones: Zones) -> DataFrame:
    """The revenue measures of every zone and of ``none``, also without rides."""
    sums = zone_of(trips, zones).groupBy("zone").agg(*revenue_measures())
    listed = trips.sparkSession.createDataFrame([(z,) for z in [*zones, OUTSIDE]], "zone string")
    joined = listed.join(sums, "zone", "left")
    return joined.withColumn("total_rides", F.coalesce("total_rides", F.lit(0)))
