"""Point-in-box predicates on stored double coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.schema import Box


def point_in_box(lon: Column, lat: Column, box: Box) -> Column:
    """Both coordinates in the box, bounds included.

    Null for a null coordinate, which a filter treats as outside; NaN is
    outside. Kept as plain comparisons so that Parquet scans can skip row
    groups with them.
    """
    return lon.between(box.min_lon, box.max_lon) & lat.between(box.min_lat, box.max_lat)


def in_box(box: Box, on: str = "pickup") -> Column:
    """Box predicate on a trip row: ``pickup``, ``dropoff``, ``both`` or ``either``.

    For use in filters; wrap in ``F.coalesce(..., F.lit(False))`` where a
    never-null flag is needed.
    """
    pickup = point_in_box(F.col("pickup_longitude"), F.col("pickup_latitude"), box)
    dropoff = point_in_box(F.col("dropoff_longitude"), F.col("dropoff_latitude"), box)
    if on == "pickup":
        return pickup
    if on == "dropoff":
        return dropoff
    if on == "both":
        return pickup & dropoff
    if on == "either":
        return pickup | dropoff
    raise ValueError(f"on must be pickup, dropoff, both or either, not {on!r}")


def grid_cell(coordinate: Column, degrees: float = 0.01) -> Column:
    """Number of the grid cell that a coordinate lies in: ``floor(coordinate / degrees)``."""
    return F.floor(coordinate / F.lit(degrees)).cast("bigint")


def has_position(lon: Column, lat: Column) -> Column:
    """False for a null or not finite coordinate and for (0, 0), which means no position."""
    finite = lambda c: ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return F.coalesce(finite(lon) & finite(lat) & ~((lon == 0) & (lat == 0)), F.lit(False))


# Mean Earth radius in kilometres (IUGG).
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance between two points, in kilometres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def trip_distance_km() -> Column:
    """Straight-line distance from pickup to dropoff of a trip row."""
    return haversine_km(F.col("pickup_longitude"), F.col("pickup_latitude"), F.col("dropoff_longitude"), F.col("dropoff_latitude"))
