"""Column expressions. All are built-in Spark functions, so they stay in
whole-stage codegen and need no Python at run time."""

from triplake.functions.dates import (
    calendar_week_label,
    iso_week_label,
    pickup_timestamp,
    ride_date,
    utc_date,
    week_label,
)
from triplake.functions.geo import in_box, point_in_box
from triplake.functions.numbers import strict_double, strip_ws

__all__ = [
    "calendar_week_label",
    "in_box",
    "iso_week_label",
    "pickup_timestamp",
    "point_in_box",
    "ride_date",
    "strict_double",
    "strip_ws",
    "utc_date",
    "week_label",
]
