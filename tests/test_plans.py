import os

import pytest

from tests.support import data_dir, physical_plan
from triplake.plans import reports


def _plan(df):
    return physical_plan(df)


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def test_weekly_revenue_reads_three_columns(spark, root):
    plan = _plan(reports.weekly_revenue(spark, root))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<fare_amount:double,pickup_datetime:string,passenger_count:double>"
    assert "HashAggregate" in plan and "partial" in plan.lower() or plan.count("HashAggregate") >= 2


def test_box_filter_reaches_the_scan(spark, root):
    plan = _plan(reports.filter_location_pickup(spark, root))
    pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
    assert "pickup_longitude" in pushed and "pickup_latitude" in pushed


def test_no_report_evaluates_python(spark, root):
    for name in ["weekly_revenue", "clean_weekly_revenue", "validate_trips", "decode_events", "latest_trip_per_key", "decode_feed_events", "revenue_by_ride_hour"]:
        plan = _plan(getattr(reports, name)(spark, root))
        assert "EvalPython" not in plan, name
