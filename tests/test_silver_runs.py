"""Silver filled by several runs, audited, and moved to another table format."""

import os

import pytest

from tests.edge_rows import edge_trips
from triplake.operators.trips import stamp_processing_date
from triplake.plans import jobs
from triplake.schema import MESSAGE_SCHEMA
from triplake.sources import lake


def _topic(spark, payloads):
    rows = [(None, p if p is None else bytearray(p.encode()), "taxi-fares", i % 2, i, None, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _ride(day):
    return f'{{"key":"{day}","pickup_datetime":"{day}"}}'


def _rows(spark, silver):
    return sorted((r["key"], r["PROCESS_DAY"]) for r in lake.read_silver(spark, silver).collect())


def test_extended_range_lands_each_ride_once(spark, tmp_dir):
    silver = os.path.join(tmp_dir, "silver")
    topic = _topic(spark, [_ride("2013-01-02"), _ride("2013-06-05"), _ride("2013-06-05"), _ride("2013-09-01"), _ride("2014-01-01"), None, "{"])
    first, second = ("2013-01-01", "2013-06-30"), ("2013-06-01", "2013-12-31")
    want = [("2013-01-02", 5), ("2013-06-05", 5), ("2013-06-05", 5), ("2013-09-01", 12)]
    jobs.extend_silver(topic, silver, *first, "2015-01-05")
    for _ in range(2):
        jobs.extend_silver(topic, silver, *second, "2015-01-12", landed=[first])
        assert _rows(spark, silver) == want
    jobs.extend_silver(topic, silver, *first, "2015-01-05")
    assert _rows(spark, silver) == want
    with pytest.raises(ValueError, match="another pickup range"):
        jobs.extend_silver(topic, silver, *second, "2015-01-05", landed=[first])
    with pytest.raises(ValueError, match="fewer rides"):
        jobs.extend_silver(topic.where("offset > 1"), silver, *first, "2015-01-05")
    assert _rows(spark, silver) == want


def test_audit_accounts_for_every_message(spark, tmp_dir):
    # Made-up payloads, some deliberately broken.
    payloads = [
        _ride("2013-01-02"), _ride("2013-06-30 10:00:00 UTC"), '{"Pickup_datetime":"2013-01-02"}', '{"pickup_datetime":null}',
        '{"pickup_datetime":""}', "{}", "", None, '["2013-01-02"]', '{"pickup_datetime":"2013-0', _ride("2013-01-02") + "x",
    ]
    audit = jobs.ingest_audit(_topic(spark, payloads), os.path.join(tmp_dir, "silver"), "2013-01-01", "2013-06-30", "2015-01-05")
    assert audit.columns == ["partition", "messages", "landed", "out_of_range", "no_pickup_time", "unreadable"]
    assert sorted(map(tuple, audit.collect())) == [(0, 6, 1, 1, 1, 3), (1, 5, 0, 1, 2, 2)]


def test_lake_moves_to_another_format(spark, tmp_dir):
    silver, gold = os.path.join(tmp_dir, "silver"), os.path.join(tmp_dir, "gold")
    rows = stamp_processing_date(edge_trips(spark), "2015-01-05")
    rows = rows.unionByName(rows)
    day = jobs.migrate_lake(rows, silver, gold, "orc").first()
    assert (day["silver_rows"], day["missing_rows"], day["extra_rows"]) == (rows.count(), 0, 0)
    # Copying again would repeat every ride.
    with pytest.raises(ValueError, match="already exists"):
        jobs.migrate_lake(rows, silver, gold, "orc")
    assert lake.read_silver(spark, silver, "orc").count() == rows.count()


def test_object_store_settings():
    conf = lake.object_store_conf("http://store:9000", "name", "word")  # made-up credentials
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000" and conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert lake.lake_uri("rides", "/silver/") == "s3a://rides/silver"
