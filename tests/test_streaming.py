import os

import pytest
from pyspark.sql import functions as F

from tests.edge_rows import edge_trips
from triplake.operators import events as ev
from triplake.operators.revenue import weekly_revenue
from triplake.plans import jobs
from triplake.sources import lake
from triplake.sources.transport import Transport, publish, read_topic, read_topic_stream
from triplake.streaming import ingest, live
from triplake.streaming.common import start_complete_table


def _topic_with_files(spark, folder, n_files=3):
    """Publish the edge trips as ``n_files`` separate publishes (files)."""
    values = ev.encode_events(edge_trips(spark)).withColumn("_i", F.monotonically_increasing_id())
    topic = Transport.folder(folder)
    for i in range(n_files):
        publish(values.where(F.col("_i") % n_files == i).drop("_i").coalesce(1), topic)
    return topic


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_stream_ingest_equals_batch(spark, tmp_dir):
    topic = _topic_with_files(spark, os.path.join(tmp_dir, "topic"))
    silver = os.path.join(tmp_dir, "silver")
    jobs.events_to_silver(spark, topic, silver, os.path.join(tmp_dir, "ck"), "2012-01-01", "2012-12-31", "2015-01-05", max_per_trigger=1)
    batch = ingest.silver_rows(read_topic(spark, topic), "2012-01-01", "2012-12-31", "2015-01-05")
    assert _rows(lake.read_silver(spark, silver)) == _rows(batch)


def test_restart_adds_only_new_messages(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "topic")
    topic = _topic_with_files(spark, folder, 2)
    silver, ck = os.path.join(tmp_dir, "silver"), os.path.join(tmp_dir, "ck")
    args = ("2012-01-01", "2012-12-31", "2015-01-05")
    jobs.events_to_silver(spark, topic, silver, ck, *args)
    first = lake.read_silver(spark, silver).count()
    jobs.events_to_silver(spark, topic, silver, ck, *args)
    assert lake.read_silver(spark, silver).count() == first
    publish(ev.encode_events(edge_trips(spark).limit(2)), topic)
    jobs.events_to_silver(spark, topic, silver, ck, *args)
    assert lake.read_silver(spark, silver).count() == first + 2


def test_fresh_checkpoint_on_existing_sink_is_refused(spark, tmp_dir):
    topic = _topic_with_files(spark, os.path.join(tmp_dir, "topic"), 1)
    silver = os.path.join(tmp_dir, "silver")
    jobs.events_to_silver(spark, topic, silver, os.path.join(tmp_dir, "ck1"), "2012-01-01", "2012-12-31", "2015-01-05")
    with pytest.raises(RuntimeError):
        jobs.events_to_silver(spark, topic, silver, os.path.join(tmp_dir, "ck2"), "2012-01-01", "2012-12-31", "2015-01-05")


def test_batch_dirs_replay_adds_nothing(spark, tmp_dir):
    topic = _topic_with_files(spark, os.path.join(tmp_dir, "topic"))
    out = os.path.join(tmp_dir, "batches")
    ingest.start_batch_dir_ingest(spark, topic, out, os.path.join(tmp_dir, "ck"), "2012-01-01", "2012-12-31", "2015-01-05", max_per_trigger=1).awaitTermination()
    assert ingest.read_batch_dirs(spark, out).select("batch_id").distinct().count() == 3
    once = _rows(ingest.read_batch_dirs(spark, out))
    batch = ingest.silver_rows(read_topic(spark, topic), "2012-01-01", "2012-12-31", "2015-01-05")
    lake.write_batch_dir(batch, out, 7)
    lake.write_batch_dir(batch, out, 7)
    replayed = ingest.read_batch_dirs(spark, out)
    assert replayed.where(F.col("batch_id") == 7).count() == batch.count()
    assert _rows(replayed.where(F.col("batch_id") != 7)) == once


def test_live_weekly_revenue_equals_batch(spark, tmp_dir):
    topic = _topic_with_files(spark, os.path.join(tmp_dir, "topic"))
    stream = read_topic_stream(spark, topic, max_per_trigger=1)
    table = os.path.join(tmp_dir, "live")
    start_complete_table(live.live_weekly_revenue(stream), table, os.path.join(tmp_dir, "ck")).awaitTermination()
    assert _rows(spark.read.parquet(table)) == _rows(weekly_revenue(edge_trips(spark)))


def test_live_location_filter_appends_kept_rows(spark, tmp_dir):
    topic = _topic_with_files(spark, os.path.join(tmp_dir, "topic"))
    out = os.path.join(tmp_dir, "out")
    rows = live.live_location_rows(read_topic_stream(spark, topic, max_per_trigger=1))
    live.start_append_files(spark, rows, out, os.path.join(tmp_dir, "ck")).awaitTermination()
    assert sorted(r["key"] for r in spark.read.parquet(out).collect()) == ["t01", "t02", "t03", "t04", "t07", "t08", "t10", "t11", "t12"]


def test_bronze_csv_to_gold_equals_batch_report(spark, tmp_dir):
    """The whole flow, CSV folder -> topic -> silver -> gold, gives the same
    weekly report as the batch report over the CSV rows in range."""
    from tests.test_bronze import _write
    from triplake.operators.trips import filter_pickup_range
    from triplake.sources.bronze import read_bronze_csv

    bronze = os.path.join(tmp_dir, "bronze")
    os.makedirs(bronze)
    _write(bronze)
    topic = Transport.folder(os.path.join(tmp_dir, "topic"))
    report = jobs.bronze_to_events(spark, bronze, topic)
    assert report.events_sent == 9 and not report.failed
    silver, gold = os.path.join(tmp_dir, "silver"), os.path.join(tmp_dir, "gold")
    out = jobs.messages_to_gold(spark, topic, silver, gold, os.path.join(tmp_dir, "ck"), "2013-01-01", "2013-06-30", "2015-01-05")
    batch = jobs.weekly_report(filter_pickup_range(read_bronze_csv(spark, bronze), "2013-01-01", "2013-06-30"))
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [tuple(r) for r in batch.collect()]


def test_live_daily_revenue_resumes_after_restart(spark, tmp_dir):
    from triplake.operators.revenue import revenue_by_ride_day

    folder, table, ck = os.path.join(tmp_dir, "topic"), os.path.join(tmp_dir, "live"), os.path.join(tmp_dir, "ck")
    values = ev.encode_events(edge_trips(spark))
    topic = Transport.folder(folder)
    publish(values.limit(5).coalesce(1), topic)

    def run():
        stream = read_topic_stream(spark, topic, max_per_trigger=1)
        start_complete_table(live.live_revenue_by_ride_day(stream), table, ck, state_partitions=4).awaitTermination()

    run()
    publish(values.subtract(values.limit(5)).coalesce(1), topic)
    run()
    assert _rows(spark.read.parquet(table)) == _rows(revenue_by_ride_day(edge_trips(spark)))


def test_live_silver_stream_follows_the_sink_log(spark, tmp_dir):
    topic = _topic_with_files(spark, os.path.join(tmp_dir, "topic"))
    silver = os.path.join(tmp_dir, "silver")
    jobs.events_to_silver(spark, topic, silver, os.path.join(tmp_dir, "ck"), "2012-01-01", "2012-12-31", "2015-01-05")
    table = os.path.join(tmp_dir, "weekly")
    stream = live.read_silver_stream(spark, silver, max_files_per_trigger=1)
    start_complete_table(weekly_revenue(stream), table, os.path.join(tmp_dir, "ck2")).awaitTermination()
    assert _rows(spark.read.parquet(table)) == _rows(weekly_revenue(lake.read_silver(spark, silver)))


def test_a_checkpoint_belongs_to_one_sink_and_filter(spark, tmp_dir):
    import pytest

    from triplake.streaming.common import claim_checkpoint

    claim_checkpoint(spark, f"{tmp_dir}/checkpoint", "one")
    claim_checkpoint(spark, f"{tmp_dir}/checkpoint", "one")
    with pytest.raises(RuntimeError):
        claim_checkpoint(spark, f"{tmp_dir}/checkpoint", "two")


def test_new_checkpoint_on_existing_batch_dirs_is_refused(spark, tmp_dir):
    topic = _topic_with_files(spark, os.path.join(tmp_dir, "topic"))
    out, args = os.path.join(tmp_dir, "batches"), ("2012-01-01", "2012-12-31", "2015-01-05")
    run = lambda checkpoint: ingest.start_batch_dir_ingest(spark, topic, out, os.path.join(tmp_dir, checkpoint), *args, max_per_trigger=1).awaitTermination()
    run("ck1")
    once = _rows(ingest.read_batch_dirs(spark, out))
    with pytest.raises(RuntimeError):
        run("ck2")
    run("ck1")
    assert _rows(ingest.read_batch_dirs(spark, out)) == once


def _send(spark, folder, rows):
    """Messages (payload, second of sending) as one more file of a topic folder."""
    offset = len(os.listdir(folder)) * 100 if os.path.isdir(folder) else 0
    sent = spark.createDataFrame([(offset + i, v if v is None else v.encode(), t) for i, (v, t) in enumerate(rows)], "offset bigint, value binary, t int")
    fixed = [F.lit(None).cast("binary").alias("key"), "value", F.lit("rides").alias("topic"), F.lit(0).alias("partition"), "offset"]
    time = F.timestamp_seconds(F.lit(1_400_000_000) + F.col("t")).alias("timestamp")
    sent.select(*fixed, time, F.lit(0).alias("timestampType")).coalesce(1).write.mode("append").parquet(folder)


def test_resent_messages_are_dropped_across_batches_and_restarts(spark, tmp_dir):
    folder, out, checkpoint = (os.path.join(tmp_dir, n) for n in ("topic", "out", "ck"))

    def run():
        rows = live.live_drop_resent(read_topic_stream(spark, Transport.folder(folder), max_per_trigger=1))
        live.start_append_files(spark, rows, out, checkpoint).awaitTermination()

    _send(spark, folder, [("a", 0), ("a", 60), ("b", 5000), (None, 0), (None, 0), ("", 0), ("", 0)])
    _send(spark, folder, [("b", 5100), ("c", -90_000_000), ("a ", 0)])  # an old message is no copy
    run()
    _send(spark, folder, [("a", 3000), ("c", -90_000_000), ("d", 0), (None, 0)])
    run()
    got = sorted(bytes(r["value"]).decode() if r["value"] is not None else "-" for r in spark.read.parquet(out).collect())
    assert got == ["", "", "-", "-", "-", "a", "a ", "b", "c", "d"]


def test_busiest_places_share_ranks_and_count_late_rides(spark, tmp_dir):
    folder, table, checkpoint = (os.path.join(tmp_dir, n) for n in ("topic", "places", "ck"))
    ride = lambda day, lon, lat=40.755: f'{{"pickup_datetime":"2013-05-{day} 10:00:00 UTC","pickup_longitude":{lon},"pickup_latitude":{lat}}}'

    def run():
        counts = live.live_rides_by_place(read_topic_stream(spark, Transport.folder(folder), max_per_trigger=1))
        start_complete_table(counts, table, checkpoint, report=lambda t: live.busiest_places(t, top=2)).awaitTermination()
        return sorted((r["ride_date"].day, r["cell_lon"], r["place_rank"], r["total_rides"]) for r in spark.read.parquet(table).collect())

    _send(spark, folder, [(ride("01", -73.985), 0), (ride("01", -73.985), 1), (ride("01", -73.975), 2), (ride("01", -73.965), 3), (ride("02", -73.985), 4)])
    _send(spark, folder, [(ride("01", 0, 0), 0), (ride("01", '"-73.9"'), 0), (ride("01", "null"), 0), (ride("xx", -73.9), 0), ("[]", 0), (None, 0)])
    assert run() == [(1, -7399, 1, 2), (1, -7398, 2, 1), (1, -7397, 2, 1), (2, -7399, 1, 1)]
    _send(spark, folder, [(ride("01", -73.965), 90_000), (ride("01", -73.965), 90_001)])  # late rides
    assert run() == [(1, -7399, 2, 2), (1, -7397, 1, 3), (2, -7399, 1, 1)]


def test_busy_periods_of_a_stream_equal_those_of_a_batch(spark, tmp_dir):
    from triplake.operators.periods import busy_periods, ride_slots

    # Made-up rides: key, pickup text, longitude. The gaps are 30 minutes, then a second more.
    rides = [("a", "2013-05-01 23:40:00 UTC", -73.985), ("b", "2013-05-02T00:10:00Z", -73.985), ("c", "2013-05-02 00:40:01.5 utc", -73.985)]
    rides += [("d", "2013-05-02 01:10:01", -73.985), ("a", "2013-05-02 01:10:02", -73.975), ("a", "2013-05-02 01:12:00", -73.975)]
    rides += [("e", "2013-05-02", -73.985), ("f", "2013-05-02 00:10:00 UTC", 0), ("g", None, -73.985), ("b", "2013-05-02 00:10:00", -73.985)]
    value = lambda k, t, lon: f'{{"key":"{k}","pickup_longitude":{lon},"pickup_latitude":{40.755 if lon else 0}' + (f',"pickup_datetime":"{t}"}}' if t else "}")
    folder, table, checkpoint = (os.path.join(tmp_dir, n) for n in ("topic", "periods", "ck"))
    for part in (rides[1::2], rides[::2]):
        _send(spark, folder, [(value(*r), 0) for r in part])
    slots = ride_slots(ev.decode_events(read_topic_stream(spark, Transport.folder(folder), max_per_trigger=1), keep=[]))
    start_complete_table(slots, table, checkpoint, report=busy_periods).awaitTermination()
    batch = busy_periods(ride_slots(ev.decode_events(read_topic(spark, Transport.folder(folder)), keep=[])))
    assert _rows(spark.read.parquet(table)) == _rows(batch)
    got = [(r["cell_lon"], r["period_start"].strftime("%d %H:%M:%S"), r["period_end"].strftime("%d %H:%M:%S"), r["total_rides"]) for r in batch.orderBy("period_start").collect()]
    assert got == [(-7399, "01 23:40:00", "02 00:10:00", 2), (-7399, "02 00:40:01", "02 01:10:01", 2)]
