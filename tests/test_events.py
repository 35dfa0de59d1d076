import json
import math

from pyspark.sql import functions as F

from tests.edge_rows import edge_trips
from triplake.operators import events as ev
from triplake.schema import TRIP_FIELDS


def _messages(spark, payloads):
    rows = [(i % 3, i, None if p is None else p.encode("utf-8")) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "partition int, offset bigint, value binary")


def _key(row):
    return row["key"]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


def test_encode_leaves_nulls_out_and_writes_nan_as_text(spark):
    df = spark.createDataFrame([("k", float("nan"), None, None, None, None, None, 2.0), (None,) * 8], edge_trips(spark).schema)
    values = [json.loads(r["value"]) for r in ev.encode_events(df).collect()]
    assert values == [{"key": "k", "fare_amount": "NaN", "passenger_count": 2.0}, {}]


def test_encode_then_decode_round_trips(spark):
    trips = edge_trips(spark)
    values = ev.encode_events(trips).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
    back = ev.decode_events(values, keep=[]).collect()
    want = trips.collect()
    for a, b in zip(sorted(back, key=_key), sorted(want, key=_key)):
        assert all(_same(a[f], b[f]) for f in TRIP_FIELDS)


def test_decode_edge_payloads(spark):
    payloads = [
        '{"key":"a","fare_amount":1}',
        '{"key":"a","fare_amount":"4.5"}',
        '{"key":"a","fare_amount":"NaN"}',
        '{"key":7,"fare_amount":2,"extra":1}',
        '{"KEY":"a","fare_amount":2}',
        '{"key":"a"',
        '[{"key":"a"}]',
        "{}",
        "",
        None,
    ]
    rows = ev.decode_events(_messages(spark, payloads)).orderBy("offset").collect()
    got = [(r["key"], r["fare_amount"]) for r in rows]
    assert got[0] == ("a", 1.0)
    assert got[1] == ("a", None)
    assert got[2][0] == "a" and math.isnan(got[2][1])
    assert got[3] == ("7", 2.0)
    assert got[4] == (None, 2.0)
    assert got[5:] == [(None, None)] * 5


def test_quarantine_names_payloads_that_lose_data(spark):
    payloads = [
        '{"key":"a","fare_amount":1}',
        '{"key":"a","fare_amount":"4.5"}',
        '{"key":"a","fare_amount":"NaN"}',
        '{"KEY":"a","Fare_Amount":"x"}',
        '{"key":"a"',
        '[{"key":"a"}]',
        '{"key":{"x":1}}',
        '{"pickup_datetime":["2012"]}',
        '{"passenger_count":{"n":1}}',
        "not json",
        "{}",
        "",
        None,
    ]
    got = sorted(r["offset"] for r in ev.quarantine_events(_messages(spark, payloads)).collect())
    assert got == [1, 4, 5, 6, 7, 8, 9]


def test_feed_events_decode_strictly(spark):
    data = [
        (1, "taxi_event", json.dumps({"key": "k1", "fare_amount": " 12.5 ", "pickup_datetime": "2013-01-02 00:00:00 UTC", "pickup_longitude": "-73.9", "pickup_latitude": "40.7", "dropoff_longitude": "", "dropoff_latitude": "12,5", "passenger_count": "NaN"})),
        (2, "taxi_event", json.dumps({"key": "", "fare_amount": "$7.00", "pickup_datetime": None, "null": ["x", "y"]})),
        (3, "heartbeat", "{}"),
        (4, "taxi_event", json.dumps({"key": "k1", "fare_amount": "\xa09.5"})),
    ]
    feed = spark.createDataFrame(data, "feed_seq bigint, event_type string, data string")
    rows = {r["feed_seq"]: r for r in ev.decode_feed_events(feed).collect()}
    assert set(rows) == {1, 2, 4}
    r1 = rows[1]
    assert (r1["key"], r1["fare_amount"], r1["pickup_longitude"], r1["dropoff_longitude"], r1["dropoff_latitude"]) == ("k1", 12.5, -73.9, None, None)
    assert math.isnan(r1["passenger_count"])
    assert (rows[2]["key"], rows[2]["fare_amount"], rows[2]["pickup_datetime"]) == ("", None, None)
    assert rows[4]["fare_amount"] == 9.5


def test_raw_events_map_every_name_to_text(spark):
    cells = spark.createDataFrame([("a", None, " 1 ")], "key string, fare_amount string, passenger_count string")
    row = ev.raw_events(cells).first()
    assert row["event_type"] == "taxi_event"
    assert json.loads(row["value"]) == {"key": "a", "fare_amount": "", "passenger_count": " 1 "}


def test_only_nan_is_accepted_as_a_quoted_number(spark):
    payloads = [
        '{"key":"a","fare_amount":"Infinity","passenger_count":1}',
        '{"key":"b","fare_amount":"-NaN","passenger_count":1}',
        '{"key":"c","fare_amount":"NaN","pickup_longitude":"+INF"}',
        '{"key":"d","fare_amount":1e999}',
    ]
    rows = {r["key"]: r for r in ev.decode_events(_messages(spark, payloads)).collect()}
    assert rows["a"]["fare_amount"] is None and rows["a"]["passenger_count"] == 1.0
    assert rows["b"]["fare_amount"] is None
    assert math.isnan(rows["c"]["fare_amount"]) and rows["c"]["pickup_longitude"] is None
    assert rows["d"]["fare_amount"] == float("inf")


def test_only_one_whole_json_object_is_decoded(spark):
    # Made-up payloads: not JSON, or more than one object.
    broken = ["{'key':'a'}", '{"key":"a"} trailing', '{"key":"a"}{"key":"b"}', '{"key":"a"}]', '{"key":"a"}}]', '{"key":"a"},{"key":"b"}', "   ", "null", "5"]
    fine = ['{"fare_amount":"NaN","x":1,"x":2,"key":"dup"}', ' {"key":"a"} ', '{"key":"{a"}', '{"key":"a","fare_amount":true}', "{}"]
    messages = _messages(spark, broken + fine)
    rows = {r["offset"]: r for r in ev.decode_events(messages).collect()}
    assert all(rows[i]["key"] is None for i in range(len(broken)))
    assert [rows[len(broken) + i]["key"] for i in range(len(fine))] == ["dup", "a", "{a", "a", None]
    assert math.isnan(rows[len(broken)]["fare_amount"])
    assert sorted(r["offset"] for r in ev.quarantine_events(messages).collect()) == list(range(len(broken)))


def test_a_payload_cannot_imitate_the_end_of_an_object(spark):
    # Made-up payloads that go on behind a whole object.
    payloads = ['{"key":"a"},{"_end":1}]', '{"key":"a"},{"_end":1}', '{"key":"a"}', '{"key":"a"} {"key":"b"}', '{"key":"a"}]']
    rows = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)], "partition int, offset bigint, value string")
    assert {r["offset"]: r["key"] for r in ev.decode_events(rows).collect()} == {0: None, 1: None, 2: "a", 3: None, 4: None}
    assert {r["offset"] for r in ev.quarantine_events(rows).collect()} == {0, 1, 3, 4}


def test_a_payload_is_not_parsed_again_for_every_field(spark):
    messages = spark.createDataFrame([('{"key": "a", "fare_amount": "NaN"}',)], "value string")
    plan = ev.decode_events(messages, keep=[])._jdf.queryExecution().optimizedPlan().toString()
    # Once for the typed fields, and once as text where a number may be "NaN".
    assert plan.count("from_json(") == 2
