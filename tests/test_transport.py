import json
import os

from tests.edge_rows import edge_trips
from triplake.operators import events as ev
from triplake.sources.transport import Transport, publish, read_topic


def test_publish_to_folder_reports_counts_and_bytes(spark, tmp_dir):
    events = ev.encode_events(edge_trips(spark))
    expected_bytes = sum(len(r["value"].encode("utf-8")) for r in events.collect())
    topic = Transport.folder(os.path.join(tmp_dir, "topic"))
    report = publish(events, topic)
    assert (report.events_sent, report.bytes_sent, report.failed) == (12, expected_bytes, False)
    back = read_topic(spark, topic).collect()
    assert len(back) == 12 and all(r["key"] is None and r["topic"] == "taxi-fares" for r in back)
    assert sorted(json.loads(bytes(r["value"]))["key"] for r in back) == sorted(f"t{i:02d}" for i in range(1, 13))
    assert len({(r["partition"], r["offset"]) for r in back}) == 12


def test_publish_plan_runs_no_python(spark, tmp_dir):
    plan = ev.encode_events(edge_trips(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
