import os

import pytest

from tests.test_bronze import _write
from triplake.cli import main


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_scheduled_flow_from_the_command_line(spark, tmp_dir, fmt):
    bronze, topic = os.path.join(tmp_dir, "bronze"), os.path.join(tmp_dir, "topic")
    silver, gold, ck = os.path.join(tmp_dir, "silver"), os.path.join(tmp_dir, "gold"), os.path.join(tmp_dir, "ck")
    os.makedirs(bronze)
    _write(bronze)
    assert main(["produce", "--bronze", bronze, "--topic-folder", topic])["events_sent"] == 9
    consumed = main(["consume", "--start_date", "2013-01-01", "--end_date", "2013-06-30", "--silver", silver,
                     "--checkpoint", ck, "--topic-folder", topic, "--run-date", "2015-01-05", "--format", fmt])
    assert consumed["silver"]
    out = main(["revenue", "--year", "2015", "--month", "1", "--day", "5", "--silver", silver, "--gold", gold,
                "--format", fmt])["gold_day"]
    weeks = {r["week_of_year"]: r["total_rides"] for r in spark.read.format(fmt).load(out).collect()}
    assert sum(weeks.values()) == spark.read.format(fmt).load(silver).count()
    main(["backfill", "--silver", silver, "--gold", os.path.join(tmp_dir, "gold-all"), "--format", fmt])
    assert spark.read.format(fmt).load(os.path.join(tmp_dir, "gold-all")).count() == len(weeks)
