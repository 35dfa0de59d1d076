"""Jobs that change silver and gold in place, on made-up rides."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from tests.edge_rows import edge_trips
from triplake.operators.trips import stamp_processing_date
from triplake.plans import upkeep
from triplake.sources import lake


def _files(root):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def _day_of(path):
    return path.split("PROCESS_DAY=")[1].split("/")[0]


def _land(spark, silver, days):
    for day in days:
        lake.append_silver_batch(stamp_processing_date(edge_trips(spark), dt.date(2015, 1, day)), silver)


def test_refresh_rebuilds_only_days_with_new_files(spark, tmp_dir):
    silver, gold, checkpoint = (f"{tmp_dir}/{n}" for n in ("silver", "gold", "checkpoint"))
    refresh = lambda run: upkeep.start_gold_refresh(spark, silver, gold, checkpoint, run=run).awaitTermination()
    _land(spark, silver, [3, 4, 5])
    refresh(1)
    first = _files(gold)
    refresh(2)  # nothing has landed
    assert _files(gold) == first
    _land(spark, silver, [4])
    refresh(3)
    second = _files(gold)
    changed = {_day_of(p) for p, _ in set(first.items()) ^ set(second.items())}
    assert changed == {"4"}
    rows = {r["PROCESS_DAY"]: (r["rides"], r["run"]) for r in lake.read_gold(spark, gold).groupBy("PROCESS_DAY").agg(F.sum("total_rides").alias("rides"), F.max("built_by").alias("run")).collect()}
    assert rows == {3: (12, 1), 4: (24, 3), 5: (12, 1)}


def test_corrections_rewrite_only_days_that_hold_them(spark, tmp_dir):
    silver = f"{tmp_dir}/silver"
    _land(spark, silver, [3, 4])
    lake.append_silver_batch(stamp_processing_date(edge_trips(spark).where("key != 't04'"), dt.date(2015, 1, 5)), silver)
    before = _files(silver)
    corrections = spark.createDataFrame([("t04", 6.0), ("t04", 7.5), ("t99", 1.0), (None, 2.0)], "key string, fare_amount double")
    assert upkeep.correct_fares(spark, silver, corrections) == 2
    after = _files(silver)
    assert {_day_of(p) for p, _ in set(before.items()) ^ set(after.items())} == {"3", "4"}
    fares = lake.read_silver(spark, silver).groupBy("key").agg(F.sort_array(F.collect_list("fare_amount")).alias("fares"))
    got = {r["key"]: r["fares"] for r in fares.collect()}
    assert got["t04"] == [7.5, 7.5] and got["t01"] == [10.0] * 3 and len(got) == 12
    assert upkeep.correct_fares(spark, silver, corrections) == 0 and _files(silver) == after
