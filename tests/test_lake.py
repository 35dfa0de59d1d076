import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.edge_rows import edge_trips
from tests.support import physical_plan
from triplake.functions.dates import ride_date
from triplake.operators.trips import stamp_processing_date
from triplake.plans import jobs
from triplake.sources import lake


def _plan(df):
    return physical_plan(df)


def _two_days(spark, root):
    t = edge_trips(spark)
    lake.append_silver_batch(stamp_processing_date(t, "2015-01-05"), root)
    lake.append_silver_batch(stamp_processing_date(t.limit(3), "2015-01-06"), root)


def test_read_silver_day_prunes_partitions(spark, tmp_dir):
    root = os.path.join(tmp_dir, "silver")
    _two_days(spark, root)
    day = lake.read_silver_day(spark, root, dt.date(2015, 1, 6))
    assert day.count() == 3 and "PROCESS_DAY" not in day.columns
    plan = _plan(day)
    assert "PartitionFilters" in plan and "PROCESS_DAY" in plan.split("PartitionFilters")[1]
    assert lake.read_silver_day(spark, root, dt.date(2015, 1, 7)).count() == 0


def test_read_silver_days_keeps_processing_columns(spark, tmp_dir):
    root = os.path.join(tmp_dir, "silver")
    _two_days(spark, root)
    days = lake.read_silver_days(spark, root, dt.date(2015, 1, 6), dt.date(2015, 2, 1))
    assert days.count() == 3 and days.columns[-3:] == ["PROCESS_YEAR", "PROCESS_MONTH", "PROCESS_DAY"]
    assert "make_date" in _plan(days).split("PartitionFilters")[1].split("\n")[0]


def test_gold_rerun_replaces_only_that_day(spark, tmp_dir):
    root, gold = os.path.join(tmp_dir, "silver"), os.path.join(tmp_dir, "gold")
    _two_days(spark, root)
    jobs.silver_to_gold(spark, root, gold, "2015-01-05")
    other = jobs.silver_to_gold(spark, root, gold, "2015-01-06")
    before = sorted(tuple(r) for r in spark.read.parquet(other).collect())
    jobs.silver_to_gold(spark, root, gold, "2015-01-05")
    assert sorted(tuple(r) for r in spark.read.parquet(other).collect()) == before
    with pytest.raises(ValueError):
        jobs.silver_to_gold(spark, root, gold, "2015-01-07")


def test_gold_report_is_written_in_rank_order(spark, tmp_dir):
    root, gold = os.path.join(tmp_dir, "silver"), os.path.join(tmp_dir, "gold")
    _two_days(spark, root)
    out = jobs.silver_to_gold(spark, root, gold, "2015-01-05")
    labels = [r["week_of_year"] for r in spark.read.parquet(out).collect()]
    assert labels == ["2012-1", "2012-10", "2012-5", "2012-52", "", "2012-2"]


def test_gold_backfill_rerun_leaves_other_days(spark, tmp_dir):
    root, gold = os.path.join(tmp_dir, "silver"), os.path.join(tmp_dir, "gold")
    _two_days(spark, root)
    silver = lake.read_silver(spark, root)
    jobs.gold_backfill(silver, gold)
    first = sorted(tuple(r) for r in lake.read_gold(spark, gold).collect())
    jobs.gold_backfill(silver.where(F.col("PROCESS_DAY") == 6), gold)
    assert sorted(tuple(r) for r in lake.read_gold(spark, gold).collect()) == first


def test_stray_file_in_a_sink_day_is_ignored(spark, tmp_dir):
    src, silver = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "silver")
    stamp_processing_date(edge_trips(spark), "2015-01-05").write.parquet(src)
    query = (
        spark.readStream.schema(lake.SILVER_SCHEMA).parquet(src).writeStream.format("parquet")
        .option("path", silver).option("checkpointLocation", os.path.join(tmp_dir, "ck"))
        .partitionBy("PROCESS_YEAR", "PROCESS_MONTH", "PROCESS_DAY").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    day_dir = lake.day_path(silver, dt.date(2015, 1, 5))
    stray = [f for f in os.listdir(day_dir) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(day_dir, stray), os.path.join(day_dir, "stray-copy.parquet"))
    assert lake.read_silver_day(spark, silver, dt.date(2015, 1, 5)).count() == 12


def test_by_ride_date_layout_prunes_and_keeps_nulls(spark, tmp_dir):
    out = os.path.join(tmp_dir, "by-date")
    rows = stamp_processing_date(edge_trips(spark), "2015-01-05").withColumn("ride_date", ride_date(F.col("pickup_datetime")))
    lake.write_by_ride_date(rows, out)
    back = lake.read_by_ride_date(spark, out)
    assert back.count() == 12 and back.where(F.col("ride_date").isNull()).count() == 2
    one_day = back.where(F.col("ride_date") == F.lit(dt.date(2012, 1, 2)))
    assert one_day.count() == 1
    assert "ride_date" in _plan(one_day).split("PartitionFilters")[1].split("]")[0]


def test_compaction_keeps_rows_and_cuts_files(spark, tmp_dir):
    src, silver = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "silver")
    stamp_processing_date(edge_trips(spark), "2015-01-05").repartition(6).write.parquet(src)
    query = (
        spark.readStream.schema(lake.SILVER_SCHEMA).option("maxFilesPerTrigger", "1").parquet(src).writeStream.format("parquet")
        .option("path", silver).option("checkpointLocation", os.path.join(tmp_dir, "ck"))
        .partitionBy("PROCESS_YEAR", "PROCESS_MONTH", "PROCESS_DAY").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    out = os.path.join(tmp_dir, "compact")
    compacted = lake.compact_silver(spark, silver, out)
    assert sorted(repr(tuple(r)) for r in compacted.collect()) == sorted(repr(tuple(r)) for r in lake.read_silver(spark, silver).collect())
    day = lake.day_path(out, dt.date(2015, 1, 5))
    assert len([f for f in os.listdir(day) if f.endswith(".parquet")]) == 1
