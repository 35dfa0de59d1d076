"""Jobs that keep silver and gold up to date without rebuilding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.operators.quality import process_date
from triplake.plans.jobs import daily_weekly_reports
from triplake.session import written
from triplake.sources import lake
from triplake.streaming.common import with_trigger
from triplake.streaming.live import read_silver_stream


def _days_of(silver: DataFrame, touched: DataFrame) -> DataFrame:
    """The silver rows of the processing days of ``touched``.

    The days are listed on the driver, one value for each day of the
    calendar, so that the scan reads their directories only.
    """
    days = [r[0] for r in touched.select(process_date()).distinct().collect()]
    return silver.where(process_date().isin(days))


def start_gold_refresh(
    spark: SparkSession, silver_root: str, gold_root: str, checkpoint: str, run: int | None = None, trigger: str | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Rebuild the weekly gold report of the processing days on which files
    have newly landed in silver; the files of other days stay as they are.

    The checkpoint remembers which silver files were seen. Each report is
    built from all rows of its day, so a repeated batch writes the same
    again. ``run``, if given, is stored with the reports as ``built_by``.
    """

    def rebuild(landed: DataFrame, batch_id: int) -> None:
        session = landed.sparkSession
        reports = daily_weekly_reports(_days_of(lake.read_silver(session, silver_root, fmt), landed))
        lake.write_gold_days(reports if run is None else reports.withColumn("built_by", F.lit(run)), gold_root, fmt)

    writer = read_silver_stream(spark, silver_root).writeStream.option("checkpointLocation", checkpoint).foreachBatch(rebuild)
    return with_trigger(writer, trigger).start()


def correct_fares(spark: SparkSession, silver_root: str, corrections: DataFrame, fmt: str = "parquet") -> int:
    """Give rides in silver their corrected fares; returns the rows changed.

    ``corrections`` holds ``key`` and ``fare_amount``; of several for one key
    the highest counts. Every row with that key takes the fare, on whatever
    day it landed. Only processing days with a row to change are rewritten,
    so the same corrections again touch nothing. The new days are written
    aside first: a run that fails before it replaces them changes nothing, and
    one that fails while replacing them can be repeated. Not for a table
    written by the file sink.
    """
    new = corrections.where("key is not null").groupBy(F.col("key").alias("corrected")).agg(F.max("fare_amount").alias("new_fare"))
    new = written(new, "fare-corrections")
    silver = lake.read_silver(spark, silver_root, fmt)
    differs = (F.col("key") == F.col("corrected")) & ~F.col("fare_amount").eqNullSafe(F.col("new_fare"))
    changed = written(silver.join(new, differs).groupBy(*lake.PROCESS_COLUMNS).agg(F.count(F.lit(1)).alias("rows")), "corrected-days")
    total = changed.agg(F.sum("rows")).first()[0] or 0
    if total:
        rows = _days_of(silver, changed).join(new, F.col("key") == F.col("corrected"), "left")
        fare = F.when(F.col("corrected").isNotNull(), F.col("new_fare")).otherwise(F.col("fare_amount"))
        lake.replace_silver_days(written(rows.withColumn("fare_amount", fare).select(*silver.columns), "corrected-silver"), silver_root, fmt)
    return total
