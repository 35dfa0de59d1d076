"""Silver and gold layers of the lake, addressed by path.

Silver holds trips partitioned by ingestion day
(``PROCESS_YEAR=/PROCESS_MONTH=/PROCESS_DAY=``). The streaming ingest
writes it through Spark's file sink, whose commit log (``_spark_metadata``)
lists the files that belong to the table; reading the silver root goes
through that log, so files of a failed or partial attempt are never seen.
Day filters are expressed on the partition columns so that the scan lists
only the matching directories.

Gold holds one weekly report per processing day, each in its own
directory, replaced whole when that day is rebuilt.

Paths may be local, HDFS or object-store URIs (see ``object_store_conf``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.schema import PROCESS_COLUMNS, SILVER_SCHEMA, TRIP_FIELDS


def object_store_conf(endpoint: str, access_key: str, secret_key: str, path_style: bool = True) -> dict[str, str]:
    """Session settings for an S3-compatible store; paths then use ``s3a://``."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


def lake_uri(bucket: str, prefix: str) -> str:
    """An ``s3a://`` URI for a prefix in a bucket."""
    return f"s3a://{bucket}/{prefix.strip('/')}"


def day_partition_filter(day: dt.date) -> Column:
    """Predicate on the silver partition columns selecting one processing day."""
    return (
        (F.col("PROCESS_YEAR") == day.year) & (F.col("PROCESS_MONTH") == day.month) & (F.col("PROCESS_DAY") == day.day)
    )


def day_path(root: str, day: dt.date) -> str:
    """Directory of one processing day under a silver or gold root."""
    return f"{root.rstrip('/')}/PROCESS_YEAR={day.year}/PROCESS_MONTH={day.month}/PROCESS_DAY={day.day}"


def _load(spark: SparkSession, root: str, schema: T.StructType, fmt: str) -> DataFrame:
    """A table with its declared schema. Delta tables keep their own schema
    and refuse another, so theirs is taken from the table."""
    reader = spark.read.format(fmt)
    return (reader if fmt == "delta" else reader.schema(schema)).load(root)


def read_silver(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """All of silver, with the declared schema (no inference)."""
    return _load(spark, root, SILVER_SCHEMA, fmt)


def read_silver_day(spark: SparkSession, root: str, day: dt.date, fmt: str = "parquet") -> DataFrame:
    """The trips of one processing day, without the processing columns.

    Reads the silver root with a partition filter, so only that day's
    directory is listed and files outside the commit log are ignored.
    """
    return read_silver(spark, root, fmt).where(day_partition_filter(day)).select(*TRIP_FIELDS)


def read_silver_days(spark: SparkSession, root: str, first: dt.date, last: dt.date, fmt: str = "parquet") -> DataFrame:
    """Trips of every processing day from ``first`` to ``last``, both included,
    with the processing columns. The range is a partition filter."""
    d = F.make_date(*[F.col(c) for c in PROCESS_COLUMNS])
    return read_silver(spark, root, fmt).where(d.between(F.lit(first), F.lit(last)))


def append_silver_batch(rows: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Batch append of stamped trips to a silver layout.

    A retried append duplicates its rows; prefer the streaming ingest (whose
    commit log makes each micro-batch exactly once) or ``write_batch_dir``.
    Never point this at a table written by the file sink: its commit log
    would hide these files.
    """
    rows.select(*SILVER_SCHEMA.fieldNames()).write.partitionBy(*PROCESS_COLUMNS).mode("append").format(fmt).save(root)


def replace_silver_days(rows: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Write stamped trips as the whole content of their processing days; all
    other days stay. Not for a table written by the file sink."""
    (
        rows.select(*SILVER_SCHEMA.fieldNames())
        .write.partitionBy(*PROCESS_COLUMNS)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .save(root)
    )


def write_batch_dir(rows: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch under ``batch_id=N``, replacing an earlier attempt
    of the same batch, so a retry adds nothing."""
    out = f"{root.rstrip('/')}/batch_id={batch_id}"
    rows.select(*SILVER_SCHEMA.fieldNames()).write.partitionBy(*PROCESS_COLUMNS).mode("overwrite").format(fmt).save(out)


def compact_silver(spark: SparkSession, silver_root: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Rewrite silver into a compacted copy with few, large files per day.

    The streaming ingest leaves many small files per processing day. This
    reads the committed files (through the sink's log), rebalances on the
    processing day so that adaptive execution cuts each day into files near
    the advisory partition size (a large backlog day into several, small
    days into one), and writes a plain partitioned table. The copy holds
    exactly the committed rows; the file sink's own table is left alone,
    since files outside its log would be invisible to it.
    """
    rows = read_silver(spark, silver_root, fmt).hint("rebalance", *PROCESS_COLUMNS)
    rows.write.partitionBy(*PROCESS_COLUMNS).mode("overwrite").format(fmt).save(out_root)
    return read_silver(spark, out_root, fmt)


def write_gold_day(report: DataFrame, gold_root: str, day: dt.date, fmt: str = "parquet") -> str:
    """Replace one processing day's gold report, leaving other days alone.

    The report is small (one row per week label), so it is written as a
    single file in its sorted order. In Delta all days are one partitioned
    table, of which the day's rows are replaced.
    """
    out = day_path(gold_root, day)
    if fmt == "delta":
        values = dict(zip(PROCESS_COLUMNS, (day.year, day.month, day.day)))
        rows = report.coalesce(1).withColumns({c: F.lit(v) for c, v in values.items()})
        only = " AND ".join(f"{c} = {v}" for c, v in values.items())
        rows.write.partitionBy(*PROCESS_COLUMNS).mode("overwrite").option("replaceWhere", only).format(fmt).save(gold_root)
    else:
        report.coalesce(1).write.mode("overwrite").format(fmt).save(out)
    return out


def write_gold_days(reports: DataFrame, gold_root: str, fmt: str = "parquet") -> None:
    """Write per-day reports partitioned by processing day.

    Dynamic partition overwrite replaces exactly the days present in
    ``reports`` and leaves every other day's directory untouched. The number
    of tasks is given, because adaptive execution would merge these small
    rows into one task that then writes every day's file.
    """
    tasks = int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        reports.repartition(tasks, *PROCESS_COLUMNS)
        .write.partitionBy(*PROCESS_COLUMNS)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .save(gold_root)
    )


def read_gold(spark: SparkSession, gold_root: str, fmt: str = "parquet") -> DataFrame:
    """All gold reports, with the processing-day columns from their directories."""
    return spark.read.format(fmt).load(gold_root)


def write_by_ride_date(silver: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Rewrite silver partitioned by ``ride_date`` (null dates in the null
    partition), so that ride-date filters prune to matching directories.

    A rebalance on ``ride_date`` shuffles each date's rows together (about
    one file per date) in a single pass over silver; adaptive execution
    then splits a date that holds a large share of all rides into several
    tasks and merges small dates, so no task is handed a hot date whole.
    """
    balanced = silver.hint("rebalance", "ride_date")
    balanced.write.partitionBy("ride_date").mode("overwrite").format(fmt).save(root)


def read_by_ride_date(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Silver rewritten by ride date, with the declared schema."""
    schema = T.StructType(SILVER_SCHEMA.fields + [T.StructField("ride_date", T.DateType(), True)])
    return _load(spark, root, schema, fmt)
