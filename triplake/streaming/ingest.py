"""Streaming ingest into silver.

Messages are decoded, filtered to one pickup range, stamped with the UTC
ingestion date and appended to silver by Spark's Parquet file sink,
partitioned by that date. The query keeps its offsets in a checkpoint and
the sink commits each micro-batch to its log, so a restart resumes after
the last committed batch and readers never see partial or repeated files.
The pipeline is stateless (no shuffle), so it scales with the number of
topic partitions or files per trigger.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from triplake.operators.events import decode_events
from triplake.operators.trips import filter_pickup_range, stamp_processing_date
from triplake.schema import PROCESS_COLUMNS, SILVER_SCHEMA
from triplake.sources.lake import write_batch_dir
from triplake.sources.transport import Transport, read_topic_stream
from triplake.streaming.common import claim_checkpoint, guard_batch_dirs, guard_sink_checkpoint, with_trigger


def silver_rows(
    messages: DataFrame, start: str, end: str, run_date: dt.date | str | None = None, compare: str = "text"
) -> DataFrame:
    """Decode raw topic records into stamped silver rows for one pickup range."""
    trips = decode_events(messages, keep=[])
    kept = filter_pickup_range(trips, start, end, compare)
    return stamp_processing_date(kept, run_date).select(*SILVER_SCHEMA.fieldNames())


def start_events_to_silver(
    spark: SparkSession,
    transport: Transport,
    silver_root: str,
    checkpoint: str,
    start: str,
    end: str,
    run_date: dt.date | str | None = None,
    compare: str = "text",
    trigger: str | None = None,
    max_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start the topic -> silver ingest; returns the running query.

    With the default trigger the query consumes what the topic holds and
    stops; ``trigger="continuous"`` runs until stopped.
    """
    guard_sink_checkpoint(spark, silver_root, checkpoint)
    owner = {"sink": silver_root.rstrip("/"), "start": str(start), "end": str(end), "compare": compare}
    claim_checkpoint(spark, checkpoint, json.dumps(owner))
    rows = silver_rows(read_topic_stream(spark, transport, max_per_trigger), start, end, run_date, compare)
    return write_silver_stream(rows, silver_root, checkpoint, trigger, fmt)


def write_silver_stream(
    rows: DataFrame, silver_root: str, checkpoint: str, trigger: str | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Append a stream of stamped silver rows to silver through the file sink,
    partitioned by processing day, with progress in ``checkpoint``."""
    guard_sink_checkpoint(rows.sparkSession, silver_root, checkpoint)
    writer = (
        rows.writeStream.format(fmt)
        .option("path", silver_root)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*PROCESS_COLUMNS)
        .outputMode("append")
    )
    return with_trigger(writer, trigger).start()


def start_batch_dir_ingest(
    spark: SparkSession,
    transport: Transport,
    out_root: str,
    checkpoint: str,
    start: str,
    end: str,
    run_date: dt.date | str | None = None,
    trigger: str | None = None,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Topic -> silver rows through ``foreachBatch``: each micro-batch replaces
    its own ``batch_id=N`` directory, so a retried batch adds nothing.

    Keep ``out_root`` apart from any file-sink table: that sink's commit log
    would hide these directories. A new checkpoint is refused where
    ``out_root`` exists.
    """
    guard_batch_dirs(spark, out_root, checkpoint)
    claim_checkpoint(spark, checkpoint, json.dumps({"sink": out_root.rstrip("/"), "start": str(start), "end": str(end)}))
    rows = silver_rows(read_topic_stream(spark, transport, max_per_trigger), start, end, run_date)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_dir(batch, out_root, batch_id)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return with_trigger(writer, trigger).start()


def read_batch_dirs(spark: SparkSession, out_root: str) -> DataFrame:
    """All micro-batch directories written by ``start_batch_dir_ingest``."""
    schema = T.StructType(SILVER_SCHEMA.fields + [T.StructField("batch_id", T.LongType(), True)])
    return spark.read.schema(schema).parquet(out_root).select(*schema.fieldNames())
