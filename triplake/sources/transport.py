"""Ride event transport: a Kafka topic, or a topic folder.

A topic folder is a directory of Parquet files holding the columns Kafka's
source exposes (key, value, topic, partition, offset, timestamp,
timestampType). It stands in for a broker where none is available: the
same decoders, streams and reports run over either.

Publishing always runs on the executors: each task sends or writes its own
rows, nothing is collected on the driver, and a failed send fails the job.
Delivery is at least once; a retried publish may add whole extra copies,
which the silver layer keeps and ``latest_per_key`` or ``replayed_events``
can resolve.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from triplake.schema import MESSAGE_SCHEMA, RIDE_TOPIC


@dataclass(frozen=True)
class Transport:
    """Where ride events go and come from.

    ``kind`` is ``"kafka"`` (``location`` = bootstrap servers) or
    ``"folder"`` (``location`` = topic folder path). ``options`` are passed
    to the Kafka source and sink (security settings and the like).
    """

    kind: str
    location: str
    topic: str = RIDE_TOPIC
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def kafka(bootstrap_servers: str, topic: str = RIDE_TOPIC, **options: str) -> "Transport":
        return Transport("kafka", bootstrap_servers, topic, dict(options))

    @staticmethod
    def folder(path: str, topic: str = RIDE_TOPIC) -> "Transport":
        return Transport("folder", path, topic)


@dataclass(frozen=True)
class PublishReport:
    events_sent: int
    bytes_sent: int
    failed: bool

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.events_sent, self.bytes_sent, self.failed)], "events_sent bigint, bytes_sent bigint, failed boolean"
        )


def _message_key(events: DataFrame) -> Column:
    if "key" in events.columns:
        return F.col("key").cast("binary").alias("key")
    return F.lit(None).cast("binary").alias("key")


def _as_records(events: DataFrame, topic: str) -> DataFrame:
    """Folder records: key, payload bytes, and a position per message.

    ``partition`` is the writing task and ``offset`` a number unique within
    one publish, increasing within the task.
    """
    return events.select(
        _message_key(events),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(events: DataFrame, transport: Transport) -> PublishReport:
    """Send every ``value`` of ``events``; return counts.

    Messages carry a null key unless ``events`` has a ``key`` column.

    The counts are gathered by an observation on the same job that sends,
    so the events are computed once. Any send error raises (after which no
    report exists, so ``failed`` is only ever reported false).
    """
    observation = Observation("publish")
    cols = ["key", "value"] if "key" in events.columns else ["value"]
    observed = events.select(*cols).observe(
        observation,
        F.count(F.lit(1)).alias("events_sent"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes_sent"),
    )
    if transport.kind == "kafka":
        records = observed.select(_message_key(observed), F.col("value").cast("binary").alias("value"))
        writer = records.write.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", transport.location).option("topic", transport.topic)
        for k, v in transport.options.items():
            writer = writer.option(k, v)
        writer.save()
    elif transport.kind == "folder":
        _as_records(observed, transport.topic).write.mode("append").parquet(transport.location)
    else:
        raise ValueError(f"unknown transport kind {transport.kind!r}")
    metrics = observation.get
    return PublishReport(int(metrics["events_sent"]), int(metrics["bytes_sent"]), False)


def read_topic(spark: SparkSession, transport: Transport) -> DataFrame:
    """The whole topic as a batch of raw records, earliest to latest."""
    if transport.kind == "kafka":
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", transport.location)
        reader = reader.option("subscribe", transport.topic).option("startingOffsets", "earliest").option("endingOffsets", "latest")
        for k, v in transport.options.items():
            reader = reader.option(k, v)
        return reader.load()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(transport.location)


def read_topic_stream(spark: SparkSession, transport: Transport, max_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream of raw records from the earliest offset.

    Progress lives in the consuming query's checkpoint, so a restart
    resumes after the last committed offset. ``max_per_trigger`` caps the
    offsets (Kafka) or files (folder) taken per micro-batch.
    """
    if transport.kind == "kafka":
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", transport.location)
        reader = reader.option("subscribe", transport.topic).option("startingOffsets", "earliest")
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        for k, v in transport.options.items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(transport.location)


def read_event_stream(spark: SparkSession, transport: Transport, max_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream of (topic, partition, offset, timestamp, value text)."""
    raw = read_topic_stream(spark, transport, max_per_trigger)
    return raw.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))
