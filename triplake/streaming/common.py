"""Shared streaming plumbing: triggers, checkpoint guards, complete tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop file system (driver-side metadata only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def guard_sink_checkpoint(spark: SparkSession, sink_path: str, checkpoint: str) -> None:
    """Refuse to start a fresh checkpoint on a file sink that already has commits.

    A new checkpoint restarts batch ids at 0, and the file sink silently
    skips batch ids its log already holds, losing those rows. Each sink and
    filter needs its own checkpoint, kept for the sink's lifetime.
    """
    sink_has_log = path_exists(spark, f"{sink_path.rstrip('/')}/_spark_metadata")
    checkpoint_used = path_exists(spark, f"{checkpoint.rstrip('/')}/commits") or path_exists(
        spark, f"{checkpoint.rstrip('/')}/offsets"
    )
    if sink_has_log and not checkpoint_used:
        raise RuntimeError(
            f"sink {sink_path} already holds committed batches but checkpoint {checkpoint} is new; "
            "resume with the sink's own checkpoint or write to a new sink"
        )


def guard_batch_dirs(spark: SparkSession, out_root: str, checkpoint: str) -> None:
    """Refuse to start a fresh checkpoint on micro-batch directories that exist.

    It would number its batches from 0 again, replace the first directories
    with other messages and leave the later ones beside them.
    """
    used = any(path_exists(spark, f"{checkpoint.rstrip('/')}/{part}") for part in ("commits", "offsets"))
    if path_exists(spark, out_root) and not used:
        raise RuntimeError(f"{out_root} already holds micro-batches but checkpoint {checkpoint} is new; resume with their own checkpoint or write elsewhere")


def claim_checkpoint(spark: SparkSession, checkpoint: str, owner: str) -> None:
    """Tie a checkpoint to one sink and filter, named by ``owner``.

    The first run writes the name beside the checkpoint; a later run with
    another name is refused, since it would skip messages that the checkpoint
    counts as done.
    """
    jvm = spark.sparkContext._jvm
    note = jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}.owner")
    files = note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(note):
        source = files.open(note)
        try:
            held = bytes(source.readAllBytes()).decode()
        finally:
            source.close()
        if held != owner:
            raise RuntimeError(f"checkpoint {checkpoint} belongs to {held}, not to {owner}")
        return
    out = files.create(note, False)
    try:
        out.write(bytearray(owner.encode()))
    finally:
        out.close()


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or ``"available"``: process what is there, then stop.
    ``"continuous"``: default micro-batches until stopped. Anything else is
    a processing-time interval such as ``"30 seconds"``."""
    if trigger in (None, "available"):
        return writer.trigger(availableNow=True)
    if trigger == "continuous":
        return writer
    return writer.trigger(processingTime=trigger)


def start_with_partitions(writer: DataStreamWriter, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start a query, fixing its state partition count when given.

    A stateful query takes its number of state partitions from
    ``spark.sql.shuffle.partitions`` at its first start and keeps it in the
    checkpoint for life. The query copies the session's settings when it
    starts, so the setting is changed only around ``start``.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def start_complete_table(
    aggregate: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: str | None = None,
    fmt: str = "parquet",
    state_partitions: int | None = None,
    report: Callable[[DataFrame], DataFrame] = lambda table: table,
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode and replace a table with the
    whole result on every trigger.

    The state holds one row per group and the emitted table is rewritten
    whole, so each micro-batch write is idempotent: a batch replayed after a
    failure writes the same table again. Input is aggregated partially on
    each micro-batch's partitions before the state shuffle, so a small
    ``state_partitions`` suffices for calendar-sized state at any input rate.
    ``report`` turns the whole result into the table to write; it may use what
    streams cannot, such as a ranking.
    """

    def replace(batch: DataFrame, batch_id: int) -> None:
        report(batch).write.mode("overwrite").format(fmt).save(out_path)

    writer = aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    return start_with_partitions(with_trigger(writer, trigger), aggregate.sparkSession, state_partitions)
