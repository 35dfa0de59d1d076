"""Session helpers: a configured SparkSession and per-run work folders.

Jobs that write intermediate tables or stream checkpoints put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), which
every executor can reach and which outlives a lost executor. Only a session
in one local process may run without that setting.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "triplake", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the UTC time zone.

    AQE coalesces small shuffle partitions toward the advisory size, splits
    skewed ones and turns joins into broadcasts when a side proves small at
    run time. Scans split files into ``maxPartitionBytes`` pieces, so task
    count follows input size; ``conf`` overrides any of these.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this application's tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session, then the context's
    checkpoint folder. A cluster session must set one of them. A session that
    runs in one local process gets a temporary checkpoint folder instead.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="triplake-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared root for one run of a job; whoever
    writes there creates it."""
    return f"{shared_root(spark)}/triplake/{name}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared root and read back: later steps see one
    fixed version of them, and a lost executor costs no earlier step."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
