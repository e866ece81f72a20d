"""Session helpers shared by every job.

All jobs compute in UTC. Output folders live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) unless ``tessera.output.dir`` names
another shared location, so that written tables survive the loss of any
executor and are visible to every node.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "tessera.output.dir"


def build_session(app_name: str = "tessera", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured the way the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Dates, windows and formatted bounds are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def output_root(spark: SparkSession) -> str:
    """Shared folder that holds the jobs' written tables, sinks and checkpoints.

    Order: ``tessera.output.dir``, then the session's checkpoint folder. A
    local-mode session without either gets a fresh temporary folder (and uses
    it as its checkpoint folder too); a cluster session without either is a
    configuration error, because a machine-local folder would be lost with
    its executor.
    """
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{conf.rstrip('/')}/checkpoints")
        return conf.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir (or tessera.output.dir) to a shared folder")
    folder = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    spark.conf.set(OUTPUT_CONF, folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never overwrite each other."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialise(df, folder: str):
    """Write ``df`` to ``folder`` (shared storage) and read it back.

    Used between stages of long jobs: it cuts the lineage (a lost executor
    recomputes from the written table, not from the raw inputs), lets later
    stages reuse the result without recomputing it, and keeps query plans
    small.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)
