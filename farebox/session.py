"""Session settings and the shared work folder.

Every table a job writes lives under the folder the cluster names in
``spark.checkpoint.dir``: it is shared by all executors, so a lost executor
never takes written data with it.  Jobs read that setting from the session;
only tests and local runs set it themselves.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session time (timestamp_ntz arithmetic and
# date_trunc must not shift), adaptive execution for runtime coalescing and
# skew splitting (also where a step after the join must then shuffle), and dynamic partition overwrite for partition-level merges,
# and smaller files for the tables that jobs write and read back.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def spark_job(fn):
    """Mark a job over a data folder: it applies the runtime settings it needs first.

    A job may be handed any session, so it sets the session time zone, adaptive
    execution and dynamic partition overwrite itself before planning.
    """
    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs):
        configure(spark)
        return fn(spark, data_dir, *args, **kwargs)
    return run


def build_session(app_name: str = "farebox", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: jobs never fall back to a folder that
    only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Use ``fallback`` as the shared folder only when the session names none (tests)."""
    if not (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(fallback)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/farebox/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
