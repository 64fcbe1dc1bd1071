"""Session construction and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so that timestamp arithmetic never shifts,
# adaptive execution so that small intermediate tables are broadcast only after
# their real size is known, and skew-join splitting for hot customers.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "16g",
}


def build_session(master: str | None = None, app_name: str = "rebuy",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder named by spark.checkpoint.dir.

    Makes sure DataFrame.checkpoint() can be used, and returns the configured
    folder itself (Spark checkpoints go to a per-application subfolder of it,
    while the tables this library keeps across runs live directly under it).
    Raises when the session names no folder: jobs must not fall back to a
    machine-local folder on a cluster.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        sc.setCheckpointDir(configured)
    if configured:
        return configured
    # Set with SparkContext.setCheckpointDir only: use the parent of the
    # per-application folder Spark created under it.
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def shared_dir(spark: SparkSession, name: str, unique: bool = False) -> str:
    """A folder under the shared checkpoint root for tables a job keeps."""
    root = checkpoint_root(spark).rstrip("/")
    suffix = f"-{uuid.uuid4().hex[:12]}" if unique else ""
    return f"{root}/rebuy/{name}{suffix}"
