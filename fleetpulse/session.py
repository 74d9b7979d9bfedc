"""Session helpers: build a session, pin UTC and find the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every fleetpulse job relies on. Times are UTC instants; AQE coalesces
# small shuffle partitions and splits skewed join partitions (the hot car).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "fleetpulse", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to a session someone else built."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh local folder; on a
    cluster a machine-local folder would be wrong, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="fleetpulse-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def table_folder(spark: SparkSession, name: str) -> str:
    """Where published table ``name`` lies if no destination is given: the same folder on every run."""
    return f"{checkpoint_root(spark)}/fleetpulse/tables/{name}"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/fleetpulse/{name}-{uuid.uuid4().hex}"
