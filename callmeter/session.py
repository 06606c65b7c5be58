"""Session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Event times are UTC instants and subscriber
# records carry local date-times, so the session time zone is pinned to UTC.
# When a message repeats a key, its last value counts.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to a session supplied by the caller."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "callmeter", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def stored(df: DataFrame) -> DataFrame:
    """Write a table once to the shared checkpoint folder and read it from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    The cluster names its shared folder in ``spark.checkpoint.dir``.  Jobs
    that need to materialise intermediate tables or write their outputs
    without an explicit target use it.  Only a local session may fall back to
    a fresh private folder, which is then registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="callmeter-"))
        root = spark.sparkContext.getCheckpointDir()
    if root.startswith("file:"):
        root = urlparse(root).path
    return os.path.join(root, *parts) if parts else root
