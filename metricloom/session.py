"""Session construction and shared-storage locations.

Jobs that cut lineage or write tables put their output under the folder that
the cluster names in ``spark.checkpoint.dir``; that folder is expected to be
shared storage visible to every executor. A session built here only sets the
checkpoint folder when none is configured (as in tests on a laptop).
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: timestamps are never zone-converted, and the
# adaptive executor coalesces small shuffles and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "metricloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above applied to anything unset."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in DEFAULT_CONF.items():
        if key != "spark.ui.enabled":
            spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, choosing a local one only if unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as is.
    Only a local session with no such setting (a test on one machine) gets a
    fresh temporary folder; on a cluster that would scatter the files, so it is
    an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if current is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current is not None:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="metricloom-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder for written tables: the given one, else ``<checkpoint dir>/tables``."""
    if out_dir:
        return out_dir
    return ensure_checkpoint_dir(spark).rstrip("/") + "/tables"


def new_run_id() -> str:
    """A sortable identifier for one job run (UTC time plus a random suffix)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def checkpoint(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
