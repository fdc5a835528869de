"""Spark session settings and the shared folders a job may write to."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every innkeep job relies on.  Dates and hours are computed in UTC,
# adaptive execution re-plans joins and shuffle sizes at run time, and skewed
# join partitions (one travel agency makes about a tenth of all bookings) are
# split by the adaptive skew-join rule.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

STORE_SETTING = "spark.innkeep.store"


def build_session(app: str = "innkeep", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with innkeep's defaults; `conf` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set `fallback` only when none is set."""
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def store_root(spark: SparkSession) -> str:
    """Root folder for written tables: spark.innkeep.store, else the SQL warehouse."""
    root = spark.conf.get(STORE_SETTING, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/innkeep"


def new_run_id() -> str:
    """A fresh, sortable id so that every run writes new snapshots beside old ones."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
