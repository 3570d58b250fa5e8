"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "plantkit", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC clock, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All timestamps in the jobs are UTC instants; render and parse them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write stage tables, snapshots and stream checkpoints below it, so every
    executor sees them and a lost executor loses nothing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_root(spark), "plantkit", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder (one per run)."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


def cut_lineage(df):
    """Materialize a DataFrame in the shared checkpoint folder and return the stored copy.

    Used for small derived metadata (such as a normalized column catalog) whose
    expressions would otherwise be re-inlined into every consumer, and for results
    several outputs share. Survives the loss of any executor, unlike a local copy.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_path(df.sparkSession, "checkpoints"))
    return df.checkpoint(eager=True)
