"""Session helpers.

The caller owns the ``SparkSession``. These helpers only read settings from it, apart from
``build_session``, which is a convenience for scripts and tests.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(
    app_name: str = "rectune",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the SparkContext.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the context). Jobs
    that cut lineage need it; on a cluster it must be a shared file system, so the library
    never invents one.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running "
            "jobs that checkpoint"
        )
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def materialize(df):
    """Cut lineage with a reliable checkpoint in the session's checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, most: int = 200_000) -> DataFrame:
    """A table of short rows, marked for broadcast if it has at most ``most`` of them; else as it is.

    The count is an action, so this suits summaries of large tables, whose size Spark can't tell beforehand.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None, inputs: str | None = None) -> str:
    """Where a job writes its tables: ``out_dir`` if given, else ``<warehouse>/rectune/<job>/<key>``.

    The warehouse folder (``spark.sql.warehouse.dir``) is the cluster's shared table location. The
    key is a short hash of the input folder, so resumable jobs (searches, merges) never pick up
    records made from other inputs.
    """
    if out_dir:
        return out_dir.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    key = hashlib.sha1((inputs or "").rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse}/rectune/{job}/{key}"
