"""Session settings, the shared work folder and the folder of stored tables.

Intermediate results go to a fresh folder below ``spark.checkpoint.dir``. Tables that
jobs store (summaries, rollups, stream sinks and their checkpoints) must be found again
by later sessions: they lie in the folder named by ``spark.loadlens.store``, or else
directly below ``spark.checkpoint.dir``. Both must be shared storage on a cluster.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "loadlens", **conf: str) -> SparkSession:
    """A session with the settings the jobs rely on: UTC session time zone,
    adaptive execution with skew-join handling, and dynamic partition
    overwrite so that rewriting a run replaces only that run's partitions."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (tests, a laptop), a fresh
    folder is created and registered; on a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running loadlens jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadlens-"))
    return sc.getCheckpointDir().rstrip("/")


def store_root(spark: SparkSession) -> str:
    """The folder of stored tables, the same in every session with the same settings."""
    named = spark.conf.get("spark.loadlens.store", None) or spark.conf.get("spark.checkpoint.dir", None)
    # A folder set in the session gets a new subfolder each time; its parent stays.
    return named.rstrip("/") if named else checkpoint_root(spark).rpartition("/")[0]


def store_path(spark: SparkSession, source: str, table: str) -> str:
    """Where a job over the tables in ``source`` lands ``table``.

    Each input folder gets its own area, so jobs over different inputs never
    read each other's rows.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{store_root(spark)}/loadlens/{tag}/{table}"


def ensure_utc(spark: SparkSession) -> None:
    """Bucket boundaries and epoch arithmetic assume a UTC session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def ship_python_steps() -> None:
    """Send this package's Python functions to executors with their code, so
    the few steps that run in Python workers need no install on the cluster."""
    import loadlens
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(loadlens)


def materialize(df):
    """Cut lineage: write ``df`` to the shared checkpoint folder once and read
    it back, so every later consumer starts from the stored rows instead of
    recomputing (and rescanning) what produced them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
