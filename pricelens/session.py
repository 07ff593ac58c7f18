"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library expects.  The UTC zone only affects how
# timestamps print; days and hours are computed from epoch seconds.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Materialized intermediates are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "pricelens",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    The master and the number of shuffle partitions are left to the cluster's own
    settings (``spark-submit``) unless given.
    ``checkpoint_dir`` is only applied when the cluster does not already name
    a shared checkpoint folder in ``spark.checkpoint.dir``.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf_dir or spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Path under the shared checkpoint folder named by the session.

    Raises when the session names no such folder: jobs that cut lineage,
    keep streaming checkpoints or publish tables need a folder every
    executor can reach, never a machine-local temporary one.
    """
    base = _configured_checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    base = base.rstrip("/")
    return "/".join([base, "pricelens", *parts]) if parts else f"{base}/pricelens"


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``Dataset.checkpoint`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if not conf_dir:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        spark.sparkContext.setCheckpointDir(os.path.join(conf_dir, "rdd"))


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return a
    DataFrame reading it.  For intermediate results that a plan consumes in
    several branches, which Spark would otherwise recompute per branch (a
    rescan of the feed each time); the lineage is cut, so a lost executor
    does not trigger recomputation from the source."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
