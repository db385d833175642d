"""Session helpers: a tuned SparkSession and the shared scratch folder for lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every shopstar job expects; AQE re-plans joins and coalesces small shuffles.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shopstar",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults.

    ``checkpoint_dir`` is only applied when the cluster has not named one already
    (``spark.checkpoint.dir``); on a cluster it must be a shared file system folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names for checkpoints, read from the session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # Spark appends a per-application sub folder; its parent is the configured root.
        return root.rsplit("/", 1)[0]
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return root
    if required:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that cut lineage or keep "
                           "scratch tables need a shared checkpoint folder")
    return None


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/shopstar-{label}-{uuid.uuid4().hex}"
