"""A Spark session configured for the survey jobs.

On a cluster, pass the master and a shared ``checkpoint_dir`` (or set
``spark.checkpoint.dir`` in the cluster defaults); written stage outputs and
streaming checkpoints go there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from wayfare.plans.stages import shared_folder


def build_session(
    master: str | None = None,
    app_name: str = "wayfare",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Create or get a session with adaptive execution on and the UI off.

    ``checkpoint_dir`` is only applied when the session does not already name one
    (the cluster's ``spark.checkpoint.dir`` wins).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    if checkpoint_dir and not shared_folder(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
