"""Written intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from wayfare.plans.stages import shared_folder

#: Lets Spark delete a query's shuffle files as soon as it ends.  Garbage collection alone leaves those of the last steps on the disk.
_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's tables under the session's checkpoint folder.

    A local session without a checkpoint folder gets one; on a cluster the
    setting ``spark.checkpoint.dir`` has to name a shared folder.
    """
    folder = shared_folder(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wayfare-"))
        folder = shared_folder(spark)
    return f"{folder}/{name}-{uuid.uuid4().hex}"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither recompute it nor depend on one executor."""
    path = new_folder(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(_DELETE_SHUFFLES, None)
    conf.set(_DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(_DELETE_SHUFFLES) if before is None else conf.set(_DELETE_SHUFFLES, before)
    # The shuffle files of steps that were not written go once the driver has collected its garbage.
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)
