"""Arrival counts per source table and UTC day while records stream in.

Each micro-batch is reduced to partial counts per (source, day, household)
and landed in its own batch folder (a replayed batch overwrites its folder,
so nothing is counted twice).  The report sums rows and counts distinct
households over the landed partials; a late record counts on its own arrival
day.  The partials are far smaller than the records, and distinct households
stay exact because the per-batch partials keep the household key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.scalars import utc_date


def daily_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy("source", utc_date("collected_at").alias("day"), "IDENT").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


def intake_report(partials: DataFrame) -> DataFrame:
    return partials.groupBy("source", "day").agg(
        F.sum("rows").cast("long").alias("rows"), F.count_distinct("IDENT").cast("long").alias("households")
    )


class IntakeStream:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        (daily_partials(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{self.root}/partials"))


def run_intake_stream(sources: dict[str, DataFrame], root: str, checkpoint: str, available_now: bool = True):
    """Start the intake stream over named record streams (each with IDENT and collected_at)."""
    tagged = None
    for name, stream in sources.items():
        s = stream.select(F.lit(name).alias("source"), "IDENT", "collected_at")
        tagged = s if tagged is None else tagged.unionByName(s)
    writer = tagged.writeStream.foreachBatch(IntakeStream(root).handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_intake(spark: SparkSession, root: str) -> DataFrame:
    return intake_report(spark.read.parquet(f"{root.rstrip('/')}/partials").drop("batch_id"))
