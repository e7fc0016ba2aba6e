"""Append-only landing of newly delivered records, batch by batch, by arrival cut-off.

Each run lands the rows whose ``collected_at`` lies after the last landed
cut-off and at or before its own cut-off, tagged ``ingest_cutoff``, in the
landing table's partition for that cut-off.  The last processed cut-off is
read back from the landed data itself, so data and progress are committed
together: a run interrupted before its write commits leaves no rows and no
progress, and a rerun of the same cut-off overwrites only its own partition.
Every row therefore lands exactly once, whatever the number of runs.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.sources import filesystem

logger = logging.getLogger(__name__)

_PART = "cutoff_part"


def last_cutoff(spark: SparkSession, landing: str) -> int | None:
    """The last landed cut-off, in microseconds since the epoch (UTC), or None.

    Read from the committed partition folder names (``cutoff_part=<micros>``),
    which appear only when a run's write commits; no data is scanned.
    """
    prefix = f"{_PART}="
    cuts = [int(d[len(prefix):]) for d in filesystem.list_dirs(spark, landing) if d.startswith(prefix)]
    return max(cuts) if cuts else None


def ingest_run(spark: SparkSession, source: DataFrame, landing: str, cutoff: int) -> None:
    """Land the rows delivered after the stored cut-off and up to ``cutoff`` (epoch microseconds)."""
    previous = last_cutoff(spark, landing)
    if previous is not None and cutoff <= previous:
        return
    # Compared as timestamps, so that the scan skips row groups outside the window.
    window = F.col("collected_at") <= F.timestamp_micros(F.lit(cutoff))
    if previous is not None:
        window = window & (F.col("collected_at") > F.timestamp_micros(F.lit(previous)))
    batch = source.where(window).withColumns({
        "ingest_cutoff": F.timestamp_micros(F.lit(cutoff)),
        _PART: F.lit(cutoff),
    })
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(_PART).parquet(landing))


def arrival_cutoffs(source: DataFrame, runs: int) -> list[int]:
    """``runs`` increasing cut-offs (epoch microseconds) at arrival quantiles; the last covers every row, and no rows need none."""
    micros = source.select(F.unix_micros("collected_at").alias("u"))
    qs = micros.approxQuantile("u", [i / runs for i in range(1, runs)], 0.001) if runs > 1 else []
    top = micros.agg(F.max("u")).first()[0]
    if top is None:
        return []
    return sorted({int(q) for q in qs if q < top}) + [int(top)]


def missed_rows(source: DataFrame, landed: DataFrame, cutoff: int) -> int:
    """How many rows of ``source`` up to ``cutoff`` never landed: those added later with an earlier arrival time."""
    return source.where(F.col("collected_at") <= F.timestamp_micros(F.lit(cutoff))).count() - landed.count()


def incremental_survey_ingest(spark: SparkSession, folder: str, runs: int = 6, delivery: str | None = None) -> DataFrame:
    """Land the recent edition's trips and legs in ``runs`` arrival cut-offs; return the trip landing table.

    Landing tables live under the session's shared checkpoint folder.  ``delivery`` names the tables' sub-folder: runs
    with one name resume after the stored cut-off, land what has arrived since, and land nothing twice.  A warning
    tells how many rows were added with an earlier arrival time, as these do not land.  By default the
    files themselves name it, so that changed tables land anew and in full.
    """
    from wayfare.plans.stages import StageStore, input_identity
    from wayfare.sources import tables

    store = StageStore.for_session(spark)
    if store.root is None:
        raise ValueError("incremental ingest needs a shared folder: set spark.checkpoint.dir")
    sources = {"trips": tables.trips_2018(spark, folder), "legs": tables.legs_2018(spark, folder)}
    files = input_identity(spark, [tables.table_path(folder, n) for n in (tables.TRIPS_2018, tables.LEGS_2018)])
    base = f"{store.root}/ingest-{hashlib.sha256((delivery or repr(files)).encode()).hexdigest()[:20]}"
    cutoffs = arrival_cutoffs(sources["trips"].select("collected_at").unionByName(sources["legs"].select("collected_at")), runs)
    for c in cutoffs:
        for name, source in sources.items():
            ingest_run(spark, source, f"{base}/{name}", c)

    def landed(name: str) -> DataFrame:
        if not any(path.endswith(".parquet") for path, _, _ in filesystem.list_files(spark, f"{base}/{name}")):
            return sources[name].limit(0).withColumn("ingest_cutoff", F.lit(None).cast("timestamp"))
        return spark.read.parquet(f"{base}/{name}").drop(_PART)

    for name, source in sources.items() if delivery and cutoffs else ():
        if missed := missed_rows(source, landed(name), cutoffs[-1]):
            logger.warning("%d rows of %s arrived before a cut-off that had landed, and are left out", missed, name)
    return landed("trips")
