"""Modal shares kept current while trip and leg records stream in.

A late record can change an earlier answer: a missing clock time or an
outside department removes a person already counted, a late leg changes a
trip's intermodal label.  Each person's result depends only on that person's
own trips and legs, so each micro-batch:

1. lands its raw rows in append-only tables, one folder per batch id
   (a replayed batch overwrites its own folder, so nothing lands twice);
2. finds which of the batch's persons had rows before, and computes every
   person's contributions (per share block and label: weight sum and trip
   rows) from the batch's rows and the earlier ones of those who return;
3. appends signed deltas: the returning persons' previous contributions
   negated, plus the new ones, in the batch's own folder;
4. sums the batch's deltas per share block and label, and writes the
   current report as the sum of those per-batch totals.

State is the landed data and the deltas, both on the shared checkpoint
folder; the streaming query's own checkpoint records which input files each
batch consumed.  A restart resumes after the last committed batch and
reprocesses an unfinished one idempotently.  Landed rows are partitioned by
batch and by a hash bucket of the household id, so a batch reads back only
the buckets its households fall in (deltas likewise).  That history is
scanned, but not shuffled while returning persons are few.  The report sums
small per-batch totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions import scalars as S
from wayfare.operators.sequences import car_transit_signatures, classify_trips
from wayfare.operators.shares import percentage_within, block_order
from wayfare.plans import survey_2018 as s18
from wayfare.sources import filesystem, tables

PERSON = ["IDENT", "NP"]
BUCKETS = 64
TRIP = ["IDENT", "NP", "ND"]
BLOCK_IDS = [b for b, _ in s18.SHARE_BLOCKS]

# Read with fixed schemas: a batch may bring rows of one kind only, or none that count.
_PLACE = [T.StructField("batch_id", T.LongType()), T.StructField("bucket", T.IntegerType())]
LANDED = {
    "trips": T.StructType(tables.SCHEMAS[tables.TRIPS_2018].fields + _PLACE),
    "legs": T.StructType(tables.SCHEMAS[tables.LEGS_2018].fields + _PLACE),
}
TOTALS = "modal_share_id string, mode string, weight double, trips long, batch_id long"
DELTAS = f"IDENT long, NP int, {TOTALS}, bucket int"


def person_contributions(trips: DataFrame, legs: DataFrame, area: list[str]) -> DataFrame:
    """Per person kept by the cleaning and area rules: (block, label) weight sums and trip rows.

    ``trips`` and ``legs`` are raw rows; persons failing either rule contribute
    nothing.  Same rules as the batch jobs, keyed by (IDENT, NP) instead of
    dense person ids, which the shares never need.
    """
    t = s18.standardize_trips(trips).withColumnsRenamed(
        {"egt_household_id": "IDENT", "egt_person_id": "NP", "egt_trip_id": "ND"}
    )
    failing = (
        F.col("missing_time")
        | S.is_outside("departement_id", area)
        | S.is_outside("origin_departement_id", area)
        | S.is_outside("destination_departement_id", area)
    )
    bad = t.where(failing).select(*PERSON).distinct()
    kept = t.join(bad, PERSON, "left_anti").select(*TRIP, "trip_weight", "mode_5", "mode_7")
    lg = s18.standardize_legs(legs).withColumnsRenamed(
        {"egt_household_id": "IDENT", "egt_person_id": "NP", "egt_trip_id": "ND"}
    )
    sigs = car_transit_signatures(
        lg, TRIP, {"signature_5": "mode_route_5", "signature_7": "mode_route_7"}, order_by="egt_route_id"
    )
    classified = classify_trips(
        kept.join(sigs, TRIP, "left"),
        {"intermode_5": ("signature_5", "mode_5"), "intermode_7": ("signature_7", "mode_7")},
    )
    stacked = classified.select(
        *PERSON, "trip_weight",
        F.explode(F.array(*[
            F.struct(F.lit(b).alias("modal_share_id"), F.col(c).alias("mode")) for b, c in s18.SHARE_BLOCKS
        ])).alias("_b"),
    )
    return stacked.groupBy(*PERSON, F.col("_b.modal_share_id").alias("modal_share_id"),
                           F.col("_b.mode").alias("mode")).agg(
        F.coalesce(F.sum("trip_weight"), F.lit(0.0)).alias("weight"),
        F.count(F.lit(1)).cast("long").alias("trips"),
    )


def household_bucket() -> Column:
    """Hash bucket of the household id, the landing partition a household's rows go to."""
    return F.pmod(F.xxhash64("IDENT"), F.lit(BUCKETS)).cast("int")


def batch_totals(deltas: DataFrame) -> DataFrame:
    """One batch's deltas summed per (block, label): a few dozen rows."""
    return deltas.groupBy("modal_share_id", "mode").agg(
        F.sum("weight").alias("weight"), F.sum("trips").alias("trips")
    )


def report_from_deltas(deltas: DataFrame) -> DataFrame:
    """The share report from accumulated deltas or per-batch totals (labels still held by a trip)."""
    totals = deltas.groupBy("modal_share_id", "mode").agg(
        F.sum("weight").alias("nb_trips_W"), F.sum("trips").alias("_n")
    ).where(F.col("_n") > 0)
    return totals.select(
        "modal_share_id", "mode", "nb_trips_W", percentage_within("nb_trips_W", ["modal_share_id"]).alias("percentage")
    ).orderBy(block_order("modal_share_id", BLOCK_IDS), "mode")


class ModalShareStream:
    """foreachBatch handler that lands rows, revises contributions and rewrites the report.

    ``root`` is a folder on shared storage holding ``landing/trips``,
    ``landing/legs``, ``deltas``, ``totals`` and ``report``.
    """

    def __init__(self, root: str, area: list[str]):
        self.root = root.rstrip("/")
        self.area = list(area)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _landed(self, spark: SparkSession, name: str, upto: int, buckets: list[int]) -> DataFrame:
        df = spark.read.schema(LANDED[name]).parquet(self.path(f"landing/{name}"))
        return df.where((F.col("batch_id") <= upto) & F.col("bucket").isin(buckets)).drop("bucket")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        for name in ("trips", "legs"):
            rows = batch.where(F.col("_source") == name).drop("_source")
            rows = rows.select(*[c for c in rows.columns if not c.startswith("_")])
            if name == "trips":
                rows = rows.drop("NT", "MOYEN")
            else:
                rows = rows.select("IDENT", "NP", "ND", "NT", "MOYEN", "collected_at")
            (rows.withColumns({"batch_id": F.lit(batch_id), "bucket": household_bucket()})
             .repartition("bucket")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id", "bucket").parquet(self.path(f"landing/{name}")))
        touched = batch.select(*PERSON).where(F.col("IDENT").isNotNull() & F.col("NP").isNotNull()).distinct()
        # at most BUCKETS small values: the landing partitions this batch needs
        buckets = [r[0] for r in touched.select(household_bucket()).distinct().collect()]
        landed = [self._landed(spark, name, batch_id, buckets) for name in ("trips", "legs")]
        now, before = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        known = [rows.where(before).select(*PERSON).distinct() for rows in landed]
        returning = known[0].unionByName(known[1]).distinct().join(touched, PERSON, "left_semi")
        returning = returning.coalesce(spark.sparkContext.defaultParallelism).persist()
        returning.count()  # with its size known, few persons are broadcast and the history is not shuffled
        trips, legs = (
            rows.where(now).unionByName(rows.where(before).join(returning, PERSON, "left_semi")).drop("batch_id")
            for rows in landed
        )
        trips = trips.persist()  # both the exclusions and the kept trips come from them
        new = person_contributions(trips, legs, self.area)
        deltas = new
        if filesystem.exists(spark, self.path("deltas")):
            earlier = spark.read.schema(DELTAS).parquet(self.path("deltas")).where(
                (F.col("batch_id") < batch_id) & F.col("bucket").isin(buckets)
            ).drop("batch_id", "bucket")
            old = earlier.join(returning, PERSON, "left_semi").groupBy(*PERSON, "modal_share_id", "mode").agg(
                (-F.sum("weight")).alias("weight"), (-F.sum("trips")).alias("trips")
            )
            deltas = new.unionByName(old)
        deltas = deltas.withColumns({"batch_id": F.lit(batch_id), "bucket": household_bucket()})
        (deltas.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "bucket").parquet(self.path("deltas")))
        written = spark.read.schema(DELTAS).parquet(self.path("deltas")).where(F.col("batch_id") == batch_id)
        (batch_totals(written).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path("totals")))
        totals = spark.read.schema(TOTALS).parquet(self.path("totals")).where(F.col("batch_id") <= batch_id)
        report_from_deltas(totals).write.mode("overwrite").parquet(self.path("report"))
        for held in (trips, returning, batch):
            held.unpersist()


def tagged_union(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """One stream of both record kinds, tagged by ``_source``, with the union of their columns."""
    return trips.withColumn("_source", F.lit("trips")).unionByName(
        legs.withColumn("_source", F.lit("legs")), allowMissingColumns=True
    )


def run_modal_share_stream(
    trips_stream: DataFrame,
    legs_stream: DataFrame,
    area: list[str],
    root: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the revising modal-share stream; returns the StreamingQuery.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running.
    """
    handler = ModalShareStream(root, area)
    writer = tagged_union(trips_stream, legs_stream).writeStream.foreachBatch(handler.handle).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_report(spark: SparkSession, root: str) -> DataFrame:
    """The report as of the last completed batch, from the per-batch totals."""
    return report_from_deltas(spark.read.schema(TOTALS).parquet(f"{root.rstrip('/')}/totals"))
