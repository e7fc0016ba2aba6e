"""Indicators over the published surveys: shares for a chosen study area, their sampling error, repaired distances, and home-based tours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions import codes
from wayfare.operators.medians import exact_medians
from wayfare.plans import survey_2010 as s10
from wayfare.plans import survey_2018 as s18

INNER_DEPARTMENTS = ("75", "92", "93", "94")


def modal_share_study_area(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=INNER_DEPARTMENTS
) -> DataFrame:
    """Modal shares of both editions for the persons who live and travel inside the chosen departments."""
    recent = s18.modal_share_report(spark, folder, regions=regions, departments=departments)
    return recent.unionByName(s10.modal_share_2010(spark, folder, regions=regions, departments=departments))


def share_errors(classified: DataFrame, report: DataFrame) -> DataFrame:
    """Standard error and 95 % bounds of every share in ``report``, with households as the sampled units.

    A household deviates from a share ``p`` by its weight with the label, less ``p`` times its whole weight.  The
    squares of all deviations follow from three sums over households, so no row is
    read twice and a household of any size is combined before the shuffle.
    """
    label_columns = [c for _, c in s18.SHARE_BLOCKS]
    weighted = classified.where(F.col("trip_weight").isNotNull())
    combined = weighted.groupBy("egt_household_id", *label_columns).agg(F.sum("trip_weight").alias("weight"))
    blocks = F.explode(F.array(*[F.struct(F.lit(b).alias("modal_share_id"), F.col(c).alias("mode")) for b, c in s18.SHARE_BLOCKS]))
    with_label = (
        combined.select("egt_household_id", blocks.alias("b"), "weight")
        .groupBy("egt_household_id", "b.modal_share_id", "b.mode").agg(F.sum("weight").alias("a"))
        # A household has one row per label here, so these partitions stay small.
        .withColumn("w", F.sum("a").over(Window.partitionBy("egt_household_id", "modal_share_id")))
    )
    sums = with_label.groupBy("modal_share_id", "mode").agg(
        F.sum(F.col("a") * F.col("a")).alias("aa"), F.sum(F.col("a") * F.col("w")).alias("aw"), F.count("*").alias("households")
    )
    whole = combined.groupBy("egt_household_id").agg(F.sum("weight").alias("w")).agg(
        F.count("*").alias("n"), F.sum("w").alias("w"), F.sum(F.col("w") * F.col("w")).alias("ww")
    ).first()
    same = report["modal_share_id"].eqNullSafe(sums["modal_share_id"]) & report["mode"].eqNullSafe(sums["mode"])
    joined = report.join(sums, same, "left").select(
        report["modal_share_id"], report["mode"], "percentage", "households", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("aa", "aw")]
    )
    error = F.lit(None).cast("double")
    if whole["n"] > 1 and whole["w"]:
        p = F.col("percentage") / 100
        squares = F.greatest(F.lit(0.0), F.col("aa") - 2 * p * F.col("aw") + p * p * F.lit(whole["ww"]))
        error = 100 * F.sqrt(squares * (whole["n"] / (whole["n"] - 1))) / F.lit(whole["w"])
    return joined.withColumn("standard_error", error).select(
        "modal_share_id", "mode", "percentage", "standard_error",
        (F.col("percentage") - 1.96 * F.col("standard_error")).alias("lower"),
        (F.col("percentage") + 1.96 * F.col("standard_error")).alias("upper"),
        F.coalesce("households", F.lit(0)).cast("long").alias("households"),
    )


def modal_share_standard_errors(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """Sampling error of every share in the recent edition's modal share report."""
    survey = s18.filter_stage(spark, folder, regions=regions, departments=departments)
    return share_errors(s18.classified_trips(survey, ["egt_household_id"]), s18.modal_share(survey.trips, survey.legs))


def home_based_tours(trips: DataFrame) -> DataFrame:
    """One row per tour of cleaned trips: a tour ends with a trip home, or with the person's last trip.

    The main purpose is that of the longest stay away from home, the main mode that of the longest trip;
    the earliest trip wins ties.
    """
    home = F.col("following_purpose").eqNullSafe("home")
    earlier = Window.partitionBy("person_id").orderBy("trip_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = trips.withColumn("tour_number", (F.coalesce(F.sum(home.cast("int")).over(earlier), F.lit(0)) + 1).cast("int"))
    stay = F.when(~home, F.struct(F.coalesce("activity_duration", F.lit(0.0)), -F.col("trip_id")))
    ride = F.struct(F.coalesce("euclidean_distance", F.lit(0.0)), -F.col("trip_id"))
    return numbered.groupBy("person_id", "tour_number").agg(
        F.count("*").alias("trips"),
        F.min_by(F.col("preceding_purpose").eqNullSafe("home"), "trip_id").alias("starts_home"),
        F.max_by(home, "trip_id").alias("ends_home"),
        F.min_by("departure_time", "trip_id").alias("departure_time"),
        F.max_by("arrival_time", "trip_id").alias("arrival_time"),
        F.sum("euclidean_distance").alias("distance"),
        F.coalesce(F.max_by("following_purpose", stay), F.lit("home")).alias("main_purpose"),
        F.max_by("mode", ride).alias("main_mode"),
        F.min_by("trip_weight", "trip_id").alias("tour_weight"),
    )


def home_based_tours_2010(spark: SparkSession, folder: str) -> DataFrame:
    """Tours of the cleaned older edition, the unit that travel demand models work with."""
    return home_based_tours(s10.clean_stage(spark, folder).trips)


#: Longest straight-line distance, in metres, that a trip inside the region can have.
MOST_METRES = 200_000


def repair_distances(trips: DataFrame) -> DataFrame:
    """``trips`` with a distance where it is missing or impossible, and ``distance_source``.

    The median of usable distances replaces it: of trips between the same departments by the same
    mode, else of those between the departments, else of all trips.
    """
    distance = F.col("euclidean_distance")
    usable = F.coalesce((distance > 0) & (distance <= MOST_METRES), F.lit(False))  # NaN is above all numbers
    ends = ["origin_departement_id", "destination_departement_id"]
    levels = {"mode": [*ends, "mode_7"], "departments": ends, "all": []}
    keys = levels["mode"]
    every = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), *[(F.col(k) if k in held else F.lit(None).cast("string")).alias(k) for k in keys]) for level, held in levels.items()
    ])).alias("g")
    values = trips.where(usable).groupBy(*keys, "euclidean_distance").agg(F.count("*").alias("times"))
    medians = exact_medians(values.select(every, "euclidean_distance", "times").select("g.*", "euclidean_distance", "times"), ["level", *keys], "euclidean_distance", times="times")
    out = trips.alias("t")
    for level, held in levels.items():
        found = medians.where(F.col("level") == level).select(*[F.col(k).alias(f"_{level}_{k}") for k in held], F.col("median").alias(f"_{level}"))
        same = [F.col(f"t.{k}").eqNullSafe(F.col(f"_{level}_{k}")) for k in held] or F.lit(True)
        out = out.join(F.broadcast(found), same, "left")  # departments and modes are few
    source = F.when(usable, "reported")
    for level in levels:
        source = source.when(F.col(f"_{level}").isNotNull(), level)
    repaired = F.when(usable, distance).otherwise(F.coalesce(*[f"_{level}" for level in levels]))
    return out.select(*[repaired.alias(c) if c == "euclidean_distance" else F.col(f"t.{c}") for c in trips.columns], source.otherwise("none").alias("distance_source"))


def repair_distances_2018(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """The recent edition's filtered trips, all with a usable distance."""
    return repair_distances(s18.filter_stage(spark, folder, regions=regions, departments=departments).trips)
