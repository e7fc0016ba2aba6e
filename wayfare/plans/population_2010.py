"""What the older edition says about the whole population.

Weights that stand for all residents, who is where at each hour, each person's day as a plan of
activities, and a population of simulated persons drawn from all this.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions import codes
from wayfare.functions import scalars as S
from wayfare.operators.chains import CHUNK_ROWS, trip_numbers
from wayfare.operators.raking import rake
from wayfare.operators.shares import weight_sum
from wayfare.plans import survey_2010 as s10
from wayfare.plans import survey_2018 as s18
from wayfare.plans.stages import StageStore
from wayfare.sources import tables

logger = logging.getLogger(__name__)

GROUPINGS = ["departement_id", "sex", "age_band"]


def age_band(age: Column) -> Column:
    """Minors, working age, and 65 or more; null for an unknown age."""
    return F.when(age < 18, "0-17").when(age < 65, "18-64").when(age >= 65, "65+")


def reweighted_respondents(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> tuple[DataFrame, DataFrame]:
    """The filtered persons with ``adjusted_weight``, and how each group of residents is met (see ``rake``)."""
    columns = ["person_id", "person_weight", "departement_id", "sex", age_band(F.col("age")).alias("age_band")]
    area = s18.area_of(spark, folder, regions, departments)
    residents = s10.link_stage(spark, folder)["persons"].where(~S.is_outside("departement_id", area)).select(*columns)
    kept = s10.filter_stage(spark, folder, regions, departments).persons.select(*columns)
    return rake(kept, residents, GROUPINGS, "person_weight")


def reweight_respondents_2010(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """Weights of the filtered persons, adjusted so that they stand for all residents of the study area again.

    Groups that no kept person represents, and targets that were not met, are logged as warnings;
    ``reweighting_report_2010`` returns them.
    """
    adjusted, report = reweighted_respondents(spark, folder, regions, departments)
    for r in report.where("target > 0 and not met").collect():  # one row for each group at most
        problem = f"reached {r.total:.6g}" if r.represented else "no kept person represents them"
        logger.warning("%s %s: residents weigh %.6g, %s", r.grouping, r.group, r.target, problem)
    return adjusted.select("person_id", "person_weight", "adjusted_weight")


def reweighting_report_2010(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """For each department, sex and age band: the residents' weight, the adjusted weight, and whether they agree."""
    return reweighted_respondents(spark, folder, regions, departments)[1]


def present_population(persons: DataFrame, trips: DataFrame) -> DataFrame:
    """Persons at each full hour by the department where they are and what they do there.

    A repaired chain leaves no gaps: a person is on a trip, or stays where the last one ended, or has not left yet.
    Each of these spans counts in the full hours inside it, 24 in all for each person, which are summed before they are shuffled.
    """
    never, always = F.lit(float("-inf")), F.lit(float("inf"))
    span = lambda start, end, place, activity: F.struct(start.alias("start"), end.alias("end"), place.cast("string").alias("departement_id"), activity.alias("activity"))
    dep, arr = F.col("departure_time").cast("double"), F.col("arrival_time").cast("double")
    spans = F.array(
        span(F.when(F.col("is_first_trip"), never).otherwise(dep), dep, F.col("origin_departement_id"), F.col("preceding_purpose")),
        span(dep, arr, F.lit(None), F.lit("travelling")),
        span(arr, F.when(F.col("is_last_trip"), always).otherwise(arr + F.col("activity_duration")), F.col("destination_departement_id"), F.col("following_purpose")),
    )
    moving = trips.select(F.col("trip_weight").alias("weight"), F.explode(spans).alias("s")).select("weight", "s.*")
    staying = persons.join(trips.select("person_id").distinct(), "person_id", "left_anti").select(
        F.col("person_weight").alias("weight"), never.alias("start"), always.alias("end"), "departement_id", F.lit("home").alias("activity")
    )
    hour = lambda c: F.ceil(F.least(F.greatest(F.col(c) / 3600, F.lit(0.0)), F.lit(24.0))).cast("int")
    inside = moving.unionByName(staying).withColumns({"first": hour("start"), "after": hour("end")}).where("first < after")
    hours = inside.select("weight", "departement_id", "activity", F.explode(F.sequence("first", F.col("after") - 1)).alias("hour"))
    return hours.groupBy("hour", "departement_id", "activity").agg(F.count("*").alias("persons"), weight_sum("weight").alias("persons_W"))


def present_population_2010(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """Population present in each department at every full hour of the day, by activity."""
    survey = s10.filter_stage(spark, folder, regions, departments)
    return present_population(survey.persons, survey.trips)


def day_plans(persons: DataFrame, trips: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row for each activity of a person's day: what, where, from when to when, and the mode in which they leave.

    A person with ``n`` trips has the activities 0 to ``n``; one without trips stays at home.  Each trip ends
    one activity and begins the next, and both halves of an activity meet by its number, so a long chain needs no task of its own.
    """
    number, unknown = F.col("trip_number"), F.lit(None)

    def half(at: Column, purpose: Column, place: Column, start: Column, end: Column, mode: Column) -> Column:
        return F.struct(
            at.cast("int").alias("activity_number"), purpose.cast("string").alias("purpose"), place.cast("string").alias("place"),
            start.cast("double").alias("start_time"), end.cast("double").alias("end_time"), mode.cast("string").alias("next_mode"),
        )

    first = lambda c: F.when(number == 1, F.col(c))
    halves = F.array(
        half(number - 1, first("preceding_purpose"), first("origin_departement_id"), unknown, F.col("departure_time"), F.col("mode")),
        half(number, F.col("following_purpose"), F.col("destination_departement_id"), F.col("arrival_time"), unknown, unknown),
    )
    moving = trip_numbers(trips, chunk_rows=chunk_rows).select("person_id", F.explode(halves).alias("half")).select("person_id", "half.*")
    everyone = persons.select("person_id", F.lit(0).alias("activity_number"), F.col("departement_id").alias("home"))
    # Each value comes from one of the halves; the others are null.
    values = [F.max(c).alias(c) for c in ("purpose", "place", "start_time", "end_time", "next_mode", "home")]
    met = moving.unionByName(everyone, allowMissingColumns=True).groupBy("person_id", "activity_number").agg(*values)
    stays = F.col("purpose").isNull()
    return met.select(
        "person_id", "activity_number", F.coalesce("purpose", F.lit("home")).alias("purpose"),
        F.when(stays, F.col("home")).otherwise(F.col("place")).alias("departement_id"), "start_time", "end_time", "next_mode",
    )


def day_plans_2010(spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()) -> DataFrame:
    """The day of each filtered person as a plan of activities, the input of travel simulations."""
    survey = s10.filter_stage(spark, folder, regions, departments)
    return day_plans(survey.persons, survey.trips)


def drawn_copies(persons: DataFrame, weight: str, rate: float, seed: int) -> DataFrame:
    """``persons`` with a ``copy_number`` from 1, each as often as ``weight * rate`` says.

    The fraction decides by chance about one copy more.  Chance depends on ``seed`` and ``person_id`` alone, so reruns agree.
    Null weights give no copies.
    """
    expected = F.coalesce(F.col(weight) * rate, F.lit(0.0))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("person_id").cast("long")), 11) / float(1 << 53)
    copies = F.floor(expected) + (chance < expected - F.floor(expected)).cast("int")
    drawn = persons.withColumn("_copies", copies.cast("int")).where("_copies > 0")
    return drawn.withColumn("copy_number", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies")


def synthetic_population(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=(), rate: float = 0.001, seed: int = 1234
) -> dict[str, DataFrame]:
    """The tables ``population``, one row per simulated person, and ``activities``, the day plan of each."""
    area = s18.area_of(spark, folder, regions, departments)
    names = (tables.HOUSEHOLDS_2010, tables.PERSONS_2010, tables.TRIPS_2010, tables.ZONE_REGISTRY)

    def build(save):
        survey = s10.filter_stage(spark, folder, regions, departments)
        weights = reweight_respondents_2010(spark, folder, regions, departments).select("person_id", "adjusted_weight")
        persons = survey.persons.select("person_id", "household_id", "departement_id", "age", "sex").join(weights, "person_id")
        drawn = drawn_copies(persons, "adjusted_weight", rate, seed)
        population = save("population", drawn.select("person_id", "copy_number", "household_id", "departement_id", "age", "sex"))
        plans = day_plans(survey.persons, survey.trips)
        save("activities", population.select("person_id", "copy_number").join(plans, "person_id"))

    store, inputs = StageStore.for_session(spark), [tables.table_path(folder, n) for n in names]
    return store.stage("synthetic_population_2010", inputs, {"area": area, "rate": rate, "seed": seed}, build, ["population", "activities"])


def synthetic_population_2010(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=(), rate: float = 0.001, seed: int = 1234
) -> DataFrame:
    """Simulated persons: respondents copied in proportion to their adjusted weight; their day plans are written beside them."""
    return synthetic_population(spark, folder, regions, departments, rate, seed)["population"]
