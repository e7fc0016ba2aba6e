"""Older survey edition: three linked levels (households, persons, trips).

Stages:

* link: dense surrogate ids handed down from households to persons to trips,
  orphans dropped, attributes derived;
* clean: trip chains repaired, persons with a missing clock time dropped with
  all their trips, households kept when one of their persons survives;
* filter: residents of the study area who never leave it.

Each stage writes its tables under the session's shared checkpoint folder
(when one is set) and later stages read them back, which cuts the lineage and
lets a rerun reuse completed stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions import codes
from wayfare.functions import scalars as S
from wayfare.operators.chains import repaired_chains
from wayfare.operators.households import consumption_units, equivalised_income_class
from wayfare.operators.ids import dense_ids, rows_with_ids
from wayfare.operators.quality import QualityCheckError, count_checks, repeated_rows, unmatched_rows
from wayfare.operators.shares import weighted_share, weight_sum
from wayfare.plans import survey_2018 as s18
from wayfare.plans.stages import StageStore
from wayfare.sources import tables
from wayfare.sources.manifest import require_inputs

HOUSEHOLD_COLUMNS = [
    "household_id", "household_weight", "household_size", "departement_id", "number_of_vehicles",
    "number_of_bikes", "income_class", "consumption_units", "egt_household_id",
]
PERSON_COLUMNS = [
    "person_id", "household_id", "person_weight", "trip_weight", "age", "sex", "departement_id", "employed",
    "studies", "has_license", "has_pt_subscription", "number_of_trips", "is_passenger",
    "socioprofessional_class", "egt_household_id", "egt_person_id",
]
TRIP_COLUMNS = [
    "trip_id", "person_id", "household_id", "trip_weight", "departure_time", "arrival_time", "trip_duration",
    "activity_duration", "preceding_purpose", "following_purpose", "is_first_trip", "is_last_trip", "mode",
    "origin_departement_id", "destination_departement_id", "euclidean_distance", "egt_household_id",
    "egt_person_id", "egt_trip_id",
]


@dataclass(frozen=True)
class Survey2010:
    households: DataFrame
    persons: DataFrame
    trips: DataFrame


# ---------------------------------------------------------------- linkage

def link_levels(households: DataFrame, persons: DataFrame, trips: DataFrame) -> Survey2010:
    """Dense ids from 0: households by NQUEST, persons by (NQUEST, NP), trips by
    (NQUEST, NP, ND, person_id).  Persons of unknown households and trips of
    unknown persons are dropped; a trip of a repeated person row appears once
    per copy.  Exact repeated rows take consecutive ids.
    """
    hh = dense_ids(households, ["NQUEST"], "household_id", start=0)
    link_h = hh.select("NQUEST", "household_id")
    pp = dense_ids(persons.join(link_h, "NQUEST"), ["NQUEST", "NP"], "person_id", start=0,
                   tie_breakers=[c for c in persons.columns if c not in ("NQUEST", "NP")])
    link_p = pp.select("NQUEST", "NP", "person_id", "household_id", F.col("POIDSP").alias("_person_weight"))
    tt = dense_ids(trips.join(link_p, ["NQUEST", "NP"]), ["NQUEST", "NP", "ND", "person_id"], "trip_id", start=0,
                   tie_breakers=[c for c in trips.columns if c not in ("NQUEST", "NP", "ND")])
    return Survey2010(hh, pp, tt)


def household_income_stand_in(revenu: Column) -> Column:
    """Monthly income stand-in from the reported band: 500 per band step for bands 1 to 9, else NULL.

    The survey delivers income bands only; the equivalised class needs an amount.
    """
    return F.when(revenu.between(1, 9), revenu * F.lit(500.0)).cast("double")


def household_attributes(households: DataFrame) -> DataFrame:
    """Weight, declared size, department, vehicles, bikes and reported income class."""
    revenu = F.col("REVENU")
    return households.select(
        "household_id",
        F.col("POIDSM").alias("household_weight"),
        F.col("MNP").alias("household_size"),
        S.zone_code("RESDEP").alias("departement_id"),
        (F.col("NB_2RM") + F.col("NB_VD")).cast("int").alias("number_of_vehicles"),
        F.col("NB_VELO").alias("number_of_bikes"),
        F.when(revenu.isNull() | revenu.isin(11, 12), F.lit(-1)).otherwise(revenu - 1).cast("int").alias("income_class"),
        F.col("NQUEST").alias("egt_household_id"),
        household_income_stand_in(revenu).alias("household_income"),
    )


def person_attributes(persons: DataFrame) -> DataFrame:
    """Weight, age, sex, department, work and study status, licence, pass, declared trips, class."""
    return persons.select(
        "person_id", "household_id",
        F.col("POIDSP").alias("person_weight"),
        F.col("AGE").alias("age"),
        S.sex_2010("SEXE").alias("sex"),
        S.zone_code("RESDEP").alias("departement_id"),
        S.never_null(F.col("OCCP").isin(1, 2)).alias("employed"),
        S.never_null(F.col("OCCP").isin(3, 4, 5)).alias("studies"),
        (S.never_null(F.col("PERMVP") == 1) | S.never_null(F.col("PERM2RM") == 1)).alias("has_license"),
        S.never_null(F.col("ABONTC") > 1).alias("has_pt_subscription"),
        F.coalesce(F.col("NBDEPL"), F.lit(0)).cast("int").alias("number_of_trips"),
        F.coalesce(F.col("CS8"), F.lit(8)).cast("int").alias("socioprofessional_class"),
        F.col("NQUEST").alias("egt_household_id"),
        F.col("NP").alias("egt_person_id"),
    )


def trip_attributes(trips: DataFrame) -> DataFrame:
    """Mode, distance in metres, department codes, raw clock times, person weight, purposes."""
    return trips.select(
        "trip_id", "person_id", "household_id",
        S.trip_mode_2010("MODP_H7").alias("mode"),
        S.distance_metres("DPORTEE").alias("euclidean_distance"),
        S.zone_code("ORDEP").alias("origin_departement_id"),
        S.zone_code("DESTDEP").alias("destination_departement_id"),
        S.clock_seconds("ORM", "ORH").alias("departure_time"),
        S.clock_seconds("DESTM", "DESTH").alias("arrival_time"),
        F.col("_person_weight").alias("trip_weight"),
        S.purpose_2010("ORMOT_H9").alias("preceding_purpose"),
        S.purpose_2010("DESTMOT_H9").alias("following_purpose"),
        F.col("NQUEST").alias("egt_household_id"),
        F.col("NP").alias("egt_person_id"),
        F.col("ND").alias("egt_trip_id"),
    )


def incomplete_persons(trips: DataFrame) -> DataFrame:
    """person_id of persons with a linked trip missing a clock time."""
    return trips.where(F.col("departure_time").isNull() | F.col("arrival_time").isNull()).select("person_id").distinct()


def passenger_flags(persons: DataFrame, kept_trips: DataFrame) -> DataFrame:
    """``is_passenger`` per person: at least one kept trip as a car passenger; never NULL."""
    flags = kept_trips.groupBy("person_id").agg(F.bool_or(F.col("mode") == "car_passenger").alias("_p"))
    return persons.select("person_id").join(flags, "person_id", "left").select(
        "person_id", F.coalesce("_p", F.lit(False)).alias("is_passenger")
    )


# ------------------------------------------------------------------ stages

def _link_stage(spark: SparkSession, folder: str, store: StageStore) -> dict[str, DataFrame]:
    inputs = [tables.table_path(folder, n) for n in (tables.HOUSEHOLDS_2010, tables.PERSONS_2010, tables.TRIPS_2010)]
    require_inputs(spark, inputs)

    def build(save):
        linked = link_levels(tables.households_2010(spark, folder), tables.persons_2010(spark, folder),
                             tables.trips_2010(spark, folder))
        hh = save("households", household_attributes(linked.households))
        pp = save("persons", person_attributes(linked.persons))
        tt = save("trips", trip_attributes(linked.trips))
        save("chains", repaired_chains(tt))
        units = consumption_units(pp)
        save("units", units)
        del hh

    return store.stage("survey_2010_link", inputs, {}, build, ["households", "persons", "trips", "chains", "units"])


def clean_2010(linked: dict[str, DataFrame], save=None) -> Survey2010:
    """Drop persons with a missing clock time (with all their trips); keep households with a survivor."""
    save = save or (lambda _n, df: df)
    persons, chains = linked["persons"], linked["chains"]
    flags = passenger_flags(persons, chains)
    kept = rows_with_ids(persons, incomplete_persons(linked["trips"]), "person_id", without=True).join(flags, "person_id")
    kept = save("persons", kept.withColumn("trip_weight", F.col("person_weight")).select(*PERSON_COLUMNS))
    households = rows_with_ids(linked["households"], kept, "household_id").join(linked["units"].hint("merge"), "household_id")
    trips = rows_with_ids(chains, kept, "person_id")
    return Survey2010(
        households=save("households", households.select(*HOUSEHOLD_COLUMNS)),
        persons=kept,
        trips=save("trips", trips.select(*TRIP_COLUMNS)),
    )


def filter_2010(clean: Survey2010, area: list[str], save=None) -> Survey2010:
    """Residents of ``area`` none of whose kept trips starts or ends outside it."""
    save = save or (lambda _n, df: df)
    residents = clean.persons.where(~S.is_outside("departement_id", area))
    leaving = clean.trips.where(
        S.is_outside("origin_departement_id", area) | S.is_outside("destination_departement_id", area)
    ).select("person_id").distinct()
    persons = save("persons", rows_with_ids(residents, leaving, "person_id", without=True))
    trips = rows_with_ids(clean.trips, persons, "person_id")
    households = rows_with_ids(clean.households, persons, "household_id")
    return Survey2010(households=save("households", households), persons=persons, trips=save("trips", trips))


def link_stage(spark: SparkSession, folder: str, store: StageStore | None = None) -> dict[str, DataFrame]:
    return _link_stage(spark, folder, store or StageStore.for_session(spark))


def clean_stage(spark: SparkSession, folder: str, store: StageStore | None = None) -> Survey2010:
    store = store or StageStore.for_session(spark)
    linked = _link_stage(spark, folder, store)
    inputs = [tables.table_path(folder, n) for n in (tables.HOUSEHOLDS_2010, tables.PERSONS_2010, tables.TRIPS_2010)]
    def build(save):
        clean_2010(linked, save)
        save("missing_time_audit", missing_time_audit_2010(linked))

    out = store.stage("survey_2010_clean", inputs, {}, build, ["households", "persons", "trips", "missing_time_audit"])
    return Survey2010(out["households"], out["persons"], out["trips"])


def filter_stage(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=(), store: StageStore | None = None
) -> Survey2010:
    store = store or StageStore.for_session(spark)
    require_inputs(spark, [tables.table_path(folder, tables.ZONE_REGISTRY)])
    area = s18.area_of(spark, folder, regions, departments)
    clean = clean_stage(spark, folder, store)
    inputs = [tables.table_path(folder, n) for n in (tables.HOUSEHOLDS_2010, tables.PERSONS_2010, tables.TRIPS_2010)]
    sizes = require_inputs(spark, inputs + [tables.table_path(folder, tables.ZONE_REGISTRY)])

    def build(save):
        save("inputs", s18.input_report(spark, sizes))
        filtered = filter_2010(clean, area, save)
        save("contract_check", contract_check_2010(filtered))

    out = store.stage("survey_2010_filter", inputs, {"area": area}, build,
                      ["households", "persons", "trips", "inputs", "contract_check"])
    return Survey2010(out["households"], out["persons"], out["trips"])


def contract_check_2010(survey: Survey2010) -> DataFrame:
    """Violations of the published 2010 tables: absent columns and NULL ids, ages, sizes, vehicles, distances."""
    spark = survey.persons.sparkSession
    absent = [
        ("household_columns", sum(c not in survey.households.columns for c in HOUSEHOLD_COLUMNS)),
        ("person_columns", sum(c not in survey.persons.columns for c in PERSON_COLUMNS)),
        ("trip_columns", sum(c not in survey.trips.columns for c in TRIP_COLUMNS)),
    ]
    fixed = spark.createDataFrame(absent, "check string, violations bigint")

    def nulls(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
        return count_checks(df, checks).select("check", "violations")

    return (
        fixed
        .unionByName(nulls(survey.trips, {
            "trip_missing_distance": F.col("euclidean_distance").isNull() | F.isnan("euclidean_distance"),
            "trip_missing_id": F.col("trip_id").isNull() | F.col("person_id").isNull(),
        }))
        .unionByName(nulls(survey.persons, {
            "person_missing_id": F.col("person_id").isNull() | F.col("household_id").isNull(),
            "person_missing_age": F.col("age").isNull(),
        }))
        .unionByName(nulls(survey.households, {
            "household_missing_id": F.col("household_id").isNull(),
            "household_missing_size": F.col("household_size").isNull(),
            "household_missing_vehicles": F.col("number_of_vehicles").isNull(),
        }))
    )


# ----------------------------------------------------------------- queries

def link_levels_2010(spark: SparkSession, folder: str) -> DataFrame:
    t = link_stage(spark, folder)["trips"]
    return t.select("trip_id", "person_id", "household_id", "egt_household_id", "egt_person_id", "egt_trip_id")


def person_attributes_2010(spark: SparkSession, folder: str) -> DataFrame:
    return link_stage(spark, folder)["persons"].drop("household_id", "egt_household_id", "egt_person_id")


def household_attributes_2010(spark: SparkSession, folder: str) -> DataFrame:
    return link_stage(spark, folder)["households"].drop("egt_household_id", "household_income")


def trip_attributes_2010(spark: SparkSession, folder: str) -> DataFrame:
    return link_stage(spark, folder)["trips"].select(
        "trip_id", "mode", "euclidean_distance", "origin_departement_id", "destination_departement_id",
        "departure_time", "arrival_time", "trip_weight",
    )


def repair_trip_times_2010(spark: SparkSession, folder: str) -> DataFrame:
    return link_stage(spark, folder)["chains"].select("trip_id", "person_id", "departure_time", "arrival_time")


def trip_chain_flags_2010(spark: SparkSession, folder: str) -> DataFrame:
    return link_stage(spark, folder)["chains"].select(
        "trip_id", "is_first_trip", "is_last_trip", "trip_duration", "activity_duration"
    )


def repair_purpose_chain_2010(spark: SparkSession, folder: str) -> DataFrame:
    return link_stage(spark, folder)["chains"].select("trip_id", "preceding_purpose", "following_purpose")


def passenger_flag_2010(spark: SparkSession, folder: str) -> DataFrame:
    linked = link_stage(spark, folder)
    return passenger_flags(linked["persons"], linked["chains"])


def household_size_check(households: DataFrame, persons_raw: DataFrame) -> DataFrame:
    """Households whose declared size is NULL or differs from their delivered person rows."""
    counts = persons_raw.groupBy("NQUEST").agg(F.count(F.lit(1)).cast("long").alias("person_rows"))
    joined = households.select("household_id", F.col("egt_household_id"), F.col("household_size").alias("declared_size")) \
        .join(counts, F.col("egt_household_id") == F.col("NQUEST"), "left")
    rows = F.coalesce("person_rows", F.lit(0).cast("long"))
    return joined.where(F.col("declared_size").isNull() | (F.col("declared_size") != rows)).select(
        "household_id", "egt_household_id", "declared_size", rows.alias("person_rows")
    )


def household_size_check_2010(spark: SparkSession, folder: str) -> DataFrame:
    return household_size_check(link_stage(spark, folder)["households"], tables.persons_2010(spark, folder))


def consumption_units_2010(spark: SparkSession, folder: str) -> DataFrame:
    return link_stage(spark, folder)["units"]


def equivalised_income_class_2010(spark: SparkSession, folder: str) -> DataFrame:
    """Class of income per consumption unit, for households having consumption units."""
    linked = link_stage(spark, folder)
    income = linked["households"].select("household_id", "household_income").join(linked["units"], "household_id")
    return equivalised_income_class(income).select("household_id", "household_income", "income_class_eq")


def exclusion_audit_2010(spark: SparkSession, folder: str) -> DataFrame:
    return missing_time_audit_2010(link_stage(spark, folder))


def missing_time_audit_2010(linked: dict[str, DataFrame]) -> DataFrame:
    """``(rule, dropped, total)``: linked person rows with a trip missing a clock time, against all."""
    bad = incomplete_persons(linked["trips"]).withColumn("_bad", F.lit(True))
    return linked["persons"].select("person_id").join(bad, "person_id", "left").agg(
        F.lit("missing_time").alias("rule"),
        F.count_if(F.coalesce("_bad", F.lit(False))).cast("long").alias("dropped"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )


def income_distribution_2010(spark: SparkSession, folder: str) -> DataFrame:
    hh = link_stage(spark, folder)["households"]
    return hh.groupBy("income_class").agg(
        F.count(F.lit(1)).cast("long").alias("households"), weight_sum("household_weight").alias("weighted_households")
    )


def clean_persons_2010(spark: SparkSession, folder: str) -> DataFrame:
    return clean_stage(spark, folder).persons


def clean_households_2010(spark: SparkSession, folder: str) -> DataFrame:
    return clean_stage(spark, folder).households


def clean_trips_2010(spark: SparkSession, folder: str) -> DataFrame:
    return clean_stage(spark, folder).trips


def survey_2010_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the cleaned households, persons and trips; returns their row counts."""
    s = clean_stage(spark, folder)
    return (
        s.households.agg(F.lit("households").alias("table"), F.count(F.lit(1)).cast("long").alias("rows"))
        .unionByName(s.persons.agg(F.lit("persons").alias("table"), F.count(F.lit(1)).cast("long").alias("rows")))
        .unionByName(s.trips.agg(F.lit("trips").alias("table"), F.count(F.lit(1)).cast("long").alias("rows")))
    )


def residents_only_2010(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    area = s18.area_of(spark, folder, regions, departments)
    persons = link_stage(spark, folder)["persons"]
    return persons.where(~S.is_outside("departement_id", area)).select(
        "person_id", "egt_household_id", "egt_person_id", "departement_id"
    )


def survey_2010_filter(
    spark: SparkSession, folder: str, strict: bool = False, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """Filtered persons; the filtered households and trips are written beside them."""
    s = filter_stage(spark, folder, regions, departments)
    if strict:
        bad = contract_check_2010(s).where(F.col("violations") > 0).collect()
        if bad:
            raise QualityCheckError("; ".join(f"{r['check']}: {r['violations']}" for r in bad))
    return s.persons


def contract_check_2010_query(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """Violations of the published older-edition tables, one row per check (all 0 when they pass)."""
    return contract_check_2010(filter_stage(spark, folder, regions, departments))


def modal_share_2010(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    trips = filter_stage(spark, folder, regions, departments).trips
    share = weighted_share(trips.withColumn("modal_share_id", F.lit("MS_mode_2010")), "mode", by=["modal_share_id"])
    return share.select("modal_share_id", "mode", "nb_trips_W", "percentage")


def vehicles_band(n: Column) -> Column:
    return F.when(n.isNull(), F.lit("unknown")).when(n >= 3, F.lit("3+")).otherwise(n.cast("string"))


def modal_share_by_car_ownership_2010(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    trips = filter_stage(spark, folder, regions, departments).trips
    # Written columns are small enough for a broadcast long before their rows are, so that join is ruled out.
    hh = link_stage(spark, folder)["households"].select("household_id", "number_of_vehicles").hint("merge")
    banded = trips.join(hh, "household_id", "left").withColumn("vehicles", vehicles_band(F.col("number_of_vehicles")))
    return weighted_share(banded, "mode", by=["vehicles"])


def edition_mode_comparison(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    recent = weighted_share(s18.filter_stage(spark, folder, regions, departments).trips, "mode_5")
    older = modal_share_2010(spark, folder, regions, departments)
    cols = ["mode", "nb_trips_W", "percentage"]
    return recent.select(F.lit("2018").alias("edition"), *cols).unionByName(
        older.select(F.lit("2010").alias("edition"), *cols)
    )


def data_quality_report_2010(spark: SparkSession, folder: str) -> DataFrame:
    hh = tables.households_2010(spark, folder)
    pp = tables.persons_2010(spark, folder)
    tt = tables.trips_2010(spark, folder)
    trip_checks = count_checks(tt, {
        "trip_missing_time": F.col("ORH").isNull() | F.col("ORM").isNull() | F.col("DESTH").isNull()
        | F.col("DESTM").isNull(),
        "trip_unknown_mode": F.col("MODP_H7").isNull() | ~F.col("MODP_H7").between(1, 7),
    })
    mismatch = household_size_check_2010(spark, folder).agg(
        F.lit("household_size_mismatch").alias("check"), F.count(F.lit(1)).cast("long").alias("violations")
    ).crossJoin(hh.agg(F.count(F.lit(1)).cast("long").alias("rows_checked")))
    income = count_checks(hh, {"household_missing_income": F.col("REVENU").isNull() | F.col("REVENU").isin(11, 12)})
    return (
        trip_checks
        .unionByName(unmatched_rows(tt, pp, ["NQUEST", "NP"], "trip_orphan"))
        .unionByName(repeated_rows(tt, "trip_repeated_rows"))
        .unionByName(unmatched_rows(pp, hh, ["NQUEST"], "person_orphan"))
        .unionByName(repeated_rows(pp, "person_repeated_rows"))
        .unionByName(mismatch)
        .unionByName(income)
    )


# ------------------------------------------- results stated in SQL (DuckDB), for tests

def _cols(table: str, skip: tuple[str, ...], alias: str) -> str:
    return ", ".join(f"{alias}.{f.name} NULLS FIRST" for f in tables.SCHEMAS[table].fields if f.name not in skip)


_MODE_SQL = "CASE t.MODP_H7 " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in codes.TRIP_MODE_2010.items()) \
    + f" ELSE '{codes.TRIP_MODE_2010_DEFAULT}' END"


def _purpose_sql(c: str) -> str:
    return f"CASE {c} " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in codes.PURPOSE_2010.items()) \
        + f" ELSE '{codes.PURPOSE_DEFAULT}' END"


SQL_2010_STEPS = f"""
WITH area AS (SELECT DISTINCT DEP FROM iris_registry WHERE REG = 11),
hh AS (SELECT *, CAST(row_number() OVER (ORDER BY NQUEST) - 1 AS BIGINT) AS household_id FROM hts_households_2010),
pp AS (SELECT p.*, h.household_id,
    CAST(row_number() OVER (ORDER BY p.NQUEST, p.NP NULLS FIRST, {_cols(tables.PERSONS_2010, ("NQUEST", "NP"), "p")}) - 1
      AS BIGINT) AS person_id
  FROM hts_persons_2010 p JOIN hh h ON p.NQUEST = h.NQUEST),
lt AS (SELECT t.*, p.person_id, p.household_id, p.POIDSP,
    CAST(row_number() OVER (ORDER BY t.NQUEST, t.NP, t.ND NULLS FIRST, p.person_id,
      {_cols(tables.TRIPS_2010, ("NQUEST", "NP", "ND"), "t")}) - 1 AS BIGINT) AS trip_id,
    {_MODE_SQL} AS mode,
    t.ORH * 3600.0 + t.ORM * 60.0 AS dep0, t.DESTH * 3600.0 + t.DESTM * 60.0 AS arr0
  FROM hts_trips_2010 t JOIN pp p ON t.NQUEST = p.NQUEST AND t.NP = p.NP),
s1 AS (SELECT *,
    bool_or(dep0 IS NULL OR arr0 IS NULL) OVER (PARTITION BY person_id) AS incomplete,
    CASE WHEN dep0 - arr0 > 43200 THEN 1 ELSE 0 END AS s_arr,
    CASE WHEN lag(arr0) OVER (PARTITION BY person_id ORDER BY trip_id) - dep0 > 43200 THEN 1 ELSE 0 END AS s_dep
  FROM lt),
s2 AS (SELECT *, sum(s_dep + s_arr) OVER (PARTITION BY person_id ORDER BY trip_id ROWS UNBOUNDED PRECEDING) AS k FROM s1),
s3 AS (SELECT *, dep0 + 86400.0 * (k - s_arr) AS d1, arr0 + 86400.0 * k AS a1 FROM s2),
s4 AS (SELECT *, CASE WHEN a1 < d1 THEN a1 ELSE d1 END AS d2, CASE WHEN a1 < d1 THEN d1 ELSE a1 END AS a2 FROM s3),
s5 AS (SELECT *, max(a2) OVER (PARTITION BY person_id ORDER BY trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    AS m FROM s4),
rep AS (SELECT *,
    CASE WHEN incomplete THEN dep0 WHEN m IS NOT NULL AND d2 < m THEN m ELSE d2 END AS departure_time,
    CASE WHEN incomplete THEN arr0 ELSE a2 END AS arrival_time
  FROM s5 WHERE incomplete OR NOT (m IS NOT NULL AND d2 < m AND a2 <= m)),
chains AS (SELECT *,
    row_number() OVER (PARTITION BY person_id ORDER BY trip_id) = 1 AS is_first_trip,
    row_number() OVER (PARTITION BY person_id ORDER BY trip_id DESC) = 1 AS is_last_trip,
    arrival_time - departure_time AS trip_duration,
    lead(departure_time) OVER (PARTITION BY person_id ORDER BY trip_id) - arrival_time AS activity_duration,
    {_purpose_sql("DESTMOT_H9")} AS following_purpose,
    CASE WHEN row_number() OVER (PARTITION BY person_id ORDER BY trip_id) = 1 THEN {_purpose_sql("ORMOT_H9")}
      ELSE lag({_purpose_sql("DESTMOT_H9")}) OVER (PARTITION BY person_id ORDER BY trip_id) END AS preceding_purpose
  FROM rep),
bad AS (SELECT DISTINCT person_id FROM lt WHERE dep0 IS NULL OR arr0 IS NULL),
pax AS (SELECT person_id, bool_or(mode = 'car_passenger') AS p FROM chains GROUP BY person_id),
pattr AS (SELECT p.person_id, p.household_id, p.POIDSP AS person_weight, p.POIDSP AS trip_weight, p.AGE AS age,
    CASE p.SEXE WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex, split_part(p.RESDEP, '.', 1) AS departement_id,
    coalesce(p.OCCP IN (1, 2), false) AS employed, coalesce(p.OCCP IN (3, 4, 5), false) AS studies,
    coalesce(p.PERMVP = 1, false) OR coalesce(p.PERM2RM = 1, false) AS has_license,
    coalesce(p.ABONTC > 1, false) AS has_pt_subscription, CAST(coalesce(p.NBDEPL, 0) AS INTEGER) AS number_of_trips,
    coalesce(x.p, false) AS is_passenger, CAST(coalesce(p.CS8, 8) AS INTEGER) AS socioprofessional_class,
    p.NQUEST AS egt_household_id, p.NP AS egt_person_id
  FROM pp p LEFT JOIN pax x ON p.person_id = x.person_id),
cpersons AS (SELECT * FROM pattr WHERE person_id NOT IN (SELECT person_id FROM bad)),
units AS (SELECT household_id,
    CAST(1.0 + 0.5 * count(*) FILTER (WHERE AGE IS NULL OR AGE >= 14) + 0.3 * count(*) FILTER (WHERE AGE < 14)
      - CASE WHEN max(AGE) < 14 THEN 0.3 ELSE 0.5 END AS DOUBLE) AS consumption_units
  FROM pp GROUP BY household_id),
hattr AS (SELECT household_id, POIDSM AS household_weight, MNP AS household_size,
    split_part(RESDEP, '.', 1) AS departement_id, CAST(NB_2RM + NB_VD AS INTEGER) AS number_of_vehicles,
    NB_VELO AS number_of_bikes,
    CAST(CASE WHEN REVENU IS NULL OR REVENU IN (11, 12) THEN -1 ELSE REVENU - 1 END AS INTEGER) AS income_class,
    NQUEST AS egt_household_id, REVENU
  FROM hh),
ctrips AS (SELECT * FROM chains WHERE person_id IN (SELECT person_id FROM cpersons)),
fpersons AS (SELECT * FROM cpersons WHERE departement_id IN (SELECT DEP FROM area)
  AND person_id NOT IN (SELECT person_id FROM ctrips WHERE
    split_part(ORDEP, '.', 1) IS NULL OR split_part(ORDEP, '.', 1) NOT IN (SELECT DEP FROM area)
    OR split_part(DESTDEP, '.', 1) IS NULL OR split_part(DESTDEP, '.', 1) NOT IN (SELECT DEP FROM area))),
ftrips AS (SELECT * FROM ctrips WHERE person_id IN (SELECT person_id FROM fpersons))
"""

LINK_LEVELS_2010_SQL = SQL_2010_STEPS + """
SELECT trip_id, person_id, household_id, NQUEST AS egt_household_id, NP AS egt_person_id, ND AS egt_trip_id FROM lt
"""

PERSON_ATTRIBUTES_2010_SQL = SQL_2010_STEPS + """
SELECT person_id, person_weight, age, sex, departement_id, employed, studies, has_license, has_pt_subscription,
  number_of_trips, socioprofessional_class FROM pattr
"""

HOUSEHOLD_ATTRIBUTES_2010_SQL = SQL_2010_STEPS + """
SELECT household_id, household_weight, household_size, departement_id, number_of_vehicles, number_of_bikes,
  income_class FROM hattr
"""

TRIP_ATTRIBUTES_2010_SQL = SQL_2010_STEPS + """
SELECT trip_id, mode, DPORTEE * 1000 AS euclidean_distance, split_part(ORDEP, '.', 1) AS origin_departement_id,
  split_part(DESTDEP, '.', 1) AS destination_departement_id, dep0 AS departure_time, arr0 AS arrival_time,
  POIDSP AS trip_weight FROM lt
"""

REPAIR_TRIP_TIMES_2010_SQL = SQL_2010_STEPS + "SELECT trip_id, person_id, departure_time, arrival_time FROM rep"

TRIP_CHAIN_FLAGS_2010_SQL = SQL_2010_STEPS + """
SELECT trip_id, is_first_trip, is_last_trip, trip_duration, activity_duration FROM chains
"""

REPAIR_PURPOSE_CHAIN_2010_SQL = SQL_2010_STEPS + "SELECT trip_id, preceding_purpose, following_purpose FROM chains"

PASSENGER_FLAG_2010_SQL = SQL_2010_STEPS + "SELECT person_id, is_passenger FROM pattr"

HOUSEHOLD_SIZE_CHECK_2010_SQL = SQL_2010_STEPS + """
SELECT h.household_id, h.NQUEST AS egt_household_id, h.MNP AS declared_size, coalesce(c.n, 0) AS person_rows
FROM hh h LEFT JOIN (SELECT NQUEST, count(*) AS n FROM hts_persons_2010 GROUP BY NQUEST) c ON h.NQUEST = c.NQUEST
WHERE h.MNP IS NULL OR h.MNP <> coalesce(c.n, 0)
"""

CONSUMPTION_UNITS_2010_SQL = SQL_2010_STEPS + "SELECT household_id, consumption_units FROM units"

EQUIVALISED_INCOME_CLASS_2010_SQL = SQL_2010_STEPS + """
SELECT h.household_id, CASE WHEN h.REVENU BETWEEN 1 AND 9 THEN 500.0 * h.REVENU END AS household_income,
  CAST(CASE WHEN h.REVENU BETWEEN 1 AND 9 THEN
    (SELECT count(*) FROM unnest([800, 1200, 1600, 2000, 2400, 3000, 3500, 4500, 5500, 1000000]) b(x)
     WHERE b.x < 500.0 * h.REVENU / u.consumption_units) END AS INTEGER) AS income_class_eq
FROM hattr h JOIN units u ON h.household_id = u.household_id
"""

EXCLUSION_AUDIT_2010_SQL = SQL_2010_STEPS + """
SELECT 'missing_time' AS rule, (SELECT count(*) FROM bad) AS dropped, (SELECT count(*) FROM pp) AS total
"""

INCOME_DISTRIBUTION_2010_SQL = SQL_2010_STEPS + """
SELECT income_class, count(*) AS households, coalesce(sum(household_weight), 0.0) AS weighted_households
FROM hattr GROUP BY income_class
"""

CLEAN_PERSONS_2010_SQL = SQL_2010_STEPS + "SELECT * FROM cpersons"

CLEAN_HOUSEHOLDS_2010_SQL = SQL_2010_STEPS + """
SELECT h.household_id, h.household_weight, h.household_size, h.departement_id, h.number_of_vehicles,
  h.number_of_bikes, h.income_class, u.consumption_units, h.egt_household_id
FROM hattr h JOIN units u ON h.household_id = u.household_id
WHERE h.household_id IN (SELECT household_id FROM cpersons)
"""

CLEAN_TRIPS_2010_SQL = SQL_2010_STEPS + """
SELECT trip_id, person_id, household_id, POIDSP AS trip_weight, departure_time, arrival_time, trip_duration,
  activity_duration, preceding_purpose, following_purpose, is_first_trip, is_last_trip, mode,
  split_part(ORDEP, '.', 1) AS origin_departement_id, split_part(DESTDEP, '.', 1) AS destination_departement_id,
  DPORTEE * 1000 AS euclidean_distance, NQUEST AS egt_household_id, NP AS egt_person_id, ND AS egt_trip_id
FROM ctrips
"""

RESIDENTS_ONLY_2010_SQL = SQL_2010_STEPS + """
SELECT person_id, egt_household_id, egt_person_id, departement_id FROM pattr
WHERE departement_id IN (SELECT DEP FROM area)
"""

SURVEY_2010_FILTER_SQL = SQL_2010_STEPS + "SELECT * FROM fpersons"

MODAL_SHARE_2010_SQL = SQL_2010_STEPS + """
SELECT 'MS_mode_2010' AS modal_share_id, mode, w AS nb_trips_W,
  CASE WHEN sum(w) OVER () = 0 THEN NULL ELSE 100 * w / sum(w) OVER () END AS percentage
FROM (SELECT mode, coalesce(sum(POIDSP), 0.0) AS w FROM ftrips GROUP BY mode)
"""

MODAL_SHARE_BY_CAR_OWNERSHIP_2010_SQL = SQL_2010_STEPS + """
SELECT vehicles, mode, w AS nb_trips_W,
  CASE WHEN sum(w) OVER (PARTITION BY vehicles) = 0 THEN NULL ELSE 100 * w / sum(w) OVER (PARTITION BY vehicles) END
    AS percentage
FROM (SELECT CASE WHEN h.number_of_vehicles IS NULL THEN 'unknown' WHEN h.number_of_vehicles >= 3 THEN '3+'
      ELSE CAST(h.number_of_vehicles AS VARCHAR) END AS vehicles, t.mode, coalesce(sum(t.POIDSP), 0.0) AS w
  FROM ftrips t LEFT JOIN hattr h ON t.household_id = h.household_id GROUP BY ALL)
"""

DATA_QUALITY_REPORT_2010_SQL = SQL_2010_STEPS + """,
tn AS (SELECT count(*) AS n FROM hts_trips_2010), pn AS (SELECT count(*) AS n FROM hts_persons_2010),
hn AS (SELECT count(*) AS n FROM hts_households_2010)
SELECT 'trip_missing_time' AS "check", (SELECT count(*) FROM hts_trips_2010
    WHERE ORH IS NULL OR ORM IS NULL OR DESTH IS NULL OR DESTM IS NULL) AS violations, (SELECT n FROM tn) AS rows_checked
UNION ALL SELECT 'trip_orphan', (SELECT count(*) FROM hts_trips_2010 t WHERE NOT EXISTS (
    SELECT 1 FROM hts_persons_2010 p WHERE p.NQUEST = t.NQUEST AND p.NP = t.NP)), (SELECT n FROM tn)
UNION ALL SELECT 'trip_unknown_mode', (SELECT count(*) FROM hts_trips_2010 WHERE MODP_H7 IS NULL
    OR MODP_H7 NOT BETWEEN 1 AND 7), (SELECT n FROM tn)
UNION ALL SELECT 'trip_repeated_rows', (SELECT n FROM tn) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hts_trips_2010)),
  (SELECT n FROM tn)
UNION ALL SELECT 'person_orphan', (SELECT count(*) FROM hts_persons_2010 p WHERE NOT EXISTS (
    SELECT 1 FROM hts_households_2010 h WHERE h.NQUEST = p.NQUEST)), (SELECT n FROM pn)
UNION ALL SELECT 'person_repeated_rows', (SELECT n FROM pn)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM hts_persons_2010)), (SELECT n FROM pn)
UNION ALL SELECT 'household_size_mismatch', (SELECT count(*) FROM hh h
    LEFT JOIN (SELECT NQUEST, count(*) AS n FROM hts_persons_2010 GROUP BY NQUEST) c ON h.NQUEST = c.NQUEST
    WHERE h.MNP IS NULL OR h.MNP <> coalesce(c.n, 0)), (SELECT n FROM hn)
UNION ALL SELECT 'household_missing_income', (SELECT count(*) FROM hts_households_2010
    WHERE REVENU IS NULL OR REVENU IN (11, 12)), (SELECT n FROM hn)
"""



# ------------------------------------------------------- mobility indicators

def activity_group(employed: Column, studies: Column) -> Column:
    """'employed', else 'student', else 'other'."""
    return F.when(employed, F.lit("employed")).when(studies, F.lit("student")).otherwise(F.lit("other"))


def trip_rates_by_person_group_2010(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """Weighted trips per person by activity and licence among filtered persons.

    A person's trips are their kept (repaired) trips; persons without trips
    count with zero.  trips_per_person = weighted trips / weighted persons,
    NULL when the group's person weight is 0.
    """
    s = filter_stage(spark, folder, regions, departments)
    per_person = s.trips.groupBy("person_id").agg(F.count(F.lit(1)).alias("_n"))
    persons = s.persons.join(per_person, "person_id", "left").select(
        activity_group(F.col("employed"), F.col("studies")).alias("activity"), "has_license", "person_weight",
        F.coalesce("_n", F.lit(0)).alias("_n"),
    )
    agg = persons.groupBy("activity", "has_license").agg(
        F.count(F.lit(1)).cast("long").alias("persons"),
        weight_sum("person_weight").alias("weighted_persons"),
        F.coalesce(F.sum(F.col("person_weight") * F.col("_n")), F.lit(0.0)).cast("double").alias("weighted_trips"),
    )
    return agg.withColumn(
        "trips_per_person",
        F.when(F.col("weighted_persons") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("weighted_trips") / F.col("weighted_persons")),
    )


def activity_duration_profile_2010(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """Per destination purpose: trips with a next trip, their weight, and the weighted mean activity minutes."""
    trips = filter_stage(spark, folder, regions, departments).trips.where(F.col("activity_duration").isNotNull())
    agg = trips.groupBy("following_purpose").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        weight_sum("trip_weight").alias("nb_trips_W"),
        F.sum(F.col("trip_weight") * F.col("activity_duration")).alias("_wd"),
        F.sum("trip_weight").alias("_w"),
    )
    return agg.select(
        "following_purpose", "trips", "nb_trips_W",
        F.when(F.col("_w").isNull() | (F.col("_w") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("_wd") / F.col("_w") / 60.0).alias("mean_activity_minutes"),
    )


EDITION_MODE_COMPARISON_SQL = f"""
SELECT '2018' AS edition, mode, nb_trips_W, percentage FROM ({s18.MODAL_SHARE_REPORT_SQL})
WHERE modal_share_id = 'MS_mode_5'
UNION ALL
SELECT '2010', mode, nb_trips_W, percentage FROM ({MODAL_SHARE_2010_SQL})
"""

CONTRACT_CHECK_2010_SQL = SQL_2010_STEPS + """,
fh AS (SELECT * FROM hattr WHERE household_id IN (SELECT household_id FROM fpersons))
SELECT 'household_columns' AS "check", 0 AS violations
UNION ALL SELECT 'person_columns', 0
UNION ALL SELECT 'trip_columns', 0
UNION ALL SELECT 'trip_missing_distance', (SELECT count(*) FROM ftrips WHERE DPORTEE IS NULL OR isnan(DPORTEE))
UNION ALL SELECT 'trip_missing_id', 0
UNION ALL SELECT 'person_missing_id', 0
UNION ALL SELECT 'person_missing_age', (SELECT count(*) FROM fpersons WHERE age IS NULL)
UNION ALL SELECT 'household_missing_id', 0
UNION ALL SELECT 'household_missing_size', (SELECT count(*) FROM fh WHERE household_size IS NULL)
UNION ALL SELECT 'household_missing_vehicles', (SELECT count(*) FROM fh WHERE number_of_vehicles IS NULL)
"""

TRIP_RATES_BY_PERSON_GROUP_2010_SQL = SQL_2010_STEPS + """
SELECT activity, has_license, count(*) AS persons, coalesce(sum(person_weight), 0.0) AS weighted_persons,
  coalesce(sum(person_weight * n), 0.0) AS weighted_trips,
  CASE WHEN coalesce(sum(person_weight), 0.0) = 0 THEN NULL
       ELSE coalesce(sum(person_weight * n), 0.0) / coalesce(sum(person_weight), 0.0) END AS trips_per_person
FROM (SELECT CASE WHEN p.employed THEN 'employed' WHEN p.studies THEN 'student' ELSE 'other' END AS activity,
        p.has_license, p.person_weight, (SELECT count(*) FROM ftrips t WHERE t.person_id = p.person_id) AS n
      FROM fpersons p)
GROUP BY activity, has_license
"""

ACTIVITY_DURATION_PROFILE_2010_SQL = SQL_2010_STEPS + """
SELECT following_purpose, count(*) AS trips, coalesce(sum(POIDSP), 0.0) AS nb_trips_W,
  CASE WHEN sum(POIDSP) IS NULL OR sum(POIDSP) = 0 THEN NULL
       ELSE sum(POIDSP * activity_duration) / sum(POIDSP) / 60.0 END AS mean_activity_minutes
FROM ftrips WHERE activity_duration IS NOT NULL GROUP BY following_purpose
"""
