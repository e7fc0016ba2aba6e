"""Recent survey edition: clean, restrict to the study area, classify and report.

The edition has trip and leg sheets only; persons exist as travellers.  The
functions here are ``DataFrame -> DataFrame`` building blocks plus the stage
runs that write the cleaned and filtered tables and the queries built on them.

Scale notes: person-level rules are map-side partial aggregates keyed by
person, and persons are removed with semi/anti joins, so a household holding a
large share of all rows never lands whole in one task (partial aggregation
pre-combines it, and adaptive execution splits skewed join partitions).  Leg
signatures are grouped by trip key.  All share blocks come out of one
aggregate over the classified trips.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions import codes
from wayfare.functions import scalars as S
from wayfare.operators.ids import dense_ids, rows_with_ids
from wayfare.operators.quality import contract_violations, raise_on_violations
from wayfare.operators.sequences import car_transit_signatures, classify_trips
from wayfare.operators.shares import label_totals, shares_from_totals, stack_shares
from wayfare.operators.zones import check_region, select_zones, standardize_zones, study_area
from wayfare.plans.stages import StageStore, input_identity
from wayfare.sources import tables
from wayfare.sources.manifest import require_inputs

logger = logging.getLogger(__name__)

PERSON_KEYS = ["egt_household_id", "egt_person_id"]
TRIP_KEYS = ["person_id", "egt_trip_id"]

# Columns every published trip and leg table must carry.
TRIP_COLUMNS = [
    "person_id", "departement_id", "trip_weight", "mode_5", "mode_7",
    "origin_departement_id", "destination_departement_id",
]
ROUTE_COLUMNS = ["person_id", "mode_route_5", "mode_route_7"]
FILTERED_TRIP_COLUMNS = TRIP_COLUMNS + [
    "euclidean_distance", "egt_household_id", "egt_person_id", "egt_household_person_id", "egt_trip_id",
]
FILTERED_LEG_COLUMNS = ROUTE_COLUMNS + [
    "egt_household_id", "egt_person_id", "egt_household_person_id", "egt_trip_id", "egt_route_id",
]
CLEAN_TRIP_COLUMNS = [
    "person_id", "egt_household_id", "egt_person_id", "egt_trip_id", "egt_household_person_id",
    "trip_weight", "departement_id", "origin_departement_id", "destination_departement_id",
    "mode_5", "mode_7", "euclidean_distance", "departure_time", "arrival_time", "is_passenger",
]
CLEAN_LEG_COLUMNS = [
    "person_id", "egt_household_id", "egt_person_id", "egt_household_person_id",
    "egt_trip_id", "egt_route_id", "mode_route_7", "mode_route_5",
]

SHARE_BLOCKS = [
    ("MS_mode_5", "mode_5"),
    ("MS_intermode_5", "intermode_5"),
    ("MS_mode_7", "mode_7"),
    ("MS_intermode_7", "intermode_7"),
]


@dataclass(frozen=True)
class Survey:
    """The three tables of a survey edition at one stage."""

    persons: DataFrame
    trips: DataFrame
    legs: DataFrame


# ---------------------------------------------------------------- row level

def harmonise_zone_codes(trips: DataFrame) -> DataFrame:
    """Department codes as text: home from the first two characters, trip ends cut at '.'."""
    return trips.withColumns({
        "departement_id": S.code_prefix("RESDEP", 2),
        "origin_departement_id": S.zone_code("ORDEP"),
        "destination_departement_id": S.zone_code("DESTDEP"),
    })


def recode_trip_modes(trips: DataFrame) -> DataFrame:
    return trips.withColumns({"mode_5": S.trip_mode_5_2018("MODP_H7"), "mode_7": S.trip_mode_7_2018("MODP_H7")})


def recode_leg_modes(legs: DataFrame) -> DataFrame:
    return legs.withColumns({"mode_route_7": S.leg_mode_7_2018("MOYEN"), "mode_route_5": S.leg_mode_5_2018("MOYEN")})


def standardize_trips(raw: DataFrame, *carried: str) -> DataFrame:
    """Raw trip rows with non-NULL person keys, renamed and converted (no exclusion yet).

    Keeps a ``missing_time`` flag for the person-level rule, and the ``carried`` columns.
    """
    keyed = raw.where(F.col("IDENT").isNotNull() & F.col("NP").isNotNull())
    coded = recode_trip_modes(harmonise_zone_codes(keyed))
    return coded.select(
        *carried,
        F.col("IDENT").alias("egt_household_id"),
        F.col("NP").alias("egt_person_id"),
        F.col("ND").alias("egt_trip_id"),
        S.composite_key("IDENT", "NP").alias("egt_household_person_id"),
        F.col("POIDS").alias("trip_weight"),
        "departement_id", "origin_departement_id", "destination_departement_id",
        "mode_5", "mode_7",
        S.distance_metres("DPORTEE").alias("euclidean_distance"),
        S.clock_seconds("ORHOR").alias("departure_time"),
        S.clock_seconds("DESTHOR").alias("arrival_time"),
        (F.col("mode_5") == "car_passenger").alias("is_passenger"),
        (F.col("ORHOR").isNull() | F.col("DESTHOR").isNull()).alias("missing_time"),
    )


def standardize_legs(raw: DataFrame, *carried: str) -> DataFrame:
    """Raw leg rows with non-NULL person keys, renamed, with both leg mode schemes and the ``carried`` columns."""
    keyed = raw.where(F.col("IDENT").isNotNull() & F.col("NP").isNotNull())
    return recode_leg_modes(keyed).select(
        *carried,
        F.col("IDENT").alias("egt_household_id"),
        F.col("NP").alias("egt_person_id"),
        S.composite_key("IDENT", "NP").alias("egt_household_person_id"),
        F.col("ND").alias("egt_trip_id"),
        F.col("NT").alias("egt_route_id"),
        "mode_route_7", "mode_route_5",
    )


# ------------------------------------------------------------- person level

def person_ids(raw_trips: DataFrame) -> DataFrame:
    """Distinct travellers numbered 1, 2, ... in ascending (household, person) order.

    Carries ``missing_time``: whether any of the person's rows lacks a clock time.
    The per-person aggregate is combined map-side, so a household with very
    many rows reaches the shuffle as a handful of partial rows.
    """
    keyed = raw_trips.where(F.col("IDENT").isNotNull() & F.col("NP").isNotNull())
    persons = keyed.groupBy(
        F.col("IDENT").alias("egt_household_id"), F.col("NP").alias("egt_person_id")
    ).agg(F.bool_or(F.col("ORHOR").isNull() | F.col("DESTHOR").isNull()).alias("missing_time"))
    numbered = dense_ids(persons, PERSON_KEYS, "person_id", start=1, tie_breakers=[])
    return numbered.select(
        "person_id", *PERSON_KEYS,
        S.composite_key(*PERSON_KEYS).alias("egt_household_person_id"),
        "missing_time",
    )


def area_flags(trips: DataFrame, area: list[str], key: str = "person_id") -> DataFrame:
    """Per person with a failing row: ``bad_trip_end`` and ``bad_residence`` (study-area rule)."""
    flagged = trips.select(
        key,
        (S.is_outside("origin_departement_id", area) | S.is_outside("destination_departement_id", area)).alias("e"),
        S.is_outside("departement_id", area).alias("r"),
    ).where(F.col("e") | F.col("r"))
    return flagged.groupBy(key).agg(F.bool_or("e").alias("bad_trip_end"), F.bool_or("r").alias("bad_residence"))


# ------------------------------------------------------------------- stages

def clean_survey(raw_trips: DataFrame, raw_legs: DataFrame, save=None) -> Survey:
    """Keys, ids, zone codes, modes, units; drops persons with a missing clock time.

    A person is wholly kept or wholly dropped.  Legs link to persons, not trips,
    so a leg of a kept person survives even when its trip number has no row.
    """
    save = save or (lambda _name, df: df)
    ids = save("person_ids", person_ids(raw_trips))
    kept = ids.where(~F.col("missing_time")).select("person_id", *PERSON_KEYS, "egt_household_person_id")
    # Raw columns are joined and recoded afterwards: they are narrower than the labels and keys made of them.
    link = kept.select("person_id", F.col("egt_household_id").alias("IDENT"), F.col("egt_person_id").alias("NP"))
    trips = standardize_trips(raw_trips.join(link, ["IDENT", "NP"]), "person_id")
    legs = standardize_legs(raw_legs.withColumn("MOYEN", S.leg_code("MOYEN")).join(link, ["IDENT", "NP"]), "person_id")
    return Survey(
        persons=save("persons", kept),
        trips=save("trips", trips.select(*CLEAN_TRIP_COLUMNS)),
        legs=save("legs", legs.select(*CLEAN_LEG_COLUMNS)),
    )


def filter_survey(clean: Survey, area: list[str], save=None) -> Survey:
    """Keep persons who live and travel inside ``area``; project the published columns."""
    save = save or (lambda _name, df: df)
    removed = area_flags(clean.trips, area).select("person_id")
    persons = save("persons", rows_with_ids(clean.persons, removed, "person_id", without=True))
    trips = rows_with_ids(clean.trips, persons, "person_id").select(*FILTERED_TRIP_COLUMNS)
    legs = rows_with_ids(clean.legs, persons, "person_id").select(*FILTERED_LEG_COLUMNS)
    return Survey(persons=persons, trips=save("trips", trips), legs=save("legs", legs))


def trip_signatures(legs: DataFrame) -> DataFrame:
    """``signature_5``/``signature_7`` per (person_id, egt_trip_id) having legs."""
    return car_transit_signatures(
        legs, TRIP_KEYS, {"signature_5": "mode_route_5", "signature_7": "mode_route_7"}, order_by="egt_route_id"
    )


def intermodal_classification(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Each trip row labelled car-then-transit, transit-then-car or its main mode, in both schemes."""
    joined = trips.join(trip_signatures(legs), TRIP_KEYS, "left")
    return classify_trips(joined, {"intermode_5": ("signature_5", "mode_5"), "intermode_7": ("signature_7", "mode_7")})


def classified_trips(survey: Survey, extra: list[str] | None = None) -> DataFrame:
    """Filtered trips with both intermodal labels; ``extra`` trip columns are carried along."""
    cols = list(dict.fromkeys(TRIP_KEYS + ["trip_weight", "mode_5", "mode_7"] + (extra or [])))
    return intermodal_classification(survey.trips.select(*cols), survey.legs)


def modal_share(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Weighted shares under four classifications, stacked in block order."""
    classified = intermodal_classification(trips.select(*TRIP_KEYS, "trip_weight", "mode_5", "mode_7"), legs)
    return stack_shares(classified, SHARE_BLOCKS)


# ------------------------------------------------------------ stage runners

def zones_of(spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()) -> DataFrame:
    return select_zones(standardize_zones(tables.zone_registry(spark, folder)), regions, departments)


def clean_stage_tables(spark: SparkSession, folder: str, store: StageStore | None = None) -> dict[str, DataFrame]:
    """All tables of the cleaning stage, reused when written.

    Besides persons, trips and legs: ``person_ids`` (numbering before any
    exclusion), ``inputs`` (input sizes) and ``missing_time_audit`` (persons
    dropped for a missing clock time against all persons).
    """
    store = store or StageStore.for_session(spark)
    inputs = [tables.table_path(folder, tables.TRIPS_2018), tables.table_path(folder, tables.LEGS_2018)]
    sizes = require_inputs(spark, inputs)

    def build(save):
        saved: dict[str, DataFrame] = {}

        def keep(name: str, df: DataFrame) -> DataFrame:
            saved[name] = save(name, df)
            return saved[name]

        save("inputs", input_report(spark, sizes))
        clean_survey(tables.trips_2018(spark, folder), tables.legs_2018(spark, folder), keep)
        save("missing_time_audit", missing_time_audit(saved["person_ids"]))

    return store.stage("survey_2018_clean", inputs, {}, build,
                       ["person_ids", "persons", "trips", "legs", "inputs", "missing_time_audit"])


def clean_stage(spark: SparkSession, folder: str, store: StageStore | None = None) -> Survey:
    """The cleaned edition, reused from its written stage output when complete."""
    out = clean_stage_tables(spark, folder, store)
    return Survey(out["persons"], out["trips"], out["legs"])


def filter_stage(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=(), store: StageStore | None = None
) -> Survey:
    """The filtered edition: cleaning first (reused when written), then the study-area rule.

    Fails when a selected zone lies outside the survey region.
    """
    store = store or StageStore.for_session(spark)
    area = area_of(spark, folder, regions, departments)
    clean = clean_stage(spark, folder, store)
    inputs = [tables.table_path(folder, tables.TRIPS_2018), tables.table_path(folder, tables.LEGS_2018)]
    sizes = require_inputs(spark, inputs + [tables.table_path(folder, tables.ZONE_REGISTRY)])

    def build(save):
        save("inputs", input_report(spark, sizes))
        filtered = filter_survey(clean, area, save)
        save("contract_check", contract_check(filtered))

    out = store.stage("survey_2018_filter", inputs, {"area": area}, build,
                      ["persons", "trips", "legs", "inputs", "contract_check"])
    return Survey(out["persons"], out["trips"], out["legs"])


_AREAS: dict[tuple, list[str]] = {}


def area_of(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> list[str]:
    """Department codes of the study area, checked to lie in the survey region.

    Remembered per registry file identity and parameters within the process,
    so the many jobs sharing one area read the registry once.
    """
    registry = tables.table_path(folder, tables.ZONE_REGISTRY)
    key = (tuple(input_identity(spark, [registry])), tuple(regions or ()), tuple(departments or ()))
    if key not in _AREAS:
        _AREAS[key] = study_area(zones_of(spark, folder, regions, departments))
    return list(_AREAS[key])


# ------------------------------------------------------------------ queries

def zone_selection(spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()) -> DataFrame:
    """Zones of the requested regions and departments (the study area of the survey jobs); the registry's size is logged."""
    for path, size in require_inputs(spark, [tables.table_path(folder, tables.ZONE_REGISTRY)]).items():
        logger.info("zone registry %s: %d bytes", path, size)
    return zones_of(spark, folder, regions, departments)


def zone_region_check(spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()) -> DataFrame:
    """One row ``(check, violations)``: selected zones lying outside the survey region."""
    return check_region(zone_selection(spark, folder, regions, departments))


def person_ids_2018(spark: SparkSession, folder: str) -> DataFrame:
    """Travellers of the recent edition numbered densely from 1 in key order (before any exclusion).

    The numbering is a table of the cleaning stage, so it is computed once.
    """
    return clean_stage_tables(spark, folder)["person_ids"].select(
        "person_id", "egt_household_id", "egt_person_id", "egt_household_person_id"
    )


def harmonise_zone_codes_2018(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.trips_2018(spark, folder)
    return harmonise_zone_codes(t).select(
        "IDENT", "NP", "ND", "departement_id", "origin_departement_id", "destination_departement_id"
    )


def recode_trip_modes_2018(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.trips_2018(spark, folder)
    return recode_trip_modes(t).select("IDENT", "NP", "ND", "MODP_H7", "mode_5", "mode_7")


def recode_leg_modes_2018(spark: SparkSession, folder: str) -> DataFrame:
    return recode_leg_modes(tables.legs_2018(spark, folder)).select(
        "IDENT", "NP", "ND", "NT", "MOYEN", "mode_route_7", "mode_route_5"
    )


def survey_2018_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    return clean_stage(spark, folder).trips


def survey_2018_clean_persons(spark: SparkSession, folder: str) -> DataFrame:
    return clean_stage(spark, folder).persons.select("egt_household_person_id", "person_id")


def survey_2018_clean_legs(spark: SparkSession, folder: str) -> DataFrame:
    return clean_stage(spark, folder).legs


def survey_2018_filter_trips(
    spark: SparkSession, folder: str, strict: bool = False, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """The filtered trips; ``strict`` raises when the output contract check finds violations."""
    s = filter_stage(spark, folder, regions, departments)
    if strict:
        raise_on_violations(contract_check(s))
    return s.trips


def survey_2018_filter_persons(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    return filter_stage(spark, folder, regions, departments).persons.select("egt_household_person_id", "person_id")


def survey_2018_filter_legs(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    return filter_stage(spark, folder, regions, departments).legs


def trip_signatures_2018(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    return trip_signatures(filter_stage(spark, folder, regions, departments).legs)


def intermodal_classification_2018(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    return classified_trips(filter_stage(spark, folder, regions, departments)).select(
        "person_id", "egt_trip_id", "trip_weight", "mode_5", "mode_7", "intermode_5", "intermode_7"
    )


def modal_share_report(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """Flagship: weighted modal shares of the filtered trips under four classifications."""
    s = filter_stage(spark, folder, regions, departments)
    return modal_share(s.trips, s.legs)


def weighted_totals_by_mode(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """Weight sum, weight count and trip count per classification and label."""
    classified = classified_trips(filter_stage(spark, folder, regions, departments))
    totals = label_totals(classified, [(c, c) for _, c in SHARE_BLOCKS])
    return totals.withColumnRenamed("modal_share_id", "scheme")


def modal_share_reference_categories(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """The share report plus zero rows for main-mode labels that the area rule emptied.

    The extra labels are those of the cleaned trips (before the area rule); the
    intermode blocks list observed labels only.
    """
    s = filter_stage(spark, folder, regions, departments)
    clean = clean_stage(spark, folder)
    classified = intermodal_classification(s.trips.select(*TRIP_KEYS, "trip_weight", "mode_5", "mode_7"), s.legs)
    totals = label_totals(classified, SHARE_BLOCKS)
    domain = clean.trips.select(
        F.explode(F.array(
            F.struct(F.lit("MS_mode_5").alias("modal_share_id"), F.col("mode_5").alias("mode")),
            F.struct(F.lit("MS_mode_7").alias("modal_share_id"), F.col("mode_7").alias("mode")),
        )).alias("d")
    ).select("d.*").distinct()
    zeros = domain.join(totals.select("modal_share_id", "mode"), ["modal_share_id", "mode"], "left_anti").select(
        "modal_share_id", "mode", F.lit(0.0).alias("weight_sum"),
        F.lit(0).cast("long").alias("weight_count"), F.lit(0).cast("long").alias("trips"),
    )
    return shares_from_totals(totals.unionByName(zeros), [b for b, _ in SHARE_BLOCKS])


def input_report(spark: SparkSession, sizes: dict[str, int]) -> DataFrame:
    """``(path, size_bytes)`` of a stage's inputs, kept with its outputs."""
    rows = F.array(*[F.struct(F.lit(path).alias("path"), F.lit(size).cast("long").alias("size_bytes")) for path, size in sorted(sizes.items())])
    return spark.range(1, numPartitions=1).select(F.inline(rows))  # literals, for which no Python process has to start


def missing_time_audit(ids: DataFrame) -> DataFrame:
    """``(rule, dropped, total)`` for the missing-clock-time rule over numbered persons."""
    return ids.agg(
        F.lit("missing_time").alias("rule"),
        F.count_if("missing_time").cast("long").alias("dropped"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )


def exclusion_audit(ids: DataFrame, clean_trips: DataFrame, area: list[str]) -> DataFrame:
    """Rows ``(rule, dropped, total)``: persons each exclusion rule removes, against those it sees."""
    missing = missing_time_audit(ids)
    flags = area_flags(clean_trips, area).select("person_id", F.lit(True).alias("bad"))
    seen = ids.where(~F.col("missing_time")).select("person_id").join(flags, "person_id", "left")
    out_of_area = seen.agg(
        F.lit("out_of_area").alias("rule"),
        F.count_if(F.coalesce("bad", F.lit(False))).cast("long").alias("dropped"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )
    return missing.unionByName(out_of_area)


def exclusion_audit_2018(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    out = clean_stage_tables(spark, folder)
    return exclusion_audit(out["person_ids"], out["trips"], area_of(spark, folder, regions, departments))


def out_of_area_persons_2018(
    spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """Cleaned persons the study-area rule removes, with the reason."""
    return area_flags(clean_stage(spark, folder).trips, area_of(spark, folder, regions, departments))


def contract_check(survey: Survey) -> DataFrame:
    return contract_violations(survey.trips, survey.legs, TRIP_COLUMNS, ROUTE_COLUMNS)


def contract_check_2018(
    spark: SparkSession, folder: str, strict: bool = False, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """Violations of the published trip and leg tables' contract, one row per check; ``strict`` raises if there are any."""
    report = contract_check(filter_stage(spark, folder, regions, departments))
    if strict:
        raise_on_violations(report)
    return report


LEG_TRIP_JOIN_KEYS = ["person_id", "egt_household_id", "egt_person_id", "egt_household_person_id", "egt_trip_id"]
EXPORT_TRIP_COLUMNS = [
    "trip_weight", "departement_id", "mode_5", "mode_7",
    "origin_departement_id", "destination_departement_id", "euclidean_distance",
]


def legs_with_trips(survey: Survey) -> DataFrame:
    """Left join of legs to their trips; a leg matching k trip rows appears k times."""
    legs = survey.legs.select(
        "person_id", "egt_household_id", "egt_person_id", "egt_household_person_id",
        "egt_trip_id", "egt_route_id", "mode_route_5", "mode_route_7",
    )
    trips = survey.trips.select(*LEG_TRIP_JOIN_KEYS, *EXPORT_TRIP_COLUMNS)
    return legs.join(trips, LEG_TRIP_JOIN_KEYS, "left").select(*legs.columns, *EXPORT_TRIP_COLUMNS)


def survey_name(spark: SparkSession, folder: str, regions=(codes.SURVEY_REGION,), departments=()) -> str:
    """A name for one delivery of the survey and one study area, so that their exports do not replace each other."""
    files = input_identity(spark, [tables.table_path(folder, n) for n in (tables.TRIPS_2018, tables.LEGS_2018)])
    area = area_of(spark, folder, regions, departments)
    return hashlib.sha256(repr((files, area)).encode()).hexdigest()[:20]


def legs_with_trips_export(
    spark: SparkSession, folder: str, output: str | None = None, regions=(codes.SURVEY_REGION,), departments=()
) -> DataFrame:
    """Filtered legs with their trip's attributes, written as semicolon CSV with a header.

    ``output`` defaults to ``exports/legs_with_trips/<survey and study area>`` under
    the stage folder; with no folder at all the table is only returned.
    """
    from wayfare.sources.export import export_table

    store = StageStore.for_session(spark)
    table = legs_with_trips(filter_stage(spark, folder, regions, departments, store))
    if output is None and store.root is not None:
        output = f"{store.root}/exports/legs_with_trips/{survey_name(spark, folder, regions, departments)}"
    if output:
        export_table(table, output)
    return table


# ------------------------------------------- results stated in SQL (DuckDB), for tests
# The same results stated over the raw tables, for tests.  Every query builds on
# these common steps: area, numbered persons, cleaned and filtered trips and legs.


def _trip_mode_sql(c: str, table: dict, default: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in table.items())
    return f"CASE {c} {whens} ELSE '{default}' END"


def _leg_mode_sql(c: str) -> str:
    by_label: dict = {}
    for k, v in codes.LEG_MODE_7_2018.items():
        by_label.setdefault(v, []).append(k)
    code = f"split_part({c}, ',', 1)"
    whens = " ".join(
        f"WHEN {code} IN ({', '.join(repr(k) for k in keys)}) THEN '{label}'" for label, keys in by_label.items()
    )
    return f"CASE {whens} ELSE '{codes.LEG_MODE_7_DEFAULT}' END"


_MODE_5 = _trip_mode_sql("r.MODP_H7", codes.TRIP_MODE_5_2018, codes.TRIP_MODE_5_DEFAULT)
_MODE_7 = _trip_mode_sql("r.MODP_H7", codes.TRIP_MODE_7_2018, codes.TRIP_MODE_7_DEFAULT)
_ROUTE_5 = "CASE mode_route_7 WHEN 'other' THEN 'pt' WHEN '2RM' THEN 'car' ELSE mode_route_7 END"

SQL_2018_STEPS = f"""
WITH area AS (SELECT DISTINCT DEP FROM iris_registry WHERE REG = 11),
raw AS (SELECT * FROM hts_trips_2018 WHERE IDENT IS NOT NULL AND NP IS NOT NULL),
pids AS (
  SELECT IDENT, NP, CAST(row_number() OVER (ORDER BY IDENT, NP) AS BIGINT) AS person_id,
    CAST(IDENT AS VARCHAR) || '_' || CAST(NP AS VARCHAR) AS egt_household_person_id,
    bool_or(ORHOR IS NULL OR DESTHOR IS NULL) AS missing_time
  FROM raw GROUP BY IDENT, NP),
cpersons AS (SELECT * FROM pids WHERE NOT missing_time),
ctrips AS (
  SELECT p.person_id, r.IDENT AS egt_household_id, r.NP AS egt_person_id, r.ND AS egt_trip_id,
    p.egt_household_person_id, r.POIDS AS trip_weight,
    substr(r.RESDEP, 1, 2) AS departement_id,
    split_part(r.ORDEP, '.', 1) AS origin_departement_id,
    split_part(r.DESTDEP, '.', 1) AS destination_departement_id,
    {_MODE_5} AS mode_5,
    {_MODE_7} AS mode_7,
    r.DPORTEE * 1000 AS euclidean_distance, r.ORHOR * 60 AS departure_time, r.DESTHOR * 60 AS arrival_time
  FROM raw r JOIN cpersons p ON r.IDENT = p.IDENT AND r.NP = p.NP),
bad AS (
  SELECT person_id,
    bool_or(origin_departement_id IS NULL OR origin_departement_id NOT IN (SELECT DEP FROM area)
         OR destination_departement_id IS NULL OR destination_departement_id NOT IN (SELECT DEP FROM area))
      AS bad_trip_end,
    bool_or(departement_id IS NULL OR departement_id NOT IN (SELECT DEP FROM area)) AS bad_residence
  FROM ctrips GROUP BY person_id
  HAVING bool_or(origin_departement_id IS NULL OR origin_departement_id NOT IN (SELECT DEP FROM area)
         OR destination_departement_id IS NULL OR destination_departement_id NOT IN (SELECT DEP FROM area)
         OR departement_id IS NULL OR departement_id NOT IN (SELECT DEP FROM area))),
fpersons AS (SELECT * FROM cpersons WHERE person_id NOT IN (SELECT person_id FROM bad)),
ftrips AS (SELECT * FROM ctrips WHERE person_id IN (SELECT person_id FROM fpersons)),
clegs AS (
  SELECT p.person_id, l.IDENT AS egt_household_id, l.NP AS egt_person_id, p.egt_household_person_id,
    l.ND AS egt_trip_id, l.NT AS egt_route_id,
    {_leg_mode_sql('l.MOYEN')} AS mode_route_7
  FROM hts_legs_2018 l JOIN cpersons p ON l.IDENT = p.IDENT AND l.NP = p.NP),
clegs5 AS (
  SELECT *, {_ROUTE_5} AS mode_route_5
  FROM clegs),
flegs AS (SELECT * FROM clegs5 WHERE person_id IN (SELECT person_id FROM fpersons)),
masked AS (
  SELECT person_id, egt_trip_id, egt_route_id,
    CASE WHEN mode_route_5 IN ('car', 'pt') THEN mode_route_5 ELSE '' END AS m5,
    CASE WHEN mode_route_7 IN ('car', 'pt') THEN mode_route_7 ELSE '' END AS m7
  FROM flegs),
sigs AS (
  SELECT person_id, egt_trip_id,
    string_agg(m5, '' ORDER BY egt_route_id NULLS FIRST, m5) AS signature_5,
    string_agg(m7, '' ORDER BY egt_route_id NULLS FIRST, m7) AS signature_7
  FROM masked GROUP BY person_id, egt_trip_id),
classified AS (
  SELECT t.*,
    CASE WHEN s.signature_5 LIKE '%ptcar%' THEN 'pt_car' WHEN s.signature_5 LIKE '%carpt%' THEN 'car_pt'
      ELSE t.mode_5 END AS intermode_5,
    CASE WHEN s.signature_7 LIKE '%ptcar%' THEN 'pt_car' WHEN s.signature_7 LIKE '%carpt%' THEN 'car_pt'
      ELSE t.mode_7 END AS intermode_7
  FROM ftrips t LEFT JOIN sigs s ON t.person_id = s.person_id AND t.egt_trip_id = s.egt_trip_id)
"""

_SHARE_BLOCKS_SQL = """,
blocks AS (
  SELECT 'MS_mode_5' AS modal_share_id, 1 AS b, mode_5 AS mode, trip_weight FROM classified
  UNION ALL SELECT 'MS_intermode_5', 2, intermode_5, trip_weight FROM classified
  UNION ALL SELECT 'MS_mode_7', 3, mode_7, trip_weight FROM classified
  UNION ALL SELECT 'MS_intermode_7', 4, intermode_7, trip_weight FROM classified),
agg AS (SELECT modal_share_id, b, mode, coalesce(sum(trip_weight), 0.0) AS w FROM blocks GROUP BY ALL)
"""

MODAL_SHARE_REPORT_SQL = SQL_2018_STEPS + _SHARE_BLOCKS_SQL + """
SELECT modal_share_id, mode, w AS nb_trips_W,
  CASE WHEN sum(w) OVER (PARTITION BY modal_share_id) = 0 THEN NULL
       ELSE 100 * w / sum(w) OVER (PARTITION BY modal_share_id) END AS percentage
FROM agg ORDER BY b, mode
"""

MODAL_SHARE_REFERENCE_CATEGORIES_SQL = SQL_2018_STEPS + _SHARE_BLOCKS_SQL + """,
dom AS (
  SELECT DISTINCT 'MS_mode_5' AS modal_share_id, 1 AS b, mode_5 AS mode FROM ctrips
  UNION SELECT DISTINCT 'MS_mode_7', 3, mode_7 FROM ctrips),
full_agg AS (
  SELECT * FROM agg
  UNION ALL SELECT d.modal_share_id, d.b, d.mode, 0.0 FROM dom d
  WHERE NOT EXISTS (SELECT 1 FROM agg a WHERE a.modal_share_id = d.modal_share_id AND a.mode = d.mode))
SELECT modal_share_id, mode, w AS nb_trips_W,
  CASE WHEN sum(w) OVER (PARTITION BY modal_share_id) = 0 THEN NULL
       ELSE 100 * w / sum(w) OVER (PARTITION BY modal_share_id) END AS percentage
FROM full_agg ORDER BY b, mode
"""

PERSON_IDS_2018_SQL = SQL_2018_STEPS + """
SELECT person_id, IDENT AS egt_household_id, NP AS egt_person_id, egt_household_person_id FROM pids
"""

HARMONISE_ZONE_CODES_2018_SQL = """
SELECT IDENT, NP, ND, substr(RESDEP, 1, 2) AS departement_id,
  split_part(ORDEP, '.', 1) AS origin_departement_id, split_part(DESTDEP, '.', 1) AS destination_departement_id
FROM hts_trips_2018
"""

RECODE_TRIP_MODES_2018_SQL = f"""
SELECT IDENT, NP, ND, MODP_H7, {_MODE_5} AS mode_5, {_MODE_7} AS mode_7 FROM hts_trips_2018 r
"""

RECODE_LEG_MODES_2018_SQL = f"""
SELECT IDENT, NP, ND, NT, MOYEN, mode_route_7, {_ROUTE_5} AS mode_route_5
FROM (SELECT *, {_leg_mode_sql('MOYEN')} AS mode_route_7 FROM hts_legs_2018)
"""

SURVEY_2018_CLEAN_TRIPS_SQL = SQL_2018_STEPS + """
SELECT person_id, egt_household_id, egt_person_id, egt_trip_id, egt_household_person_id, trip_weight,
  departement_id, origin_departement_id, destination_departement_id, mode_5, mode_7, euclidean_distance,
  departure_time, arrival_time, mode_5 = 'car_passenger' AS is_passenger
FROM ctrips
"""

SURVEY_2018_CLEAN_PERSONS_SQL = SQL_2018_STEPS + "SELECT egt_household_person_id, person_id FROM cpersons"

SURVEY_2018_CLEAN_LEGS_SQL = SQL_2018_STEPS + """
SELECT person_id, egt_household_id, egt_person_id, egt_household_person_id, egt_trip_id, egt_route_id,
  mode_route_7, mode_route_5
FROM clegs5
"""

SURVEY_2018_FILTER_TRIPS_SQL = SQL_2018_STEPS + """
SELECT person_id, departement_id, trip_weight, mode_5, mode_7, origin_departement_id, destination_departement_id,
  euclidean_distance, egt_household_id, egt_person_id, egt_household_person_id, egt_trip_id
FROM ftrips
"""

SURVEY_2018_FILTER_PERSONS_SQL = SQL_2018_STEPS + "SELECT egt_household_person_id, person_id FROM fpersons"

SURVEY_2018_FILTER_LEGS_SQL = SQL_2018_STEPS + """
SELECT person_id, mode_route_5, mode_route_7, egt_household_id, egt_person_id, egt_household_person_id,
  egt_trip_id, egt_route_id
FROM flegs
"""

TRIP_SIGNATURES_SQL = SQL_2018_STEPS + "SELECT person_id, egt_trip_id, signature_5, signature_7 FROM sigs"

INTERMODAL_CLASSIFICATION_SQL = SQL_2018_STEPS + """
SELECT person_id, egt_trip_id, trip_weight, mode_5, mode_7, intermode_5, intermode_7 FROM classified
"""

WEIGHTED_TOTALS_BY_MODE_SQL = SQL_2018_STEPS + """,
blocks AS (
  SELECT 'mode_5' AS scheme, mode_5 AS mode, trip_weight FROM classified
  UNION ALL SELECT 'intermode_5', intermode_5, trip_weight FROM classified
  UNION ALL SELECT 'mode_7', mode_7, trip_weight FROM classified
  UNION ALL SELECT 'intermode_7', intermode_7, trip_weight FROM classified)
SELECT scheme, mode, coalesce(sum(trip_weight), 0.0) AS weight_sum, count(trip_weight) AS weight_count,
  count(*) AS trips
FROM blocks GROUP BY scheme, mode
"""

EXCLUSION_AUDIT_2018_SQL = SQL_2018_STEPS + """
SELECT 'missing_time' AS rule, count(*) FILTER (WHERE missing_time) AS dropped, count(*) AS total FROM pids
UNION ALL
SELECT 'out_of_area', (SELECT count(*) FROM bad), (SELECT count(*) FROM cpersons)
"""

OUT_OF_AREA_PERSONS_2018_SQL = SQL_2018_STEPS + "SELECT person_id, bad_trip_end, bad_residence FROM bad"

CONTRACT_CHECK_2018_SQL = SQL_2018_STEPS + """
SELECT 'trip_columns' AS "check", 0 AS violations
UNION ALL SELECT 'leg_columns', 0
UNION ALL SELECT 'distance_column', 0
UNION ALL SELECT 'distance_missing', (SELECT count(*) FROM ftrips WHERE euclidean_distance IS NULL OR isnan(euclidean_distance))
"""

LEGS_WITH_TRIPS_EXPORT_SQL = SQL_2018_STEPS + """
SELECT l.person_id, l.egt_household_id, l.egt_person_id, l.egt_household_person_id, l.egt_trip_id, l.egt_route_id,
  l.mode_route_5, l.mode_route_7, t.trip_weight, t.departement_id, t.mode_5, t.mode_7, t.origin_departement_id,
  t.destination_departement_id, t.euclidean_distance
FROM flegs l LEFT JOIN ftrips t ON l.person_id = t.person_id AND l.egt_household_id = t.egt_household_id
  AND l.egt_person_id = t.egt_person_id AND l.egt_household_person_id = t.egt_household_person_id
  AND l.egt_trip_id = t.egt_trip_id
"""

ZONE_REGION_CHECK_SQL = """
SELECT 'zone_region' AS "check", count(*) FILTER (WHERE REG IS DISTINCT FROM 11) AS violations
FROM iris_registry WHERE REG IN (11)
"""

ZONE_SELECTION_SQL = """
SELECT CODE_IRIS AS iris_id, DEPCOM AS commune_id, DEP AS departement_id, REG AS region_id
FROM iris_registry WHERE REG IN (11)
"""
