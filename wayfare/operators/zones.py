"""Zone registry operators: study-area selection and its checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions import codes


def standardize_zones(registry: DataFrame) -> DataFrame:
    """Rename registry codes to ``iris_id, commune_id, departement_id`` (text) and ``region_id`` (int)."""
    return registry.select(
        F.col("CODE_IRIS").cast("string").alias("iris_id"),
        F.col("DEPCOM").cast("string").alias("commune_id"),
        F.col("DEP").cast("string").alias("departement_id"),
        F.col("REG").cast("int").alias("region_id"),
    )


def select_zones(
    zones: DataFrame,
    regions: Sequence[int] | None = (codes.SURVEY_REGION,),
    departments: Sequence[str] | None = (),
) -> DataFrame:
    """Keep zones in ``regions`` and in ``departments``; an empty list applies no filter.

    Regions are compared as integers and departments as text, so ``'01'`` and
    ``'2A'`` keep their form.  Both filters push down to the Parquet scan.
    """
    out = zones
    regions = [int(r) for r in (regions or [])]
    departments = [str(d) for d in (departments or [])]
    if regions:
        out = out.where(F.col("region_id").isin(regions))
    if departments:
        out = out.where(F.col("departement_id").isin(departments))
    return out


def study_area(zones: DataFrame, region: int | None = codes.SURVEY_REGION) -> list[str]:
    """The sorted department codes of the selected zones, checked in one pass.

    Raises when a selected zone lies outside ``region`` (the survey covers one
    region only).  The department list is bounded by the registry, a fixed-size
    dimension, and is returned as literals so the area test compiles to a hash
    set lookup instead of a join.
    """
    outside = F.lit(0) if region is None else F.count_if(~F.col("region_id").eqNullSafe(region))
    row = zones.agg(
        outside.alias("outside"),
        F.sort_array(F.collect_set("departement_id")).alias("departments"),
    ).first()
    if row["outside"]:
        raise ValueError(f"{row['outside']} selected zones lie outside region {region}")
    return list(row["departments"])


def check_region(zones: DataFrame, region: int = codes.SURVEY_REGION) -> DataFrame:
    """One row ``(check, violations)``: selected zones whose region is not ``region``."""
    return zones.agg(
        F.lit("zone_region").alias("check"),
        F.count_if(~F.col("region_id").eqNullSafe(region)).cast("long").alias("violations"),
    )
