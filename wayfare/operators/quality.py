"""Data-quality checks that return rows ``(check, violations[, rows_checked])``.

Checks are aggregates, so they run as one pass over the table on the
executors (an unused assertion column would be optimised away).  A strict
caller turns any positive count into an exception.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityCheckError(ValueError):
    """A strict check found violations."""


def missing(c: Column) -> Column:
    """NULL, or NaN for a floating-point column."""
    return c.isNull() | F.isnan(c)


def contract_violations(
    trips: DataFrame,
    legs: DataFrame,
    trip_columns: Sequence[str],
    leg_columns: Sequence[str],
    distance_columns: Sequence[str] = ("routed_distance", "euclidean_distance"),
) -> DataFrame:
    """Rows for the output contract of a trip and a leg table.

    ``trip_columns``/``leg_columns`` count absent required columns;
    ``distance_column`` is 1 when no distance column exists; ``distance_missing``
    counts trips whose distance (``routed_distance`` when present, else
    ``euclidean_distance``) is NULL or NaN.
    """
    spark = trips.sparkSession
    absent_trip = sum(1 for c in trip_columns if c not in trips.columns)
    absent_leg = sum(1 for c in leg_columns if c not in legs.columns)
    present = [c for c in distance_columns if c in trips.columns]
    fixed = spark.createDataFrame(
        [("trip_columns", absent_trip), ("leg_columns", absent_leg), ("distance_column", 0 if present else 1)],
        "check string, violations bigint",
    )
    if not present:
        return fixed.unionByName(spark.createDataFrame([("distance_missing", 0)], "check string, violations bigint"))
    dist = F.col(present[0])
    counted = trips.agg(
        F.lit("distance_missing").alias("check"), F.count_if(missing(dist)).cast("long").alias("violations")
    )
    return fixed.unionByName(counted)


def count_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """One row per named predicate: rows satisfying it and rows checked, in one pass."""
    row = df.agg(
        F.count(F.lit(1)).cast("long").alias("_n"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias(f"_c{i}") for i, cond in enumerate(checks.values())],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(f"_c{i}").alias("violations")) for i, name in enumerate(checks)
    ]))
    return row.select(stacked.alias("c"), "_n").select("c.check", "c.violations", F.col("_n").alias("rows_checked"))


def repeated_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows minus distinct rows of ``df``, as ``(check, violations, rows_checked)``.

    Counted as ``sum(n - 1)`` over groups of identical rows, so the distinct
    step and the counts come out of one aggregate.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.lit(name).alias("check"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_checked"),
    )


def unmatched_rows(df: DataFrame, other: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows of ``df`` with no row of ``other`` on equal ``keys`` (NULL keys never match)."""
    probe = other.select(*keys).distinct()
    flagged = df.select(*keys).join(probe.withColumn("_hit", F.lit(True)), list(keys), "left")
    return flagged.agg(
        F.lit(name).alias("check"),
        F.count_if(F.col("_hit").isNull()).cast("long").alias("violations"),
        F.count(F.lit(1)).cast("long").alias("rows_checked"),
    )


def raise_on_violations(report: DataFrame) -> None:
    """Raise naming every check with a positive count."""
    bad = [(r["check"], r["violations"]) for r in report.where(F.col("violations") > 0).collect()]
    if bad:
        raise QualityCheckError("; ".join(f"{c}: {n}" for c, n in bad))
