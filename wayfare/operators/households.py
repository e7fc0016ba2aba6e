"""Household-level aggregates: consumption units and equivalised income classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions import codes

# Modified equivalence scale (Hagenaars, de Vos and Zaidi, 1994).
HEAD_UNITS = 1.0
ADULT_UNITS = 0.5
CHILD_UNITS = 0.3
ADULT_AGE = 14


def consumption_units(persons: DataFrame, household: str = "household_id", age: str = "age") -> DataFrame:
    """Consumption units per household from its member rows.

    The oldest member (highest non-NULL age) counts 1, every other member 0.5
    from age 14 or with no age, and 0.3 below 14.  The sum is expressed with
    counts and the maximum age, so it is a map-side combinable aggregate: a
    very large household is pre-aggregated in every task.
    """
    a = F.col(age)
    agg = persons.groupBy(household).agg(
        F.count_if(a.isNull() | (a >= ADULT_AGE)).alias("_adults"),
        F.count_if(a < ADULT_AGE).alias("_children"),
        F.max(a).alias("_oldest"),
    )
    head_would_count = F.when(F.col("_oldest") < ADULT_AGE, F.lit(CHILD_UNITS)).otherwise(F.lit(ADULT_UNITS))
    units = (
        F.lit(HEAD_UNITS)
        + F.lit(ADULT_UNITS) * F.col("_adults")
        + F.lit(CHILD_UNITS) * F.col("_children")
        - head_would_count
    )
    return agg.select(household, units.cast("double").alias("consumption_units"))


def income_class(value: Column, bounds: Sequence[float] = codes.INCOME_CLASS_BOUNDS) -> Column:
    """Right-closed class of ``value``: the number of ``bounds`` strictly below it; NULL stays NULL."""
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(
        F.size(F.filter(arr, lambda b: b < value)).cast("int")
    )


def equivalised_income_class(
    households: DataFrame,
    income: str = "household_income",
    units: str = "consumption_units",
    name: str = "income_class_eq",
) -> DataFrame:
    """Add ``name``: the class of income per consumption unit (NULL when either is NULL or units are 0)."""
    per_unit = F.try_divide(F.col(income), F.col(units))
    return households.withColumn(name, income_class(per_unit))
