"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, width: float = 1.0, times: str | None = None) -> DataFrame:
    """``keys`` and ``median`` of the non-null ``value`` in each group; two middle values are averaged.

    Equal values are counted before they are shuffled.  Counts of buckets ``width`` wide tell in which one or
    two of them the middle lies, and only their values are put in order.  No task holds a group: it
    sorts a group's buckets, then the distinct values of two.  Keys may be null.  ``times`` names
    a column that says how often a row counts.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg((F.sum(times) if times else F.count("*")).alias("_n"))
    counts = counts.withColumn("_bucket", F.floor(F.col("_v") / width))
    buckets = counts.groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_in"))
    upto = Window.partitionBy(*keys).orderBy("_bucket")
    buckets = buckets.withColumns({"_before": F.sum("_in").over(upto) - F.col("_in"), "_all": F.sum("_in").over(Window.partitionBy(*keys))})
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")  # ranks of the middle values, from 1
    buckets = buckets.where((F.col("_before") < high) & (F.col("_before") + F.col("_in") >= low))
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"b.{k}")) for k in (*keys, "_bucket")]
    middle = counts.alias("c").join(buckets.alias("b"), same).select("c.*", "_before", "_all")
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_bucket").orderBy("_v"))
    at = lambda rank: F.max(F.when((F.col("_last") >= rank) & (F.col("_last") - F.col("_n") < rank), F.col("_v")))
    return middle.withColumn("_last", last).groupBy(*keys).agg(((at(low) + at(high)) / 2).alias("median"))
