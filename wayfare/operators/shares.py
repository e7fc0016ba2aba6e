"""Weighted totals and shares of trips by label.

Shares are computed from a pre-aggregate grouped by every label column at once
(a few dozen rows whatever the data size, built with map-side partial
aggregation).  The blocks are then unpivoted from that small table, so the
trip rows are scanned and shuffled once for all classifications.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def weight_sum(weight: str = "trip_weight") -> Column:
    """Sum of non-NULL weights; 0.0 when every weight is NULL."""
    return F.coalesce(F.sum(weight), F.lit(0.0)).cast("double")


def percentage_within(value: str, partition: Sequence[str]) -> Column:
    """``100 * value / total of the partition``, unrounded; NULL when the total is 0."""
    total = F.sum(value).over(Window.partitionBy(*partition)) if partition else F.sum(value).over(Window.partitionBy())
    return F.when(total == 0, F.lit(None).cast("double")).otherwise(F.lit(100.0) * F.col(value) / total)


def weighted_share(
    df: DataFrame,
    label: str,
    by: Sequence[str] = (),
    weight: str = "trip_weight",
    label_name: str = "mode",
) -> DataFrame:
    """Per ``by`` group and ``label`` value: ``nb_trips_W`` and its ``percentage`` of the group."""
    agg = df.groupBy(*by, F.col(label).alias(label_name)).agg(weight_sum(weight).alias("nb_trips_W"))
    return agg.withColumn("percentage", percentage_within("nb_trips_W", list(by)))


def label_totals(
    df: DataFrame,
    blocks: Sequence[tuple[str, str]],
    weight: str = "trip_weight",
    block_name: str = "modal_share_id",
) -> DataFrame:
    """Weight sum, weight count and row count per (block, label) for several label columns.

    ``blocks`` lists ``(block id, label column)`` pairs.  One aggregate over the
    rows groups by all label columns; the blocks are unpivoted from it.
    """
    cols = list(dict.fromkeys(c for _, c in blocks))
    pre = df.groupBy(*cols).agg(
        F.sum(weight).alias("_w"),
        F.count(weight).alias("_wc"),
        F.count(F.lit(1)).alias("_n"),
    )
    unpivot = F.explode(
        F.array(*[F.struct(F.lit(b).alias("block"), F.col(c).alias("label")) for b, c in blocks])
    )
    long = pre.select(unpivot.alias("_b"), "_w", "_wc", "_n")
    return long.groupBy(F.col("_b.block").alias(block_name), F.col("_b.label").alias("mode")).agg(
        F.coalesce(F.sum("_w"), F.lit(0.0)).cast("double").alias("weight_sum"),
        F.sum("_wc").cast("long").alias("weight_count"),
        F.sum("_n").cast("long").alias("trips"),
    )


def block_order(block: str, blocks: Sequence[str]) -> Column:
    """Position of a block id in ``blocks``, for ordering a stacked report."""
    expr = None
    for i, b in enumerate(blocks):
        expr = F.when(F.col(block) == b, F.lit(i)) if expr is None else expr.when(F.col(block) == b, F.lit(i))
    return expr.otherwise(F.lit(len(blocks)))


def stack_shares(
    df: DataFrame,
    blocks: Sequence[tuple[str, str]],
    weight: str = "trip_weight",
) -> DataFrame:
    """Stacked share report ``modal_share_id, mode, nb_trips_W, percentage``.

    Each block sums to 100; rows are ordered by block (as listed), then by label.
    """
    totals = label_totals(df, blocks, weight)
    return shares_from_totals(totals, [b for b, _ in blocks])


def shares_from_totals(totals: DataFrame, block_ids: Sequence[str]) -> DataFrame:
    report = totals.select(
        "modal_share_id",
        "mode",
        F.col("weight_sum").alias("nb_trips_W"),
        percentage_within("weight_sum", ["modal_share_id"]).alias("percentage"),
    )
    return report.orderBy(block_order("modal_share_id", block_ids), F.col("mode").asc_nulls_first())
