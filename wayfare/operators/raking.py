"""Iterative proportional fitting of weights to known totals of several groupings."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rake(
    kept: DataFrame, everyone: DataFrame, groupings: Sequence[str], weight: str, tolerance: float = 1e-9, rounds: int = 100
) -> tuple[DataFrame, DataFrame]:
    """Scale the weights of ``kept`` until they sum to those of ``everyone`` in each group of each grouping.

    Returns ``kept`` with ``adjusted_weight``, and a report with one row per group: ``grouping``, ``group``, its
    ``target``, the ``total`` reached, ``represented`` (some kept weight is above 0) and ``met``.

    All rows of one combination of groups get the same factor, so the fit runs on the sums of the combinations, as
    few as the groupings have groups.  A round scales the groupings in order.  Rounds end when all represented
    groups are within ``tolerance`` of their target, relatively, or after ``rounds`` of them.  Null is a group of its own.
    Null and zero weights add nothing and stay.
    """
    def sums(df: DataFrame) -> dict[tuple, float]:
        return {tuple(r)[:-1]: r["w"] or 0.0 for r in df.groupBy(*groupings).agg(F.sum(weight).alias("w")).collect()}

    start, wanted = sums(kept), sums(everyone)
    cells = dict(start)

    def totals(of: dict[tuple, float], i: int) -> dict:
        out = defaultdict(float)
        for cell, w in of.items():
            out[cell[i]] += w
        return out

    targets = [totals(wanted, i) for i in range(len(groupings))]

    def met(i: int, group, total: float) -> bool:
        return abs(total - targets[i][group]) <= tolerance * abs(targets[i][group])

    for _ in range(rounds):
        for i, target in enumerate(targets):
            now = totals(cells, i)
            cells = {cell: w * target[cell[i]] / now[cell[i]] if now[cell[i]] else w for cell, w in cells.items()}
        if all(met(i, g, w) for i in range(len(groupings)) for g, w in totals(cells, i).items() if w > 0):
            break

    spark = kept.sparkSession
    types = [f"{g} {kept.schema[g].dataType.simpleString()}" for g in groupings]
    factors = spark.createDataFrame([(*cell, w / start[cell] if start[cell] else 1.0) for cell, w in cells.items()], ", ".join([*types, "_factor double"]))
    same = [F.col(f"k.{g}").eqNullSafe(F.col(f"f.{g}")) for g in groupings]
    adjusted = kept.alias("k").join(F.broadcast(factors.alias("f")), same).select("k.*", (F.col(weight) * F.col("_factor")).alias("adjusted_weight"))
    report = []
    for i, name in enumerate(groupings):
        now = totals(cells, i)
        for group, target in targets[i].items():
            total = now.get(group, 0.0)
            report.append((name, None if group is None else str(group), float(target), float(total), total > 0, met(i, group, total)))
    return adjusted, spark.createDataFrame(report, "grouping string, group string, target double, total double, represented boolean, met boolean")
