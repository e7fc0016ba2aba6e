"""Column-to-column functions used by the survey jobs.

Every function returns a built-in Spark ``Column`` expression, so it stays inside
whole-stage code generation and is evaluated on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfare.functions import codes


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(*cols: str | Column, sep: str = "_") -> Column:
    """``<a>_<b>`` of the parts as decimal text; NULL when any part is NULL.

    ``concat_ws`` is avoided on purpose: it skips NULL parts, so two different
    keys with a missing part would collide.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def code_prefix(c: str | Column, n: int = 2) -> Column:
    """First ``n`` characters: a commune code ``75113`` gives its department ``75``."""
    return F.substring(_col(c), 1, n)


def zone_code(c: str | Column) -> Column:
    """Text up to, not including, the first '.': ``75.0`` gives ``75``; ``#VALUE!`` stays."""
    return F.substring_index(_col(c).cast("string"), ".", 1)


def first_token(c: str | Column, sep: str = ",") -> Column:
    """Text before the first ``sep``; strips free text such as ``B616,SKATEBOARD``."""
    return F.substring_index(_col(c), sep, 1)


def recode(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Exact-match lookup; unknown and missing codes get ``default``.

    Codes sharing a label become one ``IN`` list, which Spark evaluates as a
    hash-set lookup, so a long table costs one probe per label.
    """
    by_label: dict = {}
    for code, label in mapping.items():
        by_label.setdefault(label, []).append(code)
    col = _col(c)
    expr = None
    for label, keys in by_label.items():
        cond = col.isin(keys)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def coarsen_labels(c: str | Column, merges: Mapping[str, str]) -> Column:
    """Derive a coarse scheme from a fine one: merged labels change, the rest stay."""
    return _merge(_col(c), merges)


def _merge(col: Column, merges: Mapping[str, str]) -> Column:
    expr = None
    for src, dst in merges.items():
        expr = F.when(col == src, F.lit(dst)) if expr is None else expr.when(col == src, F.lit(dst))
    return expr.otherwise(col)


def trip_mode_5_2018(c: str | Column = "MODP_H7") -> Column:
    return recode(c, codes.TRIP_MODE_5_2018, codes.TRIP_MODE_5_DEFAULT)


def trip_mode_7_2018(c: str | Column = "MODP_H7") -> Column:
    return recode(c, codes.TRIP_MODE_7_2018, codes.TRIP_MODE_7_DEFAULT)


def leg_code(c: str | Column = "MOYEN") -> Column:
    """The means-of-transport code of a leg: text before the first ',', untrimmed."""
    return first_token(c, ",")


def leg_mode_7_2018(c: str | Column = "MOYEN") -> Column:
    return recode(leg_code(c), codes.LEG_MODE_7_2018, codes.LEG_MODE_7_DEFAULT)


def leg_mode_5_2018(c: str | Column = "MOYEN") -> Column:
    return coarsen_labels(leg_mode_7_2018(c), codes.LEG_MODE_5_MERGES)


def trip_mode_2010(c: str | Column = "MODP_H7") -> Column:
    return recode(c, codes.TRIP_MODE_2010, codes.TRIP_MODE_2010_DEFAULT)


def purpose_2010(c: str | Column) -> Column:
    return recode(c, codes.PURPOSE_2010, codes.PURPOSE_DEFAULT)


def sex_2010(c: str | Column = "SEXE") -> Column:
    return recode(c, codes.SEX_2010, None)


def distance_metres(km: str | Column) -> Column:
    return _col(km) * F.lit(1000.0)


def clock_seconds(minutes: str | Column, hours: str | Column | None = None) -> Column:
    """Seconds after midnight of the diary day, without wrapping at 24 h.

    With ``hours`` given the time is ``hours * 3600 + minutes * 60``; otherwise
    ``minutes * 60``.  A missing part gives NULL.
    """
    seconds = _col(minutes).cast("double") * F.lit(60.0)
    if hours is not None:
        seconds = _col(hours).cast("double") * F.lit(3600.0) + seconds
    return seconds


def mask_labels(c: str | Column, keep: Iterable[str] = codes.SEQUENCE_LABELS) -> Column:
    """Keep the labels in ``keep`` and blank every other one (NULL included)."""
    col = _col(c)
    return F.when(col.isin(list(keep)), col).otherwise(F.lit(""))


def classify_sequence(signature: str | Column, fallback: str | Column) -> Column:
    """Intermodal label of a trip from its car/transit leg signature.

    A signature holding ``ptcar`` gives ``pt_car``; otherwise one holding ``carpt``
    gives ``car_pt``; otherwise (no legs, NULL signature) the trip keeps ``fallback``.
    """
    sig = _col(signature)
    return (
        F.when(sig.contains("ptcar"), F.lit("pt_car"))
        .when(sig.contains("carpt"), F.lit("car_pt"))
        .otherwise(_col(fallback))
    )


def is_outside(c: str | Column, area: list[str]) -> Column:
    """True when a code is NULL or not in ``area`` (exact text comparison).

    Plain ``NOT IN`` would yield NULL for a NULL code and keep the row.
    """
    return ~F.coalesce(_col(c).isin(area), F.lit(False))


def never_null(cond: Column) -> Column:
    """A predicate where a missing input counts as not satisfied."""
    return F.coalesce(cond, F.lit(False))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
