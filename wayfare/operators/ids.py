"""Dense surrogate ids in key order, without a single-partition global numbering.

A global ``row_number()`` moves every row into one task.  Instead the rows
are sorted with Spark's range-partitioned sort on the *whole* ordering key
(range bounds are sampled over all key columns, so a leading value that holds
a large share of the rows is still split by the later columns).  Within
each sorted partition ``monotonically_increasing_id`` gives the row's
position; the per-partition row counts (one small row per partition,
broadcast) turn positions into consecutive ids.

The sorted rows are checkpointed, so the counts and the ids come from one
materialised order: range bounds are sampled, and a second sort may cut the
ranges elsewhere.  A local session without a checkpoint folder gets a temporary
one; on a cluster the job stops with a message.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MID = "_row_mid"
_PART = "_row_part"
_OFFSET = "_row_offset"
_POSITION_BITS = 33


def _require_checkpoint_folder(df: DataFrame) -> None:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return
    folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if not folder and not sc.master.startswith("local"):
        raise ValueError("dense ids need a shared checkpoint folder: set spark.checkpoint.dir")
    sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="wayfare-checkpoints-"))


#: Most numbers that ``rows_with_ids`` broadcasts.  They stand for 134 million ids and take about 60 MB.
MOST_WORDS = 1 << 21


def rows_with_ids(df: DataFrame, ids: DataFrame, name: str, without: bool = False) -> DataFrame:
    """The rows of ``df`` whose dense id ``name`` is among ``ids``, or, ``without``, those whose id is not.

    The result is that of a left semi or left anti join.  Dense ids are packed, 64 of them as the bits of one
    number, and the packed ids are broadcast, so the rows of ``df`` are not shuffled.  Beyond ``MOST_WORDS`` it is a plain join.
    """
    top = ids.agg(F.max(name)).first()[0]
    if (top or 0) >> 6 >= MOST_WORDS:
        return df.join(ids.select(name), name, "left_anti" if without else "left_semi")
    place = lambda c: F.col(c).bitwiseAND(F.lit(63)).cast("int")
    packed = ids.select(F.shiftright(name, 6).alias("_word"), place(name).alias("_place")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _place)")).alias("_bits")
    )
    joined = df.join(F.broadcast(packed), F.shiftright(name, 6) == F.col("_word"), "left" if without else "inner")
    held = F.coalesce(F.getbit("_bits", place(name)), F.lit(0))
    return joined.where(held == (0 if without else 1)).select(*df.columns)


def dense_ids(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    start: int = 0,
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name`` numbering rows ``start, start + 1, ...`` in ascending ``order_by``.

    NULLs sort first.  Rows equal on ``order_by`` are ordered by ``tie_breakers``
    (default: every other column), so exact repeats take consecutive numbers and
    the numbering is reproducible.
    """
    ties = list(tie_breakers) if tie_breakers is not None else [c for c in df.columns if c not in order_by]
    order = [F.col(c).asc_nulls_first() for c in list(order_by) + ties]
    _require_checkpoint_folder(df)
    ranked = df.orderBy(*order).withColumn(_MID, F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col(_MID), _POSITION_BITS)
    position = F.col(_MID).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = ranked.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias(_OFFSET),
    )
    # one row per sorted partition: bounded by the shuffle partition count
    numbered = ranked.join(F.broadcast(offsets), part == F.col(_PART))
    return numbered.withColumn(name, (F.lit(start) + F.col(_OFFSET) + position).cast("long")).drop(
        _MID, _PART, _OFFSET
    )
