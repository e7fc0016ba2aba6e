"""Per-person trip chains: clock-time repair, chain flags, durations, purposes.

A chain is a person's trips in ascending order of a numeric ``order`` column
(dense trip ids).  The scans along a chain (running crossing count, latest
earlier arrival, previous and next trip) are split so that no person's chain
has to sit in one task: trips are cut into chunks of ``chunk_rows``
consecutive order values, each (person, chunk) is scanned by a window, and
what a chunk needs from the chunks before or after it (crossings so far,
latest arrival so far, neighbouring trips) comes from a window over the
small per-(person, chunk) summary table, joined back.  A person with
millions of trips is thereby spread over many tasks; a person with a few
trips touches one chunk (two at a chunk boundary).

The repair rules are this library's own definition of "fix the trip times":

1. Along departure, arrival, next departure, next arrival, ... a value more
   than 12 hours below the previous (already shifted) value marks a midnight
   crossing: 24 hours are added to it and to every later value.  Because the
   shift applies to both sides of every later comparison, the crossings can be
   found on the raw values, and the shift of a value is 24 h times the running
   count of crossings up to it.
2. A trip whose arrival is still before its departure has the two swapped.
3. With ``m`` the latest arrival of the person's earlier trips, a trip that
   departs before ``m`` is dropped when it also arrives by ``m``; otherwise its
   departure becomes ``m``.

A person with any missing clock time keeps every trip unchanged, so a later
rule can drop the whole person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HALF_DAY = 43200.0
DAY = 86400.0
CHUNK_ROWS = 100_000

_C = "_chunk"


def _crossing(prev: Column, cur: Column) -> Column:
    return F.coalesce((prev - cur > F.lit(HALF_DAY)).cast("int"), F.lit(0))


def _with_chunk(trips: DataFrame, order: str, chunk_rows: int) -> DataFrame:
    return trips if _C in trips.columns else trips.withColumn(_C, F.floor(F.col(order) / F.lit(chunk_rows)).cast("long"))


def repaired_chains(trips: DataFrame, order: str = "trip_id", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``repair_trip_times``, then ``chain_flags_and_purposes``.

    Both scan the same chunks.  As they share the chunk's column, trips are shuffled and sorted once.
    """
    repaired = repair_trip_times(_with_chunk(trips, order, chunk_rows), order=order)
    return chain_flags_and_purposes(repaired, order=order).drop(_C)


def _carry(summary: DataFrame, person: str) -> tuple[Window, Window, Window]:
    by_chunk = Window.partitionBy(person).orderBy(_C)
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(person)
    return by_chunk, before, whole


def repair_trip_times(
    trips: DataFrame,
    person: str = "person_id",
    order: str = "trip_id",
    departure: str = "departure_time",
    arrival: str = "arrival_time",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Repaired ``departure``/``arrival``; trips swallowed by an earlier trip are removed."""
    dep, arr = F.col(departure), F.col(arrival)
    w = Window.partitionBy(person, _C).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)

    # scan inside each (person, chunk), as if the chunk started the chain
    local = _with_chunk(trips, order, chunk_rows).withColumns({
        "_null": (dep.isNull() | arr.isNull()).cast("int"),
        "_s_arr": _crossing(dep, arr),
        "_s_dep": _crossing(F.lag(arr).over(w), dep),
    }).withColumn("_k", F.sum(F.col("_s_dep") + F.col("_s_arr")).over(running))
    local = local.withColumn(
        "_a2_local",
        F.greatest(dep + F.lit(DAY) * (F.col("_k") - F.col("_s_arr")), arr + F.lit(DAY) * F.col("_k")),
    ).withColumn("_m_local", F.max("_a2_local").over(earlier))

    # what each chunk carries in from the person's earlier chunks
    summary = local.groupBy(person, _C).agg(
        F.min_by(dep, F.col(order)).alias("_first_dep"),
        F.max_by(arr, F.col(order)).alias("_last_arr"),
        F.sum(F.col("_s_dep") + F.col("_s_arr")).alias("_steps"),
        F.max("_a2_local").alias("_a2_max"),
        F.max("_null").alias("_null_any"),
    )
    by_chunk, before, whole = _carry(summary, person)
    summary = summary.withColumn("_b", _crossing(F.lag("_last_arr").over(by_chunk), F.col("_first_dep")))
    summary = summary.withColumns({
        "_k_carry": F.coalesce(F.sum(F.col("_steps") + F.col("_b")).over(before), F.lit(0)) + F.col("_b"),
        "_incomplete": F.max("_null_any").over(whole),
    }).withColumn("_a2_top", F.col("_a2_max") + F.lit(DAY) * F.col("_k_carry"))
    summary = summary.withColumn("_m_carry", F.max("_a2_top").over(before)).select(
        person, _C, "_k_carry", "_m_carry", "_incomplete"
    )

    joined = local.join(summary, [person, _C])
    k = F.col("_k_carry") + F.col("_k")
    d1 = dep + F.lit(DAY) * (k - F.col("_s_arr"))
    a1 = arr + F.lit(DAY) * k
    shifted = joined.withColumns({
        "_d2": F.when(a1 < d1, a1).otherwise(d1),
        "_a2": F.when(a1 < d1, d1).otherwise(a1),
        "_m": F.greatest(F.col("_m_carry"), F.col("_m_local") + F.lit(DAY) * F.col("_k_carry")),
    })
    overlaps = F.col("_m").isNotNull() & (F.col("_d2") < F.col("_m"))
    complete = F.col("_incomplete") == 0
    kept = shifted.where(~complete | ~(overlaps & (F.col("_a2") <= F.col("_m"))))
    return kept.withColumns({
        departure: F.when(~complete, dep).when(overlaps, F.col("_m")).otherwise(F.col("_d2")),
        arrival: F.when(~complete, arr).otherwise(F.col("_a2")),
    }).drop(
        *([] if _C in trips.columns else [_C]), "_null", "_s_arr", "_s_dep", "_k", "_a2_local", "_m_local", "_k_carry", "_m_carry", "_incomplete",
        "_d2", "_a2", "_m",
    )


def chain_flags_and_purposes(
    trips: DataFrame,
    person: str = "person_id",
    order: str = "trip_id",
    departure: str = "departure_time",
    arrival: str = "arrival_time",
    preceding: str = "preceding_purpose",
    following: str = "following_purpose",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """First/last flags, trip and activity durations, and the purpose chain, along each chain.

    ``activity_duration`` is the next trip's departure minus this arrival (NULL
    on the last trip).  Each trip's ``preceding`` purpose becomes the previous
    trip's ``following`` purpose; the first trip keeps its own.
    """
    w = Window.partitionBy(person, _C).orderBy(order)
    chunked = _with_chunk(trips, order, chunk_rows)
    summary = chunked.groupBy(person, _C).agg(
        F.min(order).alias("_lo"),
        F.max(order).alias("_hi"),
        F.min_by(F.col(departure), F.col(order)).alias("_first_dep"),
        F.max_by(F.col(following), F.col(order)).alias("_last_following"),
    )
    by_chunk, _, whole = _carry(summary, person)
    summary = summary.select(
        person, _C,
        F.min("_lo").over(whole).alias("_first_order"),
        F.max("_hi").over(whole).alias("_last_order"),
        F.lead("_first_dep").over(by_chunk).alias("_next_dep"),
        F.lag("_last_following").over(by_chunk).alias("_prev_following"),
    )
    joined = chunked.join(summary, [person, _C])
    in_chunk_first = F.row_number().over(w) == 1
    next_dep = F.when(F.lead(order).over(w).isNotNull(), F.lead(departure).over(w)).otherwise(F.col("_next_dep"))
    prev_following = F.when(in_chunk_first, F.col("_prev_following")).otherwise(F.lag(following).over(w))
    is_first = F.col(order) == F.col("_first_order")
    out = joined.withColumns({
        "is_first_trip": is_first,
        "is_last_trip": F.col(order) == F.col("_last_order"),
        "trip_duration": F.col(arrival) - F.col(departure),
        "activity_duration": next_dep - F.col(arrival),
        preceding: F.when(is_first, F.col(preceding)).otherwise(prev_following),
    })
    return out.drop(*([] if _C in trips.columns else [_C]), "_first_order", "_last_order", "_next_dep", "_prev_following")


def trip_numbers(
    trips: DataFrame, person: str = "person_id", order: str = "trip_id", number: str = "trip_number",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """``number``: each trip's position along its chain, from 1."""
    chunked = _with_chunk(trips, order, chunk_rows)
    counts = chunked.groupBy(person, _C).agg(F.count(F.lit(1)).alias("_trips"))
    _, before, _ = _carry(counts, person)
    earlier = counts.select(person, _C, F.coalesce(F.sum("_trips").over(before), F.lit(0)).alias("_earlier"))
    here = F.row_number().over(Window.partitionBy(person, _C).orderBy(order))
    return chunked.join(earlier, [person, _C]).withColumn(number, (here + F.col("_earlier")).cast("int")).drop(_C, "_earlier")


def chain_flags(trips: DataFrame, **kwargs) -> DataFrame:
    """First/last flags, trip duration and activity duration (to the next departure)."""
    return chain_flags_and_purposes(trips, **kwargs)


def repair_purpose_chain(trips: DataFrame, **kwargs) -> DataFrame:
    """Each trip's preceding purpose becomes the previous trip's following purpose."""
    return chain_flags_and_purposes(trips, **kwargs)
