"""Near-copies of documents by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.components import connected_components
from wayfare.llm.scratch import keep
from wayfare.llm.set_join import Rule, describe, first_places, linked, meetings, prefix_lists


def light_size(counters: np.ndarray, rule: Rule) -> int:
    """The largest set for which listing pairs of elements costs no more than scanning lists.

    A set with a start of ``p`` elements is listed under ``p * (p + 1) / 2`` pairs, or
    scans ``p`` lists.  Starts hold the rarest runs, so the tenth of all occurrences
    with the lowest counts tells how many other sets a list holds.
    """
    counts = np.sort(counters[counters > 0])
    rare = counts[np.cumsum(counts) <= counts.sum() / 10]
    others = max(0.0, float(np.average(rare, weights=rare)) - max(1.0, counters.mean())) if len(rare) else 0.0
    sizes = np.arange(1, 1000)
    start = sizes - rule.least_shared(sizes) + 1
    return int(sizes[start * (start + 1) / 2 <= start * (1 + others)].max(initial=0))


def spanning_links(links: np.ndarray) -> tuple[list[int], list[int]]:
    """As few links as keep together what the matrix links."""
    left, right, free = [], [], np.ones(len(links), np.bool_)
    for root in range(len(links)):
        reached = [root] if free[root] else []
        free[root] = False
        while reached:
            more = np.flatnonzero(links[reached.pop()] & free)
            free[more] = False
            reached.extend(more.tolist())
            left.extend([root] * len(more))
            right.extend(more.tolist())
    return left, right


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents link when their sets of distinct runs of ``words`` lower-cased words share
    at least ``percent`` per cent of their union.  A document with fewer words has
    one run of all its words.  ``component_id`` is the smallest ``doc_id`` that
    links reach, the document's own if there are none.

    Small sets are listed under pairs of their rarest runs, large sets scan
    the lists of single runs; ``light_size`` sets the boundary by cost.  The
    result has every link, whatever the sizes of groups.

    Null and empty texts and texts without words have size 0 and link with
    nothing.  Rows without a ``doc_id`` are returned with a null component.  Repeated rows are
    returned as often as they come.  Other columns are ignored.
    """
    rule = Rule(words, percent, meet=2, sketch_bits=22)
    parts, counters = describe(docs, rule)
    places = keep(first_places(parts), "places")
    met = meetings(prefix_lists(docs, rule, counters, light_size(counters, rule)), rule)
    links = linked(docs, places, met, rule, spanning_links)
    joined = connected_components(links).select(F.col("node").alias("set_id"), "component")
    named = places.join(joined, "set_id", "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = keep(named.join(smallest, "component").select("set_id", "component_id"), "named")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    return parts.join(named, "set_id", "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), component)


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that have a near-copy of smaller ``doc_id`` in their group.

    Rows without a ``doc_id`` stay.  Of repeated rows, all or none stay.
    """
    found = near_copies(docs, words, percent)
    repeats = found.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def ngram_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
