"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.scratch import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``links`` (columns ``a``, ``b``).

    The component is the smallest node reachable.  Each round points every
    node's larger neighbours, then its smaller ones, at its smallest neighbour,
    until every component is a star; the number of rounds grows with the logarithm
    of a component's size.  Minima are combined before each shuffle, and every
    round is written, so a lost executor repeats one round at most.  Rows with
    a null end are ignored.
    """
    edges, before = keep(_larger_first(links), "links"), None
    while (now := _content(edges)) != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        linked, least = _to_smallest(both)
        linked, least = _to_smallest(_larger_first(linked.where("a > via")))
        edges, before = keep(_larger_first(linked.select("a", "b").unionByName(least)), "links"), now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _content(edges: DataFrame) -> tuple:
    """Count and checksum of the links, to tell whether a round changed them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _larger_first(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of each node's neighbours, and of the node itself, to the smallest among them all."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"), F.col("a").alias("via"))
    return linked, least.select("a", F.col("least").alias("b"))
