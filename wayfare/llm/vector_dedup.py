"""Near-duplicate vectors by exact comparison within each label."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.components import connected_components
from wayfare.llm.ngram_join import spanning_links
from wayfare.llm.scratch import keep

#: Vectors in a block of a label, on average; each block is compared with all others of the label.
BLOCK = 2048


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Unit vectors in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # very small or large numbers keep their direction
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """One row per id with a label and a finite vector that is not zero."""
    x = F.col("embedding").cast("array<float>")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), x.alias("vector"), F.size(x).alias("size"))
    x = F.col("vector")
    finite = F.forall(x, lambda v: F.coalesce((F.abs(v) < float("inf")) & ~F.isnan(v), F.lit(False)))
    rows = rows.where(finite & F.exists(x, lambda v: v != 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "size", "vector")).alias("row")).select("vec_id", "row.*")


def compare_labels(rows: DataFrame, cosine: float) -> DataFrame:
    """``(a, b, n)``: ``a`` has ``n`` links, each counted as often as ``copies`` says, or, with a null ``n``, is connected with ``b``.

    All vectors of a label are compared, in pairs of blocks of bounded size.  Only counts and as few
    links as keep together what is linked leave a task.
    """
    blocks = F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    sizes = rows.groupBy("label", "size").agg(blocks)  # one row for each label
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("own")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = rows.join(sizes, ["label", "size"]).select("label", "size", own, other, "vec_id", "copies", "vector")
    key = ["label", "size", "i", "j"]
    dealt = dealt.select("label", "size", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "vec_id", "copies", "vector")

    def compared(key: tuple, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        own, ids, copies, x = (np.concatenate(c) for c in zip(*held))
        links = x @ x.T >= cosine
        np.fill_diagonal(links, False)
        if key[2] != key[3]:  # pairs within a block are compared where the block meets itself
            links &= own[:, None] != own[None, :]
        some = np.flatnonzero(links.any(axis=1))
        if len(some):
            links, ids = links[np.ix_(some, some)], ids[some]
            left, right = spanning_links(links)
            nothing = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(ids), nothing, pa.array(links @ copies[some])], names=["a", "b", "n"])
            yield pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right]), pa.nulls(len(left), pa.int64())], names=["a", "b", "n"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(i).to_numpy() for i in range(4)], axis=1).astype(np.int64)
            own, ids, copies = (batch.column(i).to_numpy() for i in range(4, 7))
            cuts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1), [True])))
            for low, high in zip(cuts[:-1], cuts[1:]):
                now = tuple(keys[low].tolist())
                if now != key and held:
                    yield from compared(key, held)
                    held = []
                key = now
                held.append((own[low:high], ids[low:high], copies[low:high], _matrix(batch.column(7)[low:high], now[1])))
        if held:
            yield from compared(key, held)

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(task, "a long, b long, n long")


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors link when their labels are equal and their cosine, in double precision, is at least
    ``cosine``.  Every link is found; the work grows with the square of the distinct vectors of a label.
    ``component_id`` is the smallest id that links reach; one vector of each group is kept.

    Vectors that are null, empty, zero or hold null or non-finite numbers, null labels and vectors of other
    lengths link with nothing.  Rows without an id get null in the last two columns.  Repeated ids
    count as one vector; each of their rows is returned.
    """
    named = keep(_usable(vectors).withColumn("same", F.struct("label", F.xxhash64("vector"), F.xxhash64(F.reverse("vector")))), "vectors")
    # Equal vectors are one from here on, so a large group of copies costs no more than a single vector.
    first = F.min_by(F.struct("label", "size", "vector"), "vec_id").alias("row")
    rows = named.groupBy("same").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), first)
    rows = keep(rows.select("same", "vec_id", "copies", "row.*"), "distinct-vectors")
    found = keep(compare_labels(rows, cosine), "compared")
    groups = connected_components(found.where("n is null"))
    counts = found.where("n is not null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    counts = counts.join(groups, F.col("vec_id") == F.col("node")).select("vec_id", "n_links", "component")
    links = F.coalesce("n_links", F.lit(0).cast("long")) + F.col("copies") - 1
    found = keep(rows.join(counts, "vec_id", "left").select("same", links.alias("n_links"), F.coalesce("component", "vec_id").alias("component")), "links")
    found = named.select("vec_id", "same").join(found, "same").select("vec_id", "n_links", "component")
    component = F.coalesce("component", "vec_id")
    every = vectors.select(F.col("vec_id").cast("long")).join(found, "vec_id", "left")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings within each label."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
