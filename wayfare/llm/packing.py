"""Best-fit packing of documents into training sequences that mix their contents.

No sequence holds two documents of one source or of one group of copies.  Documents are
dealt into shards at random and each shard is packed on its own, so a large source
is spread over all tasks and memory stays bounded.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.ngram_join import near_copies
from wayfare.llm.scratch import keep
from wayfare.llm.token_counts import tokens_for_text

#: Expected number of documents in a shard.
SHARD = 4096

_PACKED = "doc_id long, start long, length int, sequence long, position int"


class OpenSequences:
    """Sequences with room left, ordered by that room; each knows its sources and groups of copies as bits."""

    def __init__(self, capacity: int):
        self.capacity, self.made = capacity, 0
        self.by_room: list[tuple[int, int]] = []
        self.held: dict[int, tuple[int, int]] = {}

    def place(self, length: int, source: int, copies: int) -> tuple[int, int]:
        """Put a document into the tightest sequence that fits and conflicts with neither bitmap; (sequence, position)."""
        for at in range(bisect_left(self.by_room, (length, -1)), len(self.by_room)):
            room, sequence = self.by_room[at]
            sources, groups = self.held[sequence]
            if not (sources & source or groups & copies):
                del self.by_room[at]
                break
        else:
            room, sequence, sources, groups = self.capacity, self.made, 0, 0
            self.made += 1
        if room > length:
            insort(self.by_room, (room - length, sequence))
            self.held[sequence] = sources | source, groups | copies
        else:
            self.held.pop(sequence, None)
        return sequence, self.capacity - room


def pack(docs: DataFrame, length: Column, source: Column, copies: Column, capacity: int) -> DataFrame:
    """Where each document goes: ``doc_id``, ``start`` and ``length`` of the piece, its ``sequence`` and ``position`` there.

    ``length`` is a document's size in tokens, at least 1; a longer one than ``capacity`` fills whole sequences, and
    its last piece is packed like a document.  Documents whose ``source`` is null conflict with no source, and
    likewise for ``copies``.  Repeated rows are packed as often as they come; give them equal
    ``copies`` to keep them apart.  Every row of ``docs`` is packed whole.
    """
    size = F.greatest(F.coalesce(length, F.lit(1)), F.lit(1)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), size.alias("size"), F.xxhash64(source).alias("source"), F.xxhash64(copies).alias("copies"), source.isNull().alias("free"), copies.isNull().alias("single"), F.when(F.col("doc_id").isNull(), F.rand(0)).alias("salt"))
    shards = max(1, -(-rows.count() // SHARD))
    # The id decides, so a large source or group of copies is spread over all shards.
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "size", "salt"), F.lit(shards)))
    rows = rows.select("shard", "doc_id", "size", F.when(~F.col("free"), F.col("source")).alias("source"), F.when(~F.col("single"), F.col("copies")).alias("copies"), ((F.col("size") - 1) % capacity + 1).cast("int").alias("last"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, sequences, bits = None, None, {}
        for batch in batches:
            out = []
            for now, doc_id, size, source, copies, last in zip(*(c.to_pylist() for c in batch.columns)):
                if now != shard:
                    shard, sequences, bits = now, OpenSequences(capacity), {}
                for start in range(0, size - last, capacity):
                    out.append((doc_id, start, capacity, shard << 32 | sequences.made, 0))
                    sequences.made += 1
                source, copies = (0 if x is None else 1 << bits.setdefault((kind, x), len(bits)) for kind, x in enumerate((source, copies)))
                sequence, position = sequences.place(last, source, copies)
                out.append((doc_id, size - last, last, shard << 32 | sequence, position))
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32())
            columns = list(zip(*out)) or [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in _PACKED.split(", ")])

    # The longest first, as best fit wants it.
    return rows.repartition("shard").sortWithinPartitions("shard", F.desc("last"), "doc_id").mapInArrow(task, _PACKED)


def pack_documents(docs: DataFrame, capacity: int = 2048, ranks_file: str | None = None, groups: DataFrame | None = None) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``, ``source``) into sequences of ``capacity`` tokens.

    Tokens are those of the vocabulary in ``ranks_file``, and each document ends with one more.  The file defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that the environment variable TOKENIZER_DIR names.
    Documents with equal ``copies`` in ``groups`` (``doc_id``, ``copies``) are copies; all others are if their texts are equal.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    same = F.xxhash64(F.coalesce("text", F.lit(""))).alias("same")
    sizes = keep(tokens_for_text(docs.select(F.col("doc_id").cast("long"), "source", same, "text"), ranks_file), "sizes")
    if groups is not None:
        sizes = sizes.join(groups.groupBy("doc_id").agg(F.min("copies").alias("copies")), "doc_id", "left").withColumn("same", F.coalesce("copies", "same"))
    return pack(sizes, F.col("tokens") + 1, F.col("source"), F.col("same"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into training sequences that hold no two near-copies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    groups = near_copies(docs).where("n_shingles > 0").select("doc_id", F.col("component_id").alias("copies"))
    return pack_documents(docs, groups=keep(groups, "copies"))
