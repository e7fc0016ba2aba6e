"""Delivery audit of raw input files.

Existence and sizes come from file-system metadata of the storage the paths
name (no file content is read).  An empty file counts as delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wayfare.sources import filesystem


class MissingInputError(FileNotFoundError):
    """An expected raw input file or folder was not delivered."""


def source_manifest(spark: SparkSession, root: str, expected: Sequence[str], strict: bool = False) -> DataFrame:
    """One row per expected name: ``name, present, size_bytes``.

    A name is present when a regular file of exactly that relative name exists
    under ``root`` (an empty file is present, with size 0).  ``strict`` raises
    naming the first missing file, in the order given.
    """
    rows = []
    base = root.rstrip("/")
    for name in expected:
        exists, is_file, size = filesystem.status(spark, f"{base}/{name}")
        present = exists and is_file
        rows.append((name, present, size if present else None))
    if strict:
        for name, present, _ in rows:
            if not present:
                raise MissingInputError(f"expected input file is missing: {base}/{name}")
    schema = T.StructType([
        T.StructField("name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("size_bytes", T.LongType(), True),
    ])
    return spark.createDataFrame(rows, schema)


def require_inputs(spark: SparkSession, paths: Sequence[str]) -> dict[str, int]:
    """Fail before any stage runs when an input file or folder is absent; return sizes in bytes."""
    sizes = {}
    for path in paths:
        exists, _, _ = filesystem.status(spark, path)
        if not exists:
            raise MissingInputError(f"expected input is missing: {path}")
        sizes[path] = filesystem.tree_size(spark, path)
    return sizes
