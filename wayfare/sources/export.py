"""Semicolon-separated export of a table for modelling tools."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_table(df: DataFrame, path: str, sep: str = ";", mode: str = "overwrite") -> None:
    """Write ``df`` as ``sep``-separated text with a header line, one part file per task.

    The write is distributed; readers take the folder as one table.
    """
    df.write.mode(mode).option("header", "true").option("sep", sep).option("nullValue", "").csv(path)
