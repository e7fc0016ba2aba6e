"""Written stage outputs that later runs reuse.

A stage is a named set of tables computed from input files and parameters.
Its outputs are written as Parquet under a shared folder, in a sub-folder
whose name is a fingerprint of the stage name, its parameters and the identity
(path, size, modification time) of its input files.  A marker file is written
last, so an interrupted run leaves no marker and the next run recomputes the
stage; a completed stage is read back instead of recomputed.  Reading the
written tables back also cuts the lineage, so a lost executor never forces a
recomputation from the raw inputs.

The shared folder is the session's ``spark.checkpoint.dir`` (or the folder
named by the ``wayfare.stages.root`` setting).  When the session names none,
stages are not written and stay lazy parts of one plan.  The fingerprint
includes a hash of this package's code, so changed jobs recompute.
"""

from __future__ import annotations

import functools
import hashlib
import json
import pathlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wayfare.sources import filesystem

STAGE_VERSION = "1"
_MARKER = "_STAGE_COMPLETE"

# Session setting naming the folder for stage outputs; by default a sub-folder
# of the session's checkpoint folder.  Settable at runtime, e.g. to give one
# run its own sub-folder.
STAGES_ROOT_CONF = "wayfare.stages.root"


@functools.lru_cache(maxsize=1)
def code_identity() -> str:
    """Hash of this package's source, so changed job code never reuses old outputs."""
    root = pathlib.Path(__file__).resolve().parent.parent
    h = hashlib.sha256()
    for f in sorted(root.rglob("*.py")):
        h.update(str(f.relative_to(root)).encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:16]


def shared_folder(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when the session names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/") if folder else None


def input_identity(spark: SparkSession, paths: Sequence[str]) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of every file under ``paths`` (metadata only)."""
    return sorted(f for p in paths for f in filesystem.list_files(spark, p))


class StageStore:
    """Reuse-or-compute access to written stage outputs under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None

    @classmethod
    def for_session(cls, spark: SparkSession) -> StageStore:
        root = spark.conf.get(STAGES_ROOT_CONF, None)
        if not root:
            folder = shared_folder(spark)
            root = f"{folder}/wayfare-stages" if folder else None
        return cls(spark, root)

    def fingerprint(self, name: str, inputs: Sequence[str], params: Mapping) -> str:
        ident = {
            "stage": name,
            "version": STAGE_VERSION,
            "code": code_identity(),
            "inputs": input_identity(self.spark, inputs) if inputs else [],
            "params": {k: repr(v) for k, v in sorted(params.items())},
        }
        return hashlib.sha256(json.dumps(ident, sort_keys=True).encode()).hexdigest()[:20]

    def _exists(self, path: str) -> bool:
        return filesystem.exists(self.spark, path)

    def stage(
        self,
        name: str,
        inputs: Sequence[str],
        params: Mapping,
        build: Callable[[Callable[[str, DataFrame], DataFrame]], None],
        tables: Sequence[str],
    ) -> dict[str, DataFrame]:
        """Return the stage's ``tables``, computing and writing them if not complete.

        ``build(save)`` computes the stage; it calls ``save(table, df)`` for each
        table, which writes it (when a root is set) and returns the table as read
        back, so later tables of the stage can build on the written ones.
        """
        if self.root is None:
            out: dict[str, DataFrame] = {}

            def keep(table: str, df: DataFrame) -> DataFrame:
                out[table] = df
                return df

            build(keep)
            return {t: out[t] for t in tables}

        base = f"{self.root}/{name}-{self.fingerprint(name, inputs, params)}"
        if not self._exists(f"{base}/{_MARKER}"):

            def save(table: str, df: DataFrame) -> DataFrame:
                df.write.mode("overwrite").parquet(f"{base}/{table}")
                return self.spark.read.parquet(f"{base}/{table}")

            build(save)
            filesystem.write_text(self.spark, f"{base}/{_MARKER}", name)
        return {t: self.spark.read.parquet(f"{base}/{t}") for t in tables}
