"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are never counted anew.  A batch of inserted, revised and deleted documents becomes
a few signed sums, which are added to the last totals.  A batch counts once, however
often it is committed.
"""

from __future__ import annotations

import base64
import json
import re
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wayfare.sources import filesystem

#: How byte-level vocabularies cut text before merging: contractions, letters, digits, marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_UNITS = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_KEPT = 1 << 18

KEYS = ("source", "lang", "tokenizer_version")
_TOTALS = "source string, lang string, tokenizer_version string, documents long, tokens long"


def count_tokens(docs: DataFrame, ranks_file: str, version: str) -> DataFrame:
    """``(doc_id, source, lang, tokenizer_version, tokens)`` for each row of ``docs``, by the vocabulary in ``ranks_file``."""
    columns = [F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("source", "lang"))]
    counted = tokens_for_text(docs.select(*columns, "text"), ranks_file)
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer_version"), "tokens")


def tokens_for_text(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``docs`` with the number of ``tokens`` in place of its column ``text``, by the vocabulary in ``ranks_file``.

    Null and empty texts have no tokens.  A word and the white space before it are tokenized
    together, and each such unit once per task as long as it is remembered.
    """
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in Path(ranks_file).read_bytes().splitlines() if line)}
    kept = [f for f in docs.schema if f.name != "text"]
    sent = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("counted", pat_str=PATTERN, mergeable_ranks=sent.value, special_tokens={})
        sizes: dict[str, int] = {}
        for batch in batches:
            counts = []
            for text in batch.column(len(kept)):
                units = _UNITS.findall(text.as_py() or "")
                for unit in set(units).difference(sizes):
                    sizes[unit] = len(encoding.encode_ordinary(unit))
                counts.append(sum(map(sizes.__getitem__, units)))
                if len(sizes) > _KEPT:
                    sizes.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(counts, pa.int64())], names=[*(f.name for f in kept), "tokens"])

    rows = docs.select(*(f.name for f in kept), F.col("text").cast("string"))
    return rows.mapInArrow(task, StructType([*kept, StructField("tokens", LongType())]))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents with their token counts."""
    return counts.select(*KEYS, F.lit(1).alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents away again, given the counts they were added with."""
    return counts.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace old counts by new ones, under whatever source, language or version."""
    return deleted(before).unionByName(inserted(after))


class TokenTotals:
    """Totals below ``folder``, one version for each committed batch.

    A version is a small file that names its batch and a table of totals.  It is
    created last and never replaced: a batch that stops half-way leaves no version, and of two
    writers at once, one starts again from the other's totals.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _versions(self) -> list[str]:
        return [path for path, _, _ in filesystem.list_files(self.spark, f"{self.folder}/versions") if path.endswith(".json")]

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer_version``, ``documents`` and ``tokens``; keys without documents are left out."""
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], _TOTALS)
        last = json.loads(self.spark.read.text(versions[-1], wholetext=True).first()[0])
        return self.spark.read.schema(_TOTALS).parquet(f"{self.folder}/{last['totals']}")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add the signed ``changes``; False, without any effect, if ``batch`` is in the totals already."""
        while True:
            versions = self._versions()
            if versions and self.spark.read.text(versions, wholetext=True).where(F.get_json_object("value", "$.batch") == batch).count():
                return False
            sums = [F.sum(c).cast("long").alias(c) for c in ("documents", "tokens")]
            # Sums of the batch are small; null sources and languages are keys of their own.
            new = self.totals().unionByName(changes.groupBy(*KEYS).agg(*sums)).groupBy(*KEYS).agg(*sums).where("documents <> 0 or tokens <> 0")
            table = f"totals/{uuid.uuid4().hex}"
            new.coalesce(1).write.parquet(f"{self.folder}/{table}")
            if self._create(f"{self.folder}/versions/{len(versions):012d}.json", json.dumps({"batch": batch, "totals": table})):
                return True

    def _create(self, path: str, text: str) -> bool:
        """Create a whole file unless there is one.

        It is written under another name first, so a writer that stops leaves nothing that counts as a version.
        """
        sc = self.spark.sparkContext
        hadoop = sc._jvm.org.apache.hadoop.fs
        draft, where = hadoop.Path(f"{path}.{uuid.uuid4().hex}"), hadoop.Path(path)
        filesystem.write_text(self.spark, draft.toString(), text)
        files = hadoop.FileContext.getFileContext(where.toUri(), sc._jsc.hadoopConfiguration())
        try:
            files.rename(draft, where, sc._gateway.new_array(sc._jvm.org.apache.hadoop.fs.Options.Rename, 0))
        except Exception:
            if filesystem.exists(self.spark, path):
                files.delete(draft, False)
                return False
            raise
        return True
