"""Rows of a table of documents that pass a judgement of their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def documents_that_pass(docs: DataFrame, passes: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes, and all rows without a ``doc_id``, with all columns.

    ``passes`` gets a string column and returns a truth value for each text.  Every row is
    judged where it lies, so nothing is shuffled.
    """
    doc_id, text = docs.columns.index("doc_id"), docs.columns.index("text")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unnamed = batch.column(doc_id).is_null().to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(unnamed | passes(batch.column(text).cast(pa.string()))))

    return docs.mapInArrow(task, docs.schema)
