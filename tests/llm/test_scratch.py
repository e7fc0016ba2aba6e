"""Written intermediate tables."""

from __future__ import annotations

import os
import tempfile
import time

from wayfare.llm.scratch import keep


def shuffle_files(spark) -> set[str]:
    roots = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
    return {f"{folder}/{file}" for root in roots.split(",") for folder, _, files in os.walk(root) for file in files if file.startswith("shuffle_")}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    dealt = spark.range(20_000).repartition(4, "id")
    kept = keep(dealt, "dealt")
    for _ in range(50):
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert kept.count() == dealt.count() == 20_000
