"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    shared = session.conf.get("spark.checkpoint.dir", None)
    if not shared:
        shared = str(tmp_path_factory.mktemp("checkpoints"))
        session.sparkContext.setCheckpointDir(shared)
    session.conf.set("wayfare.stages.root", f"{shared.rstrip('/')}/tests-{uuid.uuid4().hex}")
    yield session
