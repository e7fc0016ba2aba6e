"""From raw documents to packed training sequences, in five written stages.

Each stage takes what the one before it kept.  ``run`` writes every stage's result to
the session's checkpoint folder and reads it back, so a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.llm.line_dedup import drop_repeated_lines
from wayfare.llm.ngram_join import keep_one_of_each
from wayfare.llm.packing import pack_documents
from wayfare.llm.quality import drop_poor
from wayfare.llm.scratch import keep
from wayfare.llm.toxicity import drop_toxic, fit_from_labels


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out poor texts."""
    return drop_poor(docs)


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents, as learned from the table ``labels``."""
    return drop_toxic(docs, fit_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that nearly repeat an earlier line, and documents of which nothing is left."""
    return drop_repeated_lines(docs).where("text <> ''")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return keep_one_of_each(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("toxicity", harmless_documents),
    ("line dedup", new_lines),
    ("n-gram Jaccard join", one_of_each),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table ``documents`` of ``sf_dir`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
