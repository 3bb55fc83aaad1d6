"""From raw documents to a deduplicated, mixed and encoded training corpus.

Each stage takes all documents that the one before it kept.  Run it with
``run(spark, folder)``, where the folder holds ``documents.parquet`` and
``labels.parquet``, or call the functions in ``STAGES`` one by one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadrisk.llm import exact_dedup, mixing, near_dedup, pieces, toxicity
from roadrisk.session import checkpoint_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the target proportions of their sources, repeated where a source is short."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece numbers of every document, checked by decoding them; repeated documents differ in their pieces."""
    return pieces.encoded_documents(pieces.numbered_copies(docs, "copy"), copy_col="copy")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is written to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
