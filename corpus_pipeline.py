"""From raw documents to token digests of a clean, mixed training corpus, in five stages.

Every stage is written as Parquet and read again, so that a lost executor
costs one stage at most. All stages but the last return documents with their
columns as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.llm import bpe, exact_dedup, mixing, quality, simhash
from matchday.llm.tables import read, stored


def good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that fail the quality rules."""
    return quality.good_documents(documents, quality.trusted_documents(read(spark, folder, "labels")))


def without_exact_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_exact_copies(documents)


def without_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of nearly equal texts."""
    return simhash.drop_near_duplicates(documents)


def mixed(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their shares."""
    return mixing.mixed_documents(documents)


def encoded(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Encode every document that the mix holds, as often as it holds it."""
    return bpe.token_digests(documents)


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", without_exact_copies),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources", mixed),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the ``documents`` table in ``folder``."""
    documents = read(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
