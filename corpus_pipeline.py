"""From raw documents to token ids: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result to the shared folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.llm.contamination import clean_documents
from canopy.llm.jobs import table
from canopy.llm.mixing import mix
from canopy.llm.quality import good_documents
from canopy.llm.simhash import one_of_each
from canopy.llm.tables import keep
from canopy.llm.tokens import token_report


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules together find good."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return clean_documents(docs, table(spark, folder, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in an archive; returns each document's place, length and checksum in it."""
    return token_report(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the ``documents`` table."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), f"corpus-{name}")
    return docs
