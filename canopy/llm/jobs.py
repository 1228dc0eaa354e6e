"""The text operators applied to a folder of tables, each over the whole table.

Every job takes ``(spark, folder)`` and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.llm.contamination import contamination_report
from canopy.llm.disclosure import disclosure_report
from canopy.llm.divergence import divergence_report
from canopy.llm.html_text import page_report
from canopy.llm.mixing import mixing_report
from canopy.llm.quality import quality_report
from canopy.llm.repeated_lines import repeated_line_report
from canopy.llm.sharding import shard_report
from canopy.llm.simhash import near_duplicate_report
from canopy.llm.tokens import token_report
from canopy.llm.toxicity import toxicity_report
from canopy.llm.vector_codes import code_report


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def disclosure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the words that give it away."""
    return disclosure_report(table(spark, folder, "documents"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document by weighted rules."""
    return quality_report(table(spark, folder, "documents"))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    return near_duplicate_report(table(spark, folder, "documents"))


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_report(table(spark, folder, "pages"))


def token_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, written to an archive and read back."""
    return token_report(table(spark, folder, "documents"))


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix with weights 1, 2, 3 takes."""
    return mixing_report(table(spark, folder, "documents"))


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shuffled shards."""
    return shard_report(table(spark, folder, "documents"))


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in earlier ones."""
    return repeated_line_report(table(spark, folder, "documents"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source of documents is from the others of its language, and by which terms."""
    return divergence_report(table(spark, folder, "documents"))


def vector_code_job(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes for all vectors, and what they lose."""
    return code_report(table(spark, folder, "embeddings"))
