"""Pipeline stages that turn raw documents into a training mix.

Each stage takes ``(spark, docs, data_dir)``. All but the last preserve the input columns and
keep ``n_chars`` consistent with ``text``. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from linkgauge.llm.curriculum import build_training_order
from linkgauge.llm.decontamination import drop_contaminated
from linkgauge.llm.jaccard import drop_near_duplicates
from linkgauge.llm.pseudonyms import pseudonymise, get_session_key
from linkgauge.llm.quality import clean_lines
from linkgauge.llm.queries import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including documents with null text."""
    return _unnest_with_new_text(clean_lines(_nest_document(docs)).where("kept"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, also dropping duplicate rows.

    Documents match when their 5-word shingle sets have a Jaccard similarity of at least 80%.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80).to(docs.schema)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table. Null text never matches."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark")).to(
        docs.schema
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null text stays null."""
    return _unnest_with_new_text(
        pseudonymise(_nest_document(docs), get_session_key(spark))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row for each time the default mix samples a document, in training order."""
    return build_training_order(docs)


def _nest_document(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with an operator's outputs."""
    return docs.select(struct("*").withField("text", lit("")).alias("document"), "text")


def _unnest_with_new_text(nested_docs: DataFrame) -> DataFrame:
    docs = nested_docs.select(
        col("document").withField("text", col("text")).alias("document")
    )
    return docs.select("document.*").withColumn("n_chars", length("text").cast("long"))
