"""Queries that run each corpus operator on a full table, given ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``pages.parquet`` (page_id, url, html) and ``benchmark.parquet`` (item_id, text). Where a query
can be expressed in SQL, ``sql/NAME.sql`` is an independent DuckDB reference implementation.
"""

from __future__ import annotations

import uuid
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from linkgauge.functions.expressions import derive
from linkgauge.jobs.checks import run_check, enforce_checks
from linkgauge.llm.curriculum import plan_mix, word_count
from linkgauge.llm.decontamination import flag_contamination
from linkgauge.llm.extraction import extract_articles
from linkgauge.llm.frames import store
from linkgauge.llm.jaccard import cluster_near_duplicates
from linkgauge.llm.language import identify_language, learn_profiles
from linkgauge.llm.pseudonyms import pseudonymise, get_session_key
from linkgauge.llm.quality import clean_lines
from linkgauge.llm.substring_dedup import remove_repeated_windows
from linkgauge.llm.suffix_dedup import remove_repeated_bytes
from linkgauge.llm.token_ledger import TokenLedger
from linkgauge.llm.tokenizer import Tokenizer
from linkgauge.sources.scratch import create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def statement(name: str) -> str:
    """Return the reference SQL for the query ``name``."""
    return (files("linkgauge.llm") / "sql" / f"{name}.sql").read_text("utf-8")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first, and summarise the result per document."""
    deduplicated = remove_repeated_windows(_texts(spark, data_dir), window=20)
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and summarise each document."""
    return remove_repeated_bytes(_texts(spark, data_dir), length=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document and count the replaced values."""
    pseudonymised = pseudonymise(_texts(spark, data_dir), get_session_key(spark))
    return pseudonymised.selectExpr(
        "doc_id", "text", "bigint(size(pii_kinds)) AS n_pii", "pii_kinds"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    flagged = flag_contamination(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "n_matches", "n_verbatim", "item_ids"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the default mix samples from each document, in order of first use."""
    docs = read_table(spark, data_dir, "documents")
    sizes = store(docs.select("doc_id", "source", word_count("text").alias("size")))
    plan = plan_mix(sizes, size=sizes["size"])
    output_columns = ["doc_id", "size", "source_size", "target", "taken", "source"]
    with_position = plan.selectExpr(
        *output_columns, "array_min(draws.position) AS position"
    )
    return with_position.orderBy(with_position["position"].asc_nulls_last(), "doc_id")


def token_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count documents, bytes and tokens by source, language and tokenizer version.

    The ledger in ``work_dir`` is synced incrementally with the table.
    """
    ledger_dir = work_dir or create_scratch_folder(spark, "tokens")
    ledger = TokenLedger(spark, ledger_dir, Tokenizer.load("byte_bpe_50k"))
    batch_id = uuid.uuid4().hex
    corpus = read_table(spark, data_dir, "documents")
    ledger.sync(batch_id, corpus)
    enforce_checks(
        run_check("batches applied again", int(ledger.sync(batch_id, corpus)), "=", 0)
    )
    return ledger.totals()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and ``kept`` flag."""
    metrics = clean_lines(_texts(spark, data_dir)).drop("text")
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    leading_columns = ["doc_id", *base_columns, "kept"]
    return metrics.select(*leading_columns, *metrics.drop(*leading_columns).columns)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 90%."""
    return cluster_near_duplicates(_texts(spark, data_dir), shingle_words=3, percent=90)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    articles = extract_articles(pages)
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with a 25% holdout."""
    docs = read_table(spark, data_dir, "documents")
    docs = derive(docs, held_out="crc32(CAST(doc_id AS STRING)) % 4 = 2")
    profiles = learn_profiles(docs.where("NOT held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), profiles).drop(
        "text"
    )
