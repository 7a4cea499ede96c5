"""Test every operator and stage with nulls, duplicates, empty tables and column name conflicts."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, concat, lit

from linkgauge.llm import stages
from linkgauge.llm.curriculum import plan_mix
from linkgauge.llm.decontamination import flag_contamination
from linkgauge.llm.extraction import extract_articles
from linkgauge.llm.jaccard import cluster_near_duplicates
from linkgauge.llm.language import identify_language, learn_profiles
from linkgauge.llm.pseudonyms import pseudonymise
from linkgauge.llm.quality import clean_lines
from linkgauge.llm.substring_dedup import remove_repeated_windows
from linkgauge.llm.suffix_dedup import remove_repeated_bytes
from linkgauge.llm.token_ledger import TokenLedger
from tests.llm.corpus import collect_sorted, generate_text, table
from tests.llm.test_token_ledger import PLAIN

TEXT = generate_text(0, 45)
OTHER = generate_text(1, 45)
ROWS = [
    {"doc_id": 1, "text": TEXT, "lang": "aa", "source": "web"},
    {"doc_id": 1, "text": TEXT, "lang": "aa", "source": "web"},
    {"doc_id": 2, "text": None},
    {"doc_id": None, "text": OTHER},
    {},
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """
    size start end words count removed kept key tokens template width id bytes copies bucket hub
    band first component_id document position epoch lane turn target taken draws score wrapper host
    n_words n_tokens pii_kinds item_id item_ids contaminated sign batch tokenizer text_hash
""".split()


def as_pages(docs_df):
    return docs_df.withColumns(
        {"url": concat(lit("//"), "source"), "html": col("text")}
    )


def as_benchmark(docs_df):
    return docs_df.selectExpr("doc_id AS item_id", "text")


# Each entry is (operator, output column to check, expected value per row).
OPERATORS = {
    "windows": (remove_repeated_windows, "text", [TEXT, TEXT, "", OTHER, ""]),
    "bytes": (remove_repeated_bytes, "kept", [b"", b"", b"", OTHER.encode(), b""]),
    "pseudonyms": (
        lambda df: pseudonymise(df, "key"),
        "text",
        [TEXT, TEXT, None, OTHER, None],
    ),
    "contamination": (
        lambda df: flag_contamination(df, as_benchmark(df)),
        "contaminated",
        [True, True, False, False, False],
    ),
    "mix": (plan_mix, "source_size", [90, 90, 45, 45, 45]),
    "quality": (clean_lines, "kept", [True, True, False, True, False]),
    "articles": (
        lambda df: extract_articles(as_pages(df)),
        "text",
        [TEXT, TEXT, "", OTHER, ""],
    ),
    "language": (
        lambda df: identify_language(df, learn_profiles(df)),
        "lang_pred",
        ["aa", "aa", "und", "aa", "und"],
    ),
}

# Expected output row count for each stage.
STAGES = {
    stages.keep_quality: 3,
    stages.keep_one_of_each_class: 4,
    stages.keep_uncontaminated: 5,
    stages.replace_personal_data: 5,
    stages.mix_sources: 6,
}


@pytest.fixture(scope="module")
def odd(spark):
    df = table(spark, [row | {"n_chars": index} for index, row in enumerate(ROWS)])
    return df.withColumns(
        {name: lit("own") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows(odd, name):
    operator, output_col, expected = OPERATORS[name]
    rows = collect_sorted(operator(odd), "n_chars")
    assert [row[output_col] for row in rows] == expected
    assert all(row["start"] == row["odd.name"] == "own" for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input(spark, name):
    operator, output_col, _ = OPERATORS[name]
    assert operator(table(spark, [])).select(output_col).collect() == []


def test_assigns_clusters_only_to_non_null_ids(odd):
    clusters = cluster_near_duplicates(odd).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, clusters), key=str) == [
        (1, 1),
        (1, 1),
        (2, 2),
        *[(None, None)] * 2,
    ]


def test_ledger_counts_and_deletes_edge_case_rows(spark, odd, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path), PLAIN)
    ledger.sync("odd", odd)
    totals = {
        row.source: (row.n_docs, row.n_tokens) for row in ledger.totals().collect()
    }
    assert totals == {"web": (1, len(TEXT.encode())), None: (3, len(OTHER.encode()))}
    ledger.sync("empty", table(spark, []))
    assert ledger.totals().isEmpty()


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, odd, data_root, stage):
    data_dir = f"{data_root}/sf0.001"
    result = stage(spark, odd, data_dir).toArrow()
    assert len(result) == STAGES[stage]
    if stage is not stages.mix_sources:
        assert result.column_names == odd.columns
        assert all(
            set(result[name].to_pylist()) == {"own"} for name in CONFLICTING_COLUMNS
        )
    assert stage(spark, table(spark, []), data_dir).collect() == []
