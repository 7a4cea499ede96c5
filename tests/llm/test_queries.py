from __future__ import annotations

import re

import duckdb
import pytest

from linkgauge.llm import queries, stages
from linkgauge.llm.curriculum import plan_mix
from linkgauge.llm.frames import store
from tests.llm.corpus import documents, collect_sorted, mutate, generate_text
from tests.support import assert_same_table


@pytest.mark.parametrize("query", [queries.substring_dedup, queries.jaccard_components])
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = f"{data_root}/sf0.01"
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.sql(queries.statement(query.__name__)).to_arrow_table()
    assert_same_table(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [queries.pii_pseudonyms, queries.benchmark_contamination, queries.curriculum_mix],
)
def test_native_query_plan_has_no_python_udfs_or_cross_joins(
    spark, data_root, capsys, query
):
    query(spark, f"{data_root}/sf0.001").explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_curriculum_mix_does_not_read_text_column(spark, data_root, capsys):
    data_dir = f"{data_root}/sf0.001"
    mix_df = queries.curriculum_mix(spark, data_dir)
    mix_df.explain()
    assert "text" not in capsys.readouterr().out
    columns = ["doc_id", "size", "source_size", "target", "taken"]
    expected_df = plan_mix(queries.read_table(spark, data_dir, "documents"))
    assert_same_table(mix_df.select(columns), expected_df.select(columns).toArrow())


def test_pipeline_stages_end_to_end(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    benchmark_text = queries.read_table(spark, data_dir, "benchmark").first().text
    # Synthetic card number for testing.
    card = "4111111111111111"
    texts = [
        generate_text(0, 200),
        "spam " * 200,
        mutate(generate_text(0, 200), 0, 2),
        f"{generate_text(1, 100)} {benchmark_text}",
        f"{generate_text(2, 100)} {card}",
        f"Home | News | Sport\n{generate_text(3, 100)}",
    ]
    docs_df = documents(spark, texts)
    for stage, expected_ids in [
        (stages.keep_quality, [0, 2, 3, 4, 5]),
        (stages.keep_one_of_each_class, [0, 3, 4, 5]),
        (stages.keep_uncontaminated, [0, 4, 5]),
        (stages.replace_personal_data, [0, 4, 5]),
    ]:
        docs_df = store(stage(spark, docs_df, data_dir))
        assert [row["doc_id"] for row in collect_sorted(docs_df)] == expected_ids

    sampled_rows = stages.mix_sources(spark, docs_df, data_dir).collect()
    text_by_id = {row.doc_id: row.text for row in sampled_rows}
    assert (text_by_id[0], text_by_id[5]) == (texts[0], generate_text(3, 100))
    assert card not in text_by_id[4] and len(text_by_id[4]) == len(texts[4])
    assert all(row.n_chars == len(row.text) for row in sampled_rows)
    assert sum(row.words for row in sampled_rows) == round(1.5 * 401)
