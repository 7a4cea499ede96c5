"""Tests for benchmark decontamination. The benchmark questions in this file are synthetic."""

from __future__ import annotations

from unittest import mock

import pytest

from linkgauge.llm import decontamination
from linkgauge.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    unindexed_items,
)
from linkgauge.llm.queries import benchmark_contamination, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text

QUESTION = (
    "{} walks {} {} with {}, then {} rests while {} walks on to the old mill alone."
)
ITEM = QUESTION.format("Ada", 3, "miles", "Ben", "Ada", "Ben")
SHORT_ITEM = "which river is the longest one on the whole continent?"
BENCHMARK = list(
    enumerate([ITEM, SHORT_ITEM, "1 2 3 4 5 6 7 8 9 10 11 12 13 14", None, ITEM], 1)
)

# (document text, expected item IDs, whether any match is verbatim)
CASES = [
    (ITEM, [1, 5], True),
    (f"{generate_text(0, 20_000)}\n{ITEM} {generate_text(1, 30)}", [1, 5], True),
    (ITEM.upper().replace(" ", "!! "), [1, 5], True),
    (ITEM.lower(), [1, 5], True),
    (f"{SHORT_ITEM} {ITEM}", [1, 2, 5], True),
    (QUESTION.format("Zoë", "12.5", "km", "Yusuf", "Zoë", "Yusuf"), [1, 5], False),
    (QUESTION.format("Ben", "seven", "feet", "Ada", "Ben", "Ada"), [1, 5], False),
    # Non-matches: inconsistent name substitution, one name in two roles, and a slot type mismatch.
    (QUESTION.format("Zoë", 4, "km", "Yusuf", "Xia", "Wim"), [], False),
    (QUESTION.format("Zoë", 4, "km", "Zoë", "Zoë", "Zoë"), [], False),
    (QUESTION.format("Zoë", 4, "km", 7, "Zoë", 7), [], False),
    (" ".join(ITEM.split()[:12]), [], False),
    (" ".join(map(str, range(40))), [], False),
    *((text, [], False) for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def inputs(spark):
    docs_df = documents(spark, [text for text, *_ in CASES])
    return docs_df, spark.createDataFrame(BENCHMARK, "item_id long, text string")


@pytest.mark.parametrize("broadcast_keys", [decontamination.MAX_BROADCAST_KEYS, 0])
def test_matches_items_with_consistent_substitutions(inputs, broadcast_keys):
    with mock.patch.object(decontamination, "MAX_BROADCAST_KEYS", broadcast_keys):
        rows = collect_sorted(flag_contamination(*inputs))
    assert [
        (row["text"], row["item_ids"], row["n_verbatim"] > 0) for row in rows
    ] == CASES
    assert all(row["contaminated"] == bool(row["item_ids"]) for row in rows)


def run_contamination_check(spark, texts: list[str], items: list[str]) -> list[dict]:
    benchmark_df = spark.createDataFrame(
        list(enumerate(items, 1)), "item_id long, text string"
    )
    return collect_sorted(flag_contamination(documents(spark, texts), benchmark_df))


def test_slot_heavy_item_matches_original_or_substituted_values(spark):
    race_item = "Ada ran 3 km, Ben 4 km, Cy 5 km and Dee 6 km in 2 hours. Who won?"
    title_item = "The Long And Winding History Of The Old Mill By The River Wend"
    texts = [
        f"{generate_text(0, 50)} {race_item}",
        f"{title_item} {generate_text(1, 50)}",
        race_item.replace("5", "9"),
    ]
    assert [
        row["item_ids"]
        for row in run_contamination_check(spark, texts, [race_item, title_item])
    ] == [[1], [2], [1]]


@pytest.mark.parametrize("broadcast_keys", [decontamination.MAX_BROADCAST_KEYS, 0])
def test_slot_heavy_item_requires_full_template_match(spark, broadcast_keys):
    template = "{0} has {2} {4}. {1} gives {0} {3} {4}. How many {4} does {5} have now?"
    item = template.format("Tom", "Mary", 5, 3, "dollars", "Tom")
    variant = template.format("Sam", "Kate", 7, 2, "euros", "Sam")
    wrong_role = template.format("Sam", "Kate", 7, 2, "euros", "Kate")
    clean_texts = [
        wrong_role,
        variant.replace("have now", "owe us"),
        variant.removesuffix(" now?"),
    ]
    with mock.patch.object(decontamination, "MAX_BROADCAST_KEYS", broadcast_keys):
        rows = run_contamination_check(
            spark,
            [
                variant,
                f"{generate_text(0, 50)} {variant} {generate_text(1, 50)}",
                *clean_texts,
            ],
            [item],
        )
    assert [(row["item_ids"], row["n_verbatim"]) for row in rows] == [([1], 0)] * 2 + [
        ([], 0)
    ] * 3


def test_short_item_matches_verbatim(spark):
    items = ["What is the capital of France?", "What is 17 * 23?", "Yes"]
    texts = [
        f"{generate_text(0, 50)} {items[0]}",
        items[1].lower(),
        "Yes, Lima is the capital of Peru.",
    ]
    assert [
        row["item_ids"] for row in run_contamination_check(spark, texts, items)
    ] == [[1], [2], []]


def test_reports_unindexed_items(spark, caplog):
    items = [*BENCHMARK, (6, "Who wrote Hamlet?"), (7, "Yes")]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    assert dict(unindexed_items(benchmark_df).collect()) == {
        3: False,
        4: False,
        6: True,
        7: False,
    }
    decontamination.find_benchmark_matches(documents(spark, []), benchmark_df)
    assert (
        "1 benchmark items can be found only verbatim and 3 not at all" in caplog.text
    )


def test_verbatim_matching_is_case_insensitive(spark):
    rows = run_contamination_check(spark, [ITEM, ITEM.title(), ITEM.swapcase()], [ITEM])
    num_ngrams = len(ITEM.split()) - 12
    assert [(row["n_matches"], row["n_verbatim"]) for row in rows] == [
        (num_ngrams, num_ngrams)
    ] * 3


def test_prefers_verbatim_item_when_items_share_template(spark):
    variant = QUESTION.format("Zoë", 8, "km", "Yusuf", "Zoë", "Yusuf")
    (row,) = run_contamination_check(spark, [variant], [ITEM, variant])
    assert row["item_ids"] == [2] and row["n_verbatim"] == row["n_matches"]


def test_reports_item_contained_in_another_item(spark):
    variant = QUESTION.format("Zoë", 8, "km", "Yusuf", "Zoë", "Yusuf")
    unseen_variant = QUESTION.format("Xia", 2, "feet", "Wim", "Xia", "Wim")
    rows = run_contamination_check(
        spark, [ITEM, variant, unseen_variant], [f"{ITEM} {SHORT_ITEM}", ITEM, variant]
    )
    assert [row["item_ids"] for row in rows] == [[1, 2], [3], [1, 2, 3]]
    assert {row["n_matches"] for row in rows} == {len(ITEM.split()) - 12}


def test_drops_contaminated_documents(inputs):
    clean_texts = [row["text"] for row in collect_sorted(drop_contaminated(*inputs))]
    assert clean_texts == [text for text, item_ids, _ in CASES if not item_ids]


def test_empty_benchmark_flags_nothing(inputs):
    docs_df, benchmark_df = inputs
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(CASES)


def test_sample_data_flags_match_naive_substring_search(spark, data_root):
    data_dir = f"{data_root}/sf0.01"

    def normalise_text(row) -> str:
        return "".join(filter(str.isalpha, row.text.casefold()))

    items = list(
        map(normalise_text, read_table(spark, data_dir, "benchmark").collect())
    )
    texts = {
        row.doc_id: normalise_text(row)
        for row in read_table(spark, data_dir, "documents").collect()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_rows = (
        benchmark_contamination(spark, data_dir).where("contaminated").collect()
    )
    assert {row.doc_id for row in flagged_rows} == expected_ids != set()
