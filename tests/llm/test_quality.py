from __future__ import annotations

from collections import Counter

import pytest

from linkgauge.llm.quality import clean_lines
from linkgauge.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    split_words,
)

BASE = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic lines, each paired with the quality rule it fails.
BAD_LINES = [
    ("Home | News | Sport | Contact us", "navigation"),
    ("Shop > Garden > Tools", "navigation"),
    ("« Back to top", "navigation"),
    ("Copyright 2019 Example Ltd. All rights reserved.", "boilerplate"),
    ("This site uses cookies, as everyone does.", "boilerplate"),
    ("deal deal cheap cheap now now today.", "boilerplate"),
    ("buy### now$$$ cheap*** deals&&& here.", "punctuation"),
    ("WIN!! BIG!! PRIZES!! TODAY!!", "punctuation"),
    ("Advertisement", "punctuation"),
    (generate_text(9, 80).replace(".", ""), "punctuation"),
]
GOOD_LINES = [
    "",
    "Yes.",
    "A heading without a stop",
    "Tea & cake cost $5, or 10% less.",
]


def base_figures(text: str | None) -> list:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        s + k for s, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    ]


def test_base_metrics_match_brute_force(spark, data_root):
    sample = (
        read_table(spark, f"{data_root}/sf0.001", "documents")
        .toArrow()["text"]
        .to_pylist()
    )
    boundary_cases = [
        f"a b c d e {generate_text(0, count)} a b\nc d e" for count in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_cases,
        "x\n \n \nx\nx\r\n",
        "a " * 6,
        generate_text(1, 50_000),
        *sample,
    ]
    rows = collect_sorted(clean_lines(documents(spark, texts)))
    assert [[row[name] for name in BASE] for row in rows] == list(
        map(base_figures, texts)
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_removes_failing_lines_and_counts_them_by_rule(spark):
    body = "\n".join([generate_text(0, 200), *GOOD_LINES])
    texts = [f"{line}\n{body}" for line, _ in BAD_LINES]
    rows = collect_sorted(clean_lines(documents(spark, texts)))
    for row, (_, rule) in zip(rows, BAD_LINES, strict=True):
        assert (row["text"], row["kept"], row[f"n_{rule}_lines"]) == (body, True, 1)


def test_removes_duplicate_lines(spark):
    lines = [generate_text(1, 9), generate_text(0, 200)]
    (row,) = collect_sorted(
        clean_lines(documents(spark, ["\n".join([*lines, lines[0]])]))
    )
    assert row["text"] == "\n".join(lines)


@pytest.mark.parametrize(("junk", "kept"), [(30, True), (31, False)])
def test_keeps_document_when_at_most_half_of_text_is_removed(spark, junk, kept):
    text = " ".join(f"w{number}." for number in range(10)) + "\n" + "#" * junk
    (row,) = collect_sorted(clean_lines(documents(spark, [text])))
    assert (row["base_failed"], row["lost_chars"], row["kept"]) == (False, junk, kept)


def test_quality_verdicts_match_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labelled_df = quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = labelled_df.where("NOT base_failed").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.98 * len(rows)
