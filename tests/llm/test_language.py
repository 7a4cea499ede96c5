from __future__ import annotations

import re
from collections import Counter

import pytest

from linkgauge.llm.language import identify_language, learn_profiles
from linkgauge.llm.queries import language_predictions, read_table
from tests.llm.corpus import documents, collect_sorted, generate_text, table

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("sch", "über", "ung"),
    "cc": ("ж", "ми", "до"),
}


def ranked_ngrams(text: str, length: int) -> list[str]:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[s : s + n]
        for word in words
        for n in (1, 2, 3)
        for s in range(len(word) - n + 1)
    )
    counts = Counter(ngram for ngram in ngrams if ngram != " ")
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :length
    ]


def test_scores_match_out_of_place_distances(spark):
    samples = {
        lang: generate_text(0, 300, syllables) for lang, syllables in SYLLABLES.items()
    }
    rows = [{"lang": lang, "text": text} for lang, text in samples.items()]
    invalid_rows = [{"lang": None, "text": "zzz"}, {"lang": "dd", "text": None}]
    profiles = learn_profiles(table(spark, rows + invalid_rows), length=30)
    texts = [
        generate_text(1, 8, syllables).upper() for syllables in SYLLABLES.values()
    ] + ["kalo schung 7"]

    predictions = collect_sorted(
        identify_language(documents(spark, texts), profiles, length=20)
    )
    for text, row in zip(texts, predictions, strict=True):
        distances = {}
        for lang, sample in samples.items():
            lang_ngrams, doc_ngrams = ranked_ngrams(sample, 30), ranked_ngrams(text, 20)
            penalties = [
                abs(lang_ngrams.index(g) - rank) if g in lang_ngrams else 30
                for rank, g in enumerate(doc_ngrams)
            ]
            distances[lang] = sum(penalties) / (30 * len(doc_ngrams))
        assert row["lang_pred"] == min(distances, key=distances.get)
        assert row["score"] == pytest.approx(1 - min(distances.values()))


def test_only_texts_without_letters_are_undetermined(spark):
    profiles = learn_profiles(
        table(spark, [{"lang": lang, "text": "same"} for lang in "ba"])
    )
    texts = [None, "", "12 ### 😀", "́", "same", "日本語"]
    rows = collect_sorted(identify_language(documents(spark, texts), profiles))
    expected = [("und", 0.0)] * 4 + [("a", 1.0), ("a", 0.0)]
    assert [(row["lang_pred"], row["score"]) for row in rows] == expected


def test_held_out_accuracy_meets_threshold(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions_df = language_predictions(spark, data_dir).where("held_out")
    rows = predictions_df.join(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows) > 0
