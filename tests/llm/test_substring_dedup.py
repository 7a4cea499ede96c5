from __future__ import annotations

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from linkgauge.llm import substring_dedup
from linkgauge.llm.substring_dedup import remove_repeated_windows
from linkgauge.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    mutate,
    generate_text,
    mask_to_spans,
    split_words,
)

PASSAGE = generate_text(0, 60)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_text(seed, 25)}\n{PASSAGE}\t{generate_text(-seed, 25)}"
        for seed in range(1, 40)
    ),
    *(mutate(generate_text(50, 200), seed, 4) for seed in range(5)),
    *[generate_text(51, 20)] * 30,
    *[generate_text(52, 19)] * 2,
    "echo " * 500,
    generate_text(53, 30_000) + " " + generate_text(53, 100),
    " ".join(PASSAGE.split()[:10]),
    " ".join(PASSAGE.split()[10:20]),
]


def brute_force(texts: list[str | None], window: int):
    seen = set()
    for text in texts:
        words = split_words(text)
        mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                mask[start : start + window] = [True] * window
            seen.add(ngram)
        deduped_text = " ".join(
            word for word, is_removed in zip(words, mask, strict=True) if not is_removed
        )
        yield deduped_text, len(words), sum(mask), mask_to_spans(mask)


@pytest.mark.parametrize(
    "options",
    [{"window": 20}, {"window": 20, "passes": 3, "bucket_words": 40}, {"window": 3}],
)
def test_window_deduplication_matches_brute_force(spark, options):
    rows = collect_sorted(remove_repeated_windows(documents(spark, TEXTS), **options))
    actual = [
        (row["text"], row["n_words"], row["n_removed"], row["removed"]) for row in rows
    ]
    assert actual == list(brute_force(TEXTS, options["window"]))


def test_common_phrase_does_not_cause_bucket_skew(spark):
    texts = [
        f"{generate_text(seed, 30)} {generate_text(0, 15)} {generate_text(1000 + seed, 30)}"
        for seed in range(1, 400)
    ]
    docs_df = documents(spark, texts).select("doc_id", "text")
    routing = substring_dedup._plan_routing(
        docs_df, window=20, passes=1, bucket_words=2000
    )
    packed = pa.Table.from_batches(
        substring_dedup._pack_super_kmers(docs_df.toArrow().to_batches(), routing, 0)
    )
    bucket_sizes = np.bincount(packed["bucket"].to_numpy())
    assert routing.crowded.value.any()
    assert bucket_sizes.max() < 1.5 * bucket_sizes.mean()


def test_shuffle_payload_omits_words_for_duplicates(spark):
    docs_df = documents(spark, [PASSAGE] * 300).select("doc_id", "text")
    routing = substring_dedup._plan_routing(
        docs_df, window=20, passes=1, bucket_words=2000
    )
    batches = docs_df.toArrow().combine_chunks().to_batches()
    packed = pa.Table.from_batches(
        substring_dedup._pack_super_kmers(batches, routing, 0)
    )
    assert len(packed.drop_null()) * 300 == len(packed)


def test_hash_collisions_do_not_merge_distinct_windows():
    words = Words(pa.array(["a b c a b", "b c d"]))
    starts, _ = words.windows(2)
    with mock.patch.object(words, "hashes", lambda width: np.zeros(8, np.uint64)):
        assert words.first_equal_window(starts, 2).tolist() == [0, 1, 2, 0, 1, 5]
