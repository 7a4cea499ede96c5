from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkgauge.llm.components import connected_components
from linkgauge.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from linkgauge.llm.shingles import build_bitmap_signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    mutate,
    generate_text,
    split_words,
)

CHAIN = generate_text(1, 400).split()
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "TWO\nWords",
    "ÉCOLE a b",
    "école a b",
    # Many texts near the similarity threshold, and an overlapping chain with disjoint endpoints.
    *(mutate(generate_text(0, 130), seed, seed % 5) for seed in range(120)),
    *(" ".join(CHAIN[start : start + 100]) for start in range(0, 300, 4)),
    # Shingle sets with exactly 90% Jaccard similarity across two size bands, and just below 90%.
    *(generate_text(2, size + 2) for size in (70, 63)),
    *(generate_text(3, size + 2) for size in (70, 62)),
    *(mutate(generate_text(4, 20_000), seed, 100) for seed in range(2)),
    "echo " * 300,
    "echo " * 7,
]
random.Random(0).shuffle(TEXTS)


def build_shingle_sets(texts: list[str | None], width: int) -> list[set]:
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    return shingle_sets


def all_links(shingle_sets: list[set], percent: int):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        if intersection_size and 100 * intersection_size >= percent * union_size:
            yield j, i, intersection_size / union_size


def brute_force(
    texts: list[str | None], width: int, percent: int
) -> list[tuple[int, int]]:
    shingle_sets, labels = build_shingle_sets(texts, width), list(range(len(texts)))
    for j, i, _ in all_links(shingle_sets, percent):
        min_label, max_label = sorted((labels[i], labels[j]))
        labels = [min_label if label == max_label else label for label in labels]
    return list(zip(map(len, shingle_sets), labels, strict=True))


@pytest.mark.parametrize(
    ("width", "percent", "block_size"), [(3, 90, 1000), (3, 90, 4), (5, 80, 9)]
)
def test_clusters_match_brute_force(spark, width, percent, block_size):
    rows = collect_sorted(
        cluster_near_duplicates(documents(spark, TEXTS), width, percent, block_size)
    )
    actual = [(row["n_shingles"], row["component_id"]) for row in rows]
    assert actual == brute_force(TEXTS, width, percent)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    shingle_sets = build_shingle_sets(TEXTS, 3)
    expected = [
        (j, i, similarity)
        for j, i, similarity in all_links(shingle_sets, 90)
        if shingle_sets.index(shingle_sets[i]) == i
        and shingle_sets.index(shingle_sets[j]) in (i, j)
    ]
    pairs_df = find_similar_pairs(
        documents(spark, TEXTS), shingle_words=3, percent=90, block_size=30
    )
    assert sorted(pairs_df.collect()) == sorted(expected)


def test_keeps_first_document_per_cluster(spark):
    texts = [
        generate_text(0, 200),
        generate_text(1, 200),
        mutate(generate_text(0, 200), 0, 2),
        generate_text(1, 200),
        None,
        None,
    ]
    rows = collect_sorted(drop_near_duplicates(documents(spark, texts)))
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (n, texts[n]) for n in (0, 1, 4, 5)
    ]


@given(*[st.sets(st.integers(0, 2**64 - 1), min_size=1)] * 3)
def test_bitmap_hamming_distance_never_exceeds_symmetric_difference(
    shared, left_extra, right_extra
):
    hash_sets = [
        np.array(sorted(shared | extra), np.uint64)
        for extra in (left_extra, right_extra)
    ]
    left, right = build_bitmap_signatures(
        hash_sets, np.array([len(hashes) for hashes in hash_sets])
    )
    assert np.bitwise_count(left ^ right).sum() <= len(
        (shared | left_extra) ^ (shared | right_extra)
    )


def test_long_shuffled_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(10, 210), 200)
    edges_df = spark.createDataFrame(
        [*pairwise(nodes), (1, 2), (3, 3)], "a long, b long"
    )
    expected = {2: 1} | dict.fromkeys(range(11, 210), 10)
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())
