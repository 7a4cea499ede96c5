from __future__ import annotations

from collections import Counter
from itertools import pairwise
from os.path import commonprefix
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkgauge.llm import suffix_dedup
from linkgauge.llm.suffix_array import compute_lcp_array, sort_suffixes
from linkgauge.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    mutate,
    generate_text,
    mask_to_spans,
)

ASCII = generate_text(1, 100, ("ab", "cd", "ef", "gh", "ij"))
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_text(seed, 40)} {generate_text(0, 60)} {generate_text(100 + seed, 40)}"
        for seed in range(2, 20)
    ),
    *(mutate(generate_text(50, 300), seed, 3) for seed in range(4)),
    *[generate_text(51, 40)] * 10,
    # Matches at exactly the minimum length, one byte short, and split across two documents.
    *(f"{delimiter}{ASCII[:200]}{delimiter}" for delimiter in "12"),
    *(f"{delimiter}{ASCII[300:499]}{delimiter}" for delimiter in "34"),
    ASCII[:100],
    ASCII[100:200],
    # Self-overlapping matches, and a match that ends inside a multibyte UTF-8 character.
    "x" * 200,
    "y" * 201,
    "\x00" * 3000,
    "tick tock " * 400,
    *(generate_text(52, 40) + ending for ending in "éè"),
    generate_text(53, 12_000) + " " + generate_text(53, 50),
]

BYTES = st.one_of(
    st.binary(max_size=300), st.lists(st.sampled_from(b"\0ab\xff")).map(bytes)
)


def brute_force(texts: list[str | None], length: int):
    encoded = [(text or "").encode() for text in texts]
    starts_by_doc = [range(len(data) - length + 1) for data in encoded]
    counts = Counter(
        d[s : s + length]
        for d, starts in zip(encoded, starts_by_doc, strict=True)
        for s in starts
    )
    for data, starts in zip(encoded, starts_by_doc, strict=True):
        mask = [False] * len(data)
        for start in starts:
            if counts[data[start : start + length]] > 1:
                mask[start : start + length] = [True] * length
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, mask, strict=True) if not is_removed
        )
        yield deduped_bytes, len(data), sum(mask), mask_to_spans(mask)


@settings(deadline=None)
@given(BYTES, st.integers(1, 40))
def test_sorts_suffixes_and_computes_lcp_array(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffixes = sort_suffixes(text, depth)
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    assert compute_lcp_array(text, suffixes, depth)[1:].tolist() == expected_lcp


def test_full_depth_sort_produces_standard_suffix_array():
    text = np.frombuffer(b"mississippi", np.uint8)
    assert sort_suffixes(text, 11).tolist() == [10, 7, 4, 1, 0, 9, 8, 6, 3, 5, 2]


@pytest.mark.parametrize(
    "options", [{"length": 200}, {"length": 200, "shard_bytes": 1000}, {"length": 24}]
)
def test_byte_deduplication_matches_brute_force(spark, options):
    rows = collect_sorted(remove_repeated_bytes(documents(spark, TEXTS), **options))
    actual = [
        (row["kept"], row["n_bytes"], row["n_removed"], row["removed"]) for row in rows
    ]
    assert actual == list(brute_force(TEXTS, options["length"]))


def test_duplicate_chunk_bytes_are_stored_once(spark):
    text = generate_text(60, 200)
    with mock.patch.object(
        suffix_dedup, "store", wraps=suffix_dedup.store
    ) as store_spy:
        deduped_df = remove_repeated_bytes(documents(spark, [text] * 100))
    stored_dfs = [
        call.args[0]
        for call in store_spy.call_args_list
        if "bytes" in call.args[0].columns
    ]
    stored_bytes = sum(len(row.bytes) for df in stored_dfs for row in df.collect())
    assert 0 < stored_bytes < 10 * len(text.encode())
    assert {row["kept"] for row in collect_sorted(deduped_df)} == {b""}


def test_isolates_skewed_chunks_without_joining_payloads(spark, capsys):
    texts = [
        f"{generate_text(seed, 40)} {generate_text(0, 60)} {generate_text(100 + seed, 40)}"
        for seed in range(2, 20)
    ]
    find_spans = suffix_dedup._repeated_spans
    with mock.patch.object(
        suffix_dedup, "_repeated_spans", wraps=find_spans
    ) as find_spans_spy:
        deduped_df = remove_repeated_bytes(documents(spark, texts), shard_bytes=1000)
    find_spans_spy.call_args_list[1].args[0].explain()
    assert "Join" not in capsys.readouterr().out
    assert [row["kept"] for row in collect_sorted(deduped_df)] == [
        expected for expected, *_ in brute_force(texts, 200)
    ]
