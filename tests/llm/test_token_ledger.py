from __future__ import annotations

import base64
from collections import Counter

import pytest

from linkgauge.llm.queries import read_table, token_totals
from linkgauge.llm.token_ledger import TokenLedger
from linkgauge.llm.tokenizer import Tokenizer
from tests.llm.corpus import generate_text, table
from tests.support import crash_before_commit


def toy_tokenizer(name: str, *merges: bytes) -> Tokenizer:
    tokens = [*(bytes([byte]) for byte in range(256)), *merges]
    lines = (
        base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens)
    )
    return Tokenizer(name, b"\n".join(lines))


PLAIN = toy_tokenizer("toy")
MERGING = toy_tokenizer("toy", b"ka", b"lo")


def make_document(
    doc_id: int, n_words: int, source: str | None = "web", lang: str | None = "aa"
) -> dict:
    return {
        "doc_id": doc_id,
        "text": generate_text(doc_id, n_words) or None,
        "source": source,
        "lang": lang,
    }


FIRST_BATCH = [
    make_document(1, 10),
    make_document(2, 20),
    make_document(3, 30, "books"),
    make_document(4, 0, None, None),
]
REVISED_DOCS = [
    make_document(1, 15),
    make_document(2, 20, "news"),
    make_document(5, 50),
]
SECOND_BATCH = [*REVISED_DOCS, FIRST_BATCH[3]]


def expected_totals(rows: list[dict], tokenizer: Tokenizer) -> set[tuple]:
    totals: dict[tuple, Counter] = {}
    for row in rows:
        text = row["text"] or ""
        n_tokens = len(tokenizer._encoding.encode_ordinary(text))
        group = totals.setdefault(
            (row["source"], row["lang"], tokenizer.version), Counter()
        )
        group.update(docs=1, size=len(text.encode()), tokens=n_tokens)
    return {(*key, *sums.values()) for key, sums in totals.items()}


def stored(ledger: TokenLedger) -> set[tuple]:
    return set(map(tuple, ledger.totals().collect()))


@pytest.fixture
def ledger(spark, tmp_path) -> TokenLedger:
    ledger = TokenLedger(spark, str(tmp_path), MERGING)
    assert ledger.apply("first", upserts=table(spark, FIRST_BATCH + FIRST_BATCH))
    return ledger


def test_totals_are_exact_after_upserts_and_deletes(spark, ledger):
    assert stored(ledger) == expected_totals(FIRST_BATCH, MERGING)
    deletes_df = table(spark, [{"doc_id": 3}, {"doc_id": 3}, {"doc_id": 99}])
    ledger.apply("second", upserts=table(spark, REVISED_DOCS), deletes=deletes_df)
    ledger.apply("third", deletes=deletes_df)
    assert not ledger.apply("first", upserts=table(spark, FIRST_BATCH))
    assert stored(ledger) == expected_totals(SECOND_BATCH, MERGING)
    assert sorted(row.doc_id for row in ledger.documents().collect()) == [1, 2, 4, 5]


def test_uncommitted_batch_has_no_effect_until_retried(spark, ledger):
    with crash_before_commit(1):
        ledger.sync("second", table(spark, SECOND_BATCH))
    assert stored(ledger) == expected_totals(FIRST_BATCH, MERGING)
    assert ledger.sync("second", table(spark, SECOND_BATCH))
    assert stored(ledger) == expected_totals(SECOND_BATCH, MERGING)
    entries = ledger._entries().where("batch = 1").select("doc_id", "sign").collect()
    assert sorted(entries) == [(1, -1), (1, 1), (2, -1), (2, 1), (3, -1), (5, 1)]


def test_totals_are_grouped_by_tokenizer_version(spark, ledger, tmp_path):
    TokenLedger(spark, str(tmp_path), PLAIN).sync("first", table(spark, SECOND_BATCH))
    assert stored(ledger) == expected_totals(FIRST_BATCH, MERGING) | expected_totals(
        SECOND_BATCH, PLAIN
    )


def test_chunking_long_text_preserves_token_count():
    text = generate_text(0, 60_000).replace(". ", ".  \n ")
    assert MERGING.count(text) == len(MERGING._encoding.encode_ordinary(text))
    assert PLAIN.count("x" * 250_000 + " " * 2_000_000) == 2_250_000


def test_sample_totals_match_full_recount(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = read_table(spark, data_dir, "documents").toArrow().to_pylist()
    actual = set(map(tuple, token_totals(spark, data_dir).collect()))
    assert actual == expected_totals(rows, Tokenizer.load("byte_bpe_50k"))
