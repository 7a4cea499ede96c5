"""Helpers for building small test corpora. Text is generated from random syllables."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = ("ka", "lo", "mi", "ren", "sü", "ta", "vo", "zé", "bu", "ne", "pi", "dor")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "two words",
    "nul\x00inside 日本語 😀 no\xa0break",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def mutate(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


def table(
    spark: SparkSession, rows: list[dict], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    )


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()


def mask_to_spans(mask: list[bool]) -> list[dict]:
    matches = re.finditer("x+", "".join("x" if flag else " " for flag in mask))
    return [{"start": match.start(), "end": match.end()} for match in matches]
