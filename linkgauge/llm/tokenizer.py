"""Count tokens with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from linkgauge.llm.frames import ColumnBatch, annotate

# Pre-tokenization pattern, applied before the byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Long texts are encoded in segments. Each ends before a space that follows a word, where the
# pre-tokenizer splits anyway. If there is no such boundary, the text is split at this limit.
SEGMENT_CHARS = 100_000
_SEGMENT = re.compile(
    rf"(?s).{{1,{SEGMENT_CHARS}}}(?:\Z|(?<=\S)(?= ))|.{{{SEGMENT_CHARS}}}"
)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer with a tiktoken-format vocabulary: one base64 token and its rank per line."""

    name: str
    vocabulary: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Load ``NAME.tiktoken`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        vocab_path = Path(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
        return cls(name, vocab_path.read_bytes())

    @property
    def version(self) -> str:
        """The name plus a content hash, so editing the vocabulary or pattern changes the version."""
        digest = hashlib.sha256(self.vocabulary + self.pattern.encode()).hexdigest()
        return f"{self.name}@{digest[:12]}"

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        entries = map(bytes.split, self.vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            self.name, pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def count(self, text: str | None) -> int:
        return sum(
            len(self._encoding.encode_ordinary(segment))
            for segment in _split_segments(text or "")
        )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_tokens``, which is 0 for a null text. Special tokens are encoded as ordinary text."""
    return annotate(docs, partial(_count, tokenizer=tokenizer), "n_tokens long")


def _split_segments(text: str) -> Iterator[str]:
    return (match[0] for match in _SEGMENT.finditer(text))


def _count(batch: pa.RecordBatch, tokenizer: Tokenizer) -> ColumnBatch:
    return {"n_tokens": [tokenizer.count(text) for text in batch["text"].to_pylist()]}
