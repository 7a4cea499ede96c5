"""Line-level quality filtering: remove failing lines, then reject documents that lost too much."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkgauge.llm.arrays import (
    build_coverage_mask,
    find_first_occurrences,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_runs,
    sum_segments,
)
from linkgauge.llm.frames import ColumnBatch, annotate
from linkgauge.llm.words import Words

SYMBOLS = "#*$%&|<>"
SENTENCE_MARK = r"[.,;:!?…。、，！？؟،।]"
REPEATED_PUNCTUATION = r"[!?]{2,}"

# Separators between menu or breadcrumb entries.
MENU_SEPARATORS = ("|", ">", ">>", "»", "›", "·", "•", "/", "::")

# Site navigation patterns, matched against the whole line.
NAVIGATION_LINES = (
    "skip to (main )?content",
    "back to top",
    "(next|previous) (page|post|article)",
    "read more",
    "(log|sign) (in|out|up)",
    r"page \d+ of \d+",
    r"share (this|on \w+)",
)

# Phrases that mark a short line as a legal or technical notice.
NOTICE_PHRASES = (
    "all rights reserved",
    r"(copyright|©) ?(\(c\) |© )?\d{4}",
    "licensed under",
    r"(released|distributed) under .*licen[cs]e",
    "privacy policy",
    "terms of (use|service)",
    "cookie policy",
    "uses? cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_OUTPUT_SCHEMA = """
    text string, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, base_failed boolean, n_navigation_lines long, n_boilerplate_lines long,
    n_punctuation_lines long, lost_chars long, kept boolean
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds used by ``clean_lines``."""

    # Per document: minimum word count, and maximum percentage of words in repeated n-grams.
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    # Per line: limits on symbols per character and on repeated punctuation (e.g. "!!") per word.
    max_symbol_percent: int = 20
    max_shout_percent: int = 25
    # A line without punctuation is a fragment below this range, and a keyword list above it.
    unpunctuated_words: tuple[int, int] = (3, 60)
    max_menu_entry_words: int = 3
    max_notice_words: int = 30
    min_repeated_line_words: int = 5
    # Maximum percentage of words that repeat the previous word, in lines with at least
    # ``min_repeated_line_words`` words.
    max_echo_percent: int = 40
    # Maximum percentage of word characters that can be removed before a document is rejected.
    max_lost_percent: int = 50


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove failing lines from ``text`` and flag the documents that pass in ``kept``.

    These metrics describe the input text: ``n_words``; ``word_chars``, the code points in those
    words; ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and
    ``n_repeat_words``, the words covered by n-grams that occur more than once in the text.
    ``base_failed`` flags documents with too few words or too many repeated words.

    A removed line is counted under the first rule it fails, in ``n_navigation_lines``,
    ``n_boilerplate_lines`` or ``n_punctuation_lines``, and its word characters in ``lost_chars``.
    A document is kept unless ``base_failed`` is set or it lost more than ``max_lost_percent``.

    Rows are evaluated independently, with no shuffle. Null text is treated as empty and rejected.
    """
    return annotate(docs, partial(_apply_quality_rules, rules=rules), _OUTPUT_SCHEMA)


class _Lines:
    """A batch of texts split into lines, with the per-line statistics used by the rules."""

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts.fill_null(""), "\n")
        self.values = line_lists.values
        self.offsets = line_lists.offsets.to_numpy()
        self.owners = lengths_to_segment_ids(np.diff(self.offsets))
        self.words = Words(self.values)
        self.n_words = self.words.counts
        self.chars = sum_segments(
            pc.utf8_length(self.words.values).to_numpy(), self.words.offsets
        )
        self.symbols = self.count(f"[{SYMBOLS}]")
        codes = self.values.dictionary_encode().indices.to_numpy()
        is_duplicate = find_first_occurrences(self.owners << 32 | codes) != np.arange(
            len(codes)
        )
        self.repeats = is_duplicate & (self.n_words > 0)

    def count(self, pattern: str) -> np.ndarray:
        return (
            pc.count_substring_regex(self.values, pattern).to_numpy().astype(np.int64)
        )

    def match(self, pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(self.values, pattern, ignore_case=True)
        return matches.to_numpy(zero_copy_only=False)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return sum_segments(values, self.offsets)

    def join(self, keep_mask: np.ndarray) -> pa.Array:
        line_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(self.per_text(keep_mask)), self.values.filter(keep_mask)
        )
        return pc.binary_join(line_lists, pa.scalar("\n", self.values.type))


def _is_navigation(lines: _Lines, rules: QualityRules) -> np.ndarray:
    is_separator = pc.is_in(lines.words.values, pa.array(MENU_SEPARATORS))
    n_separators = sum_segments(
        is_separator.to_numpy(zero_copy_only=False), lines.words.offsets
    )
    has_short_entries = lines.n_words - n_separators <= rules.max_menu_entry_words * (
        n_separators + 1
    )
    is_nav_phrase = lines.match(
        rf"^[\s\pP\pS]*({'|'.join(NAVIGATION_LINES)})[\s\pP\pS]*$"
    )
    return (n_separators >= 2) & has_short_entries | is_nav_phrase


def _is_boilerplate(lines: _Lines, rules: QualityRules) -> np.ndarray:
    is_notice = lines.match("|".join(NOTICE_PHRASES)) & (
        lines.n_words <= rules.max_notice_words
    )
    repeats_previous = np.ones(len(lines.words.values), bool)
    repeats_previous[
        find_runs(lines.words.word_hashes, lengths_to_segment_ids(lines.n_words))[0]
    ] = False
    n_repeats = sum_segments(repeats_previous, lines.words.offsets)
    is_repetitive = lines.repeats | (
        100 * n_repeats > rules.max_echo_percent * lines.n_words
    )
    return is_notice | is_repetitive & (lines.n_words >= rules.min_repeated_line_words)


def _is_badly_punctuated(lines: _Lines, rules: QualityRules) -> np.ndarray:
    min_words, max_words = rules.unpunctuated_words
    out_of_range = (lines.n_words > 0) & (lines.n_words < min_words) | (
        lines.n_words > max_words
    )
    has_excess_symbols = (lines.symbols > 2) & (
        100 * lines.symbols > rules.max_symbol_percent * lines.chars
    )
    has_excess_punctuation = (
        100 * lines.count(REPEATED_PUNCTUATION)
        > rules.max_shout_percent * lines.n_words
    )
    return (
        out_of_range & ~lines.match(SENTENCE_MARK)
        | has_excess_symbols
        | has_excess_punctuation
    )


def _count_repeated_words(lines: _Lines, width: int) -> np.ndarray:
    """Count the words covered by n-grams that repeat within each text. N-grams may span lines."""
    text_indices = np.repeat(lines.owners, lines.n_words)
    starts = np.flatnonzero(
        text_indices[: max(len(text_indices) - width + 1, 0)]
        == text_indices[width - 1 :]
    )
    first_indices = lines.words.first_equal_window(
        starts, width, scopes=text_indices[starts]
    )
    repeated_starts = starts[np.bincount(first_indices)[first_indices] > 1]
    coverage_mask = build_coverage_mask(
        len(text_indices), repeated_starts, repeated_starts + width
    )
    return sum_segments(coverage_mask, lines.words.offsets[lines.offsets])


def _apply_quality_rules(batch: pa.RecordBatch, rules: QualityRules) -> ColumnBatch:
    lines = _Lines(batch["text"])
    navigation_mask = _is_navigation(lines, rules)
    boilerplate_mask = _is_boilerplate(lines, rules) & ~navigation_mask
    punctuation_mask = (
        _is_badly_punctuated(lines, rules) & ~navigation_mask & ~boilerplate_mask
    )
    failed_mask = navigation_mask | boilerplate_mask | punctuation_mask

    n_words = lines.per_text(lines.n_words)
    word_chars = lines.per_text(lines.chars)
    n_repeat_words = _count_repeated_words(lines, rules.repeat_window)
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    lost_chars = lines.per_text(lines.chars * failed_mask)
    return {
        "text": lines.join(~failed_mask),
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": lines.per_text(lines.symbols),
        "n_dup_lines": lines.per_text(lines.repeats),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "n_navigation_lines": lines.per_text(navigation_mask),
        "n_boilerplate_lines": lines.per_text(boilerplate_mask),
        "n_punctuation_lines": lines.per_text(punctuation_mask),
        "lost_chars": lost_chars,
        "kept": ~base_failed
        & (100 * lost_chars <= rules.max_lost_percent * word_chars),
    }
