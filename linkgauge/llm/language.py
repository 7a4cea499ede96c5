"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists character n-grams by descending frequency. The distance between a document and a
language is the out-of-place measure: the sum of n-gram rank differences between their profiles.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from linkgauge.functions.expressions import alias_columns
from linkgauge.llm.arrays import lengths_to_offsets, concat_ranges
from linkgauge.llm.frames import ColumnBatch, annotate, iter_slices, store
from linkgauge.operators.relational import first_per_key

UNDETERMINED = "und"

# Limits the size of the model collected to the driver and sent to tasks; exceeding it is an error.
MAX_LANGUAGES = 10_000

# An n-gram of one to three characters is encoded by packing its code points into one integer.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """The n-grams of all profiles in ascending order, each with its language index and rank."""

    languages: list[str]
    length: int
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance from ``profile`` to each language, scaled to [0, 1].

        An n-gram missing from a language gets the maximum penalty, ``self.length``.
        """
        starts = np.searchsorted(self.grams, profile)
        match_counts = np.searchsorted(self.grams, profile, side="right") - starts
        indices = concat_ranges(starts, match_counts)
        rank_diffs = np.abs(
            self.ranks[indices] - np.repeat(np.arange(len(profile)), match_counts)
        )
        match_scores = np.maximum(self.length - rank_diffs, 0)
        totals = np.bincount(self.owners[indices], match_scores, len(self.languages))
        return 1 - totals / (self.length * len(profile))


def learn_profiles(labelled_docs: DataFrame, length: int = 1000) -> LanguageProfiles:
    """Rank the ``length`` most frequent n-grams of each ``lang``, counted over all its texts.

    Rows with a null ``lang`` or ``text`` are ignored. Ties are broken by shorter n-gram, then
    by lower code points.
    """
    texts = labelled_docs.select("lang", "text").dropna()
    counts = texts.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, n long"
    )
    totals = counts.groupBy("lang", "gram").agg(*alias_columns(n="sum(n)"))
    top_ngrams = store(first_per_key(totals, ["lang"], [desc("n"), "gram"], length))
    if top_ngrams.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    sort_keys = [("lang", "ascending"), ("n", "descending"), ("gram", "ascending")]
    entries = top_ngrams.toArrow().sort_by(sort_keys)
    labels = entries["lang"].to_numpy()
    languages, starts, lang_ids = np.unique(
        labels, return_index=True, return_inverse=True
    )
    ngrams = entries["gram"].to_numpy()
    ranks = np.arange(len(entries)) - starts[lang_ids]
    order = np.argsort(ngrams)
    return LanguageProfiles(
        list(languages), length, *(x[order] for x in (ngrams, lang_ids, ranks))
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, length: int = 300
) -> DataFrame:
    """Add ``lang_pred``, the language nearest to the top ``length`` n-grams of ``text``.

    ``score`` is 1 minus the distance, and ties are broken by language name. Text that is null or
    has no letters gets ``und`` with score 0, as does every text if ``profiles`` is empty.
    Each row is classified independently on its full text, with no shuffle.
    """
    predict = partial(_predict, profiles=profiles, length=length)
    return annotate(docs, predict, "lang_pred string, score double")


def _to_code_points(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's lowercase code points with space-padded words; empty if no letters."""
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    unique_points = np.flatnonzero(np.bincount(code_points))
    categories = np.zeros(unique_points[-1] + 1, np.uint8)
    categories[unique_points] = [
        ord(unicodedata.category(chr(cp))[0]) for cp in unique_points
    ]
    categories = categories[code_points]
    is_letter = categories == ord("L")
    code_points = np.where(is_letter | (categories == ord("M")), code_points, _SPACE)
    offsets = lengths_to_offsets([len(text) for text in padded]).tolist()
    return [
        code_points[start : end if is_letter[start:end].any() else start]
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    ]


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of the space-padded words, and their counts."""
    unigrams = code_points.astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    in_word = code_points != _SPACE
    ngrams = [
        unigrams[in_word],
        bigrams[in_word[:-1] | in_word[1:]],
        trigrams[in_word[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_slices(batches, "text"):
        texts_by_lang: dict[str, list[np.ndarray]] = {}
        for lang, code_points in zip(
            batch["lang"].to_pylist(), _to_code_points(batch["text"]), strict=True
        ):
            texts_by_lang.setdefault(lang, []).append(code_points)
        for lang, code_points in texts_by_lang.items():
            ngrams, counts = _count_ngrams(np.concatenate(code_points))
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )


def _predict(
    batch: pa.RecordBatch, profiles: LanguageProfiles, length: int
) -> ColumnBatch:
    languages = [UNDETERMINED] * len(batch)
    scores = np.zeros(len(batch))
    for row, code_points in enumerate(_to_code_points(batch["text"])):
        if len(code_points) and profiles.languages:
            ngrams, counts = _count_ngrams(code_points)
            distances = profiles.distances(
                ngrams[np.argsort(-counts, stable=True)[:length]]
            )
            nearest = distances.argmin()
            languages[row], scores[row] = (
                profiles.languages[nearest],
                1 - distances[nearest],
            )
    return {"lang_pred": languages, "score": scores}
