"""Deduplicate passages using super-k-mer partitioning, keeping the first occurrence.

A window's *minimiser* is the smallest hash among its word 5-grams. Identical windows have the
same minimiser, so they go to the same bucket. Consecutive windows usually share a minimiser, and
each such run is packed into one string, a *super-k-mer*. This reduces shuffle volume from twenty
times the text size to three times. Each bucket unpacks its super-k-mers and sorts the windows to
find duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from linkgauge.functions.expressions import alias_columns
from linkgauge.llm.arrays import (
    find_first_occurrences,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    rolling_reduce,
    sum_segments,
)
from linkgauge.llm.frames import (
    ColumnBatch,
    annotate,
    map_slices,
    get_shuffle_partitions,
    iter_slices,
    store,
)
from linkgauge.llm.spans import SPANS_TYPE, attach_spans, mask_to_spans, spans_to_mask
from linkgauge.llm.words import Words
from linkgauge.operators.relational import union_all

MINIMISER_WORDS = 5

# Number of bits in the bitmap of hot minimisers. Bounds the broadcast size.
_HOT_KEY_SLOTS = 2**24
_ORDINARY = -1

_PACKED_SCHEMA = "bucket long, doc_id long, start int, end int, words string"
_REPEAT_SCHEMA = "doc_id long, start int, end int"


def remove_repeated_windows(
    docs: DataFrame, window: int = 20, passes: int = 2, bucket_words: int = 500_000
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start position, and are matched against the
    input text. ``text`` is replaced by the remaining words joined with single spaces. Adds
    ``n_words``, ``n_removed`` and ``removed``, the maximal removed spans as word offsets.

    Buckets are processed over ``passes`` scans to reduce peak shuffle disk usage. A task holds
    one bucket of about ``bucket_words`` words in memory. Neither setting affects the result.

    Null text is treated as empty, and a text shorter than one window keeps all its words. Rows
    with the same ``doc_id`` are treated as one document and have the same spans removed. No words
    are removed from rows with a null ``doc_id``.
    """
    texts = docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    routing = _plan_routing(texts, window, passes, bucket_words)

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _find_repeated_spans(batches, window, bucket_words)

    duplicate_spans = union_all(
        store(
            texts.mapInArrow(
                partial(_pack_super_kmers, routing=routing, turn=pass_index),
                _PACKED_SCHEMA,
            )
            .groupBy("bucket")
            .applyInArrow(find_bucket_duplicates, _REPEAT_SCHEMA)
        )
        for pass_index in range(passes)
    )
    output_schema = f"text string, n_words long, n_removed long, removed {SPANS_TYPE}"
    return annotate(
        attach_spans(docs, duplicate_spans), _remove_word_spans, output_schema
    )


@dataclass(frozen=True)
class _RoutingPlan:
    window: int
    passes: int
    buckets: int
    crowded: Broadcast


def _plan_routing(
    texts: DataFrame, window: int, passes: int, bucket_words: int
) -> _RoutingPlan:
    """Choose the bucket count and detect the hot minimisers that would cause skew."""
    loads = map_slices(
        texts,
        partial(_estimate_minimiser_loads, window=window),
        "slot long, words long",
    )
    slot_loads = (
        loads.groupBy("slot")
        .agg(*alias_columns(words="sum(words)"))
        .groupBy(
            *alias_columns(slot=f"if(words > {bucket_words // 2}, slot, {_ORDINARY})")
        )
        .agg(*alias_columns(words="sum(words)"))
        .toArrow()
    )
    slots = slot_loads["slot"].to_numpy()
    is_hot = np.zeros(_HOT_KEY_SLOTS, bool)
    is_hot[slots[slots != _ORDINARY]] = True
    min_buckets = int(slot_loads["words"].to_numpy().sum()) // bucket_words
    hot_key_bitmap = texts.sparkSession.sparkContext.broadcast(
        np.packbits(is_hot, bitorder="little")
    )
    return _RoutingPlan(
        window,
        passes,
        max(min_buckets, 4 * passes * get_shuffle_partitions(texts)),
        hot_key_bitmap,
    )


def _build_super_kmers(
    words: Words, window: int, hot_key_bitmap: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the key, text index, start and word count of each run of windows sharing a key.

    The key is the minimiser. Hot minimisers are replaced by the hash of the whole window, which
    spreads windows containing a very common n-gram across all buckets.
    """
    starts, text_indices = words.windows(window)
    ngram_size = min(MINIMISER_WORDS, window)
    keys = rolling_reduce(
        words.hashes(ngram_size), window - ngram_size + 1, np.minimum
    )[starts]
    if hot_key_bitmap is not None:
        slots = keys % _HOT_KEY_SLOTS
        hot_indices = np.flatnonzero(hot_key_bitmap[slots >> 3] >> (slots & 7) & 1)
        keys[hot_indices] = words.hashes(window)[starts[hot_indices]]
    run_starts, run_lengths = find_runs(keys, text_indices)
    return (
        keys[run_starts],
        text_indices[run_starts],
        starts[run_starts],
        run_lengths + window - 1,
    )


def _estimate_minimiser_loads(batch: pa.RecordBatch, window: int) -> ColumnBatch:
    """Estimate how many words a slice would shuffle for each minimiser slot.

    Slots with only one distinct super-k-mer are aggregated under ``_ORDINARY``.
    """
    words = Words(batch["text"])
    keys, _, starts, sizes = _build_super_kmers(words, window)
    hash_cumsum = lengths_to_offsets(words.word_hashes.view(np.int64))
    _, distinct_indices = np.unique(
        hash_cumsum[starts + sizes] - hash_cumsum[starts], return_index=True
    )
    slots = (keys[distinct_indices] % _HOT_KEY_SLOTS).astype(np.int64)
    _, slot_indices, slot_counts = np.unique(
        slots, return_inverse=True, return_counts=True
    )
    slots[slot_counts[slot_indices] == 1] = _ORDINARY
    slots, slot_indices = np.unique(slots, return_inverse=True)
    return {
        "slot": slots,
        "words": np.bincount(slot_indices, sizes[distinct_indices]).astype(np.int64),
    }


def _pack_super_kmers(
    batches: Iterable[pa.RecordBatch], routing: _RoutingPlan, turn: int
) -> Iterator[pa.RecordBatch]:
    """Yield the packed super-k-mers for the buckets assigned to pass number ``turn``."""
    for batch in iter_slices(batches, "text"):
        words = Words(batch["text"])
        keys, text_indices, starts, sizes = _build_super_kmers(
            words, routing.window, routing.crowded.value
        )
        buckets = (keys % routing.buckets).astype(np.int64)
        in_pass = buckets % routing.passes == turn
        text_indices = text_indices[in_pass]
        starts = starts[in_pass]
        sizes = sizes[in_pass]
        doc_positions = starts - words.offsets[text_indices]
        packed = {
            "bucket": buckets[in_pass],
            "doc_id": batch["doc_id"].take(text_indices),
            "start": doc_positions.astype(np.int32),
            "end": (doc_positions + sizes).astype(np.int32),
            "words": words.join(concat_ranges(starts, sizes), sizes),
        }
        yield from _split_duplicates(pa.record_batch(packed), routing.buckets)


def _split_duplicates(
    packed: pa.RecordBatch, n_buckets: int = 1
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split super-k-mers into first occurrences, in corpus order, and later duplicates.

    A duplicate is removed in full, so its ``words`` is set to null and it can go to any bucket.
    """
    packed = packed.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    first_indices = find_first_occurrences(
        packed["words"].dictionary_encode().indices.to_numpy()
    )
    doc_ids = packed["doc_id"].to_numpy()
    starts = packed["start"].to_numpy()
    is_duplicate = (doc_ids != doc_ids[first_indices]) | (
        starts != starts[first_indices]
    )
    duplicate_columns = [
        pa.array((doc_ids[is_duplicate] + starts[is_duplicate]) % n_buckets),
        *packed.select(["doc_id", "start", "end"]).filter(is_duplicate).columns,
        pa.nulls(is_duplicate.sum(), packed["words"].type),
    ]
    originals = packed.filter(first_indices == np.arange(len(first_indices)))
    return originals, pa.record_batch(duplicate_columns, schema=packed.schema)


def _find_repeated_spans(
    batches: Iterable[pa.RecordBatch], window: int, bucket_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's duplicate spans, periodically deduplicating the buffer to save memory."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        yield _to_span_batch(batch.filter(batch["words"].is_null()))
        buffer.append(batch.drop_null())
        if window * sum(map(len, buffer[1:])) > bucket_words:
            originals, duplicates = _split_duplicates(pa.concat_batches(buffer))
            buffer = [originals]
            yield _to_span_batch(duplicates)
    originals, duplicates = _split_duplicates(pa.concat_batches(buffer))
    yield _to_span_batch(duplicates)
    yield _find_duplicate_windows(originals, window)


def _find_duplicate_windows(packed: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans of windows that duplicate an earlier one. Input must be in corpus order."""
    words = Words(packed["words"])
    starts, row_indices = words.windows(window)
    is_duplicate = words.first_equal_window(starts, window) != np.arange(len(starts))
    run_starts, run_lengths = find_runs(is_duplicate, row_indices)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    row_indices = row_indices[run_starts]
    doc_positions = (
        packed["start"].to_numpy()[row_indices]
        + starts[run_starts]
        - words.offsets[row_indices]
    )
    doc_ids = packed["doc_id"].take(row_indices)
    return _to_span_batch(
        {
            "doc_id": doc_ids,
            "start": doc_positions,
            "end": doc_positions + run_lengths + window - 1,
        }
    )


def _to_span_batch(columns: ColumnBatch | pa.RecordBatch) -> pa.RecordBatch:
    bounds = {name: pa.array(columns[name], pa.int32()) for name in ("start", "end")}
    return pa.record_batch({"doc_id": columns["doc_id"], **bounds})


def _remove_word_spans(batch: pa.RecordBatch) -> ColumnBatch:
    words = Words(batch["text"])
    removed_mask = spans_to_mask(batch["removed"], words.offsets)
    n_removed = sum_segments(removed_mask, words.offsets)
    return {
        "text": words.join(np.flatnonzero(~removed_mask), words.counts - n_removed),
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": mask_to_spans(removed_mask, words.offsets),
    }
