"""Remove every occurrence of long repeated byte substrings using sharded suffix arrays.

A substring's *minimiser* (the ``anchor`` column) is the smallest hash among its 32-byte k-mers,
so identical substrings have the same minimiser. Texts are split into overlapping *chunks* whose
substrings share a minimiser, and the chunks are sharded by it. In a shard's suffix array,
adjacent entries with a long common prefix are duplicates. A chunk whose minimiser occurs only
once cannot contain a duplicate and is filtered out before sharding. Identical chunks are
deduplicated by digest (the ``piece`` column), so only one copy is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from linkgauge.functions.expressions import alias_columns
from linkgauge.llm.arrays import (
    mix,
    lengths_to_offsets,
    lengths_to_segment_ids,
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
    store,
)
from linkgauge.llm.spans import (
    SPANS_TYPE,
    attach_spans,
    mask_to_spans,
    merge_spans,
    spans_to_mask,
)
from linkgauge.llm.suffix_array import compute_lcp_array, sort_suffixes

MINIMISER_BYTES = 32

# Periodic text has a single minimiser throughout. Capping the substrings per chunk splits it
# into identical chunks that can be deduplicated.
_MAX_CHUNK_STRINGS = 1024

# Approximate number of chunks produced by re-chunking one chunk.
_RECHUNK_FACTOR = 13

# Minimisers are computed in blocks of this many positions so the data stays in the CPU cache.
_BLOCK_SIZE = 2**15


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, shard_bytes: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs elsewhere.

    Matches may overlap or occur within one text, but never cross text boundaries. All are found
    in the input text. Adds ``n_bytes``, ``n_removed``, ``removed`` (the maximal byte spans) and
    ``kept`` (the remaining bytes). ``kept`` is binary because a span can split a character.

    A task sorts one shard of about ``shard_bytes`` at a time. This does not affect the result.

    Null text is treated as empty. Duplicate rows count as repeated text, and rows with the same
    ``doc_id`` have the same spans removed. Rows with a null ``doc_id`` are excluded from matching
    and keep all their bytes.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        *alias_columns(id="doc_id", bytes="CAST(text AS BINARY)", copies="1L")
    )
    spans = _repeated_spans(texts, length, min(MINIMISER_BYTES, length), shard_bytes)
    output_schema = f"kept binary, n_bytes long, n_removed long, removed {SPANS_TYPE}"
    return annotate(
        attach_spans(docs, spans.withColumnRenamed("id", "doc_id")),
        _remove_byte_spans,
        output_schema,
    )


def _repeated_spans(
    texts: DataFrame, length: int, anchor: int, shard_bytes: int
) -> DataFrame:
    """Return duplicate spans (``id``, ``start``, ``end``), counting each text ``copies`` times.

    ``anchor`` is the minimiser width in bytes. Identical chunks are sorted once, weighted by
    their count. If a minimiser's distinct chunks do not fit in one shard, they are re-chunked
    recursively with wider, more selective minimisers. At the limit the minimiser covers the
    whole substring, so no minimiser has two distinct chunks.
    """
    chunks = store(_find_candidate_chunks(texts, length, anchor))
    distinct_chunks = store(
        chunks.groupBy("anchor", "piece", "size").agg(
            *alias_columns(copies="sum(copies)", first="min(struct(id, place))")
        )
    )
    loads = store(
        distinct_chunks.groupBy("anchor").agg(*alias_columns(load="sum(size)"))
    )
    total_load, max_load = loads.selectExpr(
        "ifnull(sum(load), 0)", "ifnull(max(load), 0)"
    ).first()
    n_shards = max(total_load // shard_bytes, 4 * get_shuffle_partitions(texts))
    needs_rechunk = max_load > shard_bytes and anchor < length
    # Flag hot keys before attaching the chunk bytes, so separating them does not shuffle any text.
    if needs_rechunk:
        hot_keys = loads.where(col("load") > shard_bytes).select(
            "anchor", *alias_columns(crowded="true")
        )
        flagged_chunks = distinct_chunks.join(store(hot_keys), "anchor", "left").fillna(
            {"crowded": False}
        )
    else:
        flagged_chunks = distinct_chunks.withColumn("crowded", lit(False))
    chunks_with_bytes = store(_with_chunk_bytes(flagged_chunks, texts))

    def find_spans_by_shard(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("shard", pmod(xxhash64("anchor"), lit(n_shards)))
            .repartition(get_shuffle_partitions(df), "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _find_duplicate_spans(shard, length),
                "id binary, start int, end int",
            )
        )

    if needs_rechunk:
        hot_chunks = chunks_with_bytes.where("crowded").selectExpr(
            "piece id", "bytes", "copies"
        )
        next_width = length - (length - anchor) // _RECHUNK_FACTOR
        chunk_spans = merge_spans(
            _repeated_spans(hot_chunks, length, next_width, shard_bytes), "id"
        )
        chunk_spans = chunk_spans.unionByName(
            find_spans_by_shard(chunks_with_bytes.where("NOT crowded"))
        )
    else:
        chunk_spans = find_spans_by_shard(chunks_with_bytes)
    spans_with_offsets = chunks.join(
        chunk_spans.withColumnRenamed("id", "piece"), "piece"
    )
    return store(
        spans_with_offsets.select(
            "id", *alias_columns(start="place + start", end="place + end")
        )
    )


def _find_candidate_chunks(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Return the digest, offset (``place``) and size of each chunk whose minimiser repeats."""
    id_field = f"id {texts.schema['id'].dataType.simpleString()}"
    compute_metadata = partial(_compute_chunk_metadata, length=length, anchor=anchor)
    schema = f"{id_field}, anchor long, place int, size int, piece binary, copies long, uses long"
    metadata = store(map_slices(texts, compute_metadata, schema, by="bytes"))
    repeated_minimisers = (
        metadata.groupBy("anchor")
        .agg(*alias_columns(uses="sum(uses)"))
        .where("uses > 1")
    )
    return metadata.drop("uses").join(
        store(repeated_minimisers.drop("uses")), "anchor", "semi"
    )


def _with_chunk_bytes(distinct_chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach each distinct chunk's bytes, extracted from its ``first`` occurrence."""
    chunks_by_text = distinct_chunks.groupBy(*alias_columns(id="first.id")).agg(
        *alias_columns(
            wanted="collect_list(struct(anchor, piece, copies, crowded, first.place, size))"
        )
    )
    schema = "anchor long, piece binary, bytes binary, copies long, crowded boolean"
    return map_slices(
        texts.drop("copies").join(store(chunks_by_text), "id"),
        _extract_chunks,
        schema,
        "bytes",
    )


def _digest(piece: bytes | memoryview) -> bytes:
    return hashlib.blake2b(piece, digest_size=16).digest()


def _concatenate(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the values into one byte array and return it with their offsets."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    data = np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), np.uint8)
    return data, lengths_to_offsets(pc.binary_length(values).to_numpy())


def _compute_chunk_metadata(
    batch: pa.RecordBatch, length: int, anchor: int
) -> ColumnBatch:
    data, offsets = _concatenate(batch["bytes"])
    blocks = _iter_minimiser_runs(data, offsets, length, anchor)
    minimisers, starts, run_lengths, repeats_in_run = map(
        np.concatenate, zip(*blocks, strict=True)
    )
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + length <= offsets[text_indices + 1]
    text_indices = text_indices[in_bounds]
    starts = starts[in_bounds]
    sizes = run_lengths[in_bounds] + length - 1
    copies = batch["copies"].to_numpy()[text_indices]
    view = memoryview(data)
    bounds = zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
    return {
        "id": batch["id"].take(text_indices),
        "anchor": minimisers[in_bounds].view(np.int64),
        "place": starts - offsets[text_indices],
        "size": sizes,
        "piece": [_digest(view[start:end]) for start, end in bounds],
        "copies": copies,
        "uses": copies + repeats_in_run[in_bounds],
    }


def _iter_minimiser_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the runs of substrings that share a minimiser, one block at a time.

    The arrays hold each run's minimiser, start offset and substring count, and whether the
    minimiser repeats within the run. Either all of a run's substrings cross a text boundary or
    none do.
    """
    boundaries = np.union1d(offsets, offsets - length + 1)
    position_mask = np.uint64(2 ** (_BLOCK_SIZE + length).bit_length() - 1)
    for block_start in range(0, len(data) + 1, _BLOCK_SIZE):
        hashes = rolling_reduce(
            data[block_start : block_start + _BLOCK_SIZE + length - 1].astype(
                np.uint64
            ),
            anchor,
            mix,
        )
        packed_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        positions = (
            rolling_reduce(packed_keys, length - anchor + 1, np.minimum) & position_mask
        ).view(np.int64)
        starts, run_lengths = find_runs(hashes[positions])
        n_chunks = (run_lengths - 1) // _MAX_CHUNK_STRINGS + 1
        starts = (
            np.repeat(starts, n_chunks)
            + concat_ranges(np.zeros_like(n_chunks), n_chunks) * _MAX_CHUNK_STRINGS
        )
        first, last = np.searchsorted(
            boundaries, [block_start, block_start + len(positions)]
        )
        starts = np.union1d(starts, boundaries[first:last] - block_start)
        run_lengths = np.diff(starts, append=len(positions))
        repeats_in_run = positions[starts] != positions[starts + run_lengths - 1]
        yield hashes[
            positions[starts]
        ], block_start + starts, run_lengths, repeats_in_run


def _extract_chunks(batch: pa.RecordBatch) -> ColumnBatch:
    texts = batch["bytes"].fill_null(b"").to_pylist()
    text_indices = lengths_to_segment_ids(
        pc.list_value_length(batch["wanted"]).to_numpy()
    )
    metadata = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
    starts = metadata["place"].to_numpy()
    sizes = metadata["size"].to_numpy()
    bounds = zip(
        text_indices.tolist(), starts.tolist(), (starts + sizes).tolist(), strict=True
    )
    chunks = [texts[text_index][start:end] for text_index, start, end in bounds]
    # Verify the digest: if different texts share an id, only some of them contain the chunk.
    digest_matches = pc.equal(
        metadata["piece"], pa.array(map(_digest, chunks), metadata["piece"].type)
    )
    verified_chunks = metadata.append_column(
        "bytes", pa.array(chunks, pa.binary())
    ).filter(digest_matches)
    return {
        name: verified_chunks[name]
        for name in ("anchor", "piece", "bytes", "copies", "crowded")
    }


def _find_duplicate_spans(shard: pa.Table, length: int) -> pa.Table:
    """Return the chunk-relative spans of substrings that occur more than once in a shard."""
    data, offsets = _concatenate(shard["bytes"].combine_chunks())
    suffixes = sort_suffixes(data, length)
    # Suffixes that start with the same substring are adjacent, with an LCP of at least ``length``.
    substring_ids = np.cumsum(compute_lcp_array(data, suffixes, length) < length)
    chunk_indices = lengths_to_segment_ids(np.diff(offsets))
    in_bounds = np.arange(len(data)) + length <= offsets[chunk_indices + 1]
    weights = shard["copies"].to_numpy()[chunk_indices] * in_bounds
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[suffixes] = (
        np.bincount(substring_ids, weights[suffixes])[substring_ids] > 1
    )
    is_duplicate &= in_bounds
    run_starts, run_lengths = find_runs(is_duplicate, chunk_indices)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    starts = run_starts - offsets[chunk_indices[run_starts]]
    return pa.table(
        {
            "id": shard["piece"].take(chunk_indices[run_starts]),
            "start": starts.astype(np.int32),
            "end": (starts + run_lengths + length - 1).astype(np.int32),
        }
    )


def _remove_byte_spans(batch: pa.RecordBatch) -> ColumnBatch:
    data, offsets = _concatenate(batch["text"])
    removed_mask = spans_to_mask(batch["removed"], offsets)
    n_bytes = np.diff(offsets)
    n_removed = sum_segments(removed_mask, offsets)
    remaining_bytes = np.split(
        data[~removed_mask], lengths_to_offsets(n_bytes - n_removed)[1:-1]
    )
    return {
        "kept": [doc_bytes.tobytes() for doc_bytes in remaining_bytes],
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed": mask_to_spans(removed_mask, offsets),
    }
