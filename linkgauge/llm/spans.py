"""Helpers for the half-open ``[start, end)`` spans to remove from documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.llm.arrays import build_coverage_mask, lengths_to_segment_ids, find_runs

SPANS_TYPE = "array<struct<start: int, end: int>>"


def attach_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Collect each document's spans into ``removed``. Document length bounds the array size."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        *alias_columns(removed="collect_list(struct(start, end))")
    )
    return docs.drop("removed").join(spans_by_doc, "doc_id", "left")


def merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge each text's overlapping or adjacent spans. Text length bounds the window partition."""
    window_spec = f"PARTITION BY {key} ORDER BY start, end"
    previous_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = derive(spans, opens=f"start > {previous_max_end}")
    with_group_ids = derive(flagged, stretch=f"count_if(opens) OVER ({window_spec})")
    merged = with_group_ids.groupBy(key, "stretch").agg(
        *alias_columns(start="min(start)", end="max(end)")
    )
    return merged.drop("stretch")


def spans_to_mask(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Convert per-text spans to a boolean mask over the texts delimited by ``offsets``."""
    text_indices = lengths_to_segment_ids(
        pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (
        np.minimum(offsets[text_indices] + bound.to_numpy(), offsets[text_indices + 1])
        for bound in spans.flatten().flatten()
    )
    return build_coverage_mask(offsets[-1], starts, ends)


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a boolean mask to maximal spans per text. The inverse of ``spans_to_mask``."""
    boundaries = np.union1d(find_runs(mask)[0], offsets)
    is_masked = mask[boundaries[:-1]]
    starts = boundaries[:-1][is_masked]
    ends = boundaries[1:][is_masked]
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    bounds = [pa.array(bound - text_starts, pa.int32()) for bound in (starts, ends)]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.ListArray.from_arrays(span_offsets, spans)
