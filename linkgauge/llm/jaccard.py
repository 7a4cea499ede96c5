"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Sets are assigned to size bands and hash-partitioned into more parts than two similar sets
   in that band can differ in, so similar sets always share an identical part (a blocking key).
   Sets that share a key are grouped by their minimum id, the *hub*. Large groups are split
   into blocks and compared in tiles.
3. Within a tile, each set has a bitmap in which every shingle flips one bit. Each bit that
   differs between two bitmaps implies an unshared shingle, so the Hamming distance gives an
   upper bound on the overlap. Candidate pairs are verified by intersecting their sorted arrays.

The first pass assigns each set to one or two tiles per band, which connects most near
duplicates. The second pass covers every pair that is not yet connected. The cost of a large
cluster is therefore roughly linear in its size rather than quadratic. Shingles are compared by
their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.llm.components import connected_components
from linkgauge.llm.frames import (
    ColumnBatch,
    filter_by_ids,
    map_slices,
    iter_slices,
    store,
)
from linkgauge.llm.shingles import (
    BAND_MASK,
    NUM_COUNTERS,
    Tile,
    build_shingle_sets,
    compute_blocking_keys,
)
from linkgauge.llm.words import Words
from linkgauge.operators.relational import first_per_key, repartition_across_cores

# Shingle limit per block. Blocks of long documents hold fewer sets to stay under it.
_BLOCK_SHINGLES = 2**19

_GROUP_KEY = ["hub", "band"]


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_size: int = 1000
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    A document's shingle set holds its distinct sequences of ``shingle_words`` words, with ASCII
    letters lowercased; a shorter text yields one shingle. Two documents match if their Jaccard
    similarity is at least ``percent`` percent. ``component_id`` is the minimum id in the
    connected component. A tile holds two blocks of about ``block_size`` sets; the block size
    does not affect the result.

    Text that is null or has no words matches nothing. The output has one row per input row.
    Rows that share a ``doc_id`` count as one document, and a null id gets a null component.
    """
    join = _SimilarityJoin(docs, shingle_words, percent, block_size)
    find_edges = partial(join.in_tiles, _merge_tile_components, "one long, other long")
    components = connected_components(
        find_edges(_build_primary_tiles(join.members)).union(join.copies)
    )
    cross_tiles = store(_build_cross_tiles(_with_component(join.members, components)))
    if not cross_tiles.isEmpty():
        components = connected_components(find_edges(cross_tiles).union(components))
    return _with_component(join.sets.select("doc_id", "n_shingles"), components)


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_size: int = 1000
) -> DataFrame:
    """Return matching pairs as ``doc_id``, a smaller ``other_id``, and their ``jaccard`` score.

    Among documents with identical sets, only the one with the minimum id is compared with other
    documents; the rest are paired only with it. Pairs grow quadratically with cluster size, so
    unlike the clustering output, this result can be much larger than the input.
    """
    join = _SimilarityJoin(docs, shingle_words, percent, block_size)
    schema = "doc_id long, other_id long, jaccard double"
    pairs = join.in_tiles(_find_tile_pairs, schema, _build_all_tiles(join.members))
    return pairs.distinct().union(derive(join.copies, jaccard="1D"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per cluster, with the minimum ``doc_id``. Rows with a null id are all kept."""
    components = cluster_near_duplicates(docs, shingle_words, percent)
    id_counts = components.groupBy("doc_id", "component_id").count()
    duplicate_ids = store(id_counts.where("doc_id > component_id OR count > 1"))
    repeated_rows = filter_by_ids(
        docs, duplicate_ids.where("doc_id = component_id"), "semi"
    )
    deduped = first_per_key(
        repeated_rows.selectExpr("struct(*) AS row"), ["row.doc_id"], ["row.text"]
    )
    return filter_by_ids(docs, duplicate_ids, "anti").unionByName(
        deduped.select("row.*")
    )


class _SimilarityJoin:
    """Materialized join inputs: all ``sets``, exact duplicates (``copies``) and group ``members``."""

    def __init__(self, docs: DataFrame, width: int, percent: int, block_size: int):
        if not 0 < percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        common = _find_frequent_counters(texts, width)
        featurize = partial(
            _compute_set_features, width=width, percent=percent, common=common
        )
        schema = "doc_id long, n_shingles long, digest binary, parts array<long>"
        self.sets = store(map_slices(texts, featurize, schema))
        valid_sets = self.sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
        id_ranges = valid_sets.groupBy("digest").agg(
            *alias_columns(first="min(doc_id)", last="max(doc_id)")
        )
        duplicates = valid_sets.join(store(id_ranges.where("first < last")), "digest")
        self.copies = store(
            duplicates.where("doc_id > first").select("doc_id", "first")
        )
        self.members = _build_band_groups(
            filter_by_ids(valid_sets, self.copies, "anti"), block_size
        )
        self._texts = store(filter_by_ids(texts, self.members, "semi"))
        self._load = partial(Tile, width=width, percent=percent)

    def in_tiles(self, compare: Callable, schema: str, seats: DataFrame) -> DataFrame:
        """Join texts to tile assignments (``seats``) and ``compare`` each tile, probe rows last."""
        load_tile = self._load
        keys = [*_GROUP_KEY, "tile_row", "tile_column"]

        def compare_tile(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("probes")
            return compare(
                rows,
                load_tile(
                    batch["text"] for batch in iter_slices(rows.to_batches(), "text")
                ),
            )

        tile_texts = repartition_across_cores(seats.join(self._texts, "doc_id"), *keys)
        return tile_texts.groupBy(*keys).applyInArrow(compare_tile, schema)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return derive(joined, component_id="ifnull(component_id, doc_id)")


def _find_frequent_counters(texts: DataFrame, width: int) -> Broadcast:
    """Broadcast a mask of counters above the noise threshold, which suggest frequent shingles."""
    partial_counts = texts.select("text").mapInArrow(
        partial(_count, width=width), "counter int, n long"
    )
    totals = partial_counts.groupBy("counter").agg(*alias_columns(n="sum(n)")).toArrow()
    counts = np.zeros(NUM_COUNTERS)
    counts[totals["counter"].to_numpy()] = totals["n"].to_numpy()
    noise_threshold = counts.mean() + 2 * np.sqrt(counts.mean()) + 1
    return texts.sparkSession.sparkContext.broadcast(counts > noise_threshold)


def _build_band_groups(sets: DataFrame, block_size: int) -> DataFrame:
    """Return each (hub, band) group's members, with its block ``capacity`` and ``blocks`` count.

    ``home`` marks a set's primary group: the largest one it belongs to in each band.
    """
    postings = sets.selectExpr("doc_id", "explode(parts) AS part")
    hubs = postings.groupBy("part").agg(
        *alias_columns(hub="min(doc_id)", sets="count(*)")
    )
    shared = postings.join(store(hubs.where("sets > 1").drop("sets")), "part")
    members = store(
        shared.selectExpr("hub", f"int(part & {BAND_MASK}) band", "doc_id").distinct()
    )
    groups = (
        members.groupBy(*_GROUP_KEY)
        .agg(*alias_columns(size="count(*)"))
        .where("size > 1")
    )
    max_sets_expr = f"shiftright({_BLOCK_SHINGLES}L, band + 1)"
    groups = derive(
        groups, capacity=f"greatest(2, least({block_size}, {max_sets_expr}))"
    )
    with_sizes = members.join(
        store(derive(groups, blocks="ceil(size / capacity)")), _GROUP_KEY
    )
    is_primary = (
        "row_number() OVER (PARTITION BY doc_id, band ORDER BY size DESC, hub) = 1"
    )
    return store(derive(with_sizes, home=is_primary).drop("size"))


def _build_primary_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, hashing each set twice in its primary group so blocks overlap."""
    blocks = "array_distinct(transform(array(1, 2), salt -> pmod(xxhash64(doc_id, salt), blocks)))"
    return members.where("home").selectExpr(
        *_GROUP_KEY,
        f"explode({blocks}) AS tile_row",
        "0L AS tile_column",
        "doc_id",
        "doc_id AS component_id",
        "true AS probes",
    )


def _build_cross_tiles(members: DataFrame) -> DataFrame:
    """Build tiles for all unconnected pairs, skipping groups already compared in a single tile.

    Every such pair has a member outside the group's largest component, so each block of those
    members is compared with each block of the whole group.
    """
    members = store(members)
    component_sizes = members.groupBy(*_GROUP_KEY, "component_id").agg(
        *alias_columns(size="count(*)", met="bool_and(home AND blocks = 1)")
    )
    groups = component_sizes.groupBy(*_GROUP_KEY).agg(
        *alias_columns(
            largest="max_by(component_id, size)",
            outsiders="sum(size) - max(size)",
            met="bool_and(met)",
        )
    )
    pending = members.join(store(groups.where("outsiders > 0 AND NOT met")), _GROUP_KEY)
    pending = derive(pending, tile_rows="ceil(outsiders / capacity)")

    def assign_tiles(df: DataFrame, **tile_exprs: str) -> DataFrame:
        return df.select(
            *_GROUP_KEY, "doc_id", "component_id", *alias_columns(**tile_exprs)
        )

    probe_side = assign_tiles(
        pending.where("component_id <> largest"),
        tile_row="pmod(xxhash64(doc_id), tile_rows)",
        tile_column="explode(sequence(0, blocks - 1))",
        probes="true",
    )
    build_side = assign_tiles(
        pending,
        tile_row="explode(sequence(0, tile_rows - 1))",
        tile_column="pmod(xxhash64(doc_id), blocks)",
        probes="false",
    )
    return probe_side.unionByName(build_side)


def _build_all_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block of a group with itself and with every earlier block."""
    with_block = derive(members, own="pmod(xxhash64(doc_id), blocks)")
    return with_block.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS other"
    ).select(
        *_GROUP_KEY,
        "doc_id",
        *alias_columns(
            tile_row="greatest(own, other)",
            tile_column="least(own, other)",
            probes="own >= other",
        ),
    )


def _count(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_COUNTERS, np.int64)
    for batch in iter_slices(batches, "text"):
        words = Words(pc.ascii_lower(batch["text"]))
        hashes = words.hashes(width)[words.windows(width)[0]]
        counts += np.bincount(
            (hashes % NUM_COUNTERS).view(np.int64), minlength=NUM_COUNTERS
        )
    nonzero = np.flatnonzero(counts)
    yield pa.record_batch({"counter": nonzero.astype(np.int32), "n": counts[nonzero]})


def _compute_set_features(
    batch: pa.RecordBatch, width: int, percent: int, common: Broadcast
) -> ColumnBatch:
    sets = list(build_shingle_sets(batch["text"], width))
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ],
        "parts": [
            compute_blocking_keys(shingles, common.value, percent) for shingles in sets
        ],
    }


def _merge_tile_components(seats: pa.Table, tile: Tile) -> pa.Table:
    """Compare each probe set with earlier sets and return edges between merged components."""
    original_ids = seats["component_id"].to_numpy()
    components = original_ids.copy()
    for probe in np.flatnonzero(seats["probes"].to_numpy()):
        candidates = tile.candidates(
            probe, np.flatnonzero(components[:probe] != components[probe])
        )
        while len(candidates):
            other, candidates = candidates[0], candidates[1:]
            if tile.link(probe, other):
                min_id, max_id = sorted(components[[probe, other]])
                components[components == max_id] = min_id
                candidates = candidates[components[candidates] != min_id]
    is_merged = components != original_ids
    return pa.table({"one": original_ids[is_merged], "other": components[is_merged]})


def _find_tile_pairs(seats: pa.Table, tile: Tile) -> pa.Table:
    """Return every match between a probe set and an earlier set in the tile."""
    ids = seats["doc_id"].to_pylist()
    pairs = [
        (max(ids[probe], ids[other]), min(ids[probe], ids[other]), similarity)
        for probe in np.flatnonzero(seats["probes"].to_numpy())
        for other in tile.candidates(probe, np.arange(probe))
        if ids[probe] != ids[other] and (similarity := tile.link(probe, other))
    ]
    pair_type = pa.struct(
        {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(pairs, pair_type))
