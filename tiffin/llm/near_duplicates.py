"""Near-duplicate document clustering using SetSketch LSH banding, without enumerating all pairs in a cluster.

1. Documents with identical shingle sets are deduplicated.
2. Documents that match on a full band of registers share an LSH bucket. Overlapping buckets form a candidate group,
   identified by the `area` column.
3. Each group is processed in tiles of bounded size. For documents that share a bucket and are not yet connected, a task
   estimates similarity from the registers, verifies likely matches on the full sets, and returns a spanning forest.
4. Almost every group fits in one tile. A larger group is first hash-partitioned into slices with two different salts,
   which connects a large cluster of near duplicates in linear time. Only members that remain outside the largest
   component, and have few enough shingles unique to them to still match, are compared against all other slices.

Lower thresholds use narrower bands, which keeps the chance of sharing no bucket below 1 in 10,000 for a pair exactly at
the threshold, and far lower for more similar pairs. There are no false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.batches import (
    map_chunks,
    sizes_to_offsets,
    segment_sums,
    with_computed_columns,
)
from tiffin.llm.columns import null_to_empty
from tiffin.llm.set_sketch import (
    N_REGISTERS,
    estimate_similarity,
    compute_registers,
    compute_shingle_sets,
)
from tiffin.plans.components import connected_components
from tiffin.plans.joins import broadcast_if_small, skew_join
from tiffin.sources.scratch import materialize

# Target number of shingles per slice; a tile holds one or two slices. Does not affect results.
SLICE_SHINGLES = 1 << 18

# Maximum probability that two documents exactly at the similarity threshold share no band.
MAX_FALSE_NEGATIVE_RATE = 1e-4

# A band of one-byte registers must fit in a 64-bit integer.
_MAX_BAND_WIDTH = 8
# Skip exact verification when the estimate is more than this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5


def sketch_documents(documents: DataFrame, width: int = 5) -> DataFrame:
    """Add `n_shingles`, `set_digest` (a hash of the shingle set) and the SetSketch `registers`."""

    def sketch_chunks(chunks: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in chunks:
            shingle_sets = compute_shingle_sets(texts, width)
            digests = [
                xxhash.xxh3_128_digest(shingles)
                for shingles in _to_numpy_arrays(shingle_sets)
            ]
            yield shingle_sets.value_lengths(), digests, [
                row.tobytes() for row in compute_registers(shingle_sets)
            ]

    return with_computed_columns(
        documents,
        null_to_empty("text"),
        "n_shingles long, set_digest binary, registers binary",
        sketch_chunks,
    )


def choose_band_width(percent: int) -> int:
    """Return the widest band that meets `MAX_FALSE_NEGATIVE_RATE`, e.g. 8 registers at 85%, 6 at 80% and 3 at 50%."""
    for band_width in range(_MAX_BAND_WIDTH, 0, -1):
        if (
            0 < percent <= 100
            and (1 - (percent / 100) ** band_width) ** (N_REGISTERS // band_width)
            <= MAX_FALSE_NEGATIVE_RATE
        ):
            return band_width
    raise ValueError(f"{N_REGISTERS} registers cannot find overlaps of {percent}%")


def find_near_duplicates(
    documents: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `percent`%.

    Returns `(doc_id, n_shingles, component_id, kept, n_rows)`. `component_id` is the smallest ID in the connected
    component, and that document is marked as `kept`. Null or blank text never matches. Rows with the same ID are
    treated as one document and counted in `n_rows`. Rows with a null ID are dropped, and columns other than `doc_id`
    and `text` are ignored.
    """
    band_width = choose_band_width(percent)
    texts = documents.filter("doc_id is not null").select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    sketches = materialize(sketch_documents(texts, width).drop("text"), "sketches")
    nonempty_sketches = sketches.filter("n_shingles > 0")
    min_doc_id = F.min("doc_id").alias("doc_id")
    members = _build_candidate_groups(
        nonempty_sketches.groupBy("set_digest", "n_shingles", "registers").agg(
            min_doc_id
        ),
        band_width,
    )
    # Later steps only need the candidates' texts, so this is the only join against the full corpus text.
    texts = materialize(
        texts.join(broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"),
        "candidates",
    )

    roots = connected_components(
        _find_tile_edges(_build_intra_slice_tiles(members), texts, percent, width)
    )
    unresolved = _find_unresolved_members(members, roots)
    if not unresolved.isEmpty():
        tiles = _build_cross_slice_tiles(
            _prune_unmatchable_members(unresolved, texts, percent, width)
        )
        roots = connected_components(
            _find_tile_edges(tiles, texts, percent, width).union(roots)
        )

    representatives = (
        nonempty_sketches.groupBy("set_digest")
        .agg(F.min("doc_id").alias("node"))
        .join(roots, "node", "left")
    )
    assignments = (
        skew_join(sketches.drop("registers"), representatives, "set_digest")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(F.coalesce("root", "node", "doc_id")).alias("component_id"),
            F.count("*").alias("n_rows"),
        )
    )
    return assignments.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id = component_id as kept",
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest `doc_id` in each near-duplicate cluster.

    All columns and rows with a null `doc_id` are preserved.
    """
    duplicates = find_near_duplicates(documents, percent, width).filter(
        "not kept or n_rows > 1"
    )
    duplicates = materialize(duplicates.select("doc_id", "kept"), "surplus")
    unique_rows = documents.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_id_rows = documents.join(
        broadcast_if_small(duplicates.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unique_rows.union(duplicate_id_rows.dropDuplicates(["doc_id"]))


def _build_candidate_groups(distinct_sketches: DataFrame, band_width: int) -> DataFrame:
    """Return `(area, doc_id, n_shingles)` plus group statistics, with all members of an LSH bucket in one `area`.

    A bucket is identified by its smallest document ID (`hub`). It is assigned to the group of the smallest `hub` of
    any of its members, so a document rarely belongs to more than one group. `centre` is the member with the most
    bucket collisions.
    """
    band_keys = (
        f"xxhash64({i * band_width}, substr(registers, {i * band_width + 1}, {band_width}))"
        for i in range(N_REGISTERS // band_width)
    )
    bands = distinct_sketches.selectExpr(
        "doc_id", "n_shingles", f"explode(array({', '.join(band_keys)})) as bucket"
    )
    shared_buckets = (
        bands.groupBy("bucket")
        .agg(F.min("doc_id").alias("hub"), F.count("*").alias("mates"))
        .filter("mates > 1")
    )
    collision_count = F.sum("mates").alias("mates")
    bucket_members = (
        skew_join(bands.hint("merge"), shared_buckets, "bucket", "inner")
        .groupBy("hub", "doc_id", "n_shingles")
        .agg(collision_count)
    )
    bucket_members = materialize(bucket_members, "spokes")

    min_hub_by_doc = bucket_members.groupBy("doc_id").agg(F.min("hub").alias("home"))
    bucket_groups = (
        skew_join(bucket_members, min_hub_by_doc, "doc_id", "inner")
        .groupBy("hub")
        .agg(F.min("home").alias("area"))
    )
    members = (
        skew_join(bucket_members, bucket_groups, "hub", "inner")
        .groupBy("area", "doc_id", "n_shingles")
        .agg(collision_count)
    )
    members = materialize(members, "members")
    group_stats = members.groupBy("area").agg(
        F.expr(f"{_slice_count_expr('true')} as slices"),
        F.expr("max(struct(mates, doc_id)).doc_id as centre"),
        F.min("n_shingles").alias("fewest_shingles"),
    )
    return materialize(
        skew_join(members.drop("mates"), group_stats, "area", "inner"), "members"
    )


def _slice_count_expr(condition: str) -> str:
    return f"int(ceil(sum(if({condition}, n_shingles + {N_REGISTERS}, 0)) / {SLICE_SHINGLES}))"


def _build_intra_slice_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles, hash-partitioning each large group twice with different salts.

    Each member goes to one slice per partitioning, except `centre`, which is replicated to every slice of the first.
    """
    tiles_expr = """case
        when slices = 1 or doc_id = centre then sequence(0L, slices - 1)
        else array(pmod(xxhash64(doc_id, 1), slices), slices + pmod(xxhash64(doc_id, 2), slices))
    end"""
    return members.selectExpr(
        "area",
        "doc_id",
        "doc_id as component",
        "0L as side",
        f"explode({tiles_expr}) as tile",
    )


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of multi-slice groups with multiple components, flagging those outside the largest as `loose`."""
    sliced_members = members.filter("slices > 1")
    if sliced_members.isEmpty():
        return sliced_members
    assignments = skew_join(
        sliced_members, roots.withColumnRenamed("node", "doc_id"), "doc_id"
    )
    assignments = assignments.selectExpr(
        "area",
        "doc_id",
        "n_shingles",
        "fewest_shingles",
        "coalesce(root, doc_id) as component",
    )
    group_stats = (
        assignments.groupBy("area", "component")
        .count()
        .groupBy("area")
        .agg(
            F.expr("max(struct(count, component)).component as main"),
            F.count("*").alias("components"),
        )
    )
    unresolved = skew_join(
        assignments, group_stats.filter("components > 1"), "area", "inner"
    )
    return materialize(
        unresolved.selectExpr(*assignments.columns, "component != main as loose"),
        "unsettled",
    )


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, percent: int, width: int
) -> DataFrame:
    """Drop members that cannot reach the threshold because too many of their shingles occur nowhere else in the group.

    This keeps the cost linear for pages that only share a template or a long passage.
    """

    def shingle_chunks(chunks: Iterator[pa.Array]) -> Iterator[tuple]:
        return ((compute_shingle_sets(chunk, width),) for chunk in chunks)

    member_texts = texts.join(
        broadcast_if_small(members.select("area", "doc_id")), "doc_id"
    )
    shingle_sets = with_computed_columns(
        member_texts, F.col("text"), "shingles array<long>", shingle_chunks
    )
    doc_id_ranges = (
        shingle_sets.selectExpr("area", "doc_id", "explode_outer(shingles) as shingle")
        .groupBy("area", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
    )
    unshared_counts = (
        doc_id_ranges.filter("doc_id = last")
        .groupBy("area", "doc_id")
        .agg(F.count("*").alias("private"))
    )
    can_match_expr = f"100 * (n_shingles - private) >= {percent} * greatest(n_shingles, fewest_shingles + private)"
    return materialize(
        skew_join(members, unshared_counts, ["area", "doc_id"]).filter(
            f"private is null or {can_match_expr}"
        ),
        "linkable",
    )


def _build_cross_slice_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each `loose` slice with itself, each later one, and each slice of the largest component."""
    slice_counts = members.groupBy("area").agg(
        F.expr(f"{_slice_count_expr('loose')} as loose_slices"),
        F.expr(f"{_slice_count_expr('not loose')} as main_slices"),
    )
    side_expr = "if(loose, pmod(xxhash64(doc_id), loose_slices), loose_slices + pmod(xxhash64(doc_id), main_slices))"
    partners_expr = "sequence(0, loose_slices + if(loose, main_slices, 0) - 1)"
    members_with_counts = skew_join(
        members, slice_counts.filter("loose_slices > 0"), "area", "inner"
    )
    slice_pairs = members_with_counts.selectExpr(
        "area",
        "doc_id",
        "component",
        f"{side_expr} as side",
        f"explode({partners_expr}) as partner",
    )
    tile_expr = "shiftleft(least(side, partner), 32) + greatest(side, partner) as tile"
    return materialize(slice_pairs.selectExpr("* except (partner)", tile_expr), "tiles")


class _TileMember(NamedTuple):
    tile: tuple[int, int]
    side: int
    component: int
    shingles: np.ndarray
    registers: np.ndarray


def _find_tile_edges(
    tiles: DataFrame, texts: DataFrame, percent: int, width: int
) -> DataFrame:
    """Return edges `(a, b)` between components with near duplicates in a tile. Each tile has fewer edges than rows."""

    def read_members(chunks: Iterator[pa.RecordBatch]) -> Iterator[_TileMember]:
        for chunk in chunks:
            group_ids, tile_ids, sides, components = (
                chunk[name].to_pylist()
                for name in ("area", "tile", "side", "component")
            )
            shingle_sets = compute_shingle_sets(chunk["text"], width)
            members = map(
                _TileMember,
                zip(group_ids, tile_ids),
                sides,
                components,
                _to_numpy_arrays(shingle_sets),
                compute_registers(shingle_sets),
            )
            yield from (member for member in members if len(member.shingles))

    def generate_edges(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(read_members(chunks), attrgetter("tile")):
            members = list(tile)
            old_components = np.array([member.component for member in members])
            new_components = _find_tile_components(members, percent)
            if (changed := old_components != new_components).any():
                yield pa.record_batch(
                    {"a": old_components[changed], "b": new_components[changed]}
                )

    tile_texts = texts.join(broadcast_if_small(tiles), "doc_id")
    return map_chunks(
        tile_texts.repartition("area", "tile").sortWithinPartitions("area", "tile"),
        generate_edges,
        "a long, b long",
    )


def _find_tile_components(members: Sequence[_TileMember], percent: int) -> np.ndarray:
    """Return each member's component ID after merging all near duplicates in the tile.

    If the tile holds two slices, only cross-slice pairs are compared.
    """
    _, sides, components, shingle_sets, registers = zip(*members)
    sides = np.array(sides)
    components = np.array(components)
    registers = np.stack(registers)
    bands = _pack_bands(registers, choose_band_width(percent))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    is_single_slice = (sides == sides[0]).all()
    threshold = percent / 100
    min_estimate = threshold - _ESTIMATE_MARGIN * np.sqrt(
        threshold * (1 - threshold) / N_REGISTERS
    )
    for i in range(1, len(members)):
        candidates = np.flatnonzero(
            (components[:i] != components[i])
            & (is_single_slice | (sides[:i] != sides[i]))
        )
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if not len(candidates):
            continue
        estimates = estimate_similarity(
            registers[i], sizes[i], registers[candidates], sizes[candidates]
        )
        queue = candidates[
            np.argsort(-estimates)[: np.count_nonzero(estimates >= min_estimate)]
        ]
        batch_size = 1
        while len(queue):
            batch, queue, batch_size = (
                queue[:batch_size],
                queue[batch_size:],
                batch_size * 8,
            )
            n_shared = _intersection_sizes(
                shingle_sets[i], [shingle_sets[j] for j in batch]
            )
            for j in batch[
                100 * n_shared >= percent * (sizes[i] + sizes[batch] - n_shared)
            ]:
                min_id, max_id = sorted((components[i], components[j]))
                components[components == max_id] = min_id
            queue = queue[components[queue] != components[i]]
    return components


def _pack_bands(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Pack each complete band in every row into a 64-bit integer."""
    bands = registers[:, : N_REGISTERS - N_REGISTERS % band_width].reshape(
        len(registers), -1, band_width
    )
    return np.pad(bands, [(0, 0), (0, 0), (0, _MAX_BAND_WIDTH - band_width)]).view(
        np.uint64
    )[:, :, 0]


def _intersection_sizes(
    query: np.ndarray, candidates: Sequence[np.ndarray]
) -> np.ndarray:
    candidate_values = np.concatenate(candidates)
    in_query = (
        query.take(np.searchsorted(query, candidate_values), mode="clip")
        == candidate_values
    )
    return segment_sums(
        in_query, sizes_to_offsets([len(candidate) for candidate in candidates])
    )


def _to_numpy_arrays(shingle_sets: pa.ListArray) -> list[np.ndarray]:
    return np.split(
        shingle_sets.values.to_numpy(), shingle_sets.offsets.to_numpy()[1:-1]
    )
