"""Verify near-duplicate candidates on full shingle sets without materializing every pair in a group.

Sets that share an LSH bucket, directly or transitively, form a candidate group (``neighbourhood``).
A task compares a tile, a bounded number of sets from one group, with one matrix product and emits
only enough edges to preserve connectivity. Nearly every group fits in one tile. Oversized groups
are processed in three steps, none of which loses a match:

1. Split the group by rare shingles: sufficiently similar sets share one of their rarest (the prefix
   filter of Chaudhuri, Ganti and Kaushik, 2006). This breaks up groups that share only boilerplate.
2. Partition the remaining sets into blocks twice and find the edges within each block. A large
   cluster of near-duplicates then forms one connected component, except for a few outliers.
3. Compare each outlier with the sets that share one of its rare shingles or, if that is more
   expensive, with every block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridemill.llm.batches import expand_ranges, find_run_starts, slice_batches_by_key
from stridemill.llm.corpus import broadcast_keys_if_small, materialize
from stridemill.llm.expressions import array_sum
from stridemill.llm.near_duplicates.components import (
    EDGES_SCHEMA,
    connected_components,
    local_connected_components,
)
from stridemill.llm.words import mix64

BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 20

_COLUMNS_PER_BATCH = 2048


def find_candidate_groups(buckets: DataFrame) -> DataFrame:
    """Given ``node`` and ``bucket`` rows, return each node that shares a bucket and its ``neighbourhood`` id."""
    node_ranges = buckets.groupBy("bucket").agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    representatives = materialize(
        node_ranges.where(F.col("other") < F.col("last")).drop("last")
    )
    return connected_components(buckets.join(representatives, "bucket")).toDF(
        "node", "neighbourhood"
    )


def find_verified_edges(
    members: DataFrame, percent: int, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return enough edges to connect the sets in each group whose Jaccard similarity is at least ``percent``.

    ``members`` must be materialized, with columns ``node``, ``neighbourhood``, ``n_shingles`` and ``shingles``.
    """
    members = members.withColumn(
        "load", F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / block_sets))
    )
    group_stats = members.groupBy("neighbourhood").agg(
        F.sum("load").alias("load"), F.min("n_shingles").alias("smallest")
    )
    large_groups = materialize(group_stats.where(F.col("load") > 1).drop("load"))
    if large_groups.isEmpty():
        return _find_edges_in_tiles(members, F.col("neighbourhood"), percent)
    large_groups = broadcast_keys_if_small(large_groups)
    small_group_edges = _find_edges_in_tiles(
        members.join(large_groups, "neighbourhood", "anti"),
        F.col("neighbourhood"),
        percent,
    )
    candidates = _split_by_rare_shingles(
        members.join(large_groups, "neighbourhood").drop("neighbourhood"), percent
    )
    block_edges = materialize(_find_edges_in_blocks(candidates, percent, block_sets))
    return small_group_edges.union(block_edges).union(
        _find_edges_outside_largest_component(candidates, block_edges, percent)
    )


def pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a square matrix of intersection sizes for concatenated sets. Only off-diagonal entries are valid."""
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts = find_run_starts(shingles[order])
    frequencies = np.diff(starts, append=len(order))
    # Collapse shingles that occur in the same sets into one weighted column, so near-duplicates need few columns.
    membership_hashes = np.add.reduceat(
        mix64(np.arange(1, len(sizes) + 1, dtype=np.uint64))[set_ids], starts
    )
    shared = np.flatnonzero(frequencies > 1)
    _, unique_indices, weights = np.unique(
        membership_hashes[shared], return_index=True, return_counts=True
    )
    overlaps = np.zeros((len(sizes), len(sizes)))
    for offset in range(0, len(unique_indices), _COLUMNS_PER_BATCH):
        columns = shared[unique_indices[offset : offset + _COLUMNS_PER_BATCH]]
        incidence = np.zeros((len(sizes), len(columns)))
        rows = set_ids[expand_ranges(starts[columns], frequencies[columns])]
        incidence[rows, np.repeat(np.arange(len(columns)), frequencies[columns])] = 1
        overlaps += (
            incidence * weights[offset : offset + _COLUMNS_PER_BATCH]
        ) @ incidence.T
    return overlaps


def _find_edges_in_tiles(sets: DataFrame, tile_key: Column, percent: int) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_key(batches, "tile", "shingles"):
            nodes = batch["node"].to_numpy()
            shingle_lists = batch["shingles"]
            shingles = shingle_lists.values.to_numpy()
            offsets = shingle_lists.offsets.to_numpy()
            tile_starts = find_run_starts(batch["tile"].to_numpy())
            forests = []
            for start, stop in zip(tile_starts, [*tile_starts[1:], len(batch)]):
                sizes = np.diff(offsets[start : stop + 1])
                overlaps = pairwise_intersection_sizes(
                    shingles[offsets[start] : offsets[stop]], sizes
                )
                left, right = np.nonzero(
                    np.triu(
                        100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps),
                        1,
                    )
                )
                forests.append(
                    local_connected_components(
                        nodes[start + left], nodes[start + right]
                    )
                )
            yield pa.record_batch(list(np.hstack(forests)), ["node", "other"])

    tiled = sets.select(tile_key.alias("tile"), "node", "shingles")
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, EDGES_SCHEMA)
    )


def _split_by_rare_shingles(candidates: DataFrame, percent: int) -> DataFrame:
    """Apply the prefix filter: drop sets that cannot match and regroup the rest by their rare-shingle ``prefix``."""
    # A match is at least as large as the group's smallest set and the minimum size the threshold allows.
    size = F.col("n_shingles")
    min_match_size = F.greatest("smallest", F.ceil(size * percent / 100))
    min_overlap = F.ceil((size + min_match_size) * percent / (100 + percent)).cast(
        "int"
    )
    candidates = candidates.withColumns(
        {"set_hash": F.xxhash64("shingles"), "least_overlap": min_overlap}
    )
    key_cols = ["node", "set_hash", "least_overlap"]
    exploded = candidates.select(*key_cols, F.explode("shingles").alias("shingle"))
    counts = materialize(
        exploded.groupBy("shingle")
        .agg(F.count("*").alias("owners"))
        .where(F.col("owners") > 1)
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("owners", "shingle"))).alias(
        "shared"
    )
    slack = F.size("shared") - F.col("least_overlap")
    prefixes = (
        exploded.join(counts, "shingle")
        .groupBy(*key_cols)
        .agg(sorted_shingles)
        .where(slack >= 0)
    )
    prefixes = materialize(
        prefixes.select(*key_cols, F.slice("shared", 1, slack + 1).alias("prefix"))
    )
    subgroups = find_candidate_groups(
        prefixes.select("node", F.explode("prefix.shingle").alias("bucket"))
    )
    return materialize(candidates.join(prefixes.join(subgroups, "node"), key_cols))


def _find_edges_in_blocks(
    candidates: DataFrame, percent: int, block_sets: int
) -> DataFrame:
    """Find edges within blocks, assigned once by rarest shingle to co-locate similar sets and once at random."""
    block_counts = materialize(
        candidates.groupBy("neighbourhood").agg(F.ceil(F.sum("load")).alias("blocks"))
    )
    blocked = candidates.join(broadcast_keys_if_small(block_counts), "neighbourhood")
    blocked = blocked.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    )
    rarest = F.col("prefix")[0]
    use_rarest = (F.col("deal") == 1) & (rarest["owners"] <= block_sets // 4)
    blocking_key = F.when(use_rarest, rarest["shingle"]).otherwise(
        F.xxhash64("deal", "set_hash")
    )
    return _find_edges_in_tiles(
        blocked,
        F.xxhash64("neighbourhood", "deal", F.pmod(blocking_key, "blocks")),
        percent,
    )


def _find_edges_outside_largest_component(
    candidates: DataFrame, known_edges: DataFrame, percent: int
) -> DataFrame:
    """Find edges for each set outside its group's largest component, using the tiling that shuffles fewer rows."""
    labelled = candidates.join(
        broadcast_keys_if_small(connected_components(known_edges)), "node", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    component_loads = labelled.groupBy("neighbourhood", "component").agg(
        F.sum("load").alias("load")
    )
    group_stats = component_loads.groupBy("neighbourhood").agg(
        F.max_by("component", "load").alias("largest"),
        F.sum("load").alias("all_load"),
        F.count("*").alias("parts"),
    )
    unresolved_groups = materialize(
        group_stats.where((F.col("all_load") > 1) & (F.col("parts") > 1))
    )
    sets = labelled.join(broadcast_keys_if_small(unresolved_groups), "neighbourhood")
    sets = sets.withColumn("is_outsider", F.col("component") != F.col("largest"))
    frequencies = F.col("prefix.owners")
    has_few_candidates = (array_sum(frequencies) <= 2 * F.col("all_load")) & (
        F.array_max(frequencies) * F.col("load") <= 1
    )
    is_probe = F.col("is_outsider") & has_few_candidates
    return _find_edges_in_tiles(
        _tiles_by_shingle(sets, is_probe).union(_tiles_by_block(sets.where(~is_probe))),
        F.col("tile"),
        percent,
    )


def _tiles_by_shingle(sets: DataFrame, is_probe: Column) -> DataFrame:
    """Build one tile per prefix shingle of the ``is_probe`` sets, containing all sets with it in their prefix."""
    postings = sets.select(
        "node",
        "set_hash",
        is_probe.alias("asks"),
        F.explode("prefix.shingle").alias("tile"),
    )
    probe_tiles = broadcast_keys_if_small(
        materialize(postings.where("asks").select("tile"))
    )
    return (
        postings.join(probe_tiles, "tile", "semi")
        .join(sets, ["node", "set_hash"])
        .select("tile", "node", "shingles")
    )


def _tiles_by_block(sets: DataFrame) -> DataFrame:
    """Build one tile for each pairing of an outlier block with any block in the same group."""
    is_outlier = F.col("is_outsider")
    n_outlier_blocks = F.col("outer")
    n_inlier_blocks = F.col("inner")
    conditions = {"outer": is_outlier, "inner": ~is_outlier}
    count_exprs = (
        F.ceil(F.sum(F.when(condition, F.col("load")))).alias(name)
        for name, condition in conditions.items()
    )
    block_counts = materialize(
        sets.groupBy("neighbourhood").agg(*count_exprs).where(n_outlier_blocks > 0)
    )
    block_id = F.when(is_outlier, F.pmod("set_hash", n_outlier_blocks)).otherwise(
        n_outlier_blocks + F.pmod("set_hash", n_inlier_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_outlier, n_outlier_blocks + n_inlier_blocks).otherwise(
            n_outlier_blocks
        )
        - 1,
    )
    blocked = sets.join(
        broadcast_keys_if_small(block_counts), "neighbourhood"
    ).withColumn("block", block_id)
    tile_key = F.xxhash64(
        "neighbourhood", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return blocked.withColumn("partner", F.explode(paired_blocks)).select(
        tile_key.alias("tile"), "node", "shingles"
    )
