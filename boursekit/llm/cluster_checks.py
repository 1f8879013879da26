"""Exact similarity verification within candidate clusters, using full shingle sets.

Each cluster is split into parts of bounded size, and a task verifies one tile: a pair of parts, or one part against itself.
`members` has the columns in `MEMBER_COLUMNS`, and `texts` has `id`, `fingerprint` and `text`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursekit.llm.links import LINK_COUNTS_SCHEMA, LinkAccumulator
from boursekit.llm.memory import release_freed_memory
from boursekit.llm.shingles import SLICE_BYTES, jaccard_matrix
from boursekit.llm.storage import materialize_and_release_shuffles
from boursekit.operators.components import connected_components
from boursekit.operators.rows import join_summary, join_null_safe, prefilter_by_keys

MEMBER_COLUMNS = ("id", "fingerprint", "node", "copies", "n_shingles", "cluster")


@dataclass(frozen=True)
class ExactCheckConfig:
    """Settings for linking texts whose `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Each side of a tile is limited to roughly `tile_texts` texts or `tile_shingles` shingles.
    """

    width: int = 5
    threshold: float = 0.8
    tile_texts: int = 1024
    tile_shingles: int = 2**20


def all_links(
    members: DataFrame, texts: DataFrame, check: ExactCheckConfig
) -> DataFrame:
    """Count every link exactly once by comparing all pairs of parts in each cluster."""
    return _verify_tiles(
        _split_clusters(members, check),
        F.sequence(F.lit(0), F.col("n_parts") - 1),
        texts,
        check,
    )


def connecting_links(
    members: DataFrame, texts: DataFrame, check: ExactCheckConfig
) -> DataFrame:
    """Return partial link counts that produce the same connected components as `all_links`.

    The parts of a cluster form a binary tree, and each is compared with itself, its parent and its children.
    This puts a text in at most four tiles and connects a group of near-duplicates of any size. Only the
    outliers, the texts left outside their cluster's largest component, are then compared with the whole cluster.
    """
    partitioned_members = _split_clusters(members, check)
    part = F.col("part")
    tree_parts = F.array(F.floor((part - 1) / 2), part, 2 * part + 1, 2 * part + 2)
    neighbours = F.filter(
        tree_parts, lambda part_id: part_id.between(0, F.col("n_parts") - 1)
    )
    link_counts = _verify_tiles(partitioned_members, neighbours, texts, check)
    pending_members = partitioned_members.filter("n_parts > 2")
    if pending_members.isEmpty():
        return link_counts

    link_counts = materialize_and_release_shuffles(link_counts, "tree-links")
    flagged_members = _flag_outside_largest_component(pending_members, link_counts)
    outlier_part_counts = (
        flagged_members.filter("is_stray")
        .groupBy("cluster")
        .agg(_count_parts(check).alias("n_stray_parts"))
    )
    # Reassign outliers to separate parts, numbered downwards from -1.
    outlier_part = -1 - F.pmod(F.col("fingerprint.high"), "n_stray_parts")
    regrouped = join_summary(flagged_members, outlier_part_counts, "cluster")
    regrouped = regrouped.withColumn(
        "part", F.when(F.col("is_stray"), outlier_part).otherwise(part)
    )
    max_paired_part = F.when(F.col("is_stray"), F.col("n_parts") - 1).otherwise(-1)
    paired_parts = F.sequence(-F.col("n_stray_parts"), max_paired_part)
    return link_counts.union(
        _verify_tiles(
            materialize_and_release_shuffles(regrouped, "regrouped"),
            paired_parts,
            texts,
            check,
        )
    )


def _count_parts(check: ExactCheckConfig) -> Column:
    return F.ceil(
        F.greatest(
            F.count("*") / check.tile_texts, F.sum("n_shingles") / check.tile_shingles
        )
    )


def _split_clusters(members: DataFrame, check: ExactCheckConfig) -> DataFrame:
    """Assign each member a `part` out of its cluster's `n_parts` and materialize the result."""
    part_counts = members.groupBy("cluster").agg(_count_parts(check).alias("n_parts"))
    with_part_counts = join_summary(
        members.select(*MEMBER_COLUMNS), part_counts, "cluster"
    )
    return materialize_and_release_shuffles(
        with_part_counts.withColumn(
            "part", F.pmod(F.col("fingerprint.low"), "n_parts")
        ),
        "members",
    )


def _flag_outside_largest_component(
    members: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add `is_stray`, which is true for members outside their cluster's largest component in `link_counts`."""
    with_component = members.join(
        connected_components(link_counts, "node", "root"), "node", "left"
    )
    with_component = materialize_and_release_shuffles(
        with_component.withColumn("component", F.coalesce("component", "node")),
        "tree-components",
    )
    component_sizes = with_component.groupBy("cluster", "component").count()
    largest_components = component_sizes.groupBy("cluster").agg(
        F.max(F.struct("count", "component"))["component"].alias("core")
    )
    is_outlier = (F.col("component") != F.col("core")).alias("is_stray")
    return join_summary(with_component, largest_components, "cluster").select(
        *members.columns, is_outlier
    )


def _verify_tiles(
    members: DataFrame, paired_parts: Column, texts: DataFrame, check: ExactCheckConfig
) -> DataFrame:
    """Count the links between each `part` and those in its `paired_parts` array. The pairing must be symmetric."""
    with_text = join_null_safe(
        prefilter_by_keys(texts, members, "id"), members, ["id", "fingerprint"]
    ).dropDuplicates(["node"])
    tiles = (
        with_text.withColumn("other", F.explode(paired_parts))
        .withColumns(
            {"left": F.least("part", "other"), "right": F.greatest("part", "other")}
        )
        .select("cluster", "left", "right", "part", "node", "copies", "text")
        .groupBy("cluster", "left", "right")
    )
    return tiles.applyInArrow(
        lambda tile: _verify_tile(tile, check), LINK_COUNTS_SCHEMA
    )


def _verify_tile(tile: pa.Table, check: ExactCheckConfig) -> pa.Table:
    """Count the links between the two parts of a tile, or within the part if there is only one."""
    tile = tile.sort_by("part")
    accumulator = LinkAccumulator(tile)
    parts = tile["part"].to_numpy()
    tile_parts = (tile[side][0].as_py() for side in ("left", "right"))
    left, right = (
        slice(*np.searchsorted(parts, [part, part + 1]).tolist()) for part in tile_parts
    )
    similarity = jaccard_matrix(tile["text"].combine_chunks(), check.width, left, right)
    accumulator.add(left, right, similarity >= check.threshold)
    # Most tiles contain only a few texts and free too little memory to be worth releasing.
    if tile.nbytes + similarity.nbytes > SLICE_BYTES:
        release_freed_memory()
    return accumulator.table()
