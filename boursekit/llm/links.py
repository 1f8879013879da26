"""Shared helpers for similarity joins: collapse exact duplicates and aggregate links into counts and clusters.

A group of n near-duplicates has O(n^2) links. Instead of emitting every pair, each task counts the links
it finds and emits one edge per node, which is enough to preserve the connected components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursekit.llm.storage import materialize_and_release_shuffles
from boursekit.operators.components import connected_components
from boursekit.operators.rows import join_summary

LINK_COUNTS_SCHEMA = "node long, root long, n_links long"


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of `columns`."""
    return F.struct(
        *(F.xxhash64(F.lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def deduplicate_by_fingerprint(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize one row per non-null `fingerprint`, with a `node` ID, `copies`, `first_id` and `extra_columns`."""
    aggregations = [F.min("id").alias("first_id"), F.count("*").alias("copies")]
    grouped = df.filter(F.col("fingerprint").isNotNull()).groupBy("fingerprint")
    deduplicated = grouped.agg(
        *aggregations, *(F.first(name).alias(name) for name in extra_columns)
    )
    return materialize_and_release_shuffles(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "contents"
    )


def classify(
    df: DataFrame, deduplicated: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Cluster duplicates and return each row's `id`, `fingerprint`, `n_links`, `class_id` and `kept` flag.

    `class_id` is the smallest ID in the cluster. Rows with that ID are kept, with ties broken by fingerprint.
    """
    link_counts = materialize_and_release_shuffles(link_counts, "tallies")
    nodes = (
        deduplicated.select("node", "fingerprint", "first_id", "copies")
        .join(
            link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(connected_components(link_counts, "node", "root"), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
    )
    nodes = materialize_and_release_shuffles(nodes, "nodes")
    canonical = F.min(F.struct(F.isnull("first_id"), "first_id", "fingerprint")).alias(
        "leader"
    )
    labelled = join_summary(
        nodes, nodes.groupBy("component").agg(canonical), "component"
    )
    is_canonical = F.col("id").eqNullSafe(F.col("leader.first_id")) & (
        F.col("fingerprint") == F.col("leader.fingerprint")
    )
    return (
        df.select("id", "fingerprint")
        .join(labelled, "fingerprint", "left")
        .select(
            "id",
            "fingerprint",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("leader.first_id", "id").alias("class_id"),
            (F.isnull("leader") | is_canonical).alias("kept"),
        )
    )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges to a union-find forest in place. `roots` maps each node to the smallest node in its component."""
    while True:
        src, dst = roots[src], roots[dst]
        needs_merge = src != dst
        if not needs_merge.any():
            return
        src, dst = src[needs_merge], dst[needs_merge]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


class LinkAccumulator:
    """Accumulates one task's link counts and connected components over a table of `node` and `copies`."""

    def __init__(self, members: pa.Table) -> None:
        self.nodes = members["node"].to_numpy()
        self.copies = members["copies"].to_numpy()
        self.roots = np.arange(len(members))
        self.n_links = np.zeros(len(members), np.int64)

    def add(self, left: slice, right: slice, is_linked: np.ndarray) -> None:
        """Add the links in an adjacency matrix between two row ranges, which must be identical or disjoint."""
        rows, columns = np.nonzero(
            np.triu(is_linked, 1) if left == right else is_linked
        )
        rows = rows + left.start
        columns = columns + right.start
        np.add.at(self.n_links, rows, self.copies[columns])
        np.add.at(self.n_links, columns, self.copies[rows])
        union_components(self.roots, rows, columns)

    def table(self) -> pa.Table:
        """Return a `LINK_COUNTS_SCHEMA` row for each node with at least one link."""
        columns = {
            "node": self.nodes,
            "root": self.nodes[self.roots],
            "n_links": self.n_links,
        }
        return pa.table(columns).filter(self.n_links > 0)
