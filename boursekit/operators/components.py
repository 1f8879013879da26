"""Connected components of a graph represented as an edge list.

Implements the large-star and small-star steps from Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). They need O(log^2 n) iterations even on a long chain and
never increase the number of edges. Minima are aggregated and joined back, so the
neighbours of a high-degree node do not have to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.operators.rows import join_summary
from boursekit.session import materialize


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, edges_per_task: int = 2**18
) -> DataFrame:
    """Return each connected `node` with its `component`, identified by the component's smallest node.

    Isolated nodes and the smallest node of each component are omitted. Before each iteration,
    tasks contract `edges_per_task` edges each with a local union-find, which saves most iterations.
    """
    # Invariant: every edge points from the larger `node` to the smaller `parent`.
    links = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    while True:
        links = materialize(links, "components")
        coalesced = links.coalesce(links.count() // edges_per_task + 1)
        links = materialize(
            coalesced.mapInArrow(
                partial(_local_union_find, most=edges_per_task), links.schema
            ),
            "components",
        )
        if _is_star_forest(links):
            return links.distinct().withColumnRenamed("parent", "component")
        links = _small_star(materialize(_large_star(links), "components")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Reattach each node's larger neighbours to its smallest neighbour."""
    min_parents = (
        links.groupBy("node")
        .agg(F.min("parent").alias("smallest"))
        .withColumnRenamed("node", "parent")
    )
    joined = join_summary(links, min_parents, "parent", "left")
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Reattach each node and its smaller neighbours to the smallest of them."""
    min_parents = links.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return join_summary(links, min_parents, "node").select(
        child.alias("node"), F.col("smallest").alias("parent")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    parent_nodes = links.select(F.col("parent").alias("node"))
    by_node = links.unionByName(parent_nodes, allowMissingColumns=True).groupBy("node")
    is_violation = (F.min("parent") != F.max("parent")) | F.count("parent").between(
        1, F.count("*") - 1
    )
    return by_node.agg(is_violation.alias("is_tangled")).filter("is_tangled").isEmpty()


def _local_union_find(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars with union-find, in chunks of up to `most` edges."""
    if (first_batch := next(batches, None)) is None:
        return
    edges = (
        edge
        for batch in chain([first_batch], batches)
        for edge in zip(*batch.to_pydict().values())
    )
    while chunk := list(islice(edges, most)):
        parents: dict = {}
        for edge in chunk:
            smaller, larger = sorted(_find_root(parents, endpoint) for endpoint in edge)
            if smaller != larger:
                parents[larger] = smaller
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [_find_root(parents, node) for node in nodes]],
            schema=first_batch.schema,
        )


def _find_root(parents: dict, node: object) -> object:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
