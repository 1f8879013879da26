"""Near-duplicate detection for embeddings using an epsilon grid order join.

Implements Böhm et al., "Epsilon Grid Order: An Algorithm for the Similarity Join on Massive
High-Dimensional Data" (2001). For unit vectors, a minimum cosine similarity is equivalent to a maximum
distance, epsilon. Vectors are sorted by cell in an epsilon-width grid over the top principal axes. Intervals
of this order are joined recursively, pruning pairs whose bounding boxes are more than epsilon apart.
Projection never increases distances, so pruning causes no false negatives.

Spark runs the recursion down to block pairs, and the rest runs within each task. Pruning depends on the
data: if vectors are spread evenly across all dimensions, most block pairs within a label must be compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.llm.arrays import find_runs
from boursekit.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    classify,
    deduplicate_by_fingerprint,
    fingerprint,
)
from boursekit.llm.storage import materialize_and_release_shuffles
from boursekit.operators.ranking import number_rows

# Compute principal axes from at most this many leading dimensions to bound the covariance matrix size.
MAX_DIMENSIONS = 1024
FAN_OUT = 16
LEAF_ROWS = 256
# Prevents rounding errors in the projection from pruning pairs that are exactly epsilon apart.
TOLERANCE = 1e-6


def find_similar_vectors(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    threshold: float = 0.93,
    n_axes: int = 8,
    block_rows: int = 2048,
) -> DataFrame:
    """Link rows with the same label whose double-precision cosine similarity is at least `threshold`.

    Returns each row's `key`, `n_links` (links to other rows), `class_id` (the smallest key in its connected
    component) and `kept` (whether the row has that key). With `label=None` all rows are compared.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains a null
    or non-finite value. Vectors of different lengths are never linked. Rows with null or duplicate keys are
    linked normally, and null keys sort last. Other columns are ignored.
    """
    vector_col = F.col(vector)
    group = F.concat(
        F.size(vector_col),
        F.lit(":"),
        F.col(label).cast("string") if label else F.lit(""),
    )
    is_valid = F.forall(vector_col, lambda x: F.abs(x) < math.inf) & F.exists(
        vector_col, lambda x: x != 0
    )
    fingerprint_col = F.when(
        is_valid & group.isNotNull(), fingerprint(group, vector_col)
    )
    rows = embeddings.select(key, fingerprint_col, group, vector_col).toDF(
        "id", "fingerprint", "group", "vector"
    )
    unique_vectors = deduplicate_by_fingerprint(rows, "group", "vector")

    epsilon = math.sqrt(max(2 - 2 * threshold, 0)) + TOLERANCE
    ranked = rank_by_grid_cell(
        unique_vectors, compute_principal_axes(unique_vectors, n_axes), epsilon
    )
    ranked = ranked.withColumn("block", F.expr(f"(rank - 1) DIV {block_rows}"))
    pairs = find_candidate_block_pairs(ranked, n_axes, epsilon)
    pair_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    tiles = ranked.join(pair_blocks, "block").groupBy("left", "right")
    link_counts = tiles.applyInArrow(
        lambda tile: _join_blocks(tile, threshold, epsilon), LINK_COUNTS_SCHEMA
    )
    return classify(rows, unique_vectors, link_counts).select(
        F.col("id").alias(key), "n_links", "class_id", "kept"
    )


def compute_principal_axes(df: DataFrame, n_axes: int) -> np.ndarray:
    """Return the top principal axes of the normalised vectors as columns, zero-padded to `n_axes` columns."""
    n_dims = min(df.agg(F.max(F.size("vector"))).first()[0] or 1, MAX_DIMENSIONS)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), _normalise_vectors(batch["vector"], n_dims)]
            )
            moments += augmented.T @ augmented
        cells = np.flatnonzero(np.tril(moments))
        yield pa.record_batch({"cell": cells, "moment": moments.ravel()[cells]})

    partial_sums = df.select("vector").mapInArrow(
        accumulate_moments, "cell long, moment double"
    )
    cells, sums = partial_sums.groupBy("cell").sum("moment").toArrow().columns
    moments = np.bincount(cells.to_numpy(), sums.to_numpy(), (n_dims + 1) ** 2).reshape(
        n_dims + 1, -1
    )
    scatter = moments[1:, 1:] - np.outer(moments[1:, 0], moments[1:, 0]) / max(
        moments[0, 0], 1
    )
    axes = np.linalg.eigh(scatter, "L").eigenvectors[:, ::-1]
    return np.pad(axes, ((0, 0), (0, n_axes)))[:, :n_axes]


def rank_by_grid_cell(df: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Add each vector's projection onto `axes` as `point`, and its `rank` by group and then grid cell."""

    def project(vectors: pa.Array) -> pa.Array:
        points = _normalise_vectors(vectors, len(axes)) @ axes
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * axes.shape[1], points.ravel()
        )

    point = F.arrow_udf(project, "array<double>")("vector").alias("point")
    points = materialize_and_release_shuffles(
        df.select("node", "copies", "group", "vector", point), "points"
    )
    cell = F.transform("point", lambda coordinate: F.floor(coordinate / epsilon))
    return number_rows(points, [F.col("group"), cell, F.col("node")], "rank")


def find_candidate_block_pairs(
    ranked: DataFrame, n_axes: int, epsilon: float
) -> DataFrame:
    """Return the block pairs (`left` <= `right`) that may contain a link, pruning top-down by bounding box."""
    min_cols, max_cols = (
        [f"{prefix}{axis}" for axis in ["_group", *range(n_axes)]]
        for prefix in ("low", "high")
    )
    coordinates = [F.col("group"), *(F.col("point")[axis] for axis in range(n_axes))]
    bounds = [F.min(name).alias(name) for name in min_cols] + [
        F.max(name).alias(name) for name in max_cols
    ]
    point_bounds = ranked.select("block", *coordinates, *coordinates).toDF(
        "block", *min_cols, *max_cols
    )
    boxes = materialize_and_release_shuffles(
        point_bounds.groupBy("block").agg(*bounds), "boxes"
    )

    gaps = [
        F.expr(f"greatest(a.{lo} - b.{hi}, b.{lo} - a.{hi}, 0)")
        for lo, hi in zip(min_cols[1:], max_cols[1:])
    ]
    is_candidate = F.expr("a.high_group >= b.low_group") & (
        sum(gap * gap for gap in gaps) <= epsilon**2
    )
    pairs = ranked.sparkSession.range(1).select(
        F.col("id").alias("left"), F.col("id").alias("right")
    )
    n_blocks, span = boxes.count(), FAN_OUT
    while span < n_blocks:
        span *= FAN_OUT
    while span := span // FAN_OUT:
        intervals = boxes.groupBy(F.expr(f"block DIV {span}").alias("interval")).agg(
            *bounds
        )
        for side in ("left", "right"):
            first_child = F.col(side) * FAN_OUT
            pairs = pairs.withColumn(
                side, F.explode(F.sequence(first_child, first_child + FAN_OUT - 1))
            )
        pairs = (
            pairs.filter(F.col("left") <= F.col("right"))
            .join(intervals.alias("a"), F.col("left") == F.col("a.interval"))
            .join(intervals.alias("b"), F.col("right") == F.col("b.interval"))
            .filter(is_candidate)
            .select("left", "right")
        )
    return materialize_and_release_shuffles(pairs, "block-pairs")


def _normalise_vectors(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """L2-normalise each vector, then truncate or zero-pad it to `n_dims` dimensions."""
    lengths = pc.list_value_length(vectors).to_numpy()
    normalised = np.zeros((len(vectors), n_dims))
    for length in np.unique(lengths):
        matrix = _to_scaled_matrix(vectors.filter(lengths == length))
        normalised[lengths == length, :length] = (
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        )[:, :n_dims]
    return normalised


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two to avoid overflow without rounding."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _join_blocks(tile: pa.Table, threshold: float, epsilon: float) -> pa.Table:
    """Find the links between a tile's two blocks, or self-join if the tile has a single block."""
    tile = tile.sort_by("rank")
    accumulator = LinkAccumulator(tile)
    points = pc.list_flatten(tile["point"]).to_numpy().reshape(len(tile), -1)

    def join_intervals(left: slice, right: slice) -> None:
        lhs, rhs = points[left], points[right]
        gaps = np.maximum(
            lhs.min(axis=0) - rhs.max(axis=0), rhs.min(axis=0) - lhs.max(axis=0)
        )
        if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
            return
        if max(len(lhs), len(rhs)) <= LEAF_ROWS:
            lhs = _to_scaled_matrix(tile["vector"][left])
            rhs = _to_scaled_matrix(tile["vector"][right])
            norms = np.outer(np.linalg.norm(lhs, axis=1), np.linalg.norm(rhs, axis=1))
            accumulator.add(left, right, lhs @ rhs.T / norms >= threshold)
            return
        for left_part in _split_in_half(left):
            for right_part in _split_in_half(right):
                if left_part.start <= right_part.start:
                    join_intervals(left_part, right_part)

    block_boundary = int(find_runs(tile["block"].to_numpy())[1][0])
    for start, length in zip(*find_runs(tile["group"].to_numpy())):
        start, stop = int(start), int(start + length)
        if block_boundary == len(tile) and length > 1:
            join_intervals(slice(start, stop), slice(start, stop))
        elif start < block_boundary < stop:
            join_intervals(slice(start, block_boundary), slice(block_boundary, stop))
    return accumulator.table()


def _split_in_half(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= LEAF_ROWS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
