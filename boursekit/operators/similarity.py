"""Set and time series similarity, using matrix multiplication over blocks of bounded size.

A self-join would shuffle a row for every pair that shares a key. Instead, each task multiplies
two tiles of rows and emits only aggregates or matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursekit.operators.series import to_centred_matrix
from boursekit.session import materialize

TILE_ROWS = 1024
SHARD_ITEMS = 4096
BUCKET_ROWS = 512
MIN_HASH_BITS = 5


def count_set_overlaps(memberships: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return the exact intersection size, `common`, for each overlapping pair of owners, with `one` < `other`.

    `memberships` must have distinct rows of a string `owner` and an `item`; it is scanned twice.
    Items are hashed into shards, and each shard's incidence matrix is multiplied by its
    transpose. A shard emits one row per pair of owners, regardless of how many items they share.
    """
    num_owners, num_items = memberships.agg(
        F.approx_count_distinct("owner"), F.approx_count_distinct("item")
    ).first()
    cores = memberships.sparkSession.sparkContext.defaultParallelism
    num_tiles = max(1, math.ceil(num_owners / tile_rows))
    num_shards = math.ceil(
        max(num_items / SHARD_ITEMS, cores / math.comb(num_tiles + 1, 2))
    )

    sharded = memberships.withColumn(
        "shard", F.pmod(F.xxhash64("item"), F.lit(num_shards))
    )
    blocks = _replicate_to_blocks(sharded, "owner", F.lit(num_tiles)).groupBy(
        "low_tile", "high_tile", "shard"
    )
    partial_counts = blocks.applyInArrow(
        _count_block_overlaps, "one string, other string, common bigint"
    )
    return partial_counts.groupBy("one", "other").agg(F.sum("common").alias("common"))


def find_correlated_pairs(
    series: DataFrame,
    axis: np.ndarray,
    threshold: float,
    miss_rate: float = 0.002,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find pairs of series, with `one` < `other`, whose `correlation` is at least `threshold`.

    `series` uses the `operators.series` format and is scanned several times. Random hyperplane
    LSH (Charikar, 2002) assigns each series to one bucket per band; the number of bands is
    chosen so that a pair at the threshold is missed with probability `miss_rate`.
    Correlations within a bucket are exact, and oversized buckets are tiled rather than truncated.
    """
    num_bits = max(
        MIN_HASH_BITS, math.ceil(math.log2(max(series.count(), 1) / BUCKET_ROWS))
    )
    collision_prob = (1 - math.acos(min(threshold, 0.999)) / math.pi) ** num_bits
    num_bands = math.ceil(math.log(miss_rate) / math.log(1 - collision_prob))

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hyperplanes = np.random.default_rng(0).standard_normal(
            (len(axis), num_bands * num_bits)
        )
        for batch in batches:
            sign_bits = (to_centred_matrix(batch, axis) @ hyperplanes > 0).reshape(
                len(batch), num_bands, num_bits
            )
            buckets = sign_bits @ (1 << np.arange(num_bits)) + (
                np.arange(num_bands) << num_bits
            )
            yield batch.append_column(
                "buckets", pa.array(buckets.tolist(), pa.list_(pa.int64()))
            )

    def verify_candidates(key: tuple, block: pa.Table) -> pa.Table:
        vectors = to_centred_matrix(block, axis)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        unit_vectors = np.divide(
            vectors, norms, out=np.zeros_like(vectors), where=norms > 0
        )
        low, high = (
            np.flatnonzero(block["tile"].to_numpy() == tile.as_py()) for tile in key[:2]
        )
        correlations = np.minimum(unit_vectors[low] @ unit_vectors[high].T, 1.0)
        names = block["name"].take(low), block["name"].take(high)
        return _block_to_pairs(
            names,
            correlations,
            correlations >= threshold,
            key[0] == key[1],
            "correlation",
        )

    hashed = materialize(
        series.mapInArrow(
            add_signatures, f"{series.schema.toDDL()}, buckets array<bigint>"
        ),
        "signatures",
    )
    bucketed = hashed.withColumn("bucket", F.explode("buckets")).drop("buckets")
    bucket_sizes = bucketed.groupBy("bucket").count().filter(F.col("count") > 1)
    blocks = _replicate_to_blocks(
        bucketed.join(bucket_sizes, "bucket"),
        "name",
        F.ceil(F.col("count") / tile_rows),
    )
    pairs = blocks.groupBy("low_tile", "high_tile", "bucket").applyInArrow(
        verify_candidates, "one string, other string, correlation double"
    )
    return pairs.groupBy("one", "other").agg(F.max("correlation").alias("correlation"))


def _replicate_to_blocks(df: DataFrame, key: str, num_tiles: Column) -> DataFrame:
    """Hash `key` to a `tile` and replicate each row to every (`low_tile`, `high_tile`) block containing that tile."""
    tiled = df.withColumn("tile", F.pmod(F.xxhash64(key), num_tiles))
    replicated = tiled.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    return replicated.withColumns(
        {
            "low_tile": F.least("tile", "partner"),
            "high_tile": F.greatest("tile", "partner"),
        }
    )


def _count_block_overlaps(key: tuple, block: pa.Table) -> pa.Table:
    items = pc.dictionary_encode(block["item"].combine_chunks())

    def build_incidence_matrix(tile: pa.Scalar) -> tuple[pa.Array, np.ndarray]:
        in_tile = pc.equal(block["tile"], tile).combine_chunks()
        owners = pc.dictionary_encode(block["owner"].combine_chunks().filter(in_tile))
        matrix = np.zeros((len(owners.dictionary), len(items.dictionary)), np.float32)
        matrix[owners.indices.to_numpy(), items.indices.filter(in_tile).to_numpy()] = 1
        return owners.dictionary, matrix

    (low_names, low_matrix), (high_names, high_matrix) = build_incidence_matrix(
        key[0]
    ), build_incidence_matrix(key[1])
    counts = (low_matrix @ high_matrix.T).astype(np.int64)
    return _block_to_pairs(
        (low_names, high_names), counts, counts > 0, key[0] == key[1], "common"
    )


def _block_to_pairs(
    names: tuple, values: np.ndarray, mask: np.ndarray, same_tile: bool, value_col: str
) -> pa.Table:
    """Return one row per block cell selected by `mask`. Diagonal blocks (`same_tile`) emit each pair only once."""
    rows, columns = np.nonzero(np.triu(mask, 1) if same_tile else mask)
    pair_names = names[0].take(rows), names[1].take(columns)
    return pa.table(
        {
            "one": pc.min_element_wise(*pair_names),
            "other": pc.max_element_wise(*pair_names),
            value_col: values[rows, columns],
        }
    )
