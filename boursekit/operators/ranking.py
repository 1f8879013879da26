"""Skew-safe deduplication, top-k and row numbering that never send all of a hot key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boursekit.operators.rows import join_null_safe
from boursekit.session import materialize


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return the default tie-break order: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows per key by `order`, with a `rank` column.

    Filtering directly on the window lets Spark limit every input partition to
    `k` rows per key before the shuffle, so key skew does not matter.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("bigint")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`. Null is treated as a regular key value."""
    return top_k_per_key(df, keys, order, 1).drop("rank")


def get_latest_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the rows with the maximum `column` value per key, including all ties.

    The number of ties is unbounded, which rules out a ranking window. The maxima
    are aggregated and joined back instead, since Spark can split a skewed join.
    """
    max_per_key = df.groupBy(*keys).agg(F.max(column).alias(column))
    return join_null_safe(df, max_per_key, [*keys, column], "left_semi")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the first `k` rows by `order`, with a `rank` column.

    Each task keeps a heap of `k` rows, and only the final `k` rows are ranked.
    """
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")
    )


def top_and_bottom_k(
    df: DataFrame,
    measure: str,
    tie_breakers: Sequence[Column],
    k: int,
    sides: tuple[str, str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` and bottom `k` rows by `measure` per key, with `side` and `rank` columns.

    `sides` holds the top and bottom labels. A row may appear on both sides, and null measures
    rank last on both. Rows are exploded into one copy per side, so `df` is computed only once.
    """
    exploded = df.withColumn("side", F.explode(F.lit(list(sides))))
    sort_key = F.when(F.col("side") == sides[0], F.col(measure)).otherwise(
        -F.col(measure)
    )
    ranked = top_k_per_key(
        exploded.withColumn("_merit", sort_key),
        [*keys, "side"],
        [F.desc_nulls_last("_merit"), *tie_breakers],
        k,
    )
    return ranked.select(*df.columns, "rank", "side")


def number_rows(df: DataFrame, order: Sequence[Column], output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers as `output_col`, following `order`, which must have no ties.

    A global sort range-partitions the rows. Each partition is numbered independently and offset
    by the row count of the preceding partitions. The sorted rows are materialized first,
    because recomputing the sort would produce different partition boundaries.
    """
    # The id holds the partition id in its upper bits and the row's index within the partition in the lower 33.
    local_index = F.monotonically_increasing_id() % 2**33
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {"_range": F.spark_partition_id(), output_col: local_index}
        ),
        "ranges",
    )
    sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
        )
    )
    return sorted_df.withColumn(
        output_col, F.get(F.lit(offsets), F.col("_range")) + F.col(output_col)
    ).drop("_range")
