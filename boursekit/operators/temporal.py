"""Temporal operators: date indexing, lagged values and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_date_index(df: DataFrame, date_col: str, output_col: str) -> DataFrame:
    """Add each row's 0-based index among the sorted distinct dates as `output_col`. `date_col` must not be null.

    The dates are sorted in a single task and broadcast; the calendar bounds their cardinality.
    """
    dates = (
        df.select(date_col)
        .distinct()
        .agg(F.array_sort(F.collect_list(date_col)).alias("dates"))
    )
    return df.join(
        F.broadcast(dates.select(F.posexplode("dates").alias(output_col, date_col))),
        date_col,
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: Column,
    right_time: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` to `left`, holding the `value` of the key's latest `right` row at or before `left_time`.

    Both sides are unioned and sorted per key, which takes one shuffle and avoids pairwise
    comparisons. Each key is sorted by a single task, so reduce both sides to
    about one row per key and day first.
    """
    probes = left.withColumns({"_time": left_time, "_is_probe": F.lit(True)})
    # Wrap the value in a struct so that a null still supersedes the previous value.
    facts = right.filter(right_time.isNotNull() & F.col(key).isNotNull()).select(
        key,
        right_time.alias("_time"),
        F.lit(False).alias("_is_probe"),
        F.struct(value.alias("value")).alias("_fact"),
    )
    window = (
        Window.partitionBy(key)
        .orderBy("_time", "_is_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    unioned = probes.unionByName(facts, allowMissingColumns=True)
    matched = unioned.withColumn(
        "_fact", F.last("_fact", ignorenulls=True).over(window)
    ).filter("_is_probe")
    return matched.select(*left.columns, F.col("_fact.value").alias(output_col))


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    period: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the `value` of the key's previous row as `output_col`. `order` must be a time that is unique per key.

    This is a skew-safe `lag`. `period` is the time at a coarser granularity, such as its
    date. The lag is computed within each period first; only the first and last row of each
    period then share a window, to carry values across period boundaries.
    """
    period_window = Window.partitionBy(*keys, "_period").orderBy(order)
    lagged = df.withColumn("_period", period).withColumns(
        {
            output_col: F.lag(value).over(period_window),
            "_first": F.lag("_period").over(period_window).isNull(),
            "_last": F.lead("_period").over(period_window).isNull(),
        }
    )
    interior_period = F.when(~F.col("_first") & ~F.col("_last"), F.col("_period"))
    boundary_window = Window.partitionBy(*keys, interior_period).orderBy(order)
    previous = F.when(F.col("_first"), F.lag(value).over(boundary_window)).otherwise(
        F.col(output_col)
    )
    return lagged.select(*df.columns, previous.alias(output_col))
