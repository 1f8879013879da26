"""Transform raw broker holdings into net positions per broker and symbol."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boursekit.functions.parsing import normalize_label, is_malformed, parse
from boursekit.operators.ranking import asc_nulls_last, first_per_key
from boursekit.operators.rows import (
    get_max_literal,
    filter_without_pushdown,
    spread,
    estimate_num_partitions,
)
from boursekit.schemas import DATE, STRING, TIMESTAMP_NTZ, LONG

POSITION_KEY = ["scraped_date", "symbol", "broker_id", "period_range"]
# Sorting is fastest when the leading column has high cardinality.
SCRAPE_KEY = ("symbol", "broker_id", "scraped_date", "period_range", "transaction_type")
SYMBOL_DATE_KEY = ("symbol", "scraped_date")
SYMBOL_BROKER_KEY = ("symbol", "broker_id")


def stage_holdings(raw: DataFrame) -> DataFrame:
    """Return typed holdings with non-negative integer quantities, dropping rows with a malformed scrape time."""
    return filter_without_pushdown(
        _with_scrape_time(raw), ~is_malformed("scraped_at", "scrape_time")
    ).select(
        F.col("broker").alias("broker_id"),
        "symbol",
        F.col("type").alias("transaction_type"),
        F.round(F.abs("quantity")).cast(LONG).alias("quantity"),
        F.col("scrape_time").alias("scraped_at"),
        F.col("scrape_time").cast(DATE).alias("scraped_date"),
        "period_range",
    )


def stage_latest_holdings(raw: DataFrame) -> DataFrame:
    """Apply `stage_holdings` to the latest scrape date only."""
    latest_date = get_max_literal(
        _with_scrape_time(raw), F.col("scrape_time").cast(DATE)
    )
    if latest_date is None:
        return stage_holdings(raw.limit(0))
    # A predicate on the raw string is pushed down to the Parquet reader, which skips other dates' row groups.
    return stage_holdings(
        raw.filter(F.col("scraped_at").contains(latest_date.cast(STRING)))
    )


def malformed_holdings(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `stage_holdings` drops, unchanged."""
    return (
        _with_scrape_time(raw)
        .filter(is_malformed("scraped_at", "scrape_time"))
        .drop("scrape_time")
    )


def latest_scrapes(staged: DataFrame, key: Sequence[str] = SCRAPE_KEY) -> DataFrame:
    """Deduplicate each day's scrapes, keeping the latest row per position and transaction type, or per a finer `key`.

    The transaction type is not normalized, so a `Buy` row and a `buy` row are both kept.
    """
    valid = staged.filter(F.col("scraped_date").isNotNull())
    return first_per_key(
        valid, key, [F.desc("scraped_at"), *asc_nulls_last("quantity")]
    )


def quantities_by_side(scrapes: DataFrame) -> DataFrame:
    """Add `buy_qty` and `sell_qty`. Both are 0 for a null quantity or an unknown transaction type."""

    def quantity_for(side: str) -> Column:
        return F.coalesce(
            F.when(
                normalize_label(F.col("transaction_type")) == side, F.col("quantity")
            ),
            F.lit(0),
        )

    return scrapes.withColumns(
        {"buy_qty": quantity_for("buy"), "sell_qty": quantity_for("sell")}
    )


def compute_net_positions(
    staged: DataFrame, cluster_by: Sequence[str] = SYMBOL_DATE_KEY
) -> DataFrame:
    """Compute buy, sell and net quantities per scrape date, symbol, broker and period.

    The result is partitioned by `cluster_by`, so downstream steps on those columns need no
    shuffle. Scrapes are first deduplicated per input partition, so a position contributes at
    most one row per transaction type and partition to its group, however often it was scraped.
    Positions per group are bounded by the number of exchange members for `SYMBOL_DATE_KEY` and
    by the number of dates for `SYMBOL_BROKER_KEY`. All sorting runs in stages whose task count
    scales with the row count; the tasks that scan `staged` only pass its rows downstream.
    """
    num_partitions = estimate_num_partitions(staged)
    local_key = (*SCRAPE_KEY, "_source")
    repartitioned = spread(
        staged.withColumn("_source", F.spark_partition_id()), num_partitions, *local_key
    )
    locally_deduplicated = latest_scrapes(repartitioned, local_key).drop("_source")
    quantities = quantities_by_side(
        latest_scrapes(locally_deduplicated.repartition(num_partitions, *cluster_by))
    )
    totals = quantities.groupBy(POSITION_KEY).agg(
        F.sum("buy_qty").alias("buy_qty"), F.sum("sell_qty").alias("sell_qty")
    )
    return totals.withColumn("net_qty", F.col("buy_qty") - F.col("sell_qty"))


def rank_brokers(positions: DataFrame) -> DataFrame:
    """Add each position's net buyer rank and net seller rank within its symbol and date.

    Positions are ranked across periods, regardless of the sign of their net quantity.
    """

    def rank_by(net_order: Column) -> Column:
        window = Window.partitionBy(*SYMBOL_DATE_KEY).orderBy(
            net_order, *asc_nulls_last("broker_id", "period_range")
        )
        return F.row_number().over(window).cast(LONG)

    return positions.withColumns(
        {
            "top_buyer_rank": rank_by(F.desc("net_qty")),
            "top_dumper_rank": rank_by(F.asc("net_qty")),
        }
    )


def _with_scrape_time(raw: DataFrame) -> DataFrame:
    return raw.withColumn("scrape_time", parse("scraped_at", TIMESTAMP_NTZ))
