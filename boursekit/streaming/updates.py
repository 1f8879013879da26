"""Micro-batch handlers that apply raw rows to each streaming target table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursekit.brokers.positions import (
    latest_scrapes,
    quantities_by_side,
    stage_holdings,
)
from boursekit.brokers.summary import SUMMARY_KEY, compute_market_pressure
from boursekit.marts.latest import market_summary
from boursekit.operators.ranking import first_per_key
from boursekit.quotes.bars import (
    build_daily_bars,
    build_interval_bars,
    extract_price_ticks,
)
from boursekit.quotes.cleaning import type_quotes
from boursekit.quotes.history import most_recent_quotes
from boursekit.quotes.storage import upsert_quote_history
from boursekit.schemas import DATE
from boursekit.sources.incremental import (
    collect_distinct_dates,
    upsert_by_key,
    merge_and_overwrite,
    read_matching_rows,
)
from boursekit.sources.warehouse import Warehouse


def update_latest_quotes(warehouse: Warehouse, raw: DataFrame) -> None:
    """Upsert the latest quote per symbol. Corrections replace the stored quote; older snapshots do not."""
    upsert_by_key(
        warehouse.table("latest_quotes"),
        most_recent_quotes(type_quotes(raw)),
        most_recent_quotes,
    )


def update_market_summary(warehouse: Warehouse, raw: DataFrame) -> None:
    """Recompute the summary of each affected trade date from the latest snapshot per symbol.

    Snapshots are partitioned by snapshot day, which can differ from the trade date, and a
    correction can change a snapshot's trade date. A small index table therefore tracks every
    trade date seen for each snapshot day. It identifies which summaries the batch may affect
    and which partitions must be read to recompute them.
    """
    upserted_df = upsert_quote_history(warehouse, type_quotes(raw))
    index = merge_and_overwrite(
        warehouse.table("snapshot_days"),
        upserted_df.select("snapshot_day", "trade_date"),
        DataFrame.distinct,
    )
    trade_dates = collect_distinct_dates(
        index.join(upserted_df.select("snapshot_day").distinct(), "snapshot_day"),
        "trade_date",
    )
    is_affected = F.col("trade_date").cast("string").isin(trade_dates)
    snapshot_days = collect_distinct_dates(index.filter(is_affected), "snapshot_day")

    snapshots = warehouse.table("merged_quote_history").read_partitions(
        snapshot_days, upserted_df.schema
    )
    summaries = market_summary(build_daily_bars(snapshots.filter(is_affected)))
    table = warehouse.table("market_summary")
    table.replace(
        table.read(summaries.schema).filter(~is_affected).unionByName(summaries)
    )


def update_intraday_bars(warehouse: Warehouse, raw: DataFrame) -> None:
    """Upsert 15-minute bars. Distinct ticks are also stored, to deduplicate them across batches."""
    ticks = extract_price_ticks(type_quotes(raw)).withColumn(
        "snapshot_day", F.col("as_of_date").cast(DATE)
    )
    table = warehouse.table("ticks")
    join_keys = ["stock_symbol", "window_start"]
    upserted_ticks = table.upsert(ticks.distinct())
    bars = build_interval_bars(
        read_matching_rows(table, upserted_ticks, ["stock_symbol"])
    )
    affected_bars = bars.join(
        build_interval_bars(upserted_ticks).select(join_keys), join_keys, "left_semi"
    )
    warehouse.table("intraday_bars").upsert(
        affected_bars.withColumn("snapshot_day", F.col("window_start").cast(DATE))
    )


def update_broker_pressure(warehouse: Warehouse, raw: DataFrame) -> None:
    """Upsert broker pressure and sentiment. A newer scrape replaces the earlier quantity instead of adding to it."""
    staged = stage_holdings(raw).dropna(subset=["scraped_date"])
    table = warehouse.table("latest_scrapes")
    scrapes = read_matching_rows(
        table, upsert_by_key(table, staged, latest_scrapes), SUMMARY_KEY
    )
    warehouse.table("broker_pressure").upsert(
        compute_market_pressure(quantities_by_side(scrapes))
    )


def update_price_alerts(
    warehouse: Warehouse, raw: DataFrame, threshold: int = 5
) -> None:
    """Upsert one alert per ordinary company, date and direction for price moves of at least `threshold` percent.

    Each alert records its first timestamp and peak change. Corrections never retract an alert.
    """
    change = F.col("percent_change")
    quotes = type_quotes(raw).dropna(subset=["trade_date", "as_of_date"])
    moves = quotes.filter(F.abs(change) >= threshold).select(
        "stock_symbol",
        "trade_date",
        F.when(change > 0, "up").otherwise("down").alias("direction"),
        F.col("as_of_date").alias("first_as_of"),
        change.alias("peak_change"),
    )
    companies = first_per_key(
        warehouse.read("companies_clean"), ["stock_symbol"], [F.asc("company_id")]
    )
    alerts = _aggregate_alerts(moves).join(
        companies.select("stock_symbol", "sector_name"), "stock_symbol"
    )
    first_sector = F.min_by("sector_name", "first_as_of").alias("sector_name")
    upsert_by_key(
        warehouse.table("price_alerts"),
        alerts,
        lambda df: _aggregate_alerts(df, first_sector),
    )


def _aggregate_alerts(moves: DataFrame, *extra_aggregates: Column) -> DataFrame:
    peak = F.when(F.col("direction") == "up", F.max("peak_change")).otherwise(
        F.min("peak_change")
    )
    return moves.groupBy("stock_symbol", "trade_date", "direction").agg(
        F.min("first_as_of").alias("first_as_of"),
        peak.alias("peak_change"),
        *extra_aggregates,
    )
