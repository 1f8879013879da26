"""Broker queries over a directory of raw feeds.

Given a warehouse `root`, a query reads from the tables stored there and writes its own tables there.
Only tables missing from the warehouse are derived from the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boursekit.brokers import flows
from boursekit.brokers.network import cluster_brokers, compute_influence_scores
from boursekit.brokers.pages import extract_dropdown_symbols, extract_table_cells
from boursekit.brokers.positions import (
    SYMBOL_BROKER_KEY,
    latest_scrapes,
    malformed_holdings,
    compute_net_positions,
    quantities_by_side,
    rank_brokers,
    stage_holdings,
    stage_latest_holdings,
)
from boursekit.brokers.storage import backfill_broker_history
from boursekit.brokers.summary import compute_market_pressure, summarize_positions
from boursekit.quotes.queries import daily_bars
from boursekit.sources.feeds import read_feed, read_raw_or_feed
from boursekit.sources.warehouse import Warehouse, read_or_derive


def read_holdings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the staged holdings for all dates, as input to downstream queries."""
    return stage_holdings(read_raw_or_feed(spark, data_dir, root, "broker_holdings"))


def read_latest_positions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the positions for the latest scrape date, as input to downstream queries."""
    return read_or_derive(
        spark,
        root,
        "broker_net_positions",
        lambda: _derive_positions(spark, data_dir, root),
    )


def read_pressure(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return totals, buy/sell pressure and sentiment for all dates, as input to downstream queries.

    Aggregating the scrapes directly avoids the shuffle needed to aggregate them per broker first.
    """
    return compute_market_pressure(
        quantities_by_side(latest_scrapes(read_holdings(spark, data_dir, root)))
    )


def read_weekly_positions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return one position per broker, symbol and week, as input to downstream queries."""
    return flows.build_weekly_positions(
        compute_net_positions(read_holdings(spark, data_dir, root), SYMBOL_BROKER_KEY)
    )


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells and headers of every stored page's transposed buyer and seller tables."""
    return extract_table_cells(read_feed(spark, data_dir, "broker_pages"))


def page_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dropdown symbols of the stored pages, showing which were never scraped."""
    return extract_dropdown_symbols(read_feed(spark, data_dir, "broker_pages"))


def broker_staged(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return typed holdings for all dates and quarantine rows with a malformed scrape time."""
    raw = read_raw_or_feed(spark, data_dir, root, "broker_holdings")
    Warehouse.open(spark, root).replace("malformed_holdings", malformed_holdings(raw))
    return stage_holdings(raw)


def broker_net_positions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the table of each broker's buy, sell and net quantities for the latest scrape date."""
    return Warehouse.open(spark, root).replace(
        "broker_net_positions", _derive_positions(spark, data_dir, root)
    )


def broker_ranks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank each symbol's brokers as net buyers and net sellers for the latest scrape date."""
    return rank_brokers(read_latest_positions(spark, data_dir, root)).drop(
        "buy_qty", "sell_qty"
    )


def broker_weekly_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the table of buy/sell pressure, sentiment and top brokers for the latest scrape date."""
    summary = summarize_positions(read_latest_positions(spark, data_dir, root))
    return Warehouse.open(spark, root).replace("broker_weekly_summary", summary)


def broker_positions_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute each broker's buy, sell and net quantities per symbol for every scrape date."""
    return compute_net_positions(read_holdings(spark, data_dir, root))


def broker_summary_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill the full history of buy/sell pressure, sentiment and top brokers."""
    return backfill_broker_history(
        Warehouse.open(spark, root), read_holdings(spark, data_dir, root)
    ).drop("loaded_at")


def broker_running_holdings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the cumulative net quantity and buying streak per broker, symbol and week."""
    return flows.add_cumulative_holdings(read_weekly_positions(spark, data_dir, root))


def broker_concentration(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Measure broker concentration in each stock's weekly buying and selling."""
    return flows.compute_concentration(read_weekly_positions(spark, data_dir, root))


def broker_league_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank brokers by weekly turnover and compute their market share."""
    return flows.rank_brokers_by_turnover(
        read_weekly_positions(spark, data_dir, root), daily_bars(spark, data_dir, root)
    )


def broker_trading_profit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the FIFO cost basis and realised and unrealised profit per broker and stock."""
    return flows.compute_fifo_profit(
        read_weekly_positions(spark, data_dir, root), daily_bars(spark, data_dir, root)
    )


def broker_volume_coverage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the listed brokers' share of each stock's market volume."""
    return flows.compute_volume_coverage(
        read_pressure(spark, data_dir, root), daily_bars(spark, data_dir, root)
    )


def sentiment_forward_return(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backtest each weekly sentiment signal against the stock's return over the following week."""
    return flows.compute_forward_returns(
        read_pressure(spark, data_dir, root), daily_bars(spark, data_dir, root)
    )


def broker_influence(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score brokers and stocks by PageRank centrality in the trade flow graph."""
    return compute_influence_scores(
        compute_net_positions(read_holdings(spark, data_dir, root), SYMBOL_BROKER_KEY)
    )


def broker_groups(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster brokers that trade the same stocks."""
    return cluster_brokers(read_holdings(spark, data_dir, root))


def _derive_positions(
    spark: SparkSession, data_dir: str, root: str | None
) -> DataFrame:
    return compute_net_positions(
        stage_latest_holdings(
            read_raw_or_feed(spark, data_dir, root, "broker_holdings")
        )
    )
