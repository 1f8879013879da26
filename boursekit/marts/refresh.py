"""Refresh marts using only tables stored in the warehouse."""

from __future__ import annotations

from functools import partial

from boursekit.marts import all_time, dimensions, indicators, latest
from boursekit.marts.overview import stock_overview
from boursekit.quotes.bars import bars_from_stored
from boursekit.session import run_concurrently
from boursekit.sources.incremental import aggregate_incrementally
from boursekit.sources.warehouse import Warehouse

INDICATORS = ["kpi_momentum", "kpi_volatility", "kpi_liquidity"]

# Maps each mart name to its transform function and input tables.
MARTS = {
    "dim_company": (dimensions.company_names, ["company_snapshot_merge"]),
    "dim_market": (dimensions.market_sessions, ["live_quotes"]),
    "daily_market_summary": (latest.market_summary, ["live_quotes"]),
    "top_turnover": (partial(latest.most_traded, measure="amount"), ["live_quotes"]),
    "top_volume": (partial(latest.most_traded, measure="volume"), ["live_quotes"]),
    "top_intraday_volatility": (latest.widest_ranges, ["live_quotes"]),
    "top_movers": (latest.movers, ["live_quotes"]),
    "history_market_summary": (all_time.market_totals, ["history_totals"]),
    "history_top_turnover": (
        partial(all_time.most_traded, measure="amount"),
        ["history_totals"],
    ),
    "history_top_volume": (
        partial(all_time.most_traded, measure="volume"),
        ["history_totals"],
    ),
    "history_top_volatility": (all_time.highest_volatility, ["history_totals"]),
    "history_top_movers": (all_time.best_and_worst, ["history_totals"]),
    "stock_bars": (bars_from_stored, ["quote_history_backfill"]),
    "kpi_momentum": (indicators.momentum, ["stock_bars"]),
    "kpi_volatility": (indicators.rolling_volatility, ["stock_bars"]),
    "kpi_liquidity": (indicators.liquidity, ["stock_bars"]),
    "stock_overview": (
        stock_overview,
        [*INDICATORS, "live_quotes", "company_snapshot_merge", "broker_weekly_summary"],
    ),
}


def refresh_marts(warehouse: Warehouse, *mart_names: str) -> None:
    """Rebuild the named `MARTS` concurrently from the current contents of their input tables.

    A missing input raises `FileNotFoundError` before any mart is written.
    """
    dependencies = {table for name in mart_names for table in MARTS[name][1]}
    if conflicts := dependencies.intersection(mart_names):
        raise ValueError(
            f"{min(conflicts)} must be refreshed before the marts that read it"
        )
    if "history_totals" in dependencies:
        tables = warehouse.table("history_totals"), warehouse.table(
            "quote_history_backfill"
        )
        aggregate_incrementally(*tables, all_time.company_totals, all_time.merge_totals)
    input_dfs = {table: warehouse.read(table) for table in dependencies}

    def refresh_mart(name: str) -> None:
        transform, input_tables = MARTS[name]
        warehouse.replace(name, transform(*map(input_dfs.get, input_tables)))

    run_concurrently(
        warehouse.spark, *[partial(refresh_mart, name) for name in mart_names]
    )


def refresh_dashboard(warehouse: Warehouse) -> None:
    """Rebuild the daily bars, indicators and stock overview for all dates."""
    for mart_names in (["stock_bars"], INDICATORS, ["stock_overview"]):
        refresh_marts(warehouse, *mart_names)
