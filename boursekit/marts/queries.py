"""Mart queries over a directory of raw feeds.

When a warehouse `root` is given, a query reuses the tables stored there and writes its own tables there.
Only missing tables are derived from the raw feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boursekit.companies.queries import company_snapshot_merge, read_versions
from boursekit.marts import all_time, breakdowns, dimensions, indicators, latest
from boursekit.quotes.queries import daily_bars, read_history, read_live
from boursekit.sources.warehouse import Warehouse


def daily_market_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return totals, mean return, and gainer and loser counts for the latest session."""
    summary = latest.market_summary(read_live(spark, data_dir, root))
    return Warehouse.open(spark, root).replace("daily_market_summary", summary)


def top_turnover(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the top 10 stocks by turnover in the latest session."""
    ranking = latest.most_traded(read_live(spark, data_dir, root), "amount")
    return Warehouse.open(spark, root).replace("top_turnover", ranking)


def top_volume(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the top 10 stocks by traded volume in the latest session."""
    ranking = latest.most_traded(read_live(spark, data_dir, root), "volume")
    return Warehouse.open(spark, root).replace("top_volume", ranking)


def top_intraday_volatility(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the latest session's top 10 stocks by intraday range relative to the previous close."""
    ranking = latest.widest_ranges(read_live(spark, data_dir, root))
    return Warehouse.open(spark, root).replace("top_intraday_volatility", ranking)


def top_movers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the top 10 gainers and top 10 losers in the latest session."""
    return Warehouse.open(spark, root).replace(
        "top_movers", latest.movers(read_live(spark, data_dir, root))
    )


def history_market_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return one row of market totals over the full quote history."""
    totals = all_time.market_totals(_read_company_totals(spark, data_dir, root))
    return Warehouse.open(spark, root).replace("history_market_summary", totals)


def history_top_turnover(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the top 10 stocks by total turnover over the full history."""
    ranking = all_time.most_traded(
        _read_company_totals(spark, data_dir, root), "amount"
    )
    return Warehouse.open(spark, root).replace("history_top_turnover", ranking)


def history_top_volume(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the top 10 stocks by total traded volume over the full history."""
    ranking = all_time.most_traded(
        _read_company_totals(spark, data_dir, root), "volume"
    )
    return Warehouse.open(spark, root).replace("history_top_volume", ranking)


def history_top_volatility(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the top 10 stocks by annualised volatility over the full history."""
    ranking = all_time.highest_volatility(_read_company_totals(spark, data_dir, root))
    return Warehouse.open(spark, root).replace("history_top_volatility", ranking)


def history_top_movers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the top and bottom 100 stocks by mean daily return over the full history."""
    ranking = all_time.best_and_worst(_read_company_totals(spark, data_dir, root))
    return Warehouse.open(spark, root).replace("history_top_movers", ranking)


def dim_company(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the company dimension with all current and historical names for each symbol."""
    warehouse = Warehouse.open(spark, root)
    if not warehouse.table("company_snapshot_merge").exists():
        company_snapshot_merge(spark, data_dir, warehouse.root, nights=1)
    return warehouse.replace(
        "dim_company",
        dimensions.company_names(warehouse.read("company_snapshot_merge")),
    )


def dim_market(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the market session dimension from the latest snapshot's labels, with hashed surrogate keys."""
    sessions = dimensions.market_sessions(read_live(spark, data_dir, root))
    return Warehouse.open(spark, root).replace("dim_market", sessions)


def kpi_market_daily(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the number of companies traded, total volume and mean close per trade date."""
    return indicators.summarize_market_by_day(daily_bars(spark, data_dir, root))


def kpi_momentum(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the price change over 1, 7 and 30 trading days per stock and date."""
    return indicators.momentum(daily_bars(spark, data_dir, root))


def kpi_volatility(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the rolling 30-day volatility and mean return per stock and date."""
    return indicators.rolling_volatility(daily_bars(spark, data_dir, root))


def kpi_liquidity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each stock's 7- and 30-day mean volume, and each day's percent deviation from the latter."""
    return indicators.liquidity(daily_bars(spark, data_dir, root))


def kpi_latest_board(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the last price, change and turnover of every stock in the latest session."""
    return latest.build_quote_board(read_live(spark, data_dir, root))


def kpi_period_movers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the weekly and monthly gain or loss of every stock traded on the latest date."""
    return indicators.compute_period_movers(daily_bars(spark, data_dir, root))


def kpi_range_volatility(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the top 10 stocks by mean relative intraday range over the full history."""
    return indicators.top_companies_by_mean_range(daily_bars(spark, data_dir, root))


def sector_daily_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return daily turnover, mean return and breadth, grouped by each company's point-in-time sector."""
    return breakdowns.aggregate_by_sector(
        daily_bars(spark, data_dir, root), read_versions(spark, data_dir, root)
    )


def price_band_monthly(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the price band dimension and return trading activity per month and band."""
    bands = Warehouse.open(spark, root).replace(
        "dim_price_band", dimensions.build_price_bands(spark)
    )
    return breakdowns.aggregate_by_month_and_band(
        daily_bars(spark, data_dir, root), dimensions.build_calendar(spark), bands
    )


def daily_leaders_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the top 10 stocks by turnover, volume, gain and loss for every historical trade date."""
    return breakdowns.get_daily_leaders(daily_bars(spark, data_dir, root))


def stock_history_fact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the fact table of return, volume and turnover for every historical snapshot."""
    return all_time.build_snapshot_facts(read_history(spark, data_dir, root))


def trading_calendar(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """The date dimension with the sessions, holidays and weekend sessions that the quotes reveal."""
    return dimensions.build_trading_calendar(daily_bars(spark, data_dir, root))


def _read_company_totals(
    spark: SparkSession, data_dir: str, root: str | None
) -> DataFrame:
    return all_time.company_totals(read_history(spark, data_dir, root))
