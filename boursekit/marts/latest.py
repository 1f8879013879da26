"""Summaries and rankings of the latest session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from boursekit.functions.arithmetic import exact_mean, money_total, rounded_ratio, total
from boursekit.operators.ranking import asc_nulls_last, top_and_bottom_k, top_k

TIE_BREAK_COLUMNS = ("stock_symbol", "company_name", "stock_date_key")
MOVER_SIDES = ("gainer", "loser")
LEADING_COLUMNS = ["stock_symbol", "company_name", "trade_date"]


def turnover_and_breadth_aggs() -> list[Column]:
    """Return aggregate expressions for turnover, mean return, and gainer and loser counts."""
    change = F.col("percent_change")
    return [
        money_total("amount").alias("total_amount"),
        exact_mean(change, 6).alias("avg_return"),
        F.count_if(change > 0).alias("gainers"),
        F.count_if(change < 0).alias("losers"),
    ]


def market_summary(quotes: DataFrame) -> DataFrame:
    """Aggregate stock count, volume, turnover, mean return and breadth by trade date."""
    return quotes.groupBy("trade_date").agg(
        F.count_distinct("stock_symbol").alias("total_stocks"),
        total("volume").alias("total_volume"),
        *turnover_and_breadth_aggs(),
    )


def most_traded(live: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """Return the top `k` quotes by `measure` (`amount` or `volume`)."""
    ranked = top_k(
        live.dropna(subset=[measure]),
        [F.desc(measure), *asc_nulls_last(*TIE_BREAK_COLUMNS)],
        k,
    )
    return ranked.select(
        *LEADING_COLUMNS,
        measure,
        "closing_price",
        "percent_change",
        F.col("difference_rs").alias("change_rs"),
        "rank",
    )


def widest_ranges(live: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` quotes by intraday range relative to the previous close, ranked before rounding."""
    intraday_range = F.col("max_price") - F.col("min_price")
    ranges = live.dropna(subset=["max_price", "min_price"]).withColumn(
        "relative_range", F.try_divide(intraday_range, F.col("previous_closing"))
    )
    return top_k(
        ranges,
        [F.desc_nulls_last("relative_range"), *asc_nulls_last(*TIE_BREAK_COLUMNS)],
        k,
    ).select(
        *LEADING_COLUMNS,
        "max_price",
        "min_price",
        intraday_range.alias("true_range"),
        rounded_ratio(
            intraday_range * 100, F.col("previous_closing"), DecimalType(30, 4)
        ).alias("volatility_pct"),
        "percent_change",
        "volume",
        "rank",
    )


def movers(live: DataFrame, k: int = 10) -> DataFrame:
    """Return the top and bottom `k` quotes by percent change. On a down day, a gainer's change may be negative."""
    ranked = top_and_bottom_k(
        live.dropna(subset=["percent_change"]),
        "percent_change",
        asc_nulls_last(*TIE_BREAK_COLUMNS),
        k,
        MOVER_SIDES,
    )
    return ranked.select(
        *LEADING_COLUMNS,
        "previous_closing",
        "closing_price",
        "percent_change",
        F.col("difference_rs").alias("change_rs"),
        "volume",
        "rank",
        "side",
    )


def build_quote_board(live: DataFrame) -> DataFrame:
    """Select the last traded price, change and turnover of every live quote, as reported by the feed."""
    return live.select(
        "stock_date_key",
        "stock_symbol",
        "trade_date",
        F.col("closing_price").alias("ltp"),
        F.col("difference_rs").alias("point_change"),
        F.col("percent_change").alias("pct_change"),
        F.col("amount").alias("turnover"),
    )
