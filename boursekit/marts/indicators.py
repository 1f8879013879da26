"""Rolling indicators over daily bars. Window sizes are measured in bars per symbol, not calendar days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from boursekit.functions.arithmetic import (
    percent_change,
    percent_of,
    total,
    unrounded_mean,
)
from boursekit.marts.all_time import COMPANY_KEY, get_top_companies
from boursekit.quotes.bars import symbol_date_window


def summarize_market_by_day(bars: DataFrame) -> DataFrame:
    """Compute the number of companies traded, total volume and mean close per trade date."""
    return bars.groupBy("trade_date").agg(
        F.count("*").alias("companies_traded"),
        total("volume").alias("total_volume"),
        unrounded_mean(F.col("closing_price")).alias("avg_closing_price"),
    )


def momentum(bars: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Compute the percent change in closing price over each lookback in `spans`, measured in bars."""
    changes = {f"pct_change_{span}d": _percent_change_over(span) for span in spans}
    # Add the company key after the window functions to keep it out of their shuffle.
    return bars.withColumns(changes).select(
        "stock_symbol",
        "trade_date",
        F.md5("stock_symbol").alias("company_key"),
        "closing_price",
        *changes,
    )


def rolling_volatility(bars: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of returns over the last 30 bars."""

    def cumulative_sum(offset: int) -> Column:
        cumulative_window = symbol_date_window().rowsBetween(
            Window.unboundedPreceding, offset
        )
        return F.zeroifnull(F.sum("percent_change").over(cumulative_window))

    window_30d = _trailing_window(30)
    # Subtracting cumulative decimal sums gives an exact window sum, so returns that cancel out average to 0.
    mean = F.try_divide(
        (cumulative_sum(0) - cumulative_sum(-30)).cast("double"),
        F.count("change").over(window_30d),
    )
    return bars.withColumn("change", F.col("percent_change").cast("double")).select(
        "stock_symbol",
        "trade_date",
        F.count("change").over(window_30d).alias("observations"),
        mean.alias("avg_return_30d"),
        F.stddev_samp("change").over(window_30d).alias("stddev_pct_change_30d"),
    )


def liquidity(bars: DataFrame) -> DataFrame:
    """Compute 7- and 30-bar moving averages of volume, and each day's percent deviation from the latter."""
    moving_averages = bars.select(
        "stock_symbol",
        "trade_date",
        "volume",
        F.avg("volume").over(_trailing_window(7)).alias("avg_volume_7d"),
        F.avg("volume").over(_trailing_window(30)).alias("avg_volume_30d"),
    )
    return moving_averages.withColumn(
        "volume_vs_30d_pct", percent_change(F.col("volume"), F.col("avg_volume_30d"))
    )


def compute_period_movers(bars: DataFrame) -> DataFrame:
    """Compute the price change and direction over 7 and 30 bars for symbols traded on the latest date."""

    def label_direction(change_col: str) -> Column:
        return (
            F.when(F.col(change_col) > 0, "Gain")
            .when(F.col(change_col) < 0, "Loss")
            .when(F.col(change_col) == 0, "Flat")
        )

    changes = bars.withColumns(
        {
            "pct_change_7d": _percent_change_over(7),
            "pct_change_30d": _percent_change_over(30),
        }
    )
    return changes.filter(
        F.col("trade_date") == bars.agg(F.max("trade_date")).scalar()
    ).select(
        "stock_symbol",
        "trade_date",
        F.col("closing_price").alias("ltp"),
        "pct_change_7d",
        label_direction("pct_change_7d").alias("weekly_direction"),
        "pct_change_30d",
        label_direction("pct_change_30d").alias("monthly_direction"),
    )


def top_companies_by_mean_range(bars: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` companies by mean intraday range relative to the previous close."""
    intraday_range = F.col("max_price") - F.col("min_price")
    volatility = percent_of(intraday_range, F.col("previous_closing"))
    valid_bars = bars.filter(intraday_range.isNotNull())
    range_stats = valid_bars.groupBy(*COMPANY_KEY).agg(
        F.count("*").alias("no_of_day"),
        unrounded_mean(intraday_range).alias("avg_true_range"),
        F.avg(volatility).alias("avg_volatility_pct"),
        F.max(volatility).alias("max_volatility_pct"),
    )
    # Rank on the rounded mean so floating-point summation order does not affect ties.
    return get_top_companies(range_stats, F.round("avg_volatility_pct", 6), k)


def _trailing_window(n_bars: int) -> WindowSpec:
    return symbol_date_window().rowsBetween(1 - n_bars, 0)


def _percent_change_over(span: int) -> Column:
    return percent_change(
        F.col("closing_price"), F.lag("closing_price", span).over(symbol_date_window())
    )
