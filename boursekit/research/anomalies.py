"""Weekly anomaly detection against each stock's own baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boursekit.functions.arithmetic import percent_of
from boursekit.functions.dates import week_start

# Minimum z-score denominator for each signal, so that low-variance stocks
# are not flagged for negligible deviations.
SIGNALS = {
    "return_pct": 1.0,
    "log_volume": 0.2,
    "buy_pressure_pct": 2.0,
    "top_broker_share_pct": 2.0,
}

# Scales the median absolute deviation (MAD) to estimate the standard deviation of normally distributed data.
MAD_TO_STDDEV = 1.4826


def compute_weekly_signals(bars: DataFrame, weekly_positions: DataFrame) -> DataFrame:
    """Compute summed daily returns, mean log volume, buy pressure and top broker share per symbol and week.

    Returns use the daily changes reported by the feed, which are not distorted by stock splits.
    """
    price_signals = bars.groupBy(
        "stock_symbol", week_start(F.col("trade_date")).alias("week_start")
    ).agg(
        F.sum("percent_change").cast("double").alias("return_pct"),
        F.avg(F.log1p("volume")).alias("log_volume"),
    )
    traded_qty = F.col("buy_qty") + F.col("sell_qty")
    broker_signals = weekly_positions.groupBy(
        F.col("symbol").alias("stock_symbol"), "week_start"
    ).agg(
        percent_of(F.sum("buy_qty"), F.sum(traded_qty)).alias("buy_pressure_pct"),
        percent_of(F.max(traded_qty), F.sum(traded_qty)).alias("top_broker_share_pct"),
    )
    return price_signals.join(broker_signals, ["stock_symbol", "week_start"], "full")


def score_weekly_anomalies(
    signals: DataFrame, threshold: float = 3.5, min_weeks: int = 8
) -> DataFrame:
    """Add each signal's robust z-score, the maximum absolute z-score as `score`, `leading_signal` and `is_unusual`.

    A symbol's baseline is the median and median absolute deviation of its weekly values,
    both of which are robust to outliers (Iglewicz and Hoaglin, 1993). Signals with fewer than
    `min_weeks` values are not scored. If a week has no scored signals, all added columns are null.
    """
    symbol_window = Window.partitionBy("stock_symbol")

    def z_score(signal: str) -> Column:
        deviation = F.col(f"{signal}_z")
        scale = F.greatest(
            MAD_TO_STDDEV * F.median(F.abs(deviation)).over(symbol_window),
            F.lit(SIGNALS[signal]),
        )
        return F.when(
            F.count(signal).over(symbol_window) >= min_weeks, deviation / scale
        )

    centered = signals.withColumns(
        {f"{s}_z": F.col(s) - F.median(s).over(symbol_window) for s in SIGNALS}
    )
    scored = centered.withColumns(
        {f"{signal}_z": z_score(signal) for signal in SIGNALS}
    )
    score = F.greatest(*[F.abs(f"{signal}_z") for signal in SIGNALS])
    return scored.withColumns(
        {
            "score": score,
            "leading_signal": F.coalesce(
                *[F.when(F.abs(f"{signal}_z") == score, signal) for signal in SIGNALS]
            ),
            "is_unusual": score >= threshold,
        }
    )
