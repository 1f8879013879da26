"""Research queries over a directory of raw feeds.

When a warehouse `root` is given, queries reuse its tables and write their own tables to it.
Only missing tables are derived from the feeds.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boursekit.brokers.queries import (
    read_holdings,
    read_weekly_positions,
    sentiment_forward_return,
)
from boursekit.quotes.queries import daily_bars, read_repartitioned_bars
from boursekit.research.anomalies import score_weekly_anomalies, compute_weekly_signals
from boursekit.research.comovement import compute_common_factors, find_correlated_stocks
from boursekit.research.forecasts import (
    area_under_roc,
    forecast_direction,
    compute_forecast_rmse,
    forecast_volume,
)
from boursekit.research.risk import compute_risk_profile, compute_ewma_indicators
from boursekit.research.segments import segment_stocks
from boursekit.research.sketches import estimate_broker_reach, estimate_market_quantiles
from boursekit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def stock_risk_profile(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute each stock's beta, market correlation and maximum drawdown."""
    return compute_risk_profile(daily_bars(spark, data_dir, root))


def price_trend_averages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute exponential moving averages and volatility over each stock's full history."""
    return compute_ewma_indicators(daily_bars(spark, data_dir, root))


def approx_broker_reach(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate the number of distinct stocks each broker traded, per month and overall."""
    return estimate_broker_reach(read_holdings(spark, data_dir, root))


def approx_market_quantiles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate quantiles of returns and turnover across stocks, per day and overall."""
    return estimate_market_quantiles(daily_bars(spark, data_dir, root))


def approx_correlated_pairs(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find pairs of stocks with highly correlated daily returns."""
    return find_correlated_stocks(daily_bars(spark, data_dir, root))


def return_factors(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store three common factors of daily returns and return each stock's exposure to them."""
    factors, exposures = compute_common_factors(daily_bars(spark, data_dir, root))
    Warehouse.open(spark, root).replace("return_factors", factors)
    return exposures


def volume_forecast(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Forecast next-day volume for the last 20 sessions, then store and log the RMSE."""
    forecasts = forecast_volume(daily_bars(spark, data_dir, root))
    metrics = Warehouse.open(spark, root).replace(
        "volume_forecast_scores", compute_forecast_rmse(forecasts)
    )
    log.info("volume forecast: %s", metrics.first().asDict())
    return forecasts


def weekly_direction_model(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict the probability of a next-week price rise for the last four weeks, then store and log the ROC AUC."""
    forecasts = forecast_direction(sentiment_forward_return(spark, data_dir, root))
    auc = area_under_roc(forecasts)
    metrics = forecasts.agg(
        F.count("*").alias("test_examples"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
    Warehouse.open(spark, root).replace("weekly_direction_scores", metrics)
    log.info("weekly direction model: area under the ROC curve %s", auc)
    return forecasts


def stock_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster stocks into four segments by volatility, turnover and trading frequency."""
    return segment_stocks(daily_bars(spark, data_dir, root))


def unusual_trading(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score each stock's weekly signals against its own baseline and flag anomalies."""
    bars = read_repartitioned_bars(spark, data_dir, root)
    return score_weekly_anomalies(
        compute_weekly_signals(bars, read_weekly_positions(spark, data_dir, root))
    )
