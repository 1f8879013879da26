"""Overview mart for the dashboard's front page, with one row per stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.operators.ranking import first_per_key


def stock_overview(
    momentum: DataFrame,
    volatility: DataFrame,
    liquidity: DataFrame,
    live: DataFrame,
    versions: DataFrame,
    broker_summary: DataFrame,
) -> DataFrame:
    """Join each symbol's latest bar, even if stale, to its indicators, current company record and broker sentiment."""

    def get_latest_per_symbol(indicator: DataFrame) -> DataFrame:
        return first_per_key(indicator, ["stock_symbol"], [F.desc("trade_date")])

    latest_sentiment = first_per_key(
        broker_summary, ["symbol"], [F.desc_nulls_last("period_range")]
    )
    lookups = [
        get_latest_per_symbol(volatility).select(
            "stock_symbol", "stddev_pct_change_30d"
        ),
        get_latest_per_symbol(liquidity).select("stock_symbol", "avg_volume_30d"),
        live.select("stock_symbol", F.lit(True).alias("is_live")).distinct(),
        versions.filter(F.col("valid_to").isNull()).select(
            "stock_symbol", "company_name", "sector_name"
        ),
        latest_sentiment.select(
            F.col("symbol").alias("stock_symbol"), "sentiment_status"
        ),
    ]
    overview = get_latest_per_symbol(momentum)
    for lookup in lookups:
        overview = overview.join(lookup, "stock_symbol", "left")
    return overview.select(
        "stock_symbol",
        "company_name",
        "sector_name",
        "trade_date",
        "closing_price",
        F.col("is_live").isNotNull().alias("is_live"),
        "pct_change_7d",
        "pct_change_30d",
        "stddev_pct_change_30d",
        "avg_volume_30d",
        "sentiment_status",
    )
