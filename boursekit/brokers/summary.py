"""Buy/sell pressure, implied sentiment and top brokers per symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from boursekit.brokers.positions import rank_brokers
from boursekit.functions.arithmetic import WHOLE_DECIMAL, rounded_ratio
from boursekit.schemas import STRING

SUMMARY_KEY = ["scraped_date", "symbol", "period_range"]


def compute_market_pressure(positions: DataFrame, threshold: int = 60) -> DataFrame:
    """Compute totals, buy and sell percentages and sentiment per date, symbol and period.

    The sentiment is BULLISH or BEARISH when a side's unrounded percentage reaches `threshold`.
    """
    return positions.groupBy(SUMMARY_KEY).agg(
        *_totals_and_shares(), _sentiment(threshold)
    )


def summarize_positions(
    positions: DataFrame, threshold: int = 60, top_n: int = 3
) -> DataFrame:
    """Return the `compute_market_pressure` metrics plus the top brokers as `<broker> (<quantity>)` labels.

    `rank_N_buyer` shows the net quantity and `rank_N_dumper` its absolute value. Each label
    appears in the row for its position's period and is omitted if the period or symbol is null.
    """
    has_valid_key = F.col("symbol").isNotNull() & F.col("period_range").isNotNull()

    def build_rank_labels(side: str, quantity: Column) -> list[Column]:
        label = F.concat("broker_id", F.lit(" ("), quantity.cast(STRING), F.lit(")"))
        return [
            F.max(
                F.when(has_valid_key & (F.col(f"top_{side}_rank") == rank), label)
            ).alias(f"rank_{rank}_{side}")
            for rank in range(1, top_n + 1)
        ]

    buyers = build_rank_labels("buyer", F.col("net_qty"))
    sellers = build_rank_labels("dumper", F.abs("net_qty"))
    grouped = rank_brokers(positions).groupBy("scraped_date", "period_range", "symbol")
    return grouped.agg(*_totals_and_shares(), *buyers, *sellers, _sentiment(threshold))


def _decimal_totals() -> tuple[Column, Column]:
    return F.sum("buy_qty").cast(WHOLE_DECIMAL), F.sum("sell_qty").cast(WHOLE_DECIMAL)


def _totals_and_shares() -> list[Column]:
    buy_total, sell_total = _decimal_totals()
    return [
        F.sum("buy_qty").alias("total_buy_qty"),
        F.sum("sell_qty").alias("total_sell_qty"),
        rounded_ratio(buy_total * 100, buy_total + sell_total, DecimalType(5, 2)).alias(
            "weekly_buy_pressure_pct"
        ),
        rounded_ratio(
            sell_total * 100, buy_total + sell_total, DecimalType(5, 2)
        ).alias("weekly_sell_pressure_pct"),
    ]


def _sentiment(threshold: int) -> Column:
    buy_total, sell_total = _decimal_totals()

    def meets_threshold(side_total: Column) -> Column:
        return (side_total > 0) & (
            side_total * 100 >= (buy_total + sell_total) * threshold
        )

    sentiment = (
        F.when(meets_threshold(buy_total), "BULLISH")
        .when(meets_threshold(sell_total), "BEARISH")
        .otherwise("NEUTRAL")
    )
    return sentiment.alias("sentiment_status")
