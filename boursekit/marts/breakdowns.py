"""Sector breakdowns, price band breakdowns and leaderboards built from daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from boursekit.functions.arithmetic import money_total, total
from boursekit.functions.dates import to_utc_timestamp_ntz
from boursekit.functions.parsing import normalize_label
from boursekit.marts.dimensions import price_band_key
from boursekit.marts.latest import turnover_and_breadth_aggs
from boursekit.operators.ranking import top_k_per_key
from boursekit.operators.temporal import asof_join

LEADERBOARD_MEASURES = {
    "turnover": "amount",
    "volume": "volume",
    "gainer": "percent_change",
    "loser": "percent_change",
}


def aggregate_by_sector(bars: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate turnover, return and breadth by trade date and each company's point-in-time sector.

    Bars with no company version valid at that time are grouped under a null sector.
    """
    version = F.struct(
        normalize_label(F.col("sector_name")).alias("sector"),
        to_utc_timestamp_ntz(F.col("valid_to")).alias("until"),
    )
    as_of = F.col("as_of_date")
    joined = asof_join(
        bars,
        versions,
        "stock_symbol",
        as_of,
        to_utc_timestamp_ntz(F.col("valid_from")),
        version,
        "version",
    )
    sector = F.when(F.col("version.until") <= as_of, None).otherwise(
        F.col("version.sector")
    )
    return joined.groupBy("trade_date", sector.alias("sector")).agg(
        F.count("*").alias("stocks"), *turnover_and_breadth_aggs()
    )


def aggregate_by_month_and_band(
    bars: DataFrame, calendar: DataFrame, bands: DataFrame
) -> DataFrame:
    """Aggregate bar count, symbol count, volume and turnover by `calendar` month and price band."""
    banded_bars = bars.dropna(subset=["closing_price"]).withColumn(
        "price_band_key", price_band_key(F.col("closing_price"))
    )
    # Both dimensions are safe to broadcast because their size is fixed: one row per day and one per band.
    enriched_bars = banded_bars.join(
        F.broadcast(calendar.select("trade_date", "year", "month")), "trade_date"
    ).join(
        F.broadcast(bands.select("price_band_key", "band_name")),
        "price_band_key",
        "left",
    )
    return enriched_bars.groupBy("year", "month", "price_band_key", "band_name").agg(
        F.count("*").alias("bar_count"),
        F.count_distinct("stock_symbol").alias("stocks"),
        total("volume").alias("total_volume"),
        money_total("amount").alias("total_amount"),
    )


def get_daily_leaders(bars: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` bars per date by turnover, volume, gain and loss, in a single pass over `bars`."""
    leaderboards = [
        F.struct(
            F.lit(board).alias("board"),
            F.col(measure).cast(DecimalType(24, 4)).alias("measure"),
        )
        for board, measure in LEADERBOARD_MEASURES.items()
    ]
    entries = bars.select("*", F.inline(F.array(*leaderboards))).dropna(
        subset=["measure"]
    )
    sort_key = F.when(F.col("board") == "loser", -F.col("measure")).otherwise(
        F.col("measure")
    )
    ranked = top_k_per_key(
        entries, ["trade_date", "board"], [sort_key.desc(), F.asc("stock_symbol")], k
    )
    return ranked.select(
        "trade_date",
        "board",
        "rank",
        "stock_symbol",
        "company_name",
        "measure",
        "closing_price",
    )
