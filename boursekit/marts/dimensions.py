"""The company, date, market session and price band dimensions."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boursekit.functions.dates import WEEKEND, iso_weekday

# Price bands as (key, name, min price, max price). Both bounds are inclusive.
PRICE_BANDS = [
    (1, "Penny Stock", Decimal("0.00"), Decimal("10.00")),
    (2, "Low Tier", Decimal("10.01"), Decimal("50.00")),
    (3, "Mid Tier", Decimal("50.01"), Decimal("200.00")),
    (4, "High Tier", Decimal("200.01"), Decimal("1000.00")),
    (5, "Ultra High Tier", Decimal("1000.01"), Decimal("9999999.99")),
]

# Month and day names are padded to the longest name to match PostgreSQL formatting.
NAME_WIDTH = 9


def company_names(versions: DataFrame) -> DataFrame:
    """Return all current and historical names for each symbol, including delisted companies."""
    return (
        versions.filter(F.col("stock_symbol").isNotNull())
        .select("stock_symbol", "company_name")
        .distinct()
    )


def market_sessions(live: DataFrame) -> DataFrame:
    """Return the distinct session labels in the live snapshot, with hashed surrogate keys."""
    label = F.col("as_of_date_string")
    key = F.md5(F.coalesce(label, F.lit("UNKNOWN")))
    return (
        live.select(label)
        .distinct()
        .select(key.alias("market_key"), label.alias("market_session_label"))
    )


def build_calendar(
    spark: SparkSession,
    start: date = date(2020, 1, 1),
    end: date = date(2030, 12, 31),
    weekend: Collection[int] = WEEKEND,
) -> DataFrame:
    """Build one row per day from `start` to `end`. `day_of_week` and `weekend` use ISO numbering (Monday = 1)."""
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return _select_date_attributes(
        spark.range(0, (end - start).days + 1, numPartitions=1), day, weekend
    )


def _select_date_attributes(
    days: DataFrame, day: Column, weekend: Collection[int]
) -> DataFrame:
    return days.select(
        F.date_format(day, "yyyyMMdd").cast("int").alias("date_key"),
        day.alias("trade_date"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.rpad(F.date_format(day, "MMMM"), NAME_WIDTH, " ").alias("month_name"),
        iso_weekday(day).alias("day_of_week"),
        F.rpad(F.date_format(day, "EEEE"), NAME_WIDTH, " ").alias("day_name"),
        iso_weekday(day).isin(*weekend).alias("is_weekend"),
    )


def build_price_bands(spark: SparkSession) -> DataFrame:
    """Build the price band dimension table."""
    bands = F.array(*[F.struct(*map(F.lit, band)) for band in PRICE_BANDS])
    bands_df = spark.range(0, 1, numPartitions=1).select(F.inline(bands))
    return bands_df.toDF("price_band_key", "band_name", "min_price", "max_price")


def price_band_key(price: Column) -> Column:
    """Return the band key for `price`, or null if no band contains it. This allows an equi-join to the bands."""
    return F.coalesce(
        *[F.when(price.between(low, high), key) for key, _, low, high in PRICE_BANDS]
    )


def build_trading_calendar(
    bars: DataFrame, weekend: Collection[int] = WEEKEND
) -> DataFrame:
    """Build a calendar from the first session to the last, classifying each day by observed trading activity.

    `day_type` is `session`, `weekend session`, `holiday` or `weekend`.
    """
    sessions = bars.groupBy("trade_date").agg(F.count("*").alias("stocks_traded"))
    date_range = sessions.agg(
        F.sequence(F.min("trade_date"), F.max("trade_date")).alias("days")
    )
    days = _select_date_attributes(
        date_range.select(F.explode("days").alias("day")), F.col("day"), weekend
    )
    is_open = F.col("stocks_traded") > 0
    day_type = F.when(
        F.col("is_weekend"), F.when(is_open, "weekend session").otherwise("weekend")
    ).otherwise(F.when(is_open, "session").otherwise("holiday"))
    return days.join(sessions, "trade_date", "left").select(
        *days.columns,
        F.zeroifnull("stocks_traded").alias("stocks_traded"),
        day_type.alias("day_type"),
    )
