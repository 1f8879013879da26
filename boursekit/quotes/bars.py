"""Daily, weekly and 15-minute OHLC price bars.

Nearly all analysis uses daily bars. Each symbol has at most one bar per day regardless of
polling frequency, so per-symbol window partitions are bounded by the number of trade dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from boursekit.functions.arithmetic import money_total, total
from boursekit.functions.dates import week_start
from boursekit.operators.ranking import first_per_key
from boursekit.operators.rows import split_duplicate_candidates
from boursekit.operators.temporal import add_date_index

BAR_COLUMNS = [
    "stock_symbol",
    "trade_date",
    "stock_date_key",
    "company_name",
    "as_of_date",
    "opening_price",
    "max_price",
    "min_price",
    "closing_price",
    "previous_closing",
    "percent_change",
    "volume",
    "amount",
]
TICK_COLUMNS = ["stock_symbol", "as_of_date", "closing_price"]


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("stock_symbol").orderBy("trade_date")


def latest_snapshot_order() -> list[Column]:
    """Return the sort order used to select the latest snapshot per symbol and date."""
    return [F.desc("as_of_date"), F.desc("loaded_at"), F.asc("stock_date_key")]


def build_daily_bars(history: DataFrame) -> DataFrame:
    """Return the latest snapshot per symbol and trade date. Nulls are not filled from other snapshots."""
    valid_quotes = history.dropna(subset=["stock_symbol", "trade_date"])
    return first_per_key(
        valid_quotes, ["stock_symbol", "trade_date"], latest_snapshot_order()
    ).select(BAR_COLUMNS)


def bars_from_stored(history: DataFrame) -> DataFrame:
    """Apply `build_daily_bars` to a stored `history`, skipping the shuffle for rows with a unique symbol and date."""
    key = ["stock_symbol", "trade_date"]
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        history.dropna(subset=key), *key
    )
    return build_daily_bars(duplicate_candidates).unionByName(
        unique_rows.select(BAR_COLUMNS)
    )


def build_weekly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate OHLC prices and totals per symbol and ISO week (Monday to Sunday)."""

    def date_if_not_null(price_column: str) -> Column:
        return F.when(F.col(price_column).isNotNull(), F.col("trade_date"))

    return bars.groupBy(
        "stock_symbol", week_start(F.col("trade_date")).alias("week_start")
    ).agg(
        F.count("*").alias("trading_days"),
        F.min_by("opening_price", date_if_not_null("opening_price")).alias(
            "opening_price"
        ),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        F.max_by("closing_price", date_if_not_null("closing_price")).alias(
            "closing_price"
        ),
        total("volume").alias("total_volume"),
        money_total("amount").alias("total_amount"),
    )


def with_prior_bar(bars: DataFrame) -> DataFrame:
    """Add `prior_date` and `prior_close` from the symbol's previous bar, and the `missed_sessions` since then."""
    window = symbol_date_window()
    return add_date_index(bars, "trade_date", "session").select(
        *bars.columns,
        F.lag("trade_date").over(window).alias("prior_date"),
        F.lag("closing_price").over(window).alias("prior_close"),
        (F.col("session") - F.lag("session").over(window) - 1)
        .cast("bigint")
        .alias("missed_sessions"),
    )


def adjust_for_splits(bars: DataFrame, min_gap_percent: int = 5) -> DataFrame:
    """Back-adjust closing prices and volumes for inferred splits and bonus issues.

    The feed does not report these events, but it restates the previous close on the ex-date.
    An event is inferred when that value differs from the prior session's close by at least
    `min_gap_percent`. Gaps after a missed session are ignored, as they could be ordinary trading.
    """
    reported = F.col("previous_closing")
    observed = F.col("prior_close")
    is_event = (F.col("missed_sessions") == 0) & (
        F.abs(reported - observed) * 100 >= observed * min_gap_percent
    )
    ratio = F.when(
        is_event & (reported > 0) & (observed > 0),
        reported.cast("double") / observed.cast("double"),
    )
    events = with_prior_bar(bars).select(
        "stock_symbol",
        "trade_date",
        "closing_price",
        "volume",
        ratio.alias("event_ratio"),
    )
    desc_window = Window.partitionBy("stock_symbol").orderBy(F.desc("trade_date"))
    later_bars_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product("event_ratio").over(later_bars_window), F.lit(1.0))
    return events.withColumns(
        {
            "adjusted_close": F.col("closing_price") * factor,
            "adjusted_volume": F.try_divide("volume", factor),
        }
    )


def adjust_for_actions(bars: DataFrame, notices: DataFrame) -> DataFrame:
    """Back-adjust closing prices and volumes using the exchange's split and consolidation `notices`.

    The latest notice per symbol and ex-date is used, and cancels the corporate action unless both share counts
    are positive. An action applies to bars before its ex-date, once the latest trade date is on or after it.
    """
    newest_first = [F.desc("announced_at"), F.desc("notice_id")]
    actions = first_per_key(
        notices.dropna(subset="stock_symbol"), ["stock_symbol", "ex_date"], newest_first
    )
    is_effective = F.col("ex_date") <= bars.agg(F.max("trade_date")).scalar()
    ratios = actions.filter(
        is_effective & (F.col("old_shares") > 0) & (F.col("new_shares") > 0)
    ).select(
        "stock_symbol",
        F.col("ex_date").alias("trade_date"),
        (F.col("old_shares") / F.col("new_shares")).alias("ratio"),
    )
    timeline = bars.select(
        "stock_symbol", "trade_date", "closing_price", "volume"
    ).unionByName(ratios, True)
    desc_window = Window.partitionBy("stock_symbol").orderBy(
        F.desc("trade_date"), F.asc_nulls_first("ratio")
    )
    with_factor = timeline.withColumn(
        "price_factor", F.coalesce(F.product("ratio").over(desc_window), F.lit(1.0))
    )
    factor = F.col("price_factor")
    adjusted = {
        "adjusted_close": F.col("closing_price") * factor,
        "adjusted_volume": F.try_divide("volume", factor),
    }
    return with_factor.filter(F.isnull("ratio")).drop("ratio").withColumns(adjusted)


def extract_price_ticks(typed_quotes: DataFrame) -> DataFrame:
    """Select each quote's symbol, timestamp and price, dropping rows with nulls. Duplicates are kept."""
    return typed_quotes.select(TICK_COLUMNS).dropna()


def build_interval_bars(ticks: DataFrame, length: str = "15 minutes") -> DataFrame:
    """Aggregate already deduplicated ticks into OHLC bars.

    On timestamp ties, the open takes the lowest price and the close takes the highest.
    """
    tick = F.struct("as_of_date", "closing_price")
    bars = ticks.groupBy("stock_symbol", F.window("as_of_date", length)).agg(
        F.count("*").alias("ticks"),
        F.min(tick)["closing_price"].alias("open_price"),
        F.max("closing_price").alias("high_price"),
        F.min("closing_price").alias("low_price"),
        F.max(tick)["closing_price"].alias("close_price"),
    )
    return bars.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", "window_start"
    )
