"""Broker flow analytics over time and against the quote feed's prices and volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from boursekit.brokers.summary import SUMMARY_KEY
from boursekit.functions.arithmetic import money_total, percent_change, percent_of
from boursekit.functions.dates import week_start
from boursekit.functions.parsing import ISO_DATE
from boursekit.operators.ranking import first_per_key
from boursekit.operators.rows import estimate_num_partitions
from boursekit.operators.temporal import asof_join
from boursekit.quotes.bars import symbol_date_window
from boursekit.schemas import DATE, LONG
from boursekit.session import materialize

PERIOD_PATTERN = rf"\A({ISO_DATE}) to ({ISO_DATE})\z"


def build_weekly_positions(positions: DataFrame) -> DataFrame:
    """Keep the latest position per non-null broker, symbol and ISO week, so a week scraped twice counts once."""
    valid = positions.dropna(subset=["broker_id", "symbol"]).withColumn(
        "week_start", week_start(F.col("scraped_date"))
    )
    order_by = [F.desc("scraped_date"), F.desc_nulls_last("period_range")]
    latest = first_per_key(valid, ["symbol", "broker_id", "week_start"], order_by)
    return latest.select(
        "broker_id", "symbol", "week_start", "buy_qty", "sell_qty", "net_qty"
    )


def add_cumulative_holdings(weekly: DataFrame) -> DataFrame:
    """Add the cumulative net quantity and the number of consecutive weeks of net buying."""
    by_week = Window.partitionBy("symbol", "broker_id").orderBy("week_start")
    cumulative_window = by_week.rowsBetween(Window.unboundedPreceding, 0)
    is_buying = F.col("net_qty") > 0
    bought_last_week = F.lag(F.when(is_buying, F.col("week_start"))).over(
        by_week
    ) == F.date_sub("week_start", 7)
    with_streak_start = weekly.withColumn(
        "streak_start", F.when(bought_last_week, None).otherwise(F.col("week_start"))
    )

    streak_weeks = (
        F.floor(
            F.datediff("week_start", F.max("streak_start").over(cumulative_window)) / 7
        )
        + 1
    )
    return with_streak_start.select(
        *weekly.columns,
        F.sum("net_qty").over(cumulative_window).alias("running_net_qty"),
        F.when(is_buying, streak_weeks).otherwise(0).alias("buying_streak"),
    )


def compute_concentration(weekly: DataFrame) -> DataFrame:
    """Compute buyer and seller counts and each side's Herfindahl index per symbol and week.

    The index is the sum of squared market shares. It is 1 when one broker accounts for all of a side's volume.
    """

    def herfindahl_index(qty_col: str) -> Column:
        quantity = F.col(qty_col).cast("double")
        return F.try_divide(F.sum(quantity**2), F.sum(quantity) ** 2)

    return weekly.groupBy("symbol", "week_start").agg(
        F.count_if(F.col("buy_qty") > 0).alias("buyers"),
        F.count_if(F.col("sell_qty") > 0).alias("sellers"),
        herfindahl_index("buy_qty").alias("buy_concentration"),
        herfindahl_index("sell_qty").alias("sell_concentration"),
    )


def rank_brokers_by_turnover(weekly: DataFrame, bars: DataFrame) -> DataFrame:
    """Rank brokers by weekly turnover, valued at the last close on or before that week's Sunday.

    Each weekly window partition has one row per exchange member.
    """
    priced = _with_weekly_price(weekly, bars)
    price = F.col("price")
    turnover = priced.groupBy("week_start", "broker_id").agg(
        F.count("*").alias("symbols"),
        F.count_if(price.isNull()).alias("unpriced"),
        money_total(price * (F.col("buy_qty") + F.col("sell_qty"))).alias(
            "gross_value"
        ),
        money_total(price * F.col("net_qty")).alias("net_value"),
    )
    week_window = Window.partitionBy("week_start")
    return turnover.withColumns(
        {
            "market_share_pct": percent_of(
                F.col("gross_value"), F.sum("gross_value").over(week_window)
            ),
            "rank": F.row_number()
            .over(week_window.orderBy(F.desc("gross_value"), "broker_id"))
            .cast(LONG),
        }
    )


def compute_fifo_profit(weekly: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute realised and unrealised profit per broker and symbol by FIFO matching of weekly net trades.

    For both long and short positions, FIFO matches the n-th share bought with the n-th share sold. The closed
    shares are therefore the earliest on each side, so two running sums identify them without replaying a lot queue.
    """
    bars = materialize(
        bars.select("stock_symbol", "trade_date", "closing_price").filter(
            "closing_price > 0"
        ),
        "closes",
    )
    quantity, price = F.col("net_qty"), F.col("price")
    trades = _with_weekly_price(
        weekly.filter(quantity != 0), bars, "symbol", "broker_id"
    ).filter(price.isNotNull())

    position_window = Window.partitionBy("symbol", "broker_id")
    preceding_window = position_window.orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    buy_qty = F.greatest(quantity, F.lit(0))
    sell_qty = F.greatest(-quantity, F.lit(0))
    matched_qty = F.least(
        F.sum(buy_qty).over(position_window), F.sum(sell_qty).over(position_window)
    )

    def match_fifo(side_qty: Column) -> Column:
        return F.least(
            side_qty,
            F.greatest(
                matched_qty - F.zeroifnull(F.sum(side_qty).over(preceding_window)),
                F.lit(0),
            ),
        )

    closed_qty = F.col("closed")
    pnl = trades.withColumn(
        "closed", match_fifo(buy_qty) - match_fifo(sell_qty)
    ).groupBy("broker_id", "symbol")
    pnl = pnl.agg(
        F.count("*").alias("trades"),
        F.sum(F.greatest(closed_qty, F.lit(0))).alias("closed_qty"),
        money_total(-closed_qty * price).alias("realised_profit"),
        F.sum(quantity).alias("open_qty"),
        money_total((quantity - closed_qty) * price).alias("open_cost"),
    )
    by_symbol = bars.groupBy(F.col("stock_symbol").alias("symbol"))
    latest_closes = by_symbol.agg(F.max_by("closing_price", "trade_date").alias("last"))
    unrealised_profit = (F.col("open_qty") * F.col("last") - F.col("open_cost")).cast(
        DecimalType(38, 4)
    )
    return pnl.join(latest_closes, "symbol").select(
        *pnl.columns, unrealised_profit.alias("unrealised_profit")
    )


def compute_forward_returns(
    summaries: DataFrame, bars: DataFrame, horizon_days: int = 7
) -> DataFrame:
    """Return each sentiment signal with the last close as of its date and the forward return over `horizon_days`."""
    signals = summaries.filter(F.col("symbol").isNotNull()).select(
        *SUMMARY_KEY, "sentiment_status", "weekly_buy_pressure_pct"
    )
    priced = _with_last_close(signals, bars, F.col("scraped_date"), "base")
    priced = _with_last_close(
        priced, bars, F.date_add("scraped_date", horizon_days), "later"
    )
    base_close = F.col("base.closing_price")
    later_close = F.when(
        F.col("later.trade_date") > F.col("scraped_date"), F.col("later.closing_price")
    )
    return priced.select(
        *signals.columns,
        base_close.alias("base_close"),
        later_close.alias("later_close"),
        percent_change(later_close, base_close).alias("forward_return_pct"),
    )


def compute_volume_coverage(summaries: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the listed brokers' quantities as a percentage of market volume in the same period.

    Period volume is the difference of two cumulative sums, so the cost does not depend on period length.
    It is null unless the period has the format `yyyy-MM-dd to yyyy-MM-dd`.
    """
    volume = F.col("volume").cast(DecimalType(28, 0))
    cumulative_volume = bars.select(
        F.col("stock_symbol").alias("symbol"),
        "trade_date",
        F.sum(volume).over(symbol_date_window()).alias("so_far"),
    )
    start, end = (
        F.regexp_extract("period_range", PERIOD_PATTERN, group).try_cast(DATE)
        for group in (1, 2)
    )
    totals = summaries.filter(F.col("symbol").isNotNull()).select(
        *SUMMARY_KEY, "total_buy_qty", "total_sell_qty"
    )

    joined = totals
    for output_col, as_of in {"before": F.date_sub(start, 1), "through": end}.items():
        joined = asof_join(
            joined,
            cumulative_volume,
            "symbol",
            as_of,
            F.col("trade_date"),
            F.col("so_far"),
            output_col,
        )
    period_volume = F.when(
        start <= end, F.zeroifnull("through") - F.zeroifnull("before")
    ).when(start > end, 0)
    return joined.withColumn("market_volume", period_volume.cast(LONG)).select(
        *totals.columns,
        "market_volume",
        percent_of(F.col("total_buy_qty"), F.col("market_volume")).alias(
            "buy_coverage_pct"
        ),
        percent_of(F.col("total_sell_qty"), F.col("market_volume")).alias(
            "sell_coverage_pct"
        ),
    )


def _with_weekly_price(
    weekly: DataFrame, bars: DataFrame, *cluster_by: str
) -> DataFrame:
    """Add `price`, the last close as of the week's Sunday. The result is partitioned by `cluster_by`, if given.

    Prices are looked up once per symbol and week and joined back, to avoid sorting all rows of a widely held symbol.
    """
    weekly = materialize(weekly, "weekly-positions")
    num_partitions = estimate_num_partitions(weekly)
    symbol_weeks = weekly.select("symbol", "week_start").distinct()
    closes = _with_last_close(symbol_weeks, bars, F.date_add("week_start", 6), "last")
    prices = closes.select(
        "symbol", "week_start", F.col("last.closing_price").alias("price")
    )
    priced = weekly.repartition(num_partitions, "symbol", "week_start").join(
        prices, ["symbol", "week_start"]
    )
    return priced.repartition(num_partitions, *cluster_by) if cluster_by else priced


def _with_last_close(
    df: DataFrame, bars: DataFrame, as_of: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the date and price of the symbol's last positive close on or before `as_of`."""
    closes = bars.filter(F.col("closing_price") > 0).withColumnRenamed(
        "stock_symbol", "symbol"
    )
    return asof_join(
        df,
        closes,
        "symbol",
        as_of,
        F.col("trade_date"),
        F.struct("trade_date", "closing_price"),
        output_col,
    )
