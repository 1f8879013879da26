"""Risk and trend measures over each symbol's daily bars."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursekit.functions.arithmetic import percent_of
from boursekit.quotes.bars import symbol_date_window
from boursekit.schemas import MONEY

# Daily decay factor for squared returns, as recommended by RiskMetrics.
VARIANCE_DECAY = 0.94


def compute_risk_profile(bars: DataFrame) -> DataFrame:
    """Compute each symbol's beta and correlation against the equal-weighted market, and its maximum drawdown."""
    # Scale to integers before dividing so equal means yield identical doubles and a constant market is detected.
    scale_factor = 10**MONEY.scale
    mean_return = F.try_divide(
        (F.sum("percent_change") * scale_factor).cast("double"),
        F.count("percent_change") * scale_factor,
    )
    market_by_day = bars.groupBy("trade_date").agg(mean_return.alias("market_return"))

    close = F.when(F.col("closing_price") > 0, F.col("closing_price"))
    # Broadcast the market returns, which have only one row per trade date.
    enriched = bars.join(F.broadcast(market_by_day), "trade_date").withColumn(
        "peak", F.max(close).over(symbol_date_window())
    )

    stock_return = F.col("percent_change").cast("double")
    market_return = F.when(stock_return.isNotNull(), F.col("market_return"))
    covariance = F.when(
        _is_non_constant(market_return), F.covar_pop(stock_return, market_return)
    )
    correlation = F.when(
        _is_non_constant(stock_return),
        F.try_divide(
            covariance, F.stddev_pop(stock_return) * F.stddev_pop(market_return)
        ),
    )
    return enriched.groupBy("stock_symbol").agg(
        F.count(stock_return).alias("return_days"),
        F.try_divide(covariance, F.var_pop(market_return)).alias("beta"),
        correlation.alias("market_correlation"),
        F.max(percent_of(F.col("peak") - close, F.col("peak"))).alias(
            "max_drawdown_pct"
        ),
    )


def compute_ewma_indicators(
    bars: DataFrame, spans: tuple[int, ...] = (12, 26), decay: float = VARIANCE_DECAY
) -> DataFrame:
    """Compute exponential moving averages and exponentially weighted volatility from positive closing prices.

    Each value depends on the previous result, which window functions cannot express. Spark sorts
    the bars by symbol and date, and pandas evaluates the recurrences for many symbols per batch.
    """
    closes = bars.where(F.col("closing_price") > 0).select(
        "stock_symbol", "trade_date", "closing_price"
    )
    indicator_names = [*[f"ema_{span}" for span in spans], "ewma_volatility_pct"]

    def add_indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_symbol(batches):
            symbols = pc.dictionary_encode(batch["stock_symbol"]).indices.to_numpy()
            prices = pd.Series(batch["price"].to_numpy()).groupby(symbols)
            squared_returns = ((prices.diff() / prices.shift() * 100) ** 2).groupby(
                symbols
            )
            averages = [prices.ewm(span=span, adjust=False).mean() for span in spans]
            volatility = np.sqrt(
                squared_returns.ewm(alpha=1 - decay, adjust=False).mean()
            )
            passthrough = batch.drop_columns("price")
            yield pa.record_batch(
                [*passthrough.columns, *map(pa.array, [*averages, volatility])],
                passthrough.column_names + indicator_names,
            )

    sorted_closes = closes.repartition("stock_symbol").sortWithinPartitions(
        "stock_symbol", "trade_date"
    )
    schema = ", ".join(
        [closes.schema.toDDL(), *[f"{name} double" for name in indicator_names]]
    )
    return sorted_closes.withColumn(
        "price", F.col("closing_price").cast("double")
    ).mapInArrow(add_indicators, schema)


def _is_non_constant(value: Column) -> Column:
    return F.min(value) < F.max(value)


def _rebatch_by_symbol(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign the boundaries of sorted batches so that each symbol's rows fall in a single batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffer, batch])
        last_symbol_offset = pc.index(
            combined["stock_symbol"], combined["stock_symbol"][-1]
        ).as_py()
        buffer = [combined.slice(last_symbol_offset)]
        if last_symbol_offset:
            yield combined.slice(0, last_symbol_offset)
    yield from buffer
