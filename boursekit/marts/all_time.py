"""Summaries and rankings over the full quote history.

All snapshots are included, even multiple snapshots from the same day. Companies are keyed by
symbol and name, so a renamed company appears twice. All marts derive from one row of totals
per company, which can be updated incrementally each night without rescanning the history.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from boursekit.functions.arithmetic import (
    WHOLE_DECIMAL,
    money_total,
    rounded_ratio,
    total,
)
from boursekit.marts.latest import MOVER_SIDES
from boursekit.operators.ranking import asc_nulls_last, top_and_bottom_k, top_k

COMPANY_KEY = ("stock_symbol", "company_name")
TRADING_DAYS_PER_YEAR = 252
AVERAGED_COLUMNS = ("volume", "percent_change", "difference_rs")


def build_snapshot_facts(history: DataFrame) -> DataFrame:
    """Build a narrow fact table of return, volume and turnover per snapshot for ad hoc aggregations."""
    return history.select(
        "stock_date_key",
        *COMPANY_KEY,
        "trade_date",
        "percent_change",
        "volume",
        "amount",
    )


def company_totals(history: DataFrame) -> DataFrame:
    """Aggregate counts, sums, maxima and distinct trade dates per company in a single pass.

    The collected date sets are bounded in size by the number of calendar days in the history.
    """
    percent_change = F.col("percent_change")
    return history.groupBy(*COMPANY_KEY).agg(
        F.collect_set("trade_date").alias("days_quoted"),
        F.collect_set(F.when(percent_change.isNotNull(), F.col("trade_date"))).alias(
            "days_with_return"
        ),
        F.count("*").alias("n_snapshots"),
        *[F.count(name).alias(f"n_{name}") for name in AVERAGED_COLUMNS],
        F.count_if(percent_change > 0).alias("n_gains"),
        F.count_if(percent_change < 0).alias("n_losses"),
        total("volume").alias("total_volume"),
        *[
            money_total(name).alias(f"total_{name}")
            for name in ("amount", "percent_change", "difference_rs")
        ],
        *[
            F.max(F.zeroifnull(name)).alias(f"max_{name}")
            for name in ("amount", "volume")
        ],
        F.max(percent_change).alias("max_percent_change"),
        F.zeroifnull(F.var_pop(percent_change) * F.count(percent_change)).alias(
            "scatter"
        ),
    )


def merge_totals(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge the `company_totals` of two parts of a history into totals for the full history."""
    return_count = F.col("n_percent_change")
    mean = F.try_divide(F.col("total_percent_change").cast("double"), return_count)
    # Parallel variance formula: add both sums of squared deviations, plus a correction for the difference in means.
    between_group_ss = F.try_divide(
        (F.max(mean) - F.min(mean)) ** 2 * F.min(return_count) * F.max(return_count),
        F.sum(return_count),
    )
    agg_by_prefix = {
        "days": lambda name: F.array_distinct(F.flatten(F.collect_list(name))),
        "n": F.sum,
        "total": F.sum,
        "max": F.max,
        "scatter": lambda name: F.sum(name) + F.zeroifnull(between_group_ss),
    }
    agg_exprs = [
        agg_by_prefix[name.partition("_")[0]](name).alias(name)
        for name in earlier.columns
        if name not in COMPANY_KEY
    ]
    return earlier.unionByName(later).groupBy(*COMPANY_KEY).agg(*agg_exprs)


def market_totals(totals: DataFrame) -> DataFrame:
    """Aggregate `company_totals` into one market summary row in a single pass.

    `gain_stocks` and `loss_stocks` count snapshots, not symbols. Each company is exploded into one row
    for its symbol and one row per trade date, so a single grouping counts both distinct symbols and dates.
    """
    sum_columns = (
        "total_volume",
        "total_amount",
        "total_percent_change",
        "n_percent_change",
        "n_gains",
        "n_losses",
    )
    exploded_df = totals.withColumn(
        "day", F.explode(F.array_prepend("days_quoted", F.lit(None).cast("date")))
    )
    undated_exprs = [
        F.when(F.isnull("day"), F.col(name)).alias(name)
        for name in ("stock_symbol", *sum_columns)
    ]
    grouped = exploded_df.select("day", *undated_exprs).groupBy("day", "stock_symbol")
    return grouped.agg(*[F.sum(name).alias(name) for name in sum_columns]).agg(
        F.count("stock_symbol").alias("total_stocks"),
        F.count("day").alias("no_of_day"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("total_amount").alias("total_amount"),
        _mean(F.sum("total_percent_change"), F.sum("n_percent_change"), 6).alias(
            "avg_return"
        ),
        F.sum("n_gains").alias("gain_stocks"),
        F.sum("n_losses").alias("loss_stocks"),
    )


def most_traded(totals: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """Return the top `k` companies by total `measure` (`amount` or `volume`). The mean treats nulls as 0."""
    total_col = F.col(f"total_{measure}")
    mean = _mean(total_col, F.col("n_snapshots"), 2).alias(f"avg_{measure}")
    return get_top_companies(
        totals.select(
            *COMPANY_KEY, _count_trading_days(), total_col, mean, f"max_{measure}"
        ),
        total_col,
        k,
    )


def best_and_worst(totals: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` and bottom `k` companies by mean return. All means exclude nulls."""
    performance_df = totals.select(
        *COMPANY_KEY,
        _count_trading_days(),
        _non_null_mean("percent_change", 6).alias("avg_percent_change"),
        F.col("n_gains").alias("gain_days"),
        F.col("n_losses").alias("loss_days"),
        _non_null_mean("difference_rs", 6).alias("change_rs"),
        _non_null_mean("volume", 2).alias("avg_volume"),
    )
    return top_and_bottom_k(
        performance_df,
        "avg_percent_change",
        asc_nulls_last(*COMPANY_KEY),
        k,
        MOVER_SIDES,
    )


def highest_volatility(
    totals: DataFrame, k: int = 10, periods: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Return the top `k` companies by return volatility, annualised over `periods`.

    Companies with fewer than two days of returns are excluded.
    """
    sample_stddev = F.sqrt(F.try_divide("scatter", F.col("n_percent_change") - 1))
    volatility_df = totals.filter(F.size("days_with_return") > 1).select(
        *COMPANY_KEY,
        F.size("days_with_return").cast("long").alias("total_trading_days"),
        F.round(sample_stddev, 6).alias("daily_volatility_sd"),
        F.round(sample_stddev * math.sqrt(periods), 6).alias(
            "annualized_volatility_sd"
        ),
        _non_null_mean("percent_change", 6).alias("avg_daily_return_pct"),
        F.col("max_percent_change").alias("max_single_day_gain_pct"),
    )
    return get_top_companies(volatility_df, F.col("annualized_volatility_sd"), k)


def get_top_companies(metrics_df: DataFrame, measure: Column, k: int) -> DataFrame:
    """Return the top `k` companies by `measure`, with nulls last and ties broken by symbol and name."""
    return top_k(
        metrics_df, [measure.desc_nulls_last(), *asc_nulls_last(*COMPANY_KEY)], k
    )


def _count_trading_days() -> Column:
    return F.size("days_quoted").cast("long").alias("no_of_day")


def _non_null_mean(name: str, places: int) -> Column:
    return _mean(F.col(f"total_{name}"), F.col(f"n_{name}"), places)


def _mean(total_col: Column, count: Column, places: int) -> Column:
    return rounded_ratio(
        total_col.cast(DecimalType(30, 4)),
        count.cast(WHOLE_DECIMAL),
        DecimalType(24, places),
    )
