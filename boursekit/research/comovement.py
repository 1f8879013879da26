"""Correlations and common factors of stock returns. Missing daily returns are treated as 0."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.operators.series import (
    collect_date_axis,
    compute_principal_components,
    project_onto_factors,
    to_series,
)
from boursekit.operators.similarity import find_correlated_pairs
from boursekit.session import materialize


def find_correlated_stocks(
    bars: DataFrame, threshold: float = 0.95, min_observations: int = 60
) -> DataFrame:
    """Find pairs of symbols whose return correlation is at least `threshold`.

    The search is approximate: there are no false positives, and the false negative rate is at most about 1 in 500.
    """
    series, date_axis = _build_return_series(bars)
    pairs = find_correlated_pairs(
        series.filter(F.size(F.array_compact("values")) >= min_observations),
        date_axis,
        threshold,
    )
    return pairs.toDF("symbol_a", "symbol_b", "correlation")


def compute_common_factors(
    bars: DataFrame, num_factors: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Return the top `num_factors` principal components of returns by trade date, and each symbol's exposures."""
    series, date_axis = _build_return_series(bars)
    factors = compute_principal_components(series, date_axis, num_factors)
    factors_by_date = pa.table(
        {"trade_date": date_axis.astype("datetime64[D]")}
        | {f"factor_{n + 1}": factors[:, n] for n in range(num_factors)}
    )
    exposures = project_onto_factors(series, date_axis, factors).select(
        F.col("name").alias("stock_symbol"),
        F.col("sum_of_squares").alias("total_ss"),
        *[F.col("exposures")[n].alias(f"exposure_{n + 1}") for n in range(num_factors)],
    )
    return bars.sparkSession.createDataFrame(factors_by_date), exposures


def _build_return_series(bars: DataFrame) -> tuple[DataFrame, np.ndarray]:
    series = materialize(
        to_series(bars, "stock_symbol", "trade_date", "percent_change"), "return-series"
    )
    return series, collect_date_axis(series)
