"""Clustering of stocks by trading behaviour."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.session import cached, materialize, run_concurrently

FEATURE_COLUMNS = ["trading_days", "volatility", "log_turnover"]


def compute_trading_features(bars: DataFrame, min_days: int = 5) -> DataFrame:
    """Compute each symbol's number of trading days, return volatility and mean log turnover."""
    valid_bars = bars.filter(
        F.col("percent_change").isNotNull() & (F.col("amount") >= 0)
    )
    features = valid_bars.groupBy("stock_symbol").agg(
        F.count("*").alias("trading_days"),
        F.stddev_samp("percent_change").alias("volatility"),
        F.avg(F.log1p("amount")).alias("log_turnover"),
    )
    return features.filter(F.col("trading_days") >= min_days)


def segment_stocks(
    bars: DataFrame, num_segments: int = 4, num_runs: int = 8
) -> DataFrame:
    """Return each symbol's trading features and its `segment`, assigned by k-means on the standardised features.

    k-means can converge to a poor local optimum, so `num_runs` models are fitted concurrently
    with different seeds and the one with the lowest training cost is used.
    """
    features = materialize(compute_trading_features(bars), "trading-traits")
    count, means, stddevs = features.agg(
        F.count("*"),
        F.array(*map(F.avg, FEATURE_COLUMNS)),
        F.array(*map(F.stddev_pop, FEATURE_COLUMNS)),
    ).first()
    if not count:
        return features.withColumn("segment", F.lit(0))

    standardised = [
        (F.col(name) - mean) / stddev if stddev > 1e-12 * abs(mean) else F.lit(0.0)
        for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
    ]
    assembled = features.withColumn("features", array_to_vector(F.array(*standardised)))
    with cached(assembled.select("features")) as training:
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        params = {
            "k": num_segments,
            "tol": 0.01,
            "solver": "row",
            "predictionCol": "segment",
        }
        estimators = [KMeans(seed=seed, **params) for seed in range(num_runs)]
        models = run_concurrently(
            bars.sparkSession,
            *[partial(estimator.fit, training) for estimator in estimators],
        )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(assembled)
        .drop("features")
    )
