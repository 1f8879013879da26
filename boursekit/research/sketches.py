"""Approximate counts and quantiles using mergeable sketches, which avoid shuffling raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.operators.rows import join_null_safe
from boursekit.session import materialize

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_broker_reach(staged: DataFrame, lg_config_k: int = 13) -> DataFrame:
    """Count rows and estimate distinct symbols per broker and month, with an `all` months rollup per broker.

    The default HyperLogLog size has a standard error of about 1.2%.
    """
    valid = staged.dropna(subset=["broker_id", "symbol", "scraped_date"])
    # Hash the symbol because the sketch ignores empty strings, which must count as a distinct symbol.
    monthly = valid.groupBy(
        "broker_id", F.trunc("scraped_date", "month").alias("first_day")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("symbol"), lg_config_k).alias("sketch"),
    )
    periods = monthly.withColumn(
        "month", F.explode(F.array(F.date_format("first_day", "yyyy-MM"), F.lit("all")))
    )
    return periods.groupBy("broker_id", "month").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_symbols"),
    )


def estimate_market_quantiles(bars: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate return and turnover quantiles per trade date, with an overall rollup under a null date.

    Each quantile is an observed value with a relative rank error of at most 1 / `accuracy`.
    """
    measures = materialize(
        bars.select("trade_date", "percent_change", "amount"), "measures"
    )
    unpivoted = (
        measures.unpivot("trade_date", None, "measure", "value")
        .dropna(subset=["value"])
        .withColumn("trade_date", F.explode(F.array("trade_date", F.lit(None))))
        .withColumn("point", F.col("value").cast("double"))
    )
    aggregated = unpivoted.groupBy("trade_date", "measure").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx("point", list(QUANTILES.values()), accuracy).alias(
            "points"
        ),
    )
    quantiles = aggregated.select(
        "trade_date",
        "measure",
        "value_count",
        F.posexplode("points").alias("index", "point"),
    )

    # The sketch stores doubles, which can lose decimal precision, so join back to recover the
    # exact values. With eight rows per trade date, the quantiles are small enough to broadcast.
    matched = join_null_safe(
        unpivoted, F.broadcast(quantiles), ["trade_date", "measure", "point"]
    )
    return matched.groupBy("trade_date", "measure", "value_count").agg(
        *[
            F.min(F.when(F.col("index") == index, F.col("value"))).alias(name)
            for index, name in enumerate(QUANTILES)
        ]
    )
