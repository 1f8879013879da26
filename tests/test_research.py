"""Validate approximate queries and ML models against exact results or held-out data."""

from __future__ import annotations

import bisect
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from boursekit.brokers.flows import build_weekly_positions
from boursekit.brokers.positions import compute_net_positions, stage_holdings
from boursekit.brokers.queries import sentiment_forward_return
from boursekit.definitions import statement
from boursekit.quotes.queries import daily_bars
from boursekit.research import queries
from boursekit.research.anomalies import score_weekly_anomalies, compute_weekly_signals
from boursekit.research.comovement import compute_common_factors
from boursekit.research.forecasts import (
    area_under_roc,
    forecast_direction,
    forecast_volume,
)
from boursekit.research.segments import FEATURE_COLUMNS, segment_stocks
from boursekit.research.sketches import QUANTILES, estimate_market_quantiles
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of, run_sql
from tests.samples import make_bars, make_date_range, feed, make_holding, quote


@pytest.fixture(params=["market_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(name, data_dir):
    return run_sql(statement(name), data_dir).to_pandas()


def load_returns_by_symbol(data_dir):
    bars = run_reference_query("daily_bars", data_dir)
    return bars.pivot(
        index="stock_symbol", columns="trade_date", values="percent_change"
    ).astype(float)


def compute_roc_auc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def find_min_inertia(points, n_init=200):
    rng = np.random.default_rng(0)
    min_inertia = np.inf
    for _ in range(n_init):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(15):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array(
                [points[labels == label].mean(0) for label in set(labels)]
            )
        min_inertia = min(min_inertia, compute_inertia(points, labels))
    return min_inertia


def test_approx_broker_reach_is_close_to_exact_count(spark, data_dir):
    holdings = run_reference_query("broker_staged", data_dir).dropna(
        subset=["broker_id", "symbol", "scraped_date"]
    )
    periods = pd.concat(
        [
            holdings.assign(month=holdings.scraped_date.astype(str).str[:7]),
            holdings.assign(month="all"),
        ]
    )
    expected = periods.groupby(["broker_id", "month"]).symbol.agg(["size", "nunique"])
    actual = rows_of(queries.approx_broker_reach(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, size) for key, size in expected["size"].items()
    ]
    assert [row[3] for row in actual] == pytest.approx(
        list(expected["nunique"]), rel=0.05
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for bar in run_reference_query("daily_bars", data_dir).to_dict("records"):
        for measure in ("percent_change", "amount"):
            for day in (bar["trade_date"], None) if bar[measure] is not None else ():
                bisect.insort(groups[day, measure], bar[measure])
    actual = rows_of(queries.approx_market_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for day, measure, count, *estimates in actual:
        values = groups[day, measure]
        assert (
            count == len(values)
            and estimates == sorted(estimates)
            and set(estimates) <= set(values)
        )
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            tolerance = 0.005 * count + 1
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_quantiles_preserve_decimal_precision(spark):
    quantiles = estimate_market_quantiles(
        make_bars(spark, quote(amount="9999999999999999.9999"))
    )
    assert rows_of(quantiles, "p50") == [(Decimal("9999999999999999.9999"),)] * 2


def test_correlated_pairs_match_exact_pairwise_correlation(spark, market_dir):
    returns = load_returns_by_symbol(market_dir)
    corr = returns[returns.count(axis=1) >= 60].fillna(0).T.corr()
    expected = [
        (a, b, corr.at[a, b])
        for a in corr
        for b in corr
        if a < b and corr.at[a, b] >= 0.95
    ]
    assert expected
    assert_same_rows(
        rows_of(queries.approx_correlated_pairs(spark, market_dir)), expected
    )


def test_factor_explained_variance_matches_exact_svd(spark, data_dir, warehouse):
    returns = load_returns_by_symbol(data_dir).fillna(0).to_numpy()
    centred = returns - returns.mean(1, keepdims=True)
    actual = np.array(
        [
            row[1:]
            for row in rows_of(queries.return_factors(spark, data_dir, warehouse.root))
        ]
    )
    factors = np.array([row[1:] for row in rows_of(warehouse.read("return_factors"))])
    assert factors.T @ factors == pytest.approx(np.eye(3))
    assert actual[:, 0] == pytest.approx((centred**2).sum(1))
    assert actual[:, 1:] == pytest.approx(centred @ factors)
    assert (actual[:, 1:] ** 2).sum(0) == pytest.approx(
        np.linalg.svd(centred).S[:3] ** 2
    )


def test_third_exposure_is_zero_with_only_two_dates(spark):
    _, exposures = compute_common_factors(
        make_bars(spark, quote(percent_change=4), quote("B", "2024-01-06"))
    )
    assert np.abs([row[1:] for row in rows_of(exposures)]) == pytest.approx(
        np.array([[8, 8**0.5, 0, 0], [0, 0, 0, 0]])
    )


def test_trend_averages_are_independent_of_arrow_batch_size(
    spark, awkward_dir, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert_matches_sql(
        queries.price_trend_averages(spark, awkward_dir),
        statement("price_trend_averages"),
        awkward_dir,
    )


def test_volume_forecast_outperforms_previous_day_baseline(
    spark, market_dir, warehouse
):
    result = queries.volume_forecast(spark, market_dir, warehouse.root).toPandas()
    bars = (
        run_reference_query("daily_bars", market_dir)
        .query("volume >= 0")
        .sort_values("trade_date")
    )
    bars["actual"] = np.log1p(bars.volume)
    bars["baseline"] = bars.groupby("stock_symbol").actual.shift()
    test_set = bars[bars.trade_date >= bars.trade_date.unique()[-20]].dropna(
        subset="baseline"
    )
    assert_same_rows(
        result.iloc[:, :4].itertuples(index=False),
        test_set[result.columns[:4]].itertuples(index=False),
    )

    rmses = [
        np.sqrt(((result[column] - result.actual) ** 2).mean())
        for column in ("predicted", "baseline")
    ]
    assert rmses[0] <= 0.95 * rmses[1]
    assert_same_rows(
        rows_of(warehouse.read("volume_forecast_scores")), [(len(result), *rmses)]
    )


def test_volume_forecast_has_no_test_period_leakage(spark, tiny_dir):
    bars = daily_bars(spark, tiny_dir)
    original = rows_of(forecast_volume(bars), "trade_date", "stock_symbol", "predicted")
    test_start = original[0][0]
    altered = bars.withColumn(
        "volume",
        F.when(F.col("trade_date") >= test_start, F.col("volume") * 0).otherwise(
            F.col("volume")
        ),
    )
    actual = rows_of(
        forecast_volume(altered).where(F.col("trade_date") == test_start),
        "trade_date",
        "stock_symbol",
        "predicted",
    )
    assert_same_rows(actual, [row for row in original if row[0] == test_start])


@pytest.mark.parametrize("days", [3, 22, 30])
def test_volume_forecast_handles_short_or_constant_history(spark, days):
    actual = rows_of(
        forecast_volume(
            make_bars(
                spark,
                *[
                    quote(day=day, volume=0)
                    for day in make_date_range("2024-01-01", days)
                ],
            )
        ),
        "predicted",
    )
    assert actual == [(0.0,)] * min(days - 1, 20)


def test_direction_model_auc_is_near_or_above_buy_pressure_baseline(
    spark, market_dir, warehouse
):
    examples = run_reference_query("sentiment_forward_return", market_dir).dropna(
        subset=["forward_return_pct", "weekly_buy_pressure_pct"]
    )
    test_set = examples[
        examples.scraped_date > examples.scraped_date.max() - pd.Timedelta(days=28)
    ]
    result = (
        queries.weekly_direction_model(spark, market_dir, warehouse.root)
        .toPandas()
        .merge(test_set, how="outer")
    )
    assert len(result) == len(test_set) and result.up_probability.between(0, 1).all()
    assert (result.went_up == (result.forward_return_pct > 0)).all()

    auc = compute_roc_auc(result.up_probability, result.went_up)
    assert (
        auc
        >= compute_roc_auc(result.weekly_buy_pressure_pct.astype(float), result.went_up)
        - 0.05
    )
    assert_same_rows(
        rows_of(warehouse.read("weekly_direction_scores")), [(len(test_set), auc)]
    )


def test_direction_model_predicts_even_odds_for_single_class_training_data(
    spark, tiny_dir
):
    signals = sentiment_forward_return(spark, tiny_dir).dropna(
        subset="forward_return_pct"
    )
    age_days = F.datediff(signals.agg(F.max("scraped_date")).scalar(), "scraped_date")
    relabelled = signals.withColumn(
        "forward_return_pct", F.when(age_days >= 35, 1.0).otherwise(-1.0)
    )
    assert set(rows_of(forecast_direction(relabelled), "up_probability")) == {(0.5,)}


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, market_dir):
    result = queries.stock_segments(spark, market_dir).toPandas()
    bars = (
        run_reference_query("daily_bars", market_dir)
        .dropna(subset=["percent_change", "amount"])
        .query("amount >= 0")
    )
    bars = bars.assign(
        change=bars.percent_change.astype(float),
        turnover=np.log1p(bars.amount.astype(float)),
    )
    features = bars.groupby("stock_symbol").agg(
        n=("change", "size"), sd=("change", "std"), mean=("turnover", "mean")
    )
    assert_same_rows(
        result.drop(columns="segment").itertuples(index=False),
        features.query("n >= 5").itertuples(),
    )

    points = (
        (result[FEATURE_COLUMNS] - result[FEATURE_COLUMNS].mean())
        / result[FEATURE_COLUMNS].std(ddof=0)
    ).to_numpy()
    assert set(result.segment) == {0, 1, 2, 3}
    assert compute_inertia(points, result.segment.to_numpy()) <= 1.1 * find_min_inertia(
        points
    )


@pytest.mark.parametrize("amounts", [[5], [5, 5, 6], [5] * 30 + [6, 7, 10**9]])
def test_up_to_four_distinct_feature_vectors_get_separate_segments(spark, amounts):
    quotes = [
        quote(f"S{i}", day, amount=amount, percent_change=0.1)
        for i, amount in enumerate(amounts)
        for day in make_date_range("2024-01-01", 5)
    ]
    segments = rows_of(segment_stocks(make_bars(spark, *quotes)), "segment")
    assert {segment for (segment,) in segments} == set(range(len(set(amounts))))


def test_flags_only_weeks_with_injected_anomalies(spark):
    rng = np.random.default_rng(1)
    fridays = make_date_range("2024-01-05", 20, step=7)
    quotes = [
        quote(
            day=day, volume=rng.integers(900, 1100), percent_change=rng.integers(-1, 2)
        )
        for day in fridays
    ]
    quotes[4]["volume"], quotes[9]["percent_change"] = "50000", "-20"
    quotes += [
        quote("NEW", day, volume=volume)
        for day, volume in zip(fridays, [1, 10**9, None])
    ]
    holdings = [
        make_holding(
            str(broker),
            side,
            900 if (week, side) == (14, "Buy") else 100,
            at=f"{day}T18:00:00",
        )
        for week, day in enumerate(fridays)
        for broker in range(5)
        for side in ("Buy", "Sell")
    ]
    positions = build_weekly_positions(
        compute_net_positions(stage_holdings(feed(spark, "broker_holdings", holdings)))
    )
    scored = rows_of(
        score_weekly_anomalies(
            compute_weekly_signals(make_bars(spark, *quotes), positions)
        ),
        "stock_symbol",
        "week_start",
        "is_unusual",
        "leading_signal",
    )
    assert len(scored) == 23
    flagged = {
        week: signal
        for week, (_, _, is_unusual, signal) in enumerate(scored)
        if is_unusual
    }
    assert flagged == {4: "log_volume", 9: "return_pct", 14: "buy_pressure_pct"}
    assert [is_unusual for symbol, _, is_unusual, _ in scored if symbol == "NEW"] == [
        None
    ] * 3


def test_market_anomaly_rate_is_low(spark, market_dir):
    anomaly_rate = (
        queries.unusual_trading(spark, market_dir)
        .agg(F.avg(F.col("is_unusual").cast("int")))
        .first()[0]
    )
    assert 0 < anomaly_rate < 0.1


def test_roc_auc_is_exact_for_many_distinct_scores(spark):
    rng = np.random.default_rng(1)
    scores = rng.random(5000)
    labels = rng.random(5000) < scores
    forecasts = spark.createDataFrame(
        pd.DataFrame({"up_probability": scores, "went_up": labels})
    )
    assert area_under_roc(forecasts) == pytest.approx(
        np.greater.outer(scores[labels], scores[~labels]).mean(), abs=1e-12
    )
