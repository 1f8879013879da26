"""Volume and price direction forecasts, trained on historical data with the latest weeks held out for testing."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boursekit.brokers.summary import SUMMARY_KEY
from boursekit.operators.rows import get_max_literal
from boursekit.quotes.bars import symbol_date_window
from boursekit.schemas import DATE
from boursekit.session import materialize


def forecast_volume(bars: DataFrame, test_days: int = 20) -> DataFrame:
    """Return the actual, baseline (previous bar) and predicted log volume for the last `test_days` sessions.

    A single linear model is fitted across all symbols. Its features are a symbol's recent and long-run
    volume and the magnitude of its last price change, all computed from earlier bars.
    """
    features = materialize(_build_volume_features(bars), "volume-examples")
    test_dates = (
        features.select("trade_date")
        .distinct()
        .orderBy(F.desc("trade_date"))
        .limit(test_days)
    )
    is_test = F.col("trade_date") >= test_dates.agg(F.min("trade_date")).scalar()
    examples = features.dropna(subset=["baseline"])
    training = examples.filter(~is_test)
    test = examples.filter(is_test)

    predicted = F.col("baseline")
    if not training.isEmpty():
        # Light regularization keeps the normal equations solvable when features are collinear.
        estimator = LinearRegression(solver="normal", regParam=1e-4)
        predicted = _linear_score(estimator.fit(_to_training_data(training, "actual")))
    return test.select(
        "stock_symbol", "trade_date", "actual", "baseline", predicted.alias("predicted")
    )


def compute_forecast_rmse(forecasts: DataFrame) -> DataFrame:
    """Return one row with the test example count and the RMSE of both the forecast and the baseline."""
    rmse_columns = [
        F.sqrt(F.avg((F.col(name) - F.col("actual")) ** 2)).alias(f"{name}_rmse")
        for name in ("predicted", "baseline")
    ]
    return forecasts.agg(F.count("*").alias("test_examples"), *rmse_columns)


def forecast_direction(
    signals: DataFrame, test_days: int = 28, horizon_days: int = 7
) -> DataFrame:
    """Return the actual direction and predicted probability of a price rise for signals in the last `test_days`.

    `signals` is the output of `brokers.flows.compute_forward_returns`. To prevent leakage, training data
    ends `horizon_days` before the test period, so every training label is known when that period starts.
    """
    examples = _build_direction_examples(signals)
    latest_date = get_max_literal(examples, F.col("scraped_date"))
    age_days = F.datediff(
        F.lit(None).cast(DATE) if latest_date is None else latest_date, "scraped_date"
    )
    training = examples.filter(age_days >= test_days + horizon_days)
    test = examples.filter(age_days < test_days)

    probability = F.lit(0.5)
    if training.select("went_up").distinct().count() == 2:
        estimator = LogisticRegression(regParam=0.01, tol=1e-4)
        probability = 1 / (
            1
            + F.exp(
                -_linear_score(estimator.fit(_to_training_data(training, "went_up")))
            )
        )
    return test.select(*SUMMARY_KEY, "went_up", probability.alias("up_probability"))


def area_under_roc(forecasts: DataFrame) -> float | None:
    """Return the ROC AUC of the direction forecasts, or None if either class is missing."""
    if forecasts.select("went_up").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="up_probability", numBins=0
    )
    return evaluator.evaluate(
        forecasts.withColumn("label", F.col("went_up").cast("double"))
    )


def _to_training_data(examples: DataFrame, label: str) -> DataFrame:
    return examples.select(
        array_to_vector("features").alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the model's linear predictor as a column expression, to avoid serializing the model to executors."""
    terms = [
        float(weight) * F.col("features")[index]
        for index, weight in enumerate(model.coefficients.toArray())
    ]
    return sum(terms, F.lit(model.intercept))


def _build_volume_features(bars: DataFrame) -> DataFrame:
    window = symbol_date_window()
    log_bars = bars.filter(F.col("volume") >= 0).withColumns(
        {
            "actual": F.log1p("volume"),
            "move": F.log1p(F.abs(F.zeroifnull("percent_change"))),
        }
    )
    means = [
        F.avg("actual").over(window.rowsBetween(start, -1))
        for start in (-1, -3, -10, Window.unboundedPreceding)
    ]
    features = F.array(*means, F.lag("move").over(window))
    baseline = F.lag("actual").over(window)
    return log_bars.select(
        "stock_symbol",
        "trade_date",
        "actual",
        baseline.alias("baseline"),
        features.alias("features"),
    )


def _build_direction_examples(signals: DataFrame) -> DataFrame:
    """Build labelled examples from signals with a known outcome, using that day and the preceding four weeks.

    The features are current buy pressure, average buy pressure and price trend minus the market trend.
    Without that subtraction, one weekly market move would count as thousands of independent observations.
    """
    lookback_window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date("scraped_date"))
        .rangeBetween(-28, -1)
    )
    pressure = F.col("weekly_buy_pressure_pct").cast("double") - 50
    log_price = F.log("base_close")
    enriched = signals.withColumns(
        {
            "usual_pressure": F.zeroifnull(F.avg(pressure).over(lookback_window)),
            # tanh keeps a stock split or a bad price from dominating the fit.
            "trend": F.tanh(10 * (log_price - F.avg(log_price).over(lookback_window))),
        }
    )
    enriched = materialize(enriched, "direction-signals")
    market_trends = enriched.groupBy("scraped_date").agg(
        F.avg("trend").alias("market_trend")
    )

    labelled = enriched.dropna(subset=["forward_return_pct", "weekly_buy_pressure_pct"])
    features = F.array(
        pressure, "usual_pressure", F.zeroifnull(F.col("trend") - F.col("market_trend"))
    )
    # Broadcast the market trends, which have only one row per scrape date.
    return labelled.join(F.broadcast(market_trends), "scraped_date").select(
        *SUMMARY_KEY,
        (F.col("forward_return_pct") > 0).alias("went_up"),
        features.alias("features"),
    )
