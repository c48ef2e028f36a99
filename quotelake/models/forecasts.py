"""Volatility and large-move forecasts based on each coin's recent returns.

Volatility clusters over hours and each coin has its own baseline, so both models are linear in the log of
the mean absolute return over several trailing windows. They train only on data available at the cutoff.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from quotelake.functions.numbers import simple_return
from quotelake.functions.times import DAY, HOUR, to_micros
from quotelake.operators.bars import (
    lag_by_hours,
    coin_slice_window,
    drop_overlap_bars,
    slice_with_hour_overlap,
)
from quotelake.scratch import reliable_checkpoint

TRAILING_HOURS = (3, 8, 24, 72)
FEATURES = [f"unrest_{hours}h" for hours in TRAILING_HOURS]

# Absolute returns are kept within these bounds before the log transform.
SMALLEST_MOVE, LARGEST_MOVE = 1e-5, 10.0

# Default absolute hourly return for a coin that has no returns yet.
TYPICAL_ABS_RETURN = 0.008

REGULARISATION = 1e-4


def _log_abs_return(abs_return: Column) -> Column:
    return log(least(abs_return + SMALLEST_MOVE, lit(LARGEST_MOVE)))


def _trailing_mean_abs_return(hours: int) -> Column:
    """Compute the trailing mean as a difference of cumulative sums, so the cost does not depend on ``hours``."""
    capped_return = when(col("move").isNotNull(), least("move", lit(LARGEST_MOVE)))
    current_window, lagged_window = (
        coin_slice_window().rangeBetween(
            Window.unboundedPreceding, -to_micros(n * HOUR)
        )
        for n in (0, hours)
    )
    total, count = (
        agg_func(capped_return).over(current_window)
        - zeroifnull(agg_func(capped_return).over(lagged_window))
        for agg_func in (F.sum, F.count)
    )
    return try_divide(total, count)


def _build_train_test_sets(
    bars: DataFrame, target: Column, horizon_hours: int, holdout: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Add ``FEATURES`` and ``target``, then split into train (target known at the cutoff) and test (after it)."""
    returns_df = slice_with_hour_overlap(
        bars, max(TRAILING_HOURS), "price", later=horizon_hours
    ).withColumn("move", F.abs(simple_return("price", lag_by_hours("price", 1))))
    trailing_means = {
        name: _trailing_mean_abs_return(hours)
        for name, hours in zip(FEATURES, TRAILING_HOURS, strict=True)
    }
    # A window with no returns falls back to the mean of the next longer window.
    imputed_features = [
        _log_abs_return(coalesce(*FEATURES[i:], lit(TYPICAL_ABS_RETURN))).alias(name)
        for i, name in enumerate(FEATURES)
    ]
    cutoff = bars.select(unix_micros(F.max("ts")) - to_micros(holdout)).scalar()
    features_df = reliable_checkpoint(
        drop_overlap_bars(
            returns_df.withColumns({**trailing_means, "outcome": target})
        ).select(
            "coin_id",
            "ts",
            "outcome",
            (unix_micros("ts") - cutoff).alias("past_cutoff"),
            *imputed_features,
        )
    )
    is_known_at_cutoff = col("outcome").isNotNull() & (
        col("past_cutoff") <= -to_micros(horizon_hours * HOUR)
    )
    return features_df.filter(is_known_at_cutoff), features_df.filter(
        col("past_cutoff") > 0
    )


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression, train_df: DataFrame, label: Column
) -> Column:
    """Fit an MLlib estimator and return its linear predictor as a plain column expression."""
    model = estimator.fit(
        train_df.select(
            array_to_vector(array(*FEATURES)).alias("features"), label.alias("label")
        )
    )
    terms = (
        float(weight) * col(name)
        for weight, name in zip(model.coefficients, FEATURES, strict=True)
    )
    return sum(terms, lit(model.intercept))


def forecast_volatility(
    bars: DataFrame, horizon_hours: int = 6, holdout: timedelta = DAY
) -> DataFrame:
    """Return the ``actual`` and ``forecast`` mean absolute return over the horizon for each holdout bar.

    If there is no training data, the forecast falls back to the trailing 24-hour mean.
    """
    horizon_window = coin_slice_window().rangeBetween(
        1, to_micros(horizon_hours * HOUR)
    )
    actual = when(
        F.count("move").over(horizon_window) == horizon_hours,
        avg("move").over(horizon_window),
    )
    train_df, test_df = _build_train_test_sets(bars, actual, horizon_hours, holdout)
    log_forecast = col("unrest_24h")
    if not train_df.isEmpty():
        estimator = LinearRegression(solver="normal", regParam=REGULARISATION)
        log_forecast = _fit_linear_predictor(
            estimator, train_df, _log_abs_return(col("outcome"))
        )
    forecast = exp(least(log_forecast, lit(math.log(LARGEST_MOVE)))) - SMALLEST_MOVE
    return test_df.select(
        "coin_id",
        "ts",
        col("outcome").alias("actual"),
        greatest(forecast, lit(0.0)).alias("forecast"),
    )


def forecast_large_moves(
    bars: DataFrame, size: float = 0.02, holdout: timedelta = DAY
) -> DataFrame:
    """Predict for each holdout bar the ``probability`` that the next hour's absolute return exceeds ``size``.

    ``moved`` is the observed label. Unless the training data contains both classes, the odds fall back to a
    heuristic that increases with the trailing 24-hour mean absolute return.
    """
    price = col("price")
    next_price = lag_by_hours("price", -1)
    is_large_move = (next_price > (1 + size) * price) | (
        next_price < (1 - size) * price
    )
    train_df, test_df = _build_train_test_sets(bars, is_large_move, 1, holdout)
    n_rows, n_positive = train_df.select(F.count("*"), count_if("outcome")).first()
    log_odds = 2 * (col("unrest_24h") - math.log(size))
    if 0 < n_positive < n_rows:
        estimator = LogisticRegression(
            family="binomial", regParam=REGULARISATION, maxIter=25, tol=1e-4
        )
        log_odds = _fit_linear_predictor(
            estimator, train_df, col("outcome").cast("double")
        )
    return test_df.select(
        "coin_id",
        "ts",
        col("outcome").alias("moved"),
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )
