"""Rolling features of hourly bars: return, moving averages, volatility and z-score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    least,
    lit,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from quotelake.functions.numbers import simple_return
from quotelake.operators.bars import (
    lag_by_hours,
    coin_slice_window,
    last_bars,
    trailing_hours_window,
    drop_overlap_bars,
    slice_with_bar_overlap,
    slice_with_hour_overlap,
)
from quotelake.operators.slices import SLICE_COLUMN, with_decayed_sums

SHORT_WINDOW = 24
LONG_WINDOW = 72

# Number of preceding bars needed to compute a bar's features.
LOOKBACK_BARS = LONG_WINDOW - 1

VARIANCE_DECAY = 0.94


def _with_rolling_stats(
    sliced_df: DataFrame, short_window: WindowSpec, long_average: Column
) -> DataFrame:
    return (
        sliced_df.withColumns(
            {
                "ma_24": avg("price").over(short_window),
                "ma_72": long_average,
                "vol_24h": stddev_samp("ret_1h").over(short_window),
                "mean_return": avg("ret_1h").over(short_window),
            }
        )
        .withColumn(
            "zscore_1h", try_divide(col("ret_1h") - col("mean_return"), "vol_24h")
        )
        .drop("mean_return")
    )


def with_bar_features(sliced_df: DataFrame) -> DataFrame:
    """Add the rolling features to slices that include an overlap of ``LOOKBACK_BARS`` bars.

    Spark recomputes a sliding frame for every row. To keep frames small, each price is first summed with its
    24-bar and 48-bar lags, so the short frame also yields the long moving average.
    """
    window = coin_slice_window()
    short_window = last_bars(SHORT_WINDOW)
    lagged_prices = (
        lag("price", offset, 0.0).over(window)
        for offset in range(SHORT_WINDOW, LONG_WINDOW, SHORT_WINDOW)
    )
    returns_df = sliced_df.withColumns(
        {
            "ret_1h": simple_return("price", lag("price").over(window)),
            "folded": sum(lagged_prices, col("price")),
        }
    )
    long_average = F.sum("folded").over(short_window) / least(
        row_number().over(window), lit(LONG_WINDOW)
    )
    return _with_rolling_stats(returns_df, short_window, long_average).drop("folded")


def hourly_features(bars: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated bars with ``columns`` and rolling features over the last 24 and 72 bars, ignoring gaps."""
    return drop_overlap_bars(
        with_bar_features(
            slice_with_bar_overlap(bars, LOOKBACK_BARS, "price", *columns)
        )
    ).drop(SLICE_COLUMN)


def clock_features(bars: DataFrame) -> DataFrame:
    """Compute the rolling features over 24-hour and 72-hour range frames, so gaps do not extend the windows."""
    sliced_df = slice_with_hour_overlap(bars, LONG_WINDOW, "price").withColumns(
        {
            "ret_1h": simple_return("price", lag_by_hours("price", 1)),
            "n_bars_24": count("*").over(trailing_hours_window(SHORT_WINDOW)),
        }
    )
    long_average = avg("price").over(trailing_hours_window(LONG_WINDOW))
    return drop_overlap_bars(
        _with_rolling_stats(
            sliced_df, trailing_hours_window(SHORT_WINDOW), long_average
        )
    ).drop(SLICE_COLUMN)


def compute_ewma_features(bars: DataFrame) -> DataFrame:
    """Compute exponentially weighted moving average prices and volatility over each coin's full history.

    Each average is seeded with its first observation, which therefore gets full weight.
    """
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in (SHORT_WINDOW, LONG_WINDOW)}
    returns_df = drop_overlap_bars(
        slice_with_bar_overlap(bars, 2, "price").withColumns(
            {
                "ret": simple_return("price", lag("price").over(coin_slice_window())),
                "n_earlier": row_number().over(coin_slice_window()) - 1,
            }
        )
    )
    weighted_inputs = {
        name: col("price") * when(col("n_earlier") == 0, 1.0).otherwise(1 - decay)
        for name, decay in decays.items()
    }
    variance_weight = when(col("n_earlier") == 1, 1.0).otherwise(1 - VARIANCE_DECAY)
    weighted_inputs["variance"] = zeroifnull(col("ret") * col("ret")) * variance_weight
    ewma_df = with_decayed_sums(
        returns_df.withColumns(weighted_inputs),
        ["coin_id"],
        "ts",
        {**decays, "variance": VARIANCE_DECAY},
    )
    volatility = when(col("n_earlier") > 0, sqrt("variance"))
    return ewma_df.select("coin_id", "ts", *decays, volatility.alias("ewma_vol"))
