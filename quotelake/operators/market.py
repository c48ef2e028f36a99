"""Market-wide aggregates and each coin's beta to the market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
    zeroifnull,
)

from quotelake.functions.numbers import positive_or_null, simple_return
from quotelake.operators import slices
from quotelake.operators.bars import (
    lag_by_hours,
    drop_overlap_bars,
    time_slice_id,
    slice_with_hour_overlap,
)
from quotelake.operators.slices import SLICE_COLUMN
from quotelake.scratch import reliable_checkpoint

INDEX_BASE = 100
MIN_RETURNS = 24


def compute_market_overview(bars: DataFrame) -> DataFrame:
    """Compute hourly total market cap, top-coin dominance, advance/decline counts and a cap-weighted price index."""
    sliced_df = slice_with_hour_overlap(
        bars.withColumn("cap", positive_or_null("market_cap")), 1, "price", "cap"
    )
    ret = col("ret")
    returns_df = drop_overlap_bars(
        sliced_df.withColumns(
            {
                "ret": simple_return("price", lag_by_hours("price", 1)),
                "weight": lag_by_hours("cap", 1),
            }
        )
    )
    hourly_df = reliable_checkpoint(
        returns_df.groupBy("ts").agg(
            count("*").alias("n_coins"),
            F.sum("cap").alias("total_market_cap"),
            (F.max("cap") / F.sum("cap")).alias("top_share"),
            count_if(ret > 0).alias("n_up"),
            count_if(ret < 0).alias("n_down"),
            (F.sum(ret * col("weight")) / F.sum("weight")).alias("market_return"),
        )
    )
    cumulative_growth = slices.running_product(1 + zeroifnull("market_return"))
    return slices.with_running_aggregates(
        hourly_df.withColumn(SLICE_COLUMN, time_slice_id()),
        [],
        ["ts"],
        growth=cumulative_growth,
    ).select(*hourly_df.columns, (INDEX_BASE * col("growth")).alias("index_level"))


def compute_market_betas(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Fit an OLS regression of each coin's hourly returns on the equal-weighted market return."""
    market_returns_df = returns.groupBy("ts").agg(avg("ret").alias("market"))
    market_varies = F.max("market") > F.min("market")
    coin_varies = F.max("ret") > F.min("ret")
    return (
        returns.join(market_returns_df, "ts")
        .groupBy("coin_id")
        .agg(
            count("*").alias("n_returns"),
            when(
                market_varies,
                when(coin_varies, regr_slope("ret", "market")).otherwise(0.0),
            ).alias("beta"),
            when(
                market_varies,
                when(coin_varies, regr_intercept("ret", "market")).otherwise(
                    F.min("ret")
                ),
            ).alias("alpha"),
            when(market_varies & coin_varies, regr_r2("ret", "market")).alias(
                "r_squared"
            ),
        )
        .filter(col("n_returns") >= min_returns)
    )
