"""Queries that compare coins at hourly or daily granularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import comovement, correlation, market, movers, rankings
from quotelake.operators.bars import compute_hourly_returns
from quotelake.sources.dataset import Dataset


def top_100_by_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 coins by market cap for each hour, flagging new entrants."""
    return rankings.get_top_coins_per_hour(Dataset(spark, data_dir).bars())


def market_cap_rank_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's hourly market cap rank and its 24-hour rank change."""
    return rankings.compute_hourly_cap_ranks(Dataset(spark, data_dir).bars())


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return movers.build_daily_leaderboards(Dataset(spark, data_dir).bars(positive=True))


def category_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily market cap, volume and returns per category and for the whole market."""
    dataset = Dataset(spark, data_dir)
    return movers.compute_daily_category_stats(
        dataset.bars(positive=True), dataset.read("coin_catalog")
    )


def market_overview_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total market cap, concentration, breadth and a cap-weighted index for each hour."""
    return market.compute_market_overview(Dataset(spark, data_dir).bars(positive=True))


def coin_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta by regressing its hourly returns on the market return."""
    return market.compute_market_betas(
        compute_hourly_returns(Dataset(spark, data_dir).bars(positive=True))
    )


def return_correlation_top_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of hourly returns for the top 100 coins by market cap."""
    return correlation.compute_correlation_matrix(
        Dataset(spark, data_dir).bars(positive=True)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins with highly correlated returns, such as a coin and its wrapped tokens."""
    dataset = Dataset(spark, data_dir)
    return comovement.find_comovement_groups(
        dataset.bars(positive=True), dataset.read("coin_catalog")
    )
