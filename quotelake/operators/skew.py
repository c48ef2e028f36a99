"""Hot key detection, and skew-resistant joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from quotelake.functions.numbers import finite_or_null
from quotelake.operators import ordering
from quotelake.operators.ticks import deduplicate_ticks
from quotelake.scratch import reliable_checkpoint
from quotelake.settings import require_choice


def profile_key_distribution(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count, share, ratio to the mean count and frequency rank for every value of each key column."""
    pairs = [
        struct(lit(key).alias("key_name"), col(key).cast("string").alias("key_value"))
        for key in keys
    ]
    counts = reliable_checkpoint(
        df.select(inline(array(*pairs)))
        .groupBy("key_name", "key_value")
        .agg(count("*").alias("n_rows"))
    )
    totals = counts.groupBy("key_name").agg(
        F.sum("n_rows").alias("total"), avg("n_rows").alias("mean")
    )
    ranked = ordering.with_descending_rank(
        counts, ["key_name"], "n_rows", "key_value", "size_rank"
    )
    # Safe to broadcast: the totals have one row per key column.
    return ranked.join(broadcast(totals), "key_name").select(
        "key_name",
        "key_value",
        "n_rows",
        (col("n_rows") / col("total")).alias("share"),
        (col("n_rows") / col("mean")).alias("times_mean"),
        "size_rank",
    )


def find_hot_keys(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Find the keys with more than ``1 / num_buckets`` of the rows, and the number of ``salts`` each needs.

    Fewer than ``num_buckets`` keys can be that frequent, so the result size is bounded for any input.
    """
    counts = df.groupBy(key).count()
    num_salts = ceil(
        col("count") / counts.select(F.sum("count")).scalar() * num_buckets
    ).cast("int")
    return counts.select(key, num_salts.alias("salts")).filter(col("salts") > 1)


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per key so that a join on the result remains eligible for AQE skew handling.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. Grouping by an
    extra column prevents the join from reusing the aggregation's partitioning, which forces a separate shuffle.
    """
    return (
        df.groupBy(*keys, F.hash(*keys).alias("_apart")).agg(*aggregates).drop("_apart")
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    num_buckets: int | None = None,
) -> DataFrame:
    """Join on ``key`` with salting, so no (key, salt) pair holds much more than ``1 / num_buckets`` of the facts.

    Only hot keys are salted, in proportion to their row counts, and only their dimension rows are replicated.
    The salt is derived from the row hash and input partition id, so it is deterministic across task retries
    and also distributes exact duplicates.
    """
    require_choice("how", how, ("inner", "left"))
    num_buckets = num_buckets or 4 * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = broadcast(reliable_checkpoint(find_hot_keys(facts, key, num_buckets)))
    num_salts = when(col(key).isNull(), num_buckets).otherwise(
        coalesce("salts", lit(1))
    )
    salt_hash = F.hash(*facts.columns).cast("bigint") + spark_partition_id()
    salted_facts = (
        facts.withColumn("_salt", salt_hash)
        .join(hot_keys, key, "left")
        .withColumn("_salt", pmod("_salt", num_salts).cast("int"))
        .drop("salts")
    )
    replicated_dimension = (
        dimension.filter(col(key).isNotNull())
        .join(hot_keys, key, "left")
        .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        .drop("salts")
    )
    return salted_facts.join(replicated_dimension, [key, "_salt"], how).drop("_salt")


def with_catalog_attributes(ticks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich each tick with its coin's listing status, category, maximum supply and fully diluted value."""
    attributes = catalog.select(
        "coin_id",
        lit(True).alias("is_listed"),
        "category",
        "max_supply",
        "total_supply",
    )
    return salted_join(ticks, attributes, "coin_id", "left").select(
        *ticks.columns,
        col("is_listed").isNotNull().alias("is_listed"),
        "category",
        "max_supply",
        (col("current_price") * coalesce("max_supply", "total_supply")).alias(
            "diluted_value"
        ),
    )


def compute_coin_totals(ticks: DataFrame) -> DataFrame:
    """Compute exact statistics over each coin's full history.

    The price acts as the salt in a two-phase aggregation: it distributes a hot coin across many groups, and
    the same groups provide the distinct count and the median.
    """
    price_counts = (
        deduplicate_ticks(ticks, "coin_id", "current_price", "total_volume")
        .groupBy("coin_id", "current_price")
        .agg(
            count("*").alias("n"),
            F.sum(finite_or_null("total_volume")).alias("volume"),
            count(finite_or_null("total_volume")).alias("n_volumes"),
        )
    )
    aggregates = [
        F.sum("n").alias("n_ticks"),
        count("*").alias("n_prices"),
        F.min("current_price").alias("min_price"),
        F.max("current_price").alias("max_price"),
        (F.sum(col("current_price") * col("n")) / F.sum("n")).alias("mean_price"),
        try_divide(F.sum("volume"), F.sum("n_volumes")).alias("mean_volume"),
    ]
    return ordering.compute_exact_medians(
        price_counts, ["coin_id"], "current_price", "n", "median_price", aggregates
    ).select(
        "coin_id",
        "n_ticks",
        "n_prices",
        "min_price",
        "max_price",
        "mean_price",
        "median_price",
        "mean_volume",
    )
