"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of any length converges to
a star in a logarithmic number of iterations, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from quotelake.operators.skew import aggregate_for_skew_join
from quotelake.scratch import reliable_checkpoint


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["node"], F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents_df = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents_df, "parent", "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return edges.join(_get_min_parents(edges), "node").select(
        child.alias("node"), col("least").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges.select(posexplode(array("node", "parent")).alias("side", "id"))
    return (
        endpoints_df.groupBy("id")
        .agg(F.min("side").alias("side"), count("*").alias("n_edges"))
        .filter((col("side") == 0) & (col("n_edges") > 1))
        .isEmpty()
    )


def find_connected_components(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return (node, root) for every non-root node, where the root is the minimum node in its component."""
    directed_edges = input_edges.select(
        greatest(src_column, dst_column).alias("node"),
        least(src_column, dst_column).alias("parent"),
    )
    edges = directed_edges.filter(col("node") != col("parent")).distinct()
    while not _is_star_forest(edges):
        edges = reliable_checkpoint(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("parent", "root")
