"""Clique detection for large groups of near duplicates, avoiding pairwise comparison.

Jaccard distance (one minus the similarity) is a metric. By the triangle inequality, sets within half the maximum
distance of a centroid all match each other and form a clique. Its links are counted exactly by comparing each member
with the centroid once, so the prefix join only has to handle pairs with at least one set outside the clique.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    explode,
    max_by,
    struct,
)

from quotelake.llm.jaccard_tile import meets_threshold
from quotelake.operators.skew import aggregate_for_skew_join
from quotelake.scratch import Materializer

# Clique ids, like family ids, are ranked shingles. These are always positive, so 0 is a safe sentinel.
NO_CLIQUE = 0


def _compute_centroid_shingles(sets: DataFrame, families: DataFrame) -> DataFrame:
    """Return each family's centroid: the shingles present in a majority of its sets.

    A centroid is always smaller than twice the family's mean set size.
    """
    return (
        sets.join(families, "family")
        .select(
            col("family").alias("clique"),
            "n_sets",
            explode("shingles").alias("shingle"),
        )
        .groupBy("clique", "n_sets", "shingle")
        .count()
        .filter(2 * col("count") > col("n_sets"))
    )


def with_cliques(
    sets: DataFrame, families: DataFrame, threshold: Fraction, materialize: Materializer
) -> DataFrame:
    """Add each set's ``clique``, based on the centroids of ``families`` (family, n_sets), or ``NO_CLIQUE``.

    An edit that removes the family's key shingle puts a near duplicate in a different family. To recover such sets,
    each set is compared with the centroid of the largest family that contains the key shingle of its own family.
    """
    centroid_shingles = materialize(_compute_centroid_shingles(sets, families))
    centroids = aggregate_for_skew_join(
        centroid_shingles, ["clique"], collect_list("shingle").alias("centre")
    )
    largest_clique = max_by("clique", struct("n_sets", "clique")).alias("clique")
    candidate_cliques = aggregate_for_skew_join(
        centroid_shingles.withColumnRenamed("shingle", "family"),
        ["family"],
        largest_clique,
    )
    overlap = array_size(array_intersect("shingles", "centre")).cast("long")
    is_near_centroid = meets_threshold(
        (1 + threshold) / 2, overlap, col("size"), array_size("centre")
    )
    members = materialize(
        sets.join(candidate_cliques, "family")
        .join(centroids, "clique")
        .filter(is_near_centroid)
        .select("set_id", "clique")
    )
    return sets.join(members, "set_id", "left").fillna(NO_CLIQUE, "clique")


def compute_clique_links(sets: DataFrame) -> DataFrame:
    """Return (set_id, root, n_links) for each clique member.

    ``root`` is the clique's minimum set id, and ``n_links`` is the number of documents in the clique's other sets.
    """
    members = sets.filter(col("clique") != NO_CLIQUE)
    clique_stats = aggregate_for_skew_join(
        members,
        ["clique"],
        F.min("set_id").alias("root"),
        F.sum("n_docs").alias("total"),
    )
    return members.join(clique_stats, "clique").select(
        "set_id", "root", (col("total") - col("n_docs")).alias("n_links")
    )
