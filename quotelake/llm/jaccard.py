"""Exact Jaccard similarity self-join on word n-grams, and near-duplicate removal based on it.

Implements the prefix filtering of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008):
with shingles sorted by ascending frequency, two similar sets must share a prefix shingle. There are four steps.

1. ``shingles`` ranks each document's shingles. Documents with identical overlap with all others collapse into one set.
2. Sets are partitioned into blocks of bounded size, with near duplicates co-located.
3. Spark joins each prefix shingle to the blocks that contain it, applying the length and positional filters. Each
   set is shuffled only to the block pairs in which it may have a match.
4. ``jaccard_tile`` joins one block pair. Each pair of sets is compared in only one block pair, so it is verified once.

Links (matching pairs) are counted and merged into connected components without being materialized as rows. Exact
duplicates add no cost. When distinct near duplicates span multiple blocks, ``jaccard_cliques`` resolves the links
among the most similar ones in linear time. The rest are distributed across many tasks, but each is still compared
with the whole group.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quotelake.llm.jaccard_cliques import NO_CLIQUE, compute_clique_links, with_cliques
from quotelake.llm.jaccard_tile import (
    in_indexing_prefix,
    in_probing_prefix,
    link_tile,
    meets_threshold,
)
from quotelake.llm.shingles import rank_shingles
from quotelake.llm.tasks import sanitize_text
from quotelake.operators.components import find_connected_components
from quotelake.operators.skew import aggregate_for_skew_join
from quotelake.scratch import scratch_tables, stored
from quotelake.settings import SettingError, require_positive


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Configuration for the Jaccard self-join.

    Documents are linked if their sets of ``shingle_words``-grams have a Jaccard similarity of at least ``threshold``.
    The other settings limit per-task memory usage and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    text_block_bytes: int = 4 * 2**20
    block_sets: int = 512
    block_shingles: int = 2**18

    def __post_init__(self) -> None:
        require_positive(**vars(self))
        if self.threshold > 1:
            raise SettingError(f"threshold must be at most 1, not {self.threshold!r}")

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def _deduplicate_by_id(df: DataFrame, value_column: str, order_by: Column) -> DataFrame:
    """Keep the (doc_id, value) row with the minimum ``order_by`` for each id. Rows with a null id are all kept.

    Duplicate ids are identified first so that only their rows are aggregated, and each task emits one row per id.
    """
    duplicate_ids = stored(
        df.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    deduplicated = (
        df.join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(min_by(value_column, order_by).alias(value_column))
    )
    return df.join(duplicate_ids, "doc_id", "anti").unionByName(deduplicated)


def _deduplicate_shingle_sets(profiles: DataFrame) -> DataFrame:
    first_values = [first(name).alias(name) for name in ("size", "family", "shingles")]
    return (
        profiles.filter(col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("n_docs"), *first_values)
        .withColumn("n_common", array_size("shingles").cast("long"))
    )


def _compute_family_sizes(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return each family's set count (``n_sets``) and the number of blocks its size requires (``n_parts``)."""
    block_fraction = greatest(
        col("n_common") / config.block_shingles, lit(1 / config.block_sets)
    )
    # Decimal sums are order-independent, so a retried task computes the same number of blocks.
    n_parts = ceil(F.sum(block_fraction.cast("decimal(18,9)"))).cast("long")
    return aggregate_for_skew_join(
        sets, ["family"], count("*").alias("n_sets"), n_parts.alias("n_parts")
    )


def _assign_blocks(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Add a ``block`` column by hash-partitioning each family. A clique is its own family, keyed by its negated id."""
    clique = col("clique")
    sets = sets.withColumn(
        "family", when(clique == NO_CLIQUE, col("family")).otherwise(-clique)
    )
    block = xxhash64("family", pmod(xxhash64("set_key"), "n_parts"))
    return (
        sets.join(_compute_family_sizes(sets, config), "family")
        .withColumn("block", block)
        .drop("family", "n_sets", "n_parts")
    )


def _find_candidate_blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (set_id, partner_block) for each block in which the set may have a match, based on its prefix shingles.

    Shingles are joined to cliques before blocks, so the blocks of a set's own clique are never enumerated.
    """
    remaining = col("rest")
    size = col("size")
    clique = col("clique")
    prefixes = (
        sets.select("*", posexplode("shingles").alias("position", "shingle"))
        .withColumn("rest", col("n_common") - col("position"))
        .filter(in_probing_prefix(threshold, remaining, size))
    )
    partners = prefixes.withColumnsRenamed(
        {"clique": "partner_clique", "block": "partner_block"}
    )
    block_stats = partners.groupBy("shingle", "partner_clique", "partner_block").agg(
        count("*").alias("n_sets"),
        F.min(size).alias("least_size"),
        F.max(size).alias("greatest_size"),
        F.max(remaining).alias("greatest_rest"),
        bool_or(in_indexing_prefix(threshold, remaining, size)).alias("is_indexed"),
    )
    closest_size = least(greatest(size, "least_size"), "greatest_size")
    return (
        prefixes.join(
            partners.select("shingle", "partner_clique").distinct(), "shingle"
        )
        .filter((clique == NO_CLIQUE) | (clique != col("partner_clique")))
        .join(block_stats, ["shingle", "partner_clique"])
        .filter((col("block") != col("partner_block")) | (col("n_sets") > 1))
        .filter(col("is_indexed") | in_indexing_prefix(threshold, remaining, size))
        .filter(
            meets_threshold(threshold, least(size, closest_size), size, closest_size)
        )
        .filter(
            meets_threshold(
                threshold, least(remaining, "greatest_rest"), size, col("least_size")
            )
        )
        .select("set_id", "partner_block")
        .distinct()
    )


def _compute_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    id_type = sets.schema["set_id"].dataType.simpleString()
    return (
        sets.select("set_id", "block", "n_docs", "size", "shingles")
        .join(_find_candidate_blocks(sets, threshold), "set_id")
        .groupBy(least("block", "partner_block"), greatest("block", "partner_block"))
        .applyInArrow(
            lambda tile: link_tile(tile, threshold),
            f"set_id {id_type}, root {id_type}, n_links long",
        )
    )


def _build_document_results(
    profiles: DataFrame, sets: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    # Documents in the same set overlap in exactly its common shingles, which may not be enough to meet the threshold.
    size = col("size")
    intra_set_links = when(
        meets_threshold(threshold, col("n_common"), size, size), col("n_docs") - 1
    ).otherwise(0)
    components = find_connected_components(links, "set_id", "root").withColumnRenamed(
        "node", "set_id"
    )
    set_results = (
        sets.join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("beyond")),
            "set_id",
            "left",
        )
        .join(components, "set_id", "left")
        .withColumn("n_links", intra_set_links + zeroifnull("beyond"))
        .select("set_key", coalesce("root", "set_id").alias("root"), "n_links")
    )
    has_set_key = col("set_key").isNotNull()
    return (
        profiles.filter(has_set_key)
        .join(set_results, "set_key")
        .unionByName(profiles.filter(~has_set_key), allowMissingColumns=True)
        .select(
            "doc_id",
            size.alias("n_shingles"),
            when(col("n_links") > 0, col("root"))
            .otherwise(col("doc_id"))
            .alias("component_id"),
            zeroifnull("n_links").alias("n_links"),
        )
    )


def cluster_similar_documents(
    docs: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns one row per ``doc_id`` with ``n_shingles``, ``n_links`` and ``component_id`` (the component's minimum id).

    Text is tokenized on ASCII whitespace, and A to Z are lowercased. A text with too few words becomes a single
    shingle; a null or blank text has no shingles and matches nothing. Shingles are compared by 56-bit hashes. Rows
    are deduplicated by id, keeping the text that sorts first, and rows with a null id are dropped. Other columns
    are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    ).dropna(subset="doc_id")
    texts = _deduplicate_by_id(texts, "text", col("text"))
    with scratch_tables(docs.sparkSession) as materialize:
        profiles = materialize(
            rank_shingles(
                texts, config.shingle_words, config.fraction, config.text_block_bytes
            )
        )
        sets = materialize(_deduplicate_shingle_sets(profiles))
        large_families = _compute_family_sizes(sets, config).filter(col("n_parts") > 1)
        sets = materialize(
            _assign_blocks(
                with_cliques(
                    sets, materialize(large_families), config.fraction, materialize
                ),
                config,
            )
        )
        links = materialize(
            _compute_links(sets, config.fraction).unionByName(
                compute_clique_links(sets)
            )
        )
        return stored(_build_document_results(profiles, sets, links, config.fraction))


def drop_near_duplicates(
    docs: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row with the minimum id from each connected component, unchanged.

    Null texts, blank texts and rows with a null id are never dropped as near duplicates. For a duplicate id, one
    row with the text that sorts first is kept.
    """
    clusters = cluster_similar_documents(
        docs, config, id_column=id_column, text_column=text_column
    )
    near_duplicate_ids = stored(
        clusters.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    keyed_rows = docs.select(col(id_column).alias("doc_id"), struct("*").alias("row"))
    unique_rows = _deduplicate_by_id(
        keyed_rows, "row", sanitize_text(col("row")[text_column])
    )
    return unique_rows.join(near_duplicate_ids, "doc_id", "anti").select("row.*")
