"""Queries that run the corpus operators on full tables in a corpus directory, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    crc32,
    length,
    sha2,
    sort_array,
    when,
    zeroifnull,
)

from quotelake.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    packing,
    token_files,
    toxicity,
    warc,
)
from quotelake.llm.corpus import (
    SEQUENCE_LENGTH,
    Corpus,
    default_encoder,
    is_language_holdout,
    is_toxicity_holdout,
)
from quotelake.llm.license_templates import COMMON_NAME_TEMPLATES, TEMPLATES
from quotelake.scratch import stored, create_scratch_dir


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained on two thirds of the labels."""
    corpus = Corpus(spark, data_dir)
    return toxicity.with_toxicity(corpus.read("documents"), corpus.lexicon()).select(
        "doc_id",
        is_toxicity_holdout().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        array_join("toxic_terms", ",").alias("terms"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return the position and checksum of each document segment."""
    documents = Corpus(spark, data_dir).read("documents")
    sequences = packing.pack_sequences(
        documents, default_encoder(), SEQUENCE_LENGTH, pad_powers_of_two=False
    )
    return packing.unpack_sequences(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _join_distinct_labels(spans_column: str) -> Column:
    return array_join(sort_array(array_distinct(f"{spans_column}.label")), ",")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. The base metrics count only spans naming one of the four common licenses."""
    common_template_ids = [
        TEMPLATES.index(template) for template in COMMON_NAME_TEMPLATES
    ]
    scanned = licenses.scan_licenses(
        Corpus(spark, data_dir).read("documents"), TEMPLATES
    )
    return scanned.withColumn(
        "base",
        F.filter("spans", lambda span: span["template"].isin(common_template_ids)),
    ).select(
        "doc_id",
        "n_words",
        array_size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _join_distinct_labels("base").alias("base_labels"),
        _join_distinct_labels("spans").alias("labels"),
        zeroifnull(array_max("spans.similarity")).alias("score"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on a sample of the 80% training split."""
    corpus = Corpus(spark, data_dir)
    return language.with_language(
        corpus.read("documents"), corpus.language_model()
    ).select(
        "doc_id",
        is_language_holdout().alias("held_out"),
        col("language").alias("lang_pred"),
        col("language_confidence").alias("score"),
        col("language_rejected").alias("rejected"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard.cluster_similar_documents(Corpus(spark, data_dir).read("documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and resolve each revisit record to its original payload."""
    output_dir = create_scratch_dir(spark, "warc")
    warc.write_warc(Corpus(spark, data_dir).read("pages"), output_dir)
    records = warc.read_warc(spark, output_dir).select(
        col("headers")[warc.PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
        "fault",
    )
    return warc.resolve_revisits(
        stored(records), "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
        col("fault").isNull().alias("verified"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's offset, length and checksum."""
    output_dir = create_scratch_dir(spark, "tokens")
    token_files.write_token_files(
        Corpus(spark, data_dir).read("documents"),
        output_dir,
        default_encoder(),
        SEQUENCE_LENGTH,
    )
    return token_files.read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: a flag, the leaked item count, and the highest-overlap item."""
    corpus = Corpus(spark, data_dir)
    return decontamination.summarize_leaks(
        corpus.read("documents"), corpus.benchmark_items()
    ).select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        zeroifnull("worst.overlap").alias("overlap"),
        "worst.item_id",
        "worst.question_overlap",
        "worst.answer_overlap",
        "worst.bm25_share",
    )
