"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory, whose tables
provide the labels and the benchmark. The first four stages only filter rows and preserve the input schema. An
empty input produces an empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm import decontamination, jaccard, language, packing, toxicity
from quotelake.llm.corpus import SEQUENCE_LENGTH, Corpus, default_encoder
from quotelake.scratch import stored
from quotelake.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, including null, empty and letter-free texts."""
    return language.drop_unidentified(docs, Corpus(spark, sf_dir).language_model())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using the lexicon learned from the corpus labels. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, Corpus(spark, sf_dir).lexicon())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Texts without words and null IDs are kept."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, Corpus(spark, sf_dir).benchmark_items()
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into token sequences with document boundaries. A null text yields only the end token ID."""
    return packing.pack_sequences(docs, default_encoder(), SEQUENCE_LENGTH)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage as Parquet."""
    docs = Corpus(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
