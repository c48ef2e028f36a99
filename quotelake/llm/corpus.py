"""Read the corpus query input tables, stored in one folder as ``<name>.parquet``, and train models on them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from quotelake.llm.benchmark_index import split_question_answer
from quotelake.llm.language import LanguageModel, train_language_model
from quotelake.llm.tokens import Encoder
from quotelake.llm.toxic_terms import learn_lexicon
from quotelake.llm.toxicity import Lexicon

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
SEQUENCE_LENGTH = 1024


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def is_toxicity_holdout() -> Column:
    """Return a predicate for the third of documents whose labels are held out to evaluate the toxicity lexicon."""
    return _assign_fold(3) == 1


def is_language_holdout() -> Column:
    """Return a predicate for the fifth of documents held out from language model training."""
    return _assign_fold(5) == 0


def default_encoder() -> Encoder:
    return Encoder.named(TOKENIZER_FILE, EOS_TOKEN_ID)


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def benchmark_items(self) -> DataFrame:
        return split_question_answer(self.read("benchmark"))

    def lexicon(self) -> Lexicon:
        return learn_lexicon(
            self.read("documents"), self.read("labels").filter(~is_toxicity_holdout())
        )

    def language_model(self) -> LanguageModel:
        return train_language_model(
            self.read("documents").filter(~is_language_holdout())
        )
