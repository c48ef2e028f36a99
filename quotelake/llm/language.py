"""Language identification using averaged hashed subword embeddings, a linear softmax and calibrated rejection.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Spark draws a bounded sample per
language and converts it to bags of subwords, NumPy trains the model on them with stochastic gradient descent, and
inference then runs on the executors without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    row_number,
    substr,
)

from quotelake.llm.characters import SPACE, build_translation_table, normalize_words
from quotelake.llm.samples import sampling_hash, sampling_threshold
from quotelake.llm.tasks import apply_text_udf, broadcast_model
from quotelake.settings import SettingError, require_positive

UNDETERMINED_LANGUAGE = "und"

MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 18
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CHARS_PER_CHUNK = 4096

# Each full text is augmented with excerpts of these lengths so that confidence is also calibrated for short texts.
EXCERPT_LENGTHS = (5, 16, 50, 160)
CALIBRATION_FRACTION = 0.2

# The 32-bit bucket ids and relative frequencies (``shares``) are serialized as raw bytes for zero-copy reads in NumPy.
SUBWORD_BAG_TYPE = pa.struct(
    {"n_subwords": pa.int64(), "buckets": pa.binary(), "shares": pa.binary()}
)
PREDICTION_TYPE = pa.struct(
    {"language": pa.string(), "confidence": pa.float64(), "is_familiar": pa.bool_()}
)


def iter_subword_buckets(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all character n-grams within words, including boundary spaces, chunk by chunk."""
    for start in range(0, len(code_points), CHARS_PER_CHUNK):
        chunk = code_points[start : start + CHARS_PER_CHUNK + MAX_SUBWORD_LENGTH - 1]
        hashes = chunk * HASH_MULTIPLIER
        is_letter = chunk != SPACE
        subword_hashes = [hashes[:CHARS_PER_CHUNK][is_letter[:CHARS_PER_CHUNK]]]
        in_word = np.ones(len(chunk), bool)
        for offset in range(1, min(MAX_SUBWORD_LENGTH, len(chunk))):
            hashes = ((hashes ^ hashes >> 15)[:-1] + chunk[offset:]) * HASH_MULTIPLIER
            subword_hashes.append(
                hashes[:CHARS_PER_CHUNK][in_word[:-1][:CHARS_PER_CHUNK]]
            )
            in_word = in_word[:-1] & is_letter[offset:]
        yield (np.concatenate(subword_hashes) >> (32 - BUCKET_BITS)).astype(np.intp)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over hashed subword embeddings.

    ``embeddings`` has one row per bucket, ``weights`` has one column per language, and ``seen`` marks the buckets
    observed in training. The logits of a text with n subwords are scaled by ``sharpness * n ** length_power`` to
    calibrate the softmax. A text whose fraction of seen subwords is below ``min_seen`` is out of distribution.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_seen: float = 0.0

    def judge(
        self, text: str, translation_table: np.ndarray
    ) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether the text is in distribution."""
        if not any(map(str.isalpha, text)):
            return UNDETERMINED_LANGUAGE, 0.0, False
        if not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0, True
        embedding_sum = np.zeros(len(self.weights))
        n_subwords = 0
        n_seen = 0
        for buckets in iter_subword_buckets(normalize_words(text, translation_table)):
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            n_subwords += len(buckets)
            n_seen += np.count_nonzero(self.seen.take(buckets))
        n_subwords = max(n_subwords, 1)
        probabilities = _softmax(
            embedding_sum
            / n_subwords
            @ self.weights
            * self.sharpness
            * n_subwords**self.length_power
        )
        return (
            self.languages[probabilities.argmax()],
            probabilities.max(),
            bool(n_seen >= self.min_seen * n_subwords),
        )


class _TrainingExample(NamedTuple):
    language: int
    buckets: np.ndarray
    shares: np.ndarray
    n_subwords: int


def _stratified_sample(labelled_docs: DataFrame, max_documents: int) -> DataFrame:
    """Sample an equal number of distinct texts per language, where available, deterministically by text hash."""
    language_counts = labelled_docs.groupBy("language").count().take(max_documents + 1)
    if len(language_counts) > max_documents:
        raise SettingError(
            f"max_documents is {max_documents}, which is less than one for each language"
        )
    quota = max_documents // max(len(language_counts), 1)
    thresholds = map_from_arrays(
        lit([language for language, _ in language_counts]).cast("array<string>"),
        lit([sampling_threshold(quota, count) for _, count in language_counts]).cast(
            "array<double>"
        ),
    )
    return (
        labelled_docs.filter(
            (sampling_hash("text") < thresholds[col("language")]) & (col("text") != "")
        )
        .distinct()
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("language").orderBy(sampling_hash("text"))
            ),
        )
        .filter(col("place") <= quota)
    )


def _build_subword_bag(code_points: np.ndarray) -> tuple[int, bytes, bytes]:
    all_buckets = np.concatenate([*iter_subword_buckets(code_points)], dtype=np.int32)
    buckets, counts = np.unique(all_buckets, return_counts=True)
    return (
        len(all_buckets),
        buckets.tobytes(),
        (counts / max(len(all_buckets), 1)).astype(np.float32).tobytes(),
    )


def _collect_subword_bags(texts: DataFrame) -> list[Row]:
    """Collect the subword bags of each full text and its excerpts. Bag size is bounded by the number of buckets."""
    get_table = broadcast_model(texts.sparkSession, build_translation_table())
    bag = apply_text_udf(
        "part",
        lambda batch: [
            _build_subword_bag(normalize_words(text, get_table()))
            for text in batch.to_pylist()
        ],
        SUBWORD_BAG_TYPE,
    )

    def extract_excerpt(length: int) -> Column:
        start = pmod(
            F.hash("text", lit(length)), greatest(F.length("text") - length, lit(1))
        )
        return substr("text", start + 1, lit(length))

    variants = posexplode(array("text", *map(extract_excerpt, EXCERPT_LENGTHS))).alias(
        "version", "part"
    )
    bags = texts.select("language", "place", variants).select(
        "language", "place", "version", bag.alias("bag")
    )
    return sorted(row for row in bags.collect() if row.bag.n_subwords)


def _run_sgd(
    model: LanguageModel,
    examples: list[_TrainingExample],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Train ``model`` in place with per-example SGD on the log loss, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = model.embeddings
    weights = model.weights
    for step, index in enumerate(rng.permutation(n_steps) % len(examples)):
        language, buckets, frequencies, _ = examples[index]
        bucket_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ bucket_embeddings
        gradient = _softmax(mean_embedding @ weights)
        gradient[language] -= 1
        gradient *= learning_rate * (1 - step / n_steps)
        # Normalize the update so that a step moves the mean embedding equally far for long and short texts.
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies / (frequencies @ frequencies), weights @ gradient
        )
        weights -= np.outer(
            mean_embedding / (1 + mean_embedding @ mean_embedding), gradient
        )
        model.seen[buckets] = True


def _calibrate_model(
    model: LanguageModel, examples: list[_TrainingExample]
) -> LanguageModel:
    """Fit the logit scaling on held-out examples, and set ``min_seen`` to half their 1st-percentile seen fraction."""
    logits = np.array(
        [
            example.shares @ model.embeddings[example.buckets] @ model.weights
            for example in examples
        ],
        np.float64,
    )
    lengths = np.array([[example.n_subwords] for example in examples], np.float64)
    # Smooth the targets as in Platt scaling, so a small, perfectly classified sample does not cause overconfidence.
    targets = np.full(logits.shape, 1 / (len(examples) + logits.shape[1]))
    targets[np.arange(len(examples)), [example.language for example in examples]] *= (
        len(examples) + 1
    )

    def cross_entropy(params: tuple[float, float]) -> float:
        scaled_logits = logits * params[0] * lengths ** params[1]
        return -(
            targets
            * (
                scaled_logits
                - np.logaddexp.reduce(scaled_logits, axis=1, keepdims=True)
            )
        ).sum()

    sharpness, length_power = min(
        product(np.geomspace(0.02, 5, 33), np.linspace(0, 1, 6)), key=cross_entropy
    )
    seen_fractions = [
        example.shares @ model.seen[example.buckets] for example in examples
    ]
    return replace(
        model,
        sharpness=sharpness,
        length_power=length_power,
        min_seen=np.quantile(seen_fractions, 0.01) / 2,
    )


def train_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 2_400,
    dimensions: int = 16,
    epochs: int = 3,
    learning_rate: float = 0.3,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model on at most ``max_documents`` distinct texts, split evenly across languages.

    One fifth of the sample is held out for calibration. Rows with a null language or no letters are skipped; if no
    rows remain, the returned model has no languages.
    """
    require_positive(
        max_documents=max_documents,
        dimensions=dimensions,
        epochs=epochs,
        learning_rate=learning_rate,
    )
    labelled_docs = docs.select(
        col(language_column).cast("string").alias("language"),
        col(text_column).alias("text"),
    )
    bags = _collect_subword_bags(
        _stratified_sample(
            labelled_docs.filter(col("language").isNotNull()), max_documents
        )
    )
    languages = sorted({row.language for row in bags})
    training_set, calibration_set = [], []
    for language, rank, _, (n_subwords, buckets, frequencies) in bags:
        features = np.frombuffer(buckets, np.int32), np.frombuffer(
            frequencies, np.float32
        )
        split = (
            training_set if rank % round(1 / CALIBRATION_FRACTION) else calibration_set
        )
        split.append(_TrainingExample(languages.index(language), *features, n_subwords))

    weights = (
        np.random.default_rng(0)
        .normal(0, dimensions**-0.5, (dimensions, len(languages)))
        .astype(np.float32)
    )
    embeddings = np.zeros((2**BUCKET_BITS, dimensions), np.float32)
    model = LanguageModel(
        languages, embeddings, weights, np.zeros(2**BUCKET_BITS, bool)
    )
    if training_set:
        _run_sgd(model, training_set, epochs * len(training_set), learning_rate)
    return _calibrate_model(model, calibration_set) if calibration_set else model


def _prediction_columns(
    docs: DataFrame, model: LanguageModel, min_confidence: float, text_column: str
) -> dict[str, Column]:
    get_model_and_table = broadcast_model(
        docs.sparkSession, (model, build_translation_table())
    )

    def predict_batch(texts: pa.Array) -> list[tuple[str, float, bool]]:
        model, translation_table = get_model_and_table()
        return [model.judge(text, translation_table) for text in texts.to_pylist()]

    prediction = apply_text_udf(text_column, predict_batch, PREDICTION_TYPE)
    is_low_confidence = prediction["confidence"] < (
        min_confidence if model.languages else 0
    )
    return {
        "language": prediction["language"],
        "language_confidence": prediction["confidence"],
        "language_rejected": is_low_confidence | ~prediction["is_familiar"],
    }


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add the predicted ``language``, ``language_confidence`` and ``language_rejected`` columns.

    A text is rejected if it has no letters, is out of distribution (for example, in an unseen script), or scores
    below ``min_confidence``. Texts that are null, empty or have no letters are labelled ``und`` with confidence 0.
    A model with no languages labels every text ``und`` and rejects only those without letters. Existing columns with
    the same names are overwritten. Predictions use only the full text and require no shuffle.
    """
    return docs.withColumns(
        _prediction_columns(docs, model, min_confidence, text_column)
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``with_language`` does not reject, unchanged. Duplicate rows are preserved."""
    return docs.filter(
        ~_prediction_columns(docs, model, min_confidence, text_column)[
            "language_rejected"
        ]
    )
