"""Learn a toxicity lexicon from labelled documents in any language.

Spark counts the toxic and clean documents containing each word and aggregates the counts by stem (word prefix).
Words and stems significantly associated with the toxic label become terms, unless they only co-occur with much
stronger terms. Benign words that start with a selected stem become exceptions.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    explode_outer,
    left,
    lit,
    log,
    split,
    struct,
    when,
    xxhash64,
)

from quotelake.llm.fingerprints import OrderMinHash
from quotelake.llm.samples import sampling_hash, sampling_threshold
from quotelake.llm.toxicity import (
    ENGLISH_INSULTS,
    Lexicon,
    normalize_text,
    with_toxicity,
)
from quotelake.scratch import scratch_tables
from quotelake.settings import require_positive

STEM_LENGTHS = range(3, 13)
MAX_WORD_LENGTH = 40

# A stem also matches unseen words, so it must be supported by at least this many distinct words.
MIN_STEM_WORDS = 4

# Minimum log-likelihood ratio of a term against the base rate. Also used as a per-term penalty, so that a single
# stem is preferred over the many words it covers.
MIN_EVIDENCE = 8.0

# Minimum total credit a term must receive, where each toxic text distributes a credit of 1 across its terms.
MIN_CREDIT = 0.25

# Near-duplicates usually share this fingerprint. Without deduplication, every rare word in a repeated toxic text
# would look toxic.
DEDUP_MINHASH = OrderMinHash(kmer_length=24, tuple_size=1, n_hashes=1)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample the labelled ids and return their deduplicated texts with ``toxic`` as 0 or 1."""
    labels = labels.dropna()
    sampled_labels = (
        labels.filter(
            sampling_hash("doc_id") < sampling_threshold(max_labels, labels.count())
        )
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sampling_hash("doc_id"), "doc_id")
        .limit(max_labels)
    )
    return (
        docs.join(broadcast(sampled_labels), "doc_id")
        .groupBy(DEDUP_MINHASH.fingerprint("text"))
        .agg(F.max(struct("toxic", "text")).alias("labelled"))
        .select("labelled.*")
    )


def _count_words_by_label(texts: DataFrame) -> DataFrame:
    words = array_distinct(split(normalize_text(texts.sparkSession, "text"), " "))
    return (
        texts.select("toxic", explode(words).alias("word"))
        .filter(F.length("word").between(1, MAX_WORD_LENGTH))
        .groupBy("word")
        .agg(F.sum("toxic").alias("n_toxic"), F.sum(1 - col("toxic")).alias("n_clean"))
    )


def _is_mostly_clean() -> Column:
    return col("n_clean") > col("n_toxic")


def _find_candidate_terms(word_counts: DataFrame, base_rate: float) -> DataFrame:
    """Return the stems and whole words (marked by a trailing space) that are overrepresented in toxic texts."""
    word = col("word")
    stems = [
        when(F.length(word) >= length, left(word, lit(length)))
        for length in STEM_LENGTHS
    ]
    # A benign word would become an exception, so it counts only once against its stem, regardless of frequency.
    prefix_counts = (
        word_counts.select(
            "n_toxic",
            "n_clean",
            explode(array(*stems, concat(word, lit(" ")))).alias("start"),
        )
        .dropna()
        .groupBy("start")
        .agg(
            F.sum(when(_is_mostly_clean(), 0).otherwise(col("n_toxic"))).alias("toxic"),
            F.sum(when(_is_mostly_clean(), 1).otherwise(col("n_clean"))).alias("clean"),
            count_if(~_is_mostly_clean()).alias("n_words"),
        )
        .filter(col("toxic") > col("clean"))
        .filter(col("start").endswith(" ") | (col("n_words") >= MIN_STEM_WORDS))
    )
    toxic, clean = col("toxic"), col("clean")
    smoothed_rate = (toxic + base_rate) / (toxic + clean + 1)
    evidence = toxic * log(smoothed_rate / base_rate) + clean * log(
        (1 - smoothed_rate) / (1 - base_rate)
    )
    weight = (smoothed_rate - base_rate) / (1 - base_rate)
    return prefix_counts.select(
        "start", evidence.alias("evidence"), weight.alias("weight")
    ).filter((col("evidence") > MIN_EVIDENCE) & (col("weight") > 0))


def _select_prefix_free_terms(candidates: list[Row]) -> list[Row]:
    """Select the prefix-free subset of candidates that maximizes total evidence net of the per-term penalty."""
    prefixes = {candidate.start for candidate in candidates} | {""}
    selected_by_prefix: dict[str, list[Row]] = defaultdict(list)
    for candidate in sorted(candidates, key=lambda candidate: -len(candidate.start)):
        descendants = selected_by_prefix.pop(candidate.start, [])
        is_better = candidate.evidence - MIN_EVIDENCE > sum(
            other.evidence - MIN_EVIDENCE for other in descendants
        )
        ancestors = (
            candidate.start[:length] for length in reversed(range(len(candidate.start)))
        )
        selected_by_prefix[next(filter(prefixes.__contains__, ancestors))] += (
            [candidate] if is_better else descendants
        )
    return selected_by_prefix[""]


def _format_term(candidate: Row) -> str:
    return f"{candidate.start}*".removesuffix(" *")


def _drop_spurious_terms(candidates: list[Row], toxic_texts: DataFrame) -> list[Row]:
    """Attribute each toxic text to its terms in proportion to their evidence and drop terms below ``MIN_CREDIT``.

    A rare word in a passage shared by several toxic texts correlates with the label without explaining it.
    """
    if not candidates:
        return []
    evidence = {_format_term(candidate): candidate.evidence for candidate in candidates}
    terms = toxic_texts.sparkSession.createDataFrame(
        pa.table({"term": [*evidence], "evidence": [*evidence.values()]})
    )
    term_credits = (
        with_toxicity(toxic_texts, Lexicon(evidence))
        .select(
            xxhash64("text").alias("text_hash"),
            explode_outer("toxic_terms").alias("term"),
        )
        .join(broadcast(terms), "term")
        .withColumn(
            "share",
            col("evidence") / F.sum("evidence").over(Window.partitionBy("text_hash")),
        )
        .groupBy("term")
        .agg(F.sum("share").alias("credit"))
    )
    retained_terms = {
        row.term for row in term_credits.filter(col("credit") >= MIN_CREDIT).collect()
    }
    return [
        candidate
        for candidate in candidates
        if _format_term(candidate) in retained_terms
    ]


def _find_exception_words(
    word_counts: DataFrame, stems: list[str], max_terms: int
) -> list[str]:
    stem_matches = array(
        *[
            left("word", lit(length)).isin(stems)
            for length in {len(stem) for stem in stems}
        ]
    )
    benign_words = word_counts.filter(
        _is_mostly_clean() & array_contains(stem_matches, True)
    )
    return [
        row.word
        for row in benign_words.orderBy(desc("n_clean"), "word").take(max_terms)
    ]


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH_INSULTS,
    *,
    max_labels: int = 50_000,
    max_terms: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Lexicon:
    """Extend ``base_lexicon`` with terms learned from at most ``max_labels`` labelled documents.

    Learned weights override existing ones. Up to ``max_terms`` terms and ``max_terms`` exceptions are added in
    normalized form, strongest evidence first. Labels with a null id or value are skipped. Duplicates and
    near-duplicates count once, as toxic if any of them is labelled toxic. Returns ``base_lexicon`` unchanged
    unless the sample contains both toxic and clean words.
    """
    require_positive(max_labels=max_labels, max_terms=max_terms)
    docs = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    is_toxic = col(label_column).cast("boolean").cast("int")
    labels = labels.select(col(id_column).alias("doc_id"), is_toxic.alias("toxic"))
    with scratch_tables(docs.sparkSession) as materialize:
        texts = materialize(_sample_labelled_texts(docs, labels, max_labels))
        word_counts = materialize(_count_words_by_label(texts))
        n_toxic, n_clean = word_counts.select(
            F.sum("n_toxic"), F.sum("n_clean")
        ).first()
        if not n_toxic or not n_clean:
            return base_lexicon
        candidates = _find_candidate_terms(word_counts, n_toxic / (n_toxic + n_clean))
        selected = _select_prefix_free_terms(
            candidates.orderBy(desc("evidence"), "start").take(max_terms)
        )
        selected = _drop_spurious_terms(selected, texts.filter(col("toxic") == 1))
        stems = [term.start for term in selected if not term.start.endswith(" ")]
        exceptions = (
            _find_exception_words(word_counts, stems, max_terms) if stems else []
        )
    weights = {_format_term(candidate): candidate.weight for candidate in selected}
    return Lexicon(
        {**base_lexicon.weights, **weights}, (*base_lexicon.exceptions, *exceptions)
    )
