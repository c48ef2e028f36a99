"""License detection by k-gram diagonal voting, using only built-in Spark functions.

Each word k-gram of a text is hashed and joined to its positions in the templates. Each match votes for its
diagonal: the word offset at which the template would start. An exact copy of a template puts all votes on one
diagonal. Insertions and deletions shift later votes to nearby diagonals, so these are merged into bands. The span
covered by the votes is then verified by its word-level edit distance from the template.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    get,
    greatest,
    inline,
    lag,
    levenshtein,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from quotelake.llm.license_templates import TEMPLATES, LicenseTemplate
from quotelake.llm.tasks import sanitize_text
from quotelake.settings import SettingError, require_positive

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Size limits: templates are broadcast, and each word of a template must map to a code point below the surrogate range.
MAX_WORDS = 1_000_000
MAX_TEMPLATE_WORDS = 50_000

DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> tuple[DataFrame, set[int]]:
    """Return the tokenized templates and the required k-gram sizes. A short template is treated as a single k-gram."""
    rows = []
    for index, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.translate(ASCII_LOWER))
        if (
            not 0 < len(words) <= MAX_TEMPLATE_WORDS
            or not 0.5 <= template.min_similarity <= 1
        ):
            raise SettingError(
                f"template {index} needs 1 to {MAX_TEMPLATE_WORDS} words and a similarity of 0.5 to 1"
            )
        rows.append(
            {
                "template": index,
                "label": template.label,
                "words": words,
                "template_length": len(words),
                "max_edits": int(len(words) * (1 - template.min_similarity) + 1e-9),
                "k": min(gram_words, len(words)),
                "symbols": [
                    chr(ord("0") + position) for position in range(len(words) + 1)
                ],
            }
        )
    if not 0 < sum(row["template_length"] for row in rows) <= MAX_WORDS:
        raise SettingError(f"the templates must hold 1 to {MAX_WORDS} words in all")
    return spark.createDataFrame(pa.Table.from_pylist(rows)), {row["k"] for row in rows}


def _explode_kgrams(texts: DataFrame, gram_sizes: set[int]) -> DataFrame:
    """Explode into one row per position ``at`` and ``gram_size``, with the k-gram hash in ``gram``.

    Texts with no words are preserved by the outer explode.
    """
    words = [get("words", col("at") + offset) for offset in range(max(gram_sizes))]
    kgrams = [
        struct(lit(k).alias("gram_size"), xxhash64(lit(k), *words[:k]).alias("gram"))
        for k in gram_sizes
    ]
    return texts.select("*", posexplode_outer("words").alias("at", "word")).select(
        "*", inline(array(*kgrams))
    )


def _count_diagonal_votes(
    texts: DataFrame, templates_df: DataFrame, gram_sizes: set[int]
) -> DataFrame:
    """Count the votes per diagonal, carrying the surrounding words so that verification need not reread the text.

    Texts with no matches keep a row with a null template, so every text reaches the output without a second scan.
    """
    template_kgrams = (
        _explode_kgrams(templates_df, gram_sizes)
        .filter(
            (col("gram_size") == col("k"))
            & (col("at") + col("k") <= col("template_length"))
        )
        .select(
            "gram",
            "template",
            "template_length",
            "max_edits",
            col("at").alias("template_at"),
        )
    )
    diagonal = col("at") - col("template_at")
    max_edits = col("max_edits")
    context_start = greatest(diagonal - max_edits, lit(0))
    context = F.slice(
        "words",
        (context_start + 1).cast("int"),
        (col("template_length") + 2 * max_edits).cast("int"),
    )
    return (
        _explode_kgrams(texts, gram_sizes)
        .join(broadcast(template_kgrams), "gram", "left")
        .filter(col("template").isNotNull() | (zeroifnull("at") == 0))
        .groupBy(
            *DOCUMENT_COLUMNS,
            "template",
            "max_edits",
            diagonal.alias("diagonal"),
            context_start.alias("context_start"),
            array_join(context, " ").alias("context"),
        )
        .agg(
            size(collect_set("at")).alias("votes"),
            F.min("at").cast("long").alias("first_word"),
            F.max(col("at") + col("gram_size") - 1).cast("long").alias("last_word"),
        )
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals at most ``max_edits`` apart into bands, keeping the context of the one with the most votes."""
    window = Window.partitionBy(*DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("max_edits")
    return (
        diagonals.withColumn("starts_anew", is_new_band)
        .withColumn("band", count_if("starts_anew").over(window))
        .groupBy(*DOCUMENT_COLUMNS, "template", "band")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.max(struct("votes", "context_start", "context")).alias("strongest"),
        )
    )


def _encode_words_as_symbols(words: Column) -> Column:
    """Encode each word as one character, by its first position in the template, so ``levenshtein`` counts words."""
    symbols = transform(
        words, lambda word: get("symbols", array_position("words", word).cast("int"))
    )
    return array_join(symbols, "")


def _verify_bands(bands: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Add each band's ``span``, which is null unless its edit distance from the template is at most ``max_edits``."""
    first_word = col("first_word")
    context_start = col("strongest.context_start")
    span_words = F.slice(
        split("strongest.context", " "),
        (first_word - context_start + 1).cast("int"),
        (col("last_word") - first_word + 1).cast("int"),
    )
    span = struct(
        first_word,
        (first_word + array_size("found") - 1).alias("last_word"),
        "template",
        "label",
        (1 - col("edits") / col("template_length")).alias("similarity"),
        array_join("found", " ").alias("text"),
    )
    return (
        bands.join(broadcast(templates_df), "template", "left")
        .withColumn("first_word", greatest(first_word, context_start))
        .withColumn("found", span_words)
        .withColumn(
            "edits",
            levenshtein(
                _encode_words_as_symbols(col("found")),
                _encode_words_as_symbols(col("words")),
            ),
        )
        .withColumn("span", when(col("edits") <= col("max_edits"), span))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and the matched license ``spans``, sorted by position.

    Each span has zero-based ``first_word`` and ``last_word`` offsets, the ``template`` index, the ``label``, the
    ``similarity`` and the matched words as ``text``. It extends from the first to the last ``gram_words``-gram shared
    with the template. Words are runs of digits, lowercased ASCII letters and non-ASCII characters.

    A null or empty text has no words and no spans. Rows are deduplicated by id and text, and a null id is treated
    like any other id. Other columns are ignored, and empty input produces empty output.
    """
    require_positive(gram_words=gram_words)
    templates_df, gram_sizes = _build_template_table(
        docs.sparkSession, templates, gram_words
    )
    text = sanitize_text(text_column)
    words = regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )
    texts = docs.select(
        col(id_column).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        words.alias("words"),
    )
    diagonals = _count_diagonal_votes(
        texts.withColumn("n_words", array_size("words").cast("long")),
        templates_df,
        gram_sizes,
    )
    return (
        _verify_bands(
            _merge_diagonals(diagonals.repartition(*DOCUMENT_COLUMNS)), templates_df
        )
        .groupBy(*DOCUMENT_COLUMNS)
        .agg(sort_array(collect_list("span")).alias("spans"))
        .drop("text_hash")
    )
