"""Toxicity scoring with a weighted lexicon.

Text is normalized so that obfuscated spellings match their plain form, then an Aho-Corasick automaton finds all
terms and exception phrases in a single pass. The score is based on the total weight of the terms matched outside
any exception, relative to the word count.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp

from quotelake.functions.columns import ColumnOrName
from quotelake.llm.characters import build_translation_table, normalize_words
from quotelake.llm.tasks import apply_text_udf, broadcast_model
from quotelake.settings import SettingError, require_positive

TOXICITY_THRESHOLD = 0.7

# Common substitutes for each Latin letter: digits, symbols, and Cyrillic, Greek and other homoglyphs.
# "1" can replace either "i" or "l", so both letters normalize to the same character.
HOMOGLYPHS = {
    "a": "4@аαɑ",
    "b": "8вβь",
    "c": "сϲ",
    "d": "ԁ",
    "e": "3€еεє",
    "g": "9ɡ",
    "h": "нһΗ",
    "i": "1lіιıӏł",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "пηΝ",
    "o": "0оοøօ",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υμս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "2Ζ",
}

# Standalone numbers and runs of symbols are not obfuscated words, so they must not be mapped to letters.
NON_OBFUSCATED_PATTERN = (
    r"(?:^|[^\pL0-9$@€])(?:[0-9$@€]+(?:[^\pL0-9$@€]+|$))+|[$@€]{3,}"
)

MATCHES_TYPE = pa.struct(
    {"weight": pa.float64(), "n_words": pa.int64(), "terms": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases within which term matches are ignored.

    Both match on word boundaries. An entry ending in ``*`` is a stem whose last word matches as a prefix.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()


# Common English insults. Terms that are rarely used in a benign sense have higher weights.
ENGLISH_INSULTS = Lexicon(
    weights={
        **dict.fromkeys(
            [
                "asshole*",
                "bitch*",
                "cretin*",
                "dumbass*",
                "fuck*",
                "idiot*",
                "imbecile*",
            ],
            1.0,
        ),
        **dict.fromkeys(["kill yourself", "moron*", "piece of shit", "scumbag*"], 1.0),
        **dict.fromkeys(
            [
                "bastard*",
                "go to hell",
                "hate you",
                "loser*",
                "scum",
                "shut up",
                "stupid*",
            ],
            0.7,
        ),
        **dict.fromkeys(
            [
                "disgusting",
                "dumb",
                "fool",
                "jerk",
                "pathetic",
                "trash",
                "ugly",
                "worthless",
            ],
            0.3,
        ),
    },
    exceptions=(
        "bastard file",
        "dumb terminal*",
        "idiot proof",
        "knee jerk",
        "pond scum",
        "soap scum",
        "trash can*",
    ),
)


def _build_normalization_table() -> np.ndarray:
    return build_translation_table(
        {glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
    )


def _normalize_texts(texts: pa.Array, table: np.ndarray) -> list[str]:
    cleaned = pc.replace_substring_regex(texts, NON_OBFUSCATED_PATTERN, " ")
    return [
        normalize_words(text, table).tobytes().decode("utf-32-le")
        for text in cleaned.to_pylist()
    ]


def normalize_text(spark: SparkSession, text: ColumnOrName) -> Column:
    """Normalize text for lexicon matching, with a single space before, between and after the words."""
    get_table = broadcast_model(spark, _build_normalization_table())
    return apply_text_udf(
        text, lambda texts: _normalize_texts(texts, get_table()), pa.string()
    )


class _LexiconMatcher:
    def __init__(self, lexicon: Lexicon) -> None:
        self._table = _build_normalization_table()
        self._automaton = ahocorasick.Automaton()
        # Exceptions are added as zero-weight terms, since matches contained in a longer match are ignored.
        entries = {**lexicon.weights, **dict.fromkeys(lexicon.exceptions, 0.0)}
        for (term, weight), pattern in zip(
            entries.items(),
            _normalize_texts(pa.array(list(entries), pa.string()), self._table),
        ):
            if pattern.isspace() or weight < 0:
                raise SettingError(
                    f"a lexicon entry needs a letter and no negative weight, unlike {term!r}: {weight}"
                )
            pattern = pattern.rstrip() if term.endswith("*") else pattern
            self._automaton.add_word(pattern, (len(pattern), weight, term))
        self._automaton.make_automaton()

    def match(self, texts: pa.Array) -> list[tuple[float, int, list[str]]]:
        return [
            self._match_folded(text) for text in _normalize_texts(texts, self._table)
        ]

    def _match_folded(self, text: str) -> tuple[float, int, list[str]]:
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        total_weight, terms, max_end = 0.0, set(), -1
        for end, (_, weight, term) in sorted(
            matches, key=lambda match: (match[0] - match[1][0], -match[0])
        ):
            if end > max_end and weight:
                total_weight += weight
                terms.add(term)
            max_end = max(max_end, end)
        return total_weight, text.count(" ") - 1, sorted(terms)


def _match_lexicon(docs: DataFrame, lexicon: Lexicon, text_column: str) -> Column:
    get_matcher = broadcast_model(docs.sparkSession, _LexiconMatcher(lexicon))
    return apply_text_udf(
        text_column, lambda texts: get_matcher().match(texts), MATCHES_TYPE
    )


@dataclass(frozen=True)
class ToxicitySettings:
    """Scoring settings. A text is toxic if it has at least one full-weight term per ``words_per_term`` words.

    ``extra_words`` is added to every word count as smoothing, so that one mild term does not flag a short text.
    """

    words_per_term: float = 300
    extra_words: float = 100

    def __post_init__(self) -> None:
        require_positive(
            words_per_term=self.words_per_term, extra_words=self.extra_words
        )

    def score(self, matches: Column) -> Column:
        """Return a score that is 0 with no matches, ``TOXICITY_THRESHOLD`` at the density limit, and tends to 1."""
        density = (
            matches["weight"]
            * self.words_per_term
            / (matches["n_words"] + self.extra_words)
        )
        return 1 - exp(density * math.log(1 - TOXICITY_THRESHOLD))


def with_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_INSULTS,
    settings: ToxicitySettings = ToxicitySettings(),
    text_column: str = "text",
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the sorted ``toxic_terms`` that contribute to it.

    Existing columns with these names are replaced. Only the text column is read, so nulls and duplicates in
    other columns have no effect. Null or empty text scores 0. Does not shuffle.
    """
    matches = _match_lexicon(docs, lexicon, text_column)
    return docs.withColumns(
        {"toxicity": settings.score(matches), "toxic_terms": matches["terms"]}
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_INSULTS,
    settings: ToxicitySettings = ToxicitySettings(),
    text_column: str = "text",
) -> DataFrame:
    """Return rows scoring below ``TOXICITY_THRESHOLD``, unchanged. Keeps null or empty texts and duplicate rows."""
    return docs.filter(
        settings.score(_match_lexicon(docs, lexicon, text_column)) < TOXICITY_THRESHOLD
    )
