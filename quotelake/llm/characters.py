"""Text normalization using a translation table that maps each code point to its normalized form."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Mapping

import numpy as np

SPACE = ord(" ")
IGNORED_CODE_POINT = 0

# Above the first two planes, Unicode has only ideographs, tags and private use characters, which map to themselves.
NUM_MAPPED_CODE_POINTS = 0x20000
COMBINING_ACCENTS = range(0x300, 0x370)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _normalize_code_point(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))
    if category == "Cf" or code_point in COMBINING_ACCENTS:
        return IGNORED_CODE_POINT
    return ord(chr(code_point).lower()[0]) if category[0] in "LM" else SPACE


def build_translation_table(
    replacements: Mapping[str, str] | None = None,
) -> np.ndarray:
    """Build a table that lowercases letters, drops zero-width and combining accent characters, and maps the rest to spaces.

    ``replacements`` maps additional characters to letters. A replacement for a lowercase letter also applies to its
    uppercase form.
    """
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    table[:NUM_MAPPED_CODE_POINTS] = [
        _normalize_code_point(code_point)
        for code_point in range(NUM_MAPPED_CODE_POINTS)
    ]
    replacement_table = np.arange(len(table), dtype="<u4")
    for old, new in (replacements or {}).items():
        table[ord(old)], replacement_table[ord(old)] = ord(old), ord(new)
    return replacement_table[table]


def normalize_words(text: str, table: np.ndarray) -> np.ndarray:
    """Apply NFKC and ``table``, returning code points with a single space before, between and after the words."""
    code_points = table.take(to_code_points(f" {unicodedata.normalize('NFKC', text)} "))
    code_points = code_points[code_points != IGNORED_CODE_POINT]
    is_letter = code_points != SPACE
    keep_mask = np.ones(len(code_points), bool)
    keep_mask[1:] = is_letter[1:] | is_letter[:-1]
    return code_points[keep_mask]
