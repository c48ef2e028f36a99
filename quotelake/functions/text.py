"""String expressions for UTF-8 decoding, truncating text for error reports and redacting URL credentials."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_replace,
    substr,
    substring,
    substring_index,
    try_validate_utf8,
    when,
)

from quotelake.functions.columns import ColumnOrName, as_column

EXCERPT_LENGTH = 200

# Matches a name=value query parameter whose name contains "key" or "token", including the leading "?" or "&".
CREDENTIAL_PARAMETER_PATTERN = r"(?i)((?:\A\?|&)(?=[^&=]*?(?:key|token))[^&=]*+=)[^&]*"


def utf8_text(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8; null if they are not valid UTF-8."""
    return try_validate_utf8(as_column(data).cast("string"))


def excerpt(text: ColumnOrName) -> Column:
    """Truncate ``text`` to ``EXCERPT_LENGTH`` code points, appending ``...`` if it was longer."""
    text = as_column(text)
    truncated = concat(substring(text, 1, EXCERPT_LENGTH), lit("..."))
    return when(length(text) > EXCERPT_LENGTH, truncated).otherwise(text)


def _split_before(text: Column, delimiter: str) -> tuple[Column, Column]:
    """Split ``text`` before the first ``delimiter``. The second part starts with the delimiter or is empty."""
    prefix = substring_index(text, delimiter, 1)
    return prefix, substr(text, length(prefix) + 1)


def redact_url(url: ColumnOrName) -> Column:
    """Mask with ``***`` the value of every query parameter whose name contains "key" or "token"."""
    base_url, remainder = _split_before(as_column(url), "?")
    query, fragment = _split_before(remainder, "#")
    return concat(
        base_url, regexp_replace(query, CREDENTIAL_PARAMETER_PATTERN, "$1***"), fragment
    )
