"""Render canonical chat turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    lit,
    position,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from quotelake.functions.columns import ColumnOrName
from quotelake.functions.numbers import floor_div
from quotelake.llm.tasks import sanitize_text
from quotelake.settings import SettingError, require_positive


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``divider``, text, ``closing`` and a newline.

    Roles and texts are escaped by doubling each backslash and inserting a backslash after the first character of
    each marker. Escaped content contains no markers, so it cannot inject a turn or end one early.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        first_characters = {marker[:1] for marker in self._markers}
        if any(
            len(marker) < 2 or "\\" in marker or first_characters & set(marker[1:])
            for marker in self._markers
        ):
            raise SettingError(
                "markers need two or more characters, no backslash, and a start that none has inside"
            )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.divider, self.closing

    def escape(self, text: Column) -> Column:
        marker_pattern = "|".join(map(re.escape, self._markers))
        return regexp_replace(text, rf"(?s)\\|(?={marker_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: ColumnOrName) -> Column:
        """Parse formatted text into an array of (role, text) structs."""

        def parse_turn(rendered: Column) -> Column:
            role_end = position(lit(self.divider), rendered, lit(len(self.opening) + 1))
            role = substr(
                rendered, lit(len(self.opening) + 1), role_end - len(self.opening) - 1
            )
            text = substr(rendered, role_end + len(self.divider))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing + "\n")), ""),
            parse_turn,
        )

    def read_masked(self, formatted: ColumnOrName, loss_mask: ColumnOrName) -> Column:
        """Return an array of the unescaped texts selected by the loss mask."""
        escaped = transform(
            loss_mask, lambda span: substr(formatted, span["start"] + 1, span["length"])
        )
        return transform(escaped, self.unescape)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Collection[str] = ("assistant",),
    positions_per_part: int = 256,
    turns_per_section: int = 1024,
) -> DataFrame:
    """Return one row per (``conv_id``, ``part``, ``section``) with ``n_turns``, ``formatted`` text and ``loss_mask``.

    ``turns`` has the schema produced by ``to_canonical_turns``. A part covers ``positions_per_part`` positions, so a
    typical conversation fits in one row while a very long one is distributed across many tasks. If tied positions
    put more than ``turns_per_section`` turns in a part, it is split into sections to bound the row size.
    Concatenating the rows in ascending order yields the full conversation. The loss mask lists the row's texts from
    ``loss_roles`` as (start, length) spans, measured in code points with a zero-based start.

    A null role or text is treated as empty. Ties on position and step are broken by role and text, and duplicate
    turns are kept. Turns with a null position form a final part with a null part number. Rows with a null id are
    grouped as one conversation. Other columns are ignored, and empty input produces empty output.
    """
    require_positive(
        positions_per_part=positions_per_part, turns_per_section=turns_per_section
    )
    prefix = concat(
        lit(template.opening), template.escape(col("role")), lit(template.divider)
    )
    suffix = template.closing + "\n"
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        "position", "step", "role", "text"
    )
    end_offset = F.sum(F.length("written")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    length = col("body_length")
    span = struct(
        (col("end") - len(suffix) - length).alias("start"), length.alias("length")
    )

    def make_section_relative(span: Column) -> Column:
        return span.withField("start", span["start"] - col("section_start"))

    return (
        turns.select(
            "conv_id",
            floor_div("position", positions_per_part).alias("part"),
            "position",
            "step",
            sanitize_text("role").alias("role"),
            sanitize_text("text").alias("text"),
        )
        .withColumn("place", row_number().over(turn_window))
        .withColumn("body", template.escape(col("text")))
        .withColumns(
            {
                "written": concat(prefix, "body", lit(suffix)),
                "body_length": F.length("body").cast("long"),
            }
        )
        .withColumn("end", end_offset)
        .groupBy(
            "conv_id",
            "part",
            floor_div(col("place") - 1, turns_per_section).alias("section"),
        )
        .agg(
            count("*").alias("n_turns"),
            array_join(
                sort_array(collect_list(struct("place", "written")))["written"], ""
            ).alias("formatted"),
            sort_array(collect_list(when(col("role").isin(*loss_roles), span))).alias(
                "loss_mask"
            ),
            F.min(col("end") - F.length("written")).alias("section_start"),
        )
        .withColumn("loss_mask", transform("loss_mask", make_section_relative))
        .drop("section_start")
    )
