"""Convert chat data from various JSON layouts to canonical turns using only built-in Spark functions.

A record's nested field paths, such as ``messages[].role``, are sorted and hashed into a schema fingerprint. The
fingerprint selects a ``ChatLayout``, which declares the paths of the roles and texts. Paths that no layout references
are excluded from the fingerprint, so extra metadata fields do not affect detection. A record that mixes layouts is
reported as unmatched rather than assigned a best guess.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    lit,
    map_entries,
    md5,
    nullif,
    posexplode_outer,
    raise_error,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from quotelake.functions.json_values import allow_duplicate_json_keys
from quotelake.settings import SettingError


def _literal_map(entries: Mapping[str, str]) -> Column:
    return create_map(*map(lit, chain.from_iterable(entries.items())))


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``. If the path traverses an array, concatenate the texts of all its elements."""
    array_path, array_marker, element_path = path.partition("[].")
    if not array_marker:
        return try_variant_get(value, f"$.{path}", "string")
    elements = try_variant_get(value, f"$.{array_path}", "array<variant>")
    return array_join(
        transform(elements, lambda element: _extract_text(element, element_path)), ""
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class TurnMapping:
    """Maps the text at ``path`` to one turn with a fixed ``role``, appending any text at ``addition`` after a blank line."""

    role: str
    path: str
    addition: str | None = None

    def paths(self) -> set[str]:
        return {self.path, self.addition} - {None}

    def turns(self, record: Column) -> Column:
        text = _extract_text(record, self.path)
        additions = (
            [nullif(_extract_text(record, self.addition), lit(""))]
            if self.addition
            else []
        )
        return when(
            text.isNotNull(),
            array(_turn_struct(lit(self.role), concat_ws("\n\n", text, *additions))),
        )


@dataclass(frozen=True)
class MessageListMapping:
    """Maps each element of the array at ``path`` to a turn, or the record itself if ``path`` is None.

    ``roles`` maps source role names to canonical ones. If a message stores its text as a list of ``parts``, these
    take precedence over ``text``.
    """

    path: str | None
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    parts: str | None = None

    def paths(self) -> set[str]:
        prefix = f"{self.path}[]." if self.path else ""
        return {
            prefix + subpath
            for subpath in (self.role, self.text, self.parts)
            if subpath
        }

    def turns(self, record: Column) -> Column:
        messages = (
            try_variant_get(record, f"$.{self.path}", "array<variant>")
            if self.path
            else array(record)
        )
        return transform(
            messages,
            lambda message: _turn_struct(self._role(message), self._text(message)),
        )

    def _text(self, message: Column) -> Column:
        return coalesce(
            *(_extract_text(message, path) for path in (self.parts, self.text) if path)
        )

    def _role(self, message: Column) -> Column:
        role = _extract_text(message, self.role)
        return (
            coalesce(try_element_at(_literal_map(self.roles), role), role)
            if self.roles
            else role
        )


@dataclass(frozen=True)
class ChatLayout:
    """A chat record schema. ``parts`` lists its mappings in turn order, and ``optional`` lists paths that may be absent."""

    name: str
    parts: Sequence[TurnMapping | MessageListMapping]
    optional: Sequence[str] = ("system",)

    def path_sets(self) -> Iterator[set[str]]:
        required = set().union(*(part.paths() for part in self.parts)) - set(
            self.optional
        )
        for count in range(len(self.optional) + 1):
            yield from (
                required | set(present)
                for present in combinations(self.optional, count)
            )

    def turns(self, record: Column) -> Column:
        return flatten(
            array_compact(array(*(part.turns(record) for part in self.parts)))
        )


SYSTEM_TURN = TurnMapping("system", "system")
ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

# Layouts of widely used instruction and chat datasets.
LAYOUTS = (
    ChatLayout(
        "prompt",
        [
            SYSTEM_TURN,
            TurnMapping("user", "prompt"),
            TurnMapping("assistant", "completion"),
        ],
        ["system", "completion"],
    ),
    ChatLayout(
        "prompt_response",
        [
            SYSTEM_TURN,
            TurnMapping("user", "prompt"),
            TurnMapping("assistant", "response"),
        ],
    ),
    ChatLayout(
        "question",
        [
            SYSTEM_TURN,
            TurnMapping("user", "question"),
            TurnMapping("assistant", "answer"),
        ],
    ),
    ChatLayout(
        "instruction",
        [
            SYSTEM_TURN,
            TurnMapping("user", "instruction", addition="input"),
            TurnMapping("assistant", "output"),
        ],
        ["system", "input", "output"],
    ),
    ChatLayout(
        "messages",
        [
            SYSTEM_TURN,
            MessageListMapping("messages", "role", "content", parts="content[].text"),
        ],
        ["system", "prompt", "messages[].content", "messages[].content[].text"],
    ),
    ChatLayout(
        "conversations",
        [
            SYSTEM_TURN,
            MessageListMapping("conversations", "from", "value", ROLE_ALIASES),
        ],
    ),
    ChatLayout("single_turn", [MessageListMapping(None, "role", "text")], []),
)


def _index_layouts_by_fingerprint(layouts: Sequence[ChatLayout]) -> dict[str, str]:
    """Map each schema fingerprint to its layout name, raising if two layouts share a fingerprint."""
    layout_names = {}
    for layout in layouts:
        for paths in layout.path_sets():
            fingerprint = hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()
            if layout_names.setdefault(fingerprint, layout.name) != layout.name:
                raise SettingError(
                    f"the layouts {layout_names[fingerprint]} and {layout.name} both fit {sorted(paths)}"
                )
    return layout_names


def _expand_children(node: Column) -> Column:
    """Expand an object or array node into (path, value) children. A leaf node is returned as a one-element array."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    fields = map_entries(node["value"].try_cast("map<string,variant>"))
    elements = node["value"].try_cast("array<variant>")
    return coalesce(
        transform(
            fields,
            lambda entry: make_node(
                concat_ws(".", node["path"], entry["key"]), entry["value"]
            ),
        ),
        transform(
            elements, lambda value: make_node(concat(node["path"], lit("[]")), value)
        ),
        array(node),
    )


def extract_field_paths(record: Column, depth: int) -> Column:
    """Return the sorted, distinct field paths of a variant, up to ``depth`` levels of nested objects and arrays."""
    nodes = array(struct(lit(None).cast("string").alias("path"), record.alias("value")))
    for _ in range(depth):
        nodes = flatten(transform(nodes, _expand_children))
    return when(
        record.isNotNull(), sort_array(array_distinct(array_compact(nodes["path"])))
    )


def detect_layouts(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Derive ``paths``, ``fingerprint``, ``layout`` and ``turns`` for each (conv_id, position, record) row.

    ``record`` is a JSON string. If it matches no known layout, ``layout`` and ``turns`` are null. If it is null or
    malformed, all four columns are null. A record that exceeds the limits of Spark's JSON parser, such as 20 million
    characters in a string, is treated as malformed.
    """
    allow_duplicate_json_keys(records.sparkSession)
    known_paths = sorted(
        set().union(*(paths for layout in layouts for paths in layout.path_sets()))
    )
    depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    turns = [
        when(col("layout") == layout.name, layout.turns(col("value")))
        for layout in layouts
    ]
    return (
        records.select("conv_id", "position", try_parse_json("record").alias("value"))
        .withColumn("paths", extract_field_paths(col("value"), depth))
        .withColumn(
            "fingerprint",
            md5(array_join(array_intersect("paths", lit(known_paths)), "\n")),
        )
        .withColumn(
            "layout",
            try_element_at(
                _literal_map(_index_layouts_by_fingerprint(layouts)), "fingerprint"
            ),
        )
        .withColumn("turns", coalesce(*turns))
        .drop("value")
    )


def count_layouts(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Count records per fingerprint, with example paths. Fingerprints with a null ``layout`` need a mapping."""
    grouped = detect_layouts(records, layouts).groupBy("fingerprint", "layout")
    return grouped.agg(
        F.count("*").alias("n_records"), F.max("paths").alias("example_paths")
    )


def to_canonical_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS, *, strict: bool = False
) -> DataFrame:
    """Explode records into one row per turn: ``conv_id``, ``position``, ``step``, ``role`` and ``text``.

    ``position`` is the record's position, and ``step`` is the turn's index within the record. A conversation may
    span multiple records with different layouts. A null role or text in a message is treated as empty, while a null
    fixed-role field produces no turn. A record that matches no layout fails the job in ``strict`` mode; otherwise it
    is skipped, and ``count_layouts`` reports it. Null ids and positions are passed through, duplicate rows produce
    duplicate turns, and other columns are ignored.
    """
    unknown_layout_error = raise_error(
        concat_ws(" ", lit("no layout fits a record of conversation"), "conv_id")
    )
    turns = coalesce("turns", unknown_layout_error) if strict else col("turns")
    return (
        detect_layouts(records, layouts)
        .select("conv_id", "position", posexplode_outer(turns).alias("step", "turn"))
        .filter(col("step").isNotNull())
        .select("conv_id", "position", "step", "turn.*")
    )
