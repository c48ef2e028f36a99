"""Partition discovery and partition pruning: restrict a scan to the partitions that a DataFrame touches."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json

from quotelake.sources import files

# Matches partition values that need no escaping in a directory name.
PLAIN_VALUE = re.compile(r"[\w.-]+", re.ASCII)
ESCAPED_CHARACTER = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""

# Explicit paths are looked up sequentially, whereas tasks list a parent's subdirectories in parallel.
NAMED_PER_FOLDER = 100

# Spark's setup time for a scan is quadratic in the number of partitions.
PARTITIONS_PER_SCAN = 5_000


def folder_name(column: str, value: str) -> str:
    """Return Spark's directory name for a partition value. An empty string represents null."""
    escaped = re.sub(ESCAPED_CHARACTER, lambda match: f"%{ord(match[0]):02X}", value)
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Search partition directories for the first data file. Return its path relative to ``path``, or None."""
    for name in files.entry_names(spark, path):
        if "=" in name:
            if subpath := find_first_data_file(spark, f"{path}/{name}"):
                return f"{name}/{subpath}"
        elif not files.is_hidden(name):
            return name
    return None


def infer_partition_columns(spark: SparkSession, path: str) -> tuple[str, ...] | None:
    """Return the partition columns of the table at ``path``, or None if it has no data files."""
    data_file = find_first_data_file(spark, path)
    return (
        None
        if data_file is None
        else tuple(segment.partition("=")[0] for segment in data_file.split("/")[:-1])
    )


def group_partition_dirs(
    spark: SparkSession, path: str, folders: list[str], layout: Sequence[str]
) -> list[list[str]]:
    """Split ``folders`` of the table at ``path`` into one group per scan, keeping sibling partitions together."""
    groups = [[]]
    n_partitions = 0
    pending = list(folders)
    while pending:
        folder = pending.pop()
        if folder.removeprefix(path).count("/") < len(layout) - 1:
            pending += [
                f"{folder}/{name}"
                for name in files.entry_names(spark, folder)
                if "=" in name
            ]
            continue
        n_entries = files.count_entries(spark, folder)
        if groups[-1] and n_partitions + n_entries > PARTITIONS_PER_SCAN:
            groups.append([])
            n_partitions = 0
        groups[-1].append(folder)
        n_partitions += n_entries
    return groups if len(groups) > 1 else [folders]


def _label(columns: Sequence[str]) -> Column:
    return to_json(struct(*(col(name).cast("string").alias(name) for name in columns)))


@dataclass(frozen=True)
class PartitionSelection:
    """A subset of the partitions of a table partitioned by ``layout``.

    ``labels`` holds the JSON-encoded values of ``columns``, one label per partition regardless of row count.
    Spark's own file index for the scan is at least as large.
    """

    layout: Sequence[str]
    columns: Sequence[str] = ()
    labels: Sequence[str] = ("{}",)

    @classmethod
    def of(cls, rows: DataFrame, layout: Sequence[str]) -> PartitionSelection:
        """Select the partitions that ``rows`` touches, using whichever partition columns it contains."""
        columns = [name for name in layout if name in rows.columns]
        if not columns:
            return cls(layout)
        labels = rows.select(columns).distinct().select(_label(columns)).collect()
        return cls(layout, columns, [label for (label,) in labels])

    def folders(self, path: str) -> list[str]:
        """Return the deepest directories under ``path`` that cover the selection and whose names need no escaping.

        More than ``NAMED_PER_FOLDER`` siblings are replaced by their parent directory.
        """
        specs = [json.loads(label) for label in self.labels]
        prefix = list(
            takewhile(
                lambda name: all(PLAIN_VALUE.fullmatch(s.get(name, "")) for s in specs),
                self.layout,
            )
        )
        dirs = {(path, *(f"{name}={spec[name]}" for name in prefix)) for spec in specs}
        n_children = Counter(parts[:-1] for parts in dirs)
        return sorted(
            {
                "/".join(
                    parts if n_children[parts[:-1]] <= NAMED_PER_FOLDER else parts[:-1]
                )
                for parts in dirs
            }
        )

    @cached_property
    def _by_upper_folders(self) -> dict[frozenset[str], list[str]]:
        parent_columns = [name for name in self.columns if name != self.layout[-1]]
        by_parent = defaultdict(list)
        for label in self.labels:
            spec = json.loads(label)
            by_parent[tuple(spec.get(name, "") for name in parent_columns)].append(
                label
            )
        return {
            frozenset(map(folder_name, parent_columns, values)): labels
            for values, labels in by_parent.items()
        }

    def within(self, folders: Sequence[str]) -> PartitionSelection:
        """Narrow the selection to partitions that may be in ``folders``, one of several ``group_partition_dirs`` groups."""
        segments = {segment for folder in folders for segment in folder.split("/")}
        labels = [
            label
            for parents, group in self._by_upper_folders.items()
            if parents <= segments
            for label in group
        ]
        return PartitionSelection(self.layout, self.columns, labels)

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected partitions. The predicate uses only partition columns, so the rest are pruned."""
        if not self.columns:
            return df
        # ``isin`` would make several JVM calls per label. Hex-encoded labels need no SQL escaping.
        in_list = "', '".join(label.encode().hex().upper() for label in self.labels)
        return (
            df.withColumn("_label", F.hex(_label(self.columns)))
            .filter(f"_label IN ('{in_list}')")
            .drop("_label")
        )
