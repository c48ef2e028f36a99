"""Pack each coin's hourly returns into a single row, and convert packed rows to a matrix within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct, unix_micros


def pack_returns(returns: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key with the parallel arrays ``times`` (epoch microseconds, ascending) and ``returns``.

    A row takes 16 bytes per hour, about 140 KB per year, regardless of the coin's tick count.
    """
    points = sort_array(collect_list(struct(unix_micros("ts").alias("time"), "ret")))
    return returns.groupBy(*keys).agg(
        points["time"].alias("times"), points["ret"].alias("returns")
    )


class SeriesBlock:
    """Packed rows in sparse coordinate (COO) format: ``values[i]`` belongs to row ``rows[i]`` at ``times[i]``."""

    def __init__(self, packed: pa.Table | pa.RecordBatch) -> None:
        self.size = packed.num_rows
        self.rows = np.repeat(
            np.arange(self.size),
            np.asarray(pc.list_value_length(packed["times"]), dtype=np.int64),
        )
        self.times = np.asarray(pc.list_flatten(packed["times"]))
        self.values = np.asarray(pc.list_flatten(packed["returns"]))

    def matrix(self, hours: np.ndarray, fill_value: float) -> np.ndarray:
        """Return a dense rows-by-``hours`` matrix, with ``fill_value`` for missing entries.

        ``hours`` must be sorted and include every timestamp in the block between its first and last element.
        """
        in_range = (self.times >= hours[0]) & (self.times <= hours[-1])
        dense = np.full((self.size, len(hours)), fill_value)
        dense[self.rows[in_range], np.searchsorted(hours, self.times[in_range])] = (
            self.values[in_range]
        )
        return dense
