"""The nearest donors of each target within series that fit into one task."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Functions that run in Python workers travel by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values that each calendar part of a distance has room for in a packed point: month, day, hour, minute, second.
ROOM = (13, 32, 24, 60, 60)

# Rows of a series that one task compares with each other; a distance and a row's place fit into 32 bits.
SERIES_ROWS = 16_384

# Distances that are held at once.
HELD = 1 << 21


def packed_point(parts: Sequence[str]) -> Column:
    """The columns of calendar parts as one number."""
    point = F.col(parts[0])
    for part, room in zip(parts[1:], ROOM[1:], strict=True):
        point = point * room + F.col(part)
    return point.cast("int")


def _unpacked(points: np.ndarray) -> np.ndarray:
    parts = np.empty((len(ROOM), len(points)), np.int32)
    for i in range(len(ROOM) - 1, -1, -1):
        points, parts[i] = np.divmod(points, ROOM[i])
    return parts


def _nearest(targets: np.ndarray, donors: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` nearest donors of each target point, nearest first; ties go to the earlier place."""
    t, d = _unpacked(targets), _unpacked(donors)
    found = []
    step = max(1, HELD // len(donors))
    for at in range(0, len(targets), step):
        order = np.zeros((len(targets[at:at + step]), len(donors)), np.int32)
        for x, y in zip(t[:, at:at + step], d, strict=True):
            order += (x[:, None] - y) ** 2
        order = order * SERIES_ROWS + np.arange(len(donors), dtype=np.int32)
        if k < len(donors):
            order = np.partition(order, k - 1, axis=1)[:, :k]
        found.append(np.sort(order, axis=1) % SERIES_ROWS)
    return np.concatenate(found)


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` dealt by ``keys`` to all partitions of a shuffle.

    Adaptive execution judges by size and would put rows that are small, but
    take long to compare, into a few tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def whole_series(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[list[pa.Table]]:
    """The series of a partition that is sorted by ``keys``, a few at a time."""
    left = None  # rows of the series that may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if left is None else pa.concat_tables([left, table]).combine_chunks()
        new = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            new |= pa.compute.not_equal(table[key][1:], table[key][:-1]).to_numpy()
        starts = np.r_[0, np.flatnonzero(new) + 1]
        yield [table.slice(a, b - a) for a, b in zip(starts[:-1], starts[1:], strict=True)]
        left = table.slice(starts[-1])
    if left is not None:
        yield [left]


def nearest_in_series(rows: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """``(target_seq, near)``: the values of each target's ``k`` nearest donors, nearest first.

    ``rows`` has ``keys``, ``seq``, ``point``, ``value`` and ``wanted``, true
    for targets; a series has at most ``SERIES_ROWS`` rows.  A partition holds
    whole series one after another, and a task holds one of them at a time.
    """
    keys = list(keys)

    def compared(series: pa.Table) -> pa.RecordBatch | None:
        wanted = series["wanted"].to_numpy()
        if not wanted.any() or wanted.all():
            return None
        point, value = series["point"].to_numpy(), series["value"].to_numpy()
        near = _nearest(point[wanted], point[~wanted], k)
        offsets = np.arange(len(near) + 1, dtype=np.int32) * near.shape[1]
        return pa.RecordBatch.from_arrays([pa.array(series["seq"].to_numpy()[wanted]),
                                           pa.ListArray.from_arrays(pa.array(offsets), pa.array(value[~wanted][near].ravel()))],
                                          ["target_seq", "near"])

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series in whole_series(batches, keys):
            if found := [f for f in map(compared, series) if f is not None]:
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    placed = rows.select(*keys, "seq", "point", F.col("value").cast("double").alias("value"), "wanted")
    return spread(placed, keys).sortWithinPartitions(*keys, "seq").mapInArrow(walked, "target_seq long, near array<double>")
