"""Joins of moments with the intervals that hold them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodweave.functions.calendar import epoch_micros

#: Length of the stretches of time that moments and intervals meet in; best a little shorter than most intervals.
STRETCH_MICROS = 3_600_000_000


def join_within(intervals: DataFrame, points: DataFrame, keys: Sequence[str], start: str, end: str, at: str,
                stretch_micros: int = STRETCH_MICROS) -> DataFrame:
    """Each row of ``intervals`` with each of ``points`` of equal ``keys`` that has ``start`` <= ``at`` < ``end``.

    A comparison of times alone would pair all rows of a subject.  So time is
    cut into stretches: an interval goes to each one that it touches, a moment
    to its own, and the stretch belongs to the join key.  That also spreads a
    subject with very many rows.  An interval without moments stays, with null
    for the columns of ``points``, once for each stretch.  Both tables must
    not share other column names.
    """
    first, last = (F.floor(t / stretch_micros) for t in (epoch_micros(start), epoch_micros(end) - 1))
    # An interval that ends before it starts holds nothing, but stays.
    touched = intervals.withColumn("_stretch", F.explode(F.sequence(first, F.greatest(first, last))))
    placed = points.withColumn("_stretch", F.floor(epoch_micros(at) / stretch_micros))
    a, b = touched.alias("a"), placed.alias("b")
    same = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in (*keys, "_stretch")]
    inside = (F.col(f"b.{at}") >= F.col(f"a.{start}")) & (F.col(f"b.{at}") < F.col(f"a.{end}"))
    for condition in same:
        inside = inside & condition
    return a.join(b, inside, "left").select(*[f"a.{c}" for c in intervals.columns], *[f"b.{c}" for c in points.columns if c not in keys])
