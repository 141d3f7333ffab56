"""Running totals along an order, without any task that holds a whole group.

A window over a group, or over a whole table, puts all its rows into one task.
Here Spark deals the rows to ranges of the order, whose bounds it samples, so
that a large group spreads over many of them.  Each range gets its total, the
few totals are added up along the order, and rows are summed within their
range only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodweave.session import checkpoint_root

# Rows up to which a table of keys is sent to all tasks, some 30 MB.
FEW_ROWS = 300_000


def few_rows(df: DataFrame, most: int = FEW_ROWS) -> DataFrame:
    """``df`` marked for a broadcast if it has at most ``most`` rows, so that a join leaves the larger table in place."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


# The record number within a partition: the lower 33 bits of ``monotonically_increasing_id``.
PLACE_BITS = (1 << 33) - 1


def _positions(x: DataFrame, order: Sequence[str]) -> DataFrame:
    """``x`` with ``_start``, ``_upto`` and ``_total`` of its rows along ``order``.

    A row's place follows from the sorted range that it is in, so the rows
    stay there, in ranges of equal size, for the work that comes next.
    """
    x = x.repartitionByRange(*order).sortWithinPartitions(*order)
    x = x.select("*", F.spark_partition_id().alias("_part"), (F.monotonically_increasing_id().bitwiseAND(F.lit(PLACE_BITS)) + 1).alias("_upto")).checkpoint()
    along = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = x.groupBy("_part").agg(F.count("*").alias("_sum")).select(
        "_part", (F.sum("_sum").over(along) - F.col("_sum")).alias("_start"), F.sum("_sum").over(Window.partitionBy()).alias("_total"))
    return x.join(F.broadcast(sums), "_part")


def running_totals(df: DataFrame, order: Sequence[str], keys: Sequence[str] = (), amount: str | None = None,
                   before: str = "before", total: str | None = None) -> DataFrame:
    """``df`` with the column ``before``: the sum of ``amount`` over earlier rows of equal ``keys``.

    Without ``amount`` rows count as one, which gives 0-based positions.
    ``total`` names a column for the sum over all rows of the keys.  Rows that
    are equal in ``order`` come in any order.  The ranges are checkpointed, so
    that a lost task cannot deal the rows anew.
    """
    checkpoint_root(df.sparkSession)
    names, amount_of = df.columns, F.lit(1).cast("long") if amount is None else F.col(amount)
    more = [] if total is None else [F.col("_total").alias(total)]
    x = df.withColumn("_row", F.monotonically_increasing_id())
    if not keys and amount is None:
        return _positions(x, [*order, "_row"]).select(*[F.col(f"`{c}`") for c in names if c not in (before, total)],
                                                      (F.col("_start") + F.col("_upto") - 1).alias(before), *more)
    x = x.repartitionByRange(*keys, *order, "_row").withColumn("_part", F.spark_partition_id()).checkpoint()
    along = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = x.groupBy(*keys, "_part").agg(F.sum(amount_of).alias("_sum")).select(
        *keys, "_part", (F.sum("_sum").over(along) - F.col("_sum")).alias("_start"), F.sum("_sum").over(Window.partitionBy(*keys)).alias("_total"))
    within = Window.partitionBy(*keys, "_part").orderBy(*order, "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    a = x.withColumn("_upto", F.sum(amount_of).over(within)).alias("a")
    same = F.col("a._part") == F.col("b._part")
    for k in keys:
        same = same & F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
    return a.join(sums.alias("b"), same).select(*[F.col(f"a.`{c}`") for c in names if c not in (before, total)],
                                                (F.col("_start") + F.col("_upto") - amount_of).alias(before), *more)
