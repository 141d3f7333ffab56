"""Exact and approximate grouped quantiles.

Exact quantiles interpolate linearly at position ``p * (n - 1)`` of the sorted
values, as ``numpy.percentile``, pandas and DuckDB's ``quantile_cont`` do.

Spark's ``percentile`` aggregate keeps every value of a group in one hash map
that cannot spill.  Here values are first counted per ``(group, value)`` (a
shuffle spread over values, with map-side combining, so a hot group is split
across tasks); then running totals of the counts locate the order statistics.
These go through ranges of values, so that no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodweave.operators.ordering import running_totals


def value_counts_of(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``(keys..., value, cnt)`` over non-null values."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt")))


def ranked_value_counts(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Adds ``pos_start``/``pos_end`` (0-based, end exclusive) and the group size ``n``."""
    ranked = running_totals(counts, [value], keys, "cnt", before="pos_start", total="n")
    return ranked.withColumn("pos_end", F.col("pos_start") + F.col("cnt"))


def _value_at(value: str, pos: Column) -> Column:
    hit = (F.col("pos_start") <= pos) & (pos < F.col("pos_end"))
    return F.min(F.when(hit, F.col(value)))


def quantile_aggs(value: str, probs: dict[str, float]) -> list[Column]:
    """Aggregates over a ranked value-count table giving each named quantile."""
    out = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        out.append(_value_at(value, lo).alias(f"_{name}_lo"))
        out.append(_value_at(value, hi).alias(f"_{name}_hi"))
        out.append(F.max(pos - lo).alias(f"_{name}_frac"))
    return out


def finish_quantiles(df: DataFrame, probs: dict[str, float]) -> DataFrame:
    """Interpolate ``lo + (hi - lo) * frac`` and drop the helper columns."""
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        df = df.withColumn(name, F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac))
        df = df.drop(f"_{name}_lo", f"_{name}_hi", f"_{name}_frac")
    return df


def grouped_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                      probs: dict[str, float], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per group with non-null values: keys, ``n`` and one column per quantile.

    ``extra_aggs`` are evaluated over the ranked value-count table (columns
    ``value``, ``cnt``, ``n``), for statistics such as the distinct count.
    """
    ranked = ranked_value_counts(value_counts_of(df, keys, value), keys, value)
    out = ranked.groupBy(*keys).agg(F.max("n").alias("n"), *quantile_aggs(value, probs),
                                    *extra_aggs)
    return finish_quantiles(out, probs)


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probs: dict[str, float], rank_error: float = 0.01) -> DataFrame:
    """Quantiles within a relative rank error, from a mergeable sketch.

    ``percentile_approx`` with accuracy ``a`` guarantees a rank error of at most
    ``1 / a``; every returned value is one of the data's values.  The sketch
    has a fixed size per group, so a hot group costs no more than any other.
    """
    accuracy = max(1, int(round(1.0 / rank_error)) * 2)
    names = list(probs)
    q = F.percentile_approx(F.col(value), [float(probs[k]) for k in names], accuracy)
    out = (df.where(F.col(value).isNotNull()).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
