"""Dataset and variable profiles over valid observations.

Inputs are observation frames ``(seq, id, time, variable, value)`` unless a
function says otherwise.  Per-variable statistics are one ``groupBy`` with
partial aggregation, so a variable holding most rows costs no more than a
scan; exact medians and modes come from the value-count table of
:mod:`moodweave.operators.quantiles`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodweave.functions import calendar as cal
from moodweave.functions.classes import APP_TOKEN, category_name
from moodweave.operators.quantiles import (
    QUARTILES, finish_quantiles, quantile_aggs, ranked_value_counts, value_counts_of,
)

# More distinct values than this makes a variable continuous in reports.
MAX_CATEGORICAL_LEVELS = 10

# A variable is discrete for cleaning when distinct / n is below this share
# or it has fewer than DISCRETE_MIN_DISTINCT distinct values.
DISCRETE_SHARE = 0.05
DISCRETE_MIN_DISTINCT = 10


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type name, rows, non-null and null counts.

    NaN in a floating column counts as null.  One pass over the table.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        aggs.append(F.count(c).alias(f"_nn{i}"))
    totals = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"_nn{i}").alias("non_null"))
            for i, f in enumerate(fields)]
    return (totals.select("_rows", F.explode(F.array(*rows)).alias("c"))
            .select("c.column_name", F.col("c.position").cast("int").alias("position"),
                    "c.data_type", F.col("_rows").alias("rows"), "c.non_null",
                    (F.col("_rows") - F.col("c.non_null")).alias("nulls")))


def _long_form(df: DataFrame, cols: Sequence[str], name: str = "column_name") -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast("double").alias("value"))
        for c in cols])).alias("_kv")).select(f"_kv.{name}", "_kv.value")


def numeric_columns(df: DataFrame) -> list[str]:
    """The names of all columns with a numeric type, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column."""
    if cols is None:
        cols = numeric_columns(df)
    long = _long_form(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    probs = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    ranked = ranked_value_counts(value_counts_of(long, ["column_name"], "value"),
                                 ["column_name"], "value")
    qs = finish_quantiles(ranked.groupBy("column_name").agg(*quantile_aggs("value", probs)), probs)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                            "column_name string, _pos int")
    return (F.broadcast(names).join(moments, "column_name", "left").join(qs, "column_name", "left")
            .orderBy("_pos")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    "mean", "std", "min", "q25", "q50", "q75", "max"))


def cardinality(df: DataFrame, cols: Sequence[str] = ("seq", "id", "time", "variable", "value"),
                approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per column, exact or by HyperLogLog++.

    The exact form lets Spark expand the rows once per column and count
    distinct ``(column, value)`` keys in a shuffle spread over values; the
    approximate one keeps a fixed-size sketch per column and needs no shuffle
    of the data at all.
    """
    if approximate:
        aggs = [F.approx_count_distinct(F.col(c), rsd).alias(c) for c in cols]
        label = "approx_distinct"
    else:
        aggs = [F.count_distinct(F.col(c)).alias(c) for c in cols]
        label = "distinct"
    totals = df.agg(*aggs)
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias(label))
        for c in cols])).alias("_c")).select("_c.column_name", f"_c.{label}")


def time_span(df: DataFrame, time: str = "time") -> DataFrame:
    """First and last time, and whole days elapsed (not midnights crossed)."""
    return df.agg(F.min(time).alias("first_time"), F.max(time).alias("last_time")).select(
        "first_time", "last_time",
        F.floor((cal.epoch_micros("last_time") - cal.epoch_micros("first_time")) / cal.MICROS_PER_DAY).cast("long")
        .alias("elapsed_days"))


def dataset_summary(df: DataFrame) -> DataFrame:
    """The nine dataset-level metrics in one global aggregate."""
    out = df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("id").alias("unique_subjects"),
        F.min("time").alias("time_start"), F.max("time").alias("time_end"),
        F.count_distinct("variable").alias("total_variables"),
        F.count_if(F.col("value").isNull()).alias("missing_values"),
        F.count_distinct(F.to_date("time")).alias("recording_days"),
    )
    return out.select(
        "total_records", "unique_subjects", "time_start", "time_end", "total_variables",
        "missing_values",
        F.try_divide(F.col("missing_values") * 100.0, F.col("total_records")).alias("missing_pct"),
        "recording_days",
        F.try_divide(F.col("total_records").cast("double"), F.col("recording_days"))
        .alias("avg_records_per_day"))


def variable_counts(df: DataFrame) -> DataFrame:
    """Rows per variable, null values included."""
    return df.groupBy("variable").agg(F.count(F.lit(1)).alias("rows"))


def variable_null_counts(df: DataFrame) -> DataFrame:
    """Rows and null values per variable."""
    return df.groupBy("variable").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_if(F.col("value").isNull()).alias("null_values"))


def variable_ranges(df: DataFrame) -> DataFrame:
    """Min, max and mean of each variable's non-null values."""
    return df.groupBy("variable").agg(F.min("value").alias("min"), F.max("value").alias("max"),
                                      F.avg("value").alias("mean"))


def missing_by_subject(df: DataFrame) -> DataFrame:
    """Null values per subject; subjects without any are absent."""
    return (df.where(F.col("value").isNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("missing_values")))


def variable_stats(df: DataFrame, max_levels: int = MAX_CATEGORICAL_LEVELS, values: DataFrame | None = None) -> DataFrame:
    """Continuous or categorical per variable, with the matching typed statistics.

    Continuous (more than ``max_levels`` distinct values): min, max, mean,
    exact median and sample std.  Categorical: the mode, smallest on ties.
    ``values`` are the counted values of ``df`` where they are stored already.
    """
    if values is None:
        values = value_counts_of(df, ["variable"], "value")
    base = df.groupBy("variable").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("records"),
        F.min("value").alias("_min"), F.max("value").alias("_max"),
        F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_std"))
    ranked = ranked_value_counts(values, ["variable"], "value")
    probs = {"_median": 0.5}
    levels = finish_quantiles(ranked.groupBy("variable").agg(
        *quantile_aggs("value", probs),
        F.count(F.lit(1)).alias("unique_values"),
        F.min_by("value", F.struct(-F.col("cnt"), F.col("value"))).alias("_mode")), probs)
    j = base.join(levels, "variable", "left").withColumn(
        "unique_values", F.coalesce("unique_values", F.lit(0)).cast("long"))
    cont = F.col("unique_values") > max_levels
    return j.select(
        "variable",
        F.when(cont, "Continuous").otherwise("Categorical").alias("type"),
        F.col("records").cast("long").alias("records"),
        ((F.col("rows") - F.col("records")) * 100.0 / F.col("rows")).alias("missing_pct"),
        F.when(cont, F.col("_min")).alias("min"), F.when(cont, F.col("_max")).alias("max"),
        F.when(cont, F.col("_mean")).alias("mean"),
        F.when(cont, F.col("_median")).alias("median"),
        F.when(cont, F.col("_std")).alias("std"),
        "unique_values",
        F.when(~cont, F.col("_mode")).alias("most_frequent"),
    )


def robust_stats(df: DataFrame, share: float = DISCRETE_SHARE,
                 min_distinct: int = DISCRETE_MIN_DISTINCT) -> DataFrame:
    """Median, quartiles, IQR, range and the discreteness flag per variable.

    ``is_discrete``: distinct / n below ``share`` or fewer than
    ``min_distinct`` distinct values.  This picks the outlier rule in cleaning.
    """
    ranked = ranked_value_counts(value_counts_of(df, ["variable"], "value"), ["variable"], "value")
    out = finish_quantiles(ranked.groupBy("variable").agg(
        F.max("n").alias("n"), F.count(F.lit(1)).alias("distinct"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        *quantile_aggs("value", QUARTILES)), QUARTILES)
    return out.select(
        "variable", F.col("n").cast("long").alias("n"), F.col("distinct").cast("long"),
        "min", "max", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
        ((F.col("distinct") / F.col("n") < share) | (F.col("distinct") < min_distinct))
        .alias("is_discrete"))


def daily_mean(df: DataFrame, value: str = "value", name: str = "mood_mean") -> DataFrame:
    """Mean of non-null values per calendar date, pooled over subjects."""
    return (df.where(F.col(value).isNotNull()).groupBy(F.to_date("time").alias("date"))
            .agg(F.count(value).alias("readings"), F.avg(value).alias(name)))


def weekday_mean(df: DataFrame, value: str = "value", name: str = "mood_mean") -> DataFrame:
    """Mean per weekday: always seven rows, Monday first, null when empty."""
    means = (df.where(F.col(value).isNotNull())
             .groupBy(cal.day_of_week("time").alias("position")).agg(F.avg(value).alias(name)))
    days = df.sparkSession.createDataFrame(
        [(i + 1, n) for i, n in enumerate(cal.DAY_NAMES)], "position int, day_name string")
    return (F.broadcast(days).join(means, "position", "left")
            .select("position", "day_name", name).orderBy("position"))


def weekly_mean(df: DataFrame, value: str = "value", name: str = "mood_mean") -> DataFrame:
    """Mean per ISO week number; the same week number of different years is merged."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(cal.iso_week("time").alias("iso_week")).agg(F.avg(value).alias(name)))


def hourly_mean(df: DataFrame, value: str = "value", name: str = "mood_mean") -> DataFrame:
    """Mean per hour of day, as stored."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(F.hour("time").alias("hour")).agg(F.avg(value).alias(name)))


def select_family(df: DataFrame, token: str = APP_TOKEN) -> DataFrame:
    """Rows whose variable name contains ``token`` (case-sensitive)."""
    return df.where(F.col("variable").contains(token))


def family_totals(df: DataFrame, token: str = APP_TOKEN) -> DataFrame:
    """Total per category, largest first; an all-null category totals 0.

    The ranking window runs over the aggregated table, one row per category.
    """
    totals = (select_family(df, token).groupBy("variable")
              .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_usage"))
              .select(category_name("variable").alias("category"), "total_usage"))
    rank = F.row_number().over(Window.orderBy(F.desc("total_usage"), "category"))
    return totals.withColumn("rank", rank.cast("int"))


def daily_family_sums(df: DataFrame, token: str = APP_TOKEN) -> DataFrame:
    """Sum per calendar date and category, pooled over subjects; 0 when all null."""
    return (select_family(df, token)
            .groupBy(F.to_date("time").alias("date"), category_name("variable").alias("category"))
            .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("usage")))


def first_seen(df: DataFrame, col: str = "variable") -> DataFrame:
    """Distinct values of ``col`` in order of first appearance (smallest ``seq``)."""
    firsts = df.groupBy(col).agg(F.min("seq").alias("first_seq"))
    return firsts.withColumn("position", F.row_number().over(Window.orderBy("first_seq"))
                             .cast("int"))


def absent_variables(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog variables with no valid row at all (all-null variables are present)."""
    present = df.select("variable").distinct()
    return catalog.select("variable", "family").join(present, "variable", "left_anti")


def top_subjects(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` subjects with most rows (nulls included), ties by id."""
    counts = df.groupBy("id").agg(F.count(F.lit(1)).alias("readings"))
    top = counts.orderBy(F.desc("readings"), "id").limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("readings"), "id"))
                          .cast("int")).select("rank", "id", "readings")


def top_subject_series(df: DataFrame, k: int = 5) -> DataFrame:
    """Every row of the ``k`` subjects with most rows, meant in time order.

    The top-k table has exactly ``k`` rows, so broadcasting it is bounded.
    """
    top = top_subjects(df, k).select("id")
    return (df.join(F.broadcast(top), "id", "left_semi")
            .select("seq", "id", "time", "value").orderBy("time", "seq"))
