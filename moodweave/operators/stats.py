"""Distributions, box statistics, hexagonal bins, correlations and line fits.

Chart-drawing is out of scope; these operators return the tables behind the
charts.  Per-variable work is a ``groupBy`` over values (partial aggregation
splits hot variables), and grids of bins or curve points are generated with
``explode(sequence(...))`` on small aggregated tables rather than joins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodweave.functions.classes import APP_TOKEN, category_name
from moodweave.operators.comoments import comoments
from moodweave.operators.profile import MAX_CATEGORICAL_LEVELS
from moodweave.operators.quantiles import QUARTILES, grouped_quantiles, value_counts_of

# Bin counts: continuous variables get 20, the target rating gets 10.
CONTINUOUS_BINS = 20
TARGET_BINS = 10

# Curve points of a density estimate.
KDE_POINTS = 200

# Beyond this many bandwidths exp(-z * z / 2) is exactly 0 in double precision.
KERNEL_REACH = 39

# Whisker reach in IQRs for box statistics.
WHISKER_IQR = 1.5

# Hexagonal grid: columns across x; rows are floor(columns / sqrt(3)).
HEX_COLUMNS = 15


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def moments(df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """n, distinct, min, max, mean and sample std per group of non-null values."""
    return (df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"), F.count_distinct(value).alias("distinct"),
        F.min(value).alias("min"), F.max(value).alias("max"), F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std")))


def bin_plan(stats: DataFrame, target: str | None = "mood",
             max_levels: int = MAX_CATEGORICAL_LEVELS) -> DataFrame:
    """Bin count per variable: 20 if continuous, 10 for ``target``; others are dropped."""
    bins = F.when(F.col("variable") == F.lit(target), TARGET_BINS) if target else None
    cont = F.when(F.col("distinct") > max_levels, CONTINUOUS_BINS)
    b = bins.otherwise(cont) if bins is not None else cont
    return stats.withColumn("bins", b.cast("int")).where(F.col("bins").isNotNull())


def _edges(plan: DataFrame) -> DataFrame:
    """Adds the histogram range ``lo``/``hi`` (a constant spans value +- 0.5)."""
    const = F.col("min") == F.col("max")
    return (plan.withColumn("lo", F.when(const, F.col("min") - 0.5).otherwise(F.col("min")))
            .withColumn("hi", F.when(const, F.col("max") + 0.5).otherwise(F.col("max"))))


def histogram_from_plan(values: DataFrame, plan: DataFrame, value: str = "value") -> DataFrame:
    """Equal-width counts per variable for the variables and bin counts in ``plan``.

    Bins are ``[low, high)``, the last also closed; empty bins are kept.
    ``values`` has the count ``cnt`` of each value, ``plan`` one row per variable.
    """
    edges = _edges(plan).select("variable", "bins", "lo", "hi")
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    idx = F.least(F.floor((F.col(value) - F.col("lo")) * F.col("bins")
                          / (F.col("hi") - F.col("lo"))) + 1, F.col("bins")).cast("int")
    counts = (values.join(F.broadcast(edges), "variable")
              .groupBy("variable", idx.alias("bin")).agg(F.sum("cnt").alias("count")))
    grid = edges.select("variable", "lo", "hi", "bins",
                        F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    grid = grid.select("variable", "bin",
                       (F.col("lo") + (F.col("bin") - 1) * width).alias("low"),
                       (F.col("lo") + F.col("bin") * width).alias("high"))
    return (grid.join(counts, ["variable", "bin"], "left")
            .select("variable", F.col("bin").cast("int").alias("bin"), "low", "high",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def histogram(df: DataFrame, target: str | None = "mood", values: DataFrame | None = None) -> DataFrame:
    """20 bins per continuous variable and 10 for ``target``.

    ``values`` are the counted values of ``df`` (:func:`value_counts_of`) where they are stored already.
    """
    if values is None:
        values = value_counts_of(df, ["variable"], "value")
    extent = values.groupBy("variable").agg(F.count(F.lit(1)).alias("distinct"), F.min("value").alias("min"), F.max("value").alias("max"))
    return histogram_from_plan(values, bin_plan(extent, target))


def skewness(df: DataFrame, keys: Sequence[str] = ("variable",), value: str = "value") -> DataFrame:
    """Bias-corrected sample skewness G1; null for n < 3, 0 for a constant."""
    n = F.count(value)
    g1 = F.skewness(value)
    adj = F.sqrt(n * (n - 1)) / (n - 2)
    sk = (F.when(n < 3, F.lit(None)).when(F.stddev_pop(value) == 0, F.lit(0.0))
          .otherwise(g1 * adj))
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(n.alias("n"), sk.cast("double").alias("skewness")))


def value_counts(df: DataFrame, max_levels: int = MAX_CATEGORICAL_LEVELS, values: DataFrame | None = None) -> DataFrame:
    """Count of each non-null value, for variables with at most ``max_levels`` values.

    ``values`` are the counted values of ``df`` where they are stored already.
    """
    counts = value_counts_of(df, ["variable"], "value") if values is None else values
    levels = counts.groupBy("variable").agg(F.count(F.lit(1)).alias("levels"))
    few = levels.where(F.col("levels") <= max_levels).select("variable")
    return (counts.join(few, "variable", "left_semi")
            .select("variable", "value", F.col("cnt").alias("count")))


def distribution_profile(df: DataFrame, max_levels: int = MAX_CATEGORICAL_LEVELS) -> DataFrame:
    """Per variable: 20 bins with skewness when continuous, else value counts."""
    stats = moments(df, ["variable"])
    plan = bin_plan(stats, target=None, max_levels=max_levels)
    hist = histogram_from_plan(value_counts_of(df, ["variable"], "value"), plan)
    sk = skewness(df).select("variable", "skewness")
    bins = hist.join(sk, "variable", "left").select(
        "variable", F.lit("bin").alias("kind"), "bin", "low", "high",
        F.lit(None).cast("double").alias("value"), "count", "skewness")
    vals = value_counts(df, max_levels).select(
        "variable", F.lit("value").alias("kind"), F.lit(None).cast("int").alias("bin"),
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"),
        "value", "count", F.lit(None).cast("double").alias("skewness"))
    return bins.unionByName(vals)


def kde_curve(df: DataFrame, target: str | None = "mood", points: int = KDE_POINTS) -> DataFrame:
    """Gaussian density with Scott's bandwidth at ``points`` points over [min, max].

    ``density(x) = sum_v exp(-((x - v) / h)^2 / 2) / (n h sqrt(2 pi))`` and
    ``scaled = density * n * (max - min) / bins``.  Values are first counted
    per distinct value, then each count row feeds the curve points at which
    its kernel is not 0; partial aggregation keeps the shuffle at one row per
    task and curve point.
    """
    plan = bin_plan(moments(df, ["variable"]), target)
    plan = plan.where((F.col("n") >= 2) & (F.col("std") > 0)).select(
        "variable", "n", "min", "max", "bins",
        (F.col("std") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"))
    counts = value_counts_of(df, ["variable"], "value").join(F.broadcast(plan), "variable")
    step = (F.col("max") - F.col("min")) / (points - 1)
    left, reach = F.col("value") - F.col("min"), KERNEL_REACH * F.col("h")
    near = counts.withColumns({
        "_from": F.greatest(F.lit(0), F.ceil((left - reach) / step)).cast("int"),
        "_to": F.least(F.lit(points - 1), F.floor((left + reach) / step)).cast("int")}).where("_from <= _to")
    pts = near.select("variable", "value", "cnt", "h", "min", "max", F.explode(F.sequence("_from", "_to")).alias("point"))
    x = F.col("min") + F.col("point") * step
    z = (x - F.col("value")) / F.col("h")
    sums = pts.groupBy("variable", "point").agg(F.sum(F.col("cnt") * F.exp(-z * z / 2)).alias("_k"))
    curve = plan.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).join(sums, ["variable", "point"], "left")
    norm = F.col("n") * F.col("h") * math.sqrt(2 * math.pi)
    density = F.coalesce("_k", F.lit(0.0)) / norm
    return curve.withColumn("x", x).select(
        "variable", F.col("point").cast("int").alias("point"), "x", density.alias("density"),
        (density * F.col("n") * (F.col("max") - F.col("min")) / F.col("bins")).alias("scaled"))


def box_stats(df: DataFrame, keys: Sequence[str], value: str = "value",
              reach: float = WHISKER_IQR) -> DataFrame:
    """Quartiles, whiskers and outlier counts per group.

    Whiskers are the furthest observed values within ``reach`` IQRs of the
    box; values beyond them are counted as outliers.  Works on the value-count
    table, so memory per group follows its distinct values.
    """
    qs = grouped_quantiles(df, keys, value, QUARTILES)
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select(*keys, "n", "q1", "median", "q3",
                       (F.col("q1") - reach * iqr).alias("_lf"),
                       (F.col("q3") + reach * iqr).alias("_hf"))
    counts = value_counts_of(df, keys, value)
    v = F.col(value)
    out = counts.join(fences, list(keys)).groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("_lf"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hf"), v)).alias("whisker_high"),
        F.sum(F.when((v < F.col("_lf")) | (v > F.col("_hf")), F.col("cnt")).otherwise(0))
        .alias("outliers"))
    return out.select(*keys, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                      "whisker_low", "whisker_high", F.col("outliers").cast("long"))


def pair_variables(df: DataFrame, x: str, y: str, x_name: str | None = None,
                   y_name: str | None = None) -> DataFrame:
    """Inner join of two variables' rows on exact ``(id, time)``.

    Null values stay; a key repeated on either side yields every combination.
    """
    x_name, y_name = x_name or x, y_name or y
    a = df.where(F.col("variable") == x).select(
        "id", "time", F.col("seq").alias(f"{x_name}_seq"), F.col("value").alias(x_name))
    b = df.where(F.col("variable") == y).select(
        "id", "time", F.col("seq").alias(f"{y_name}_seq"), F.col("value").alias(y_name))
    return a.join(b, ["id", "time"], "inner")


def hexbin(pairs: DataFrame, x: str, y: str, gridsize: int = HEX_COLUMNS) -> DataFrame:
    """Counts per non-empty hexagonal cell, on a grid over the data's extent.

    ``gridsize`` columns across x and ``floor(gridsize / sqrt(3))`` rows; x is
    padded by 1e-9 of its range.  Each point goes to the nearer of its two
    candidate centres under ``du^2 + 3 dw^2``, the second on a tie.  The
    extent is one aggregated row, fetched once and used as literals.
    """
    rows = int(gridsize / math.sqrt(3))
    pts = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).alias("_x"), F.col(y).alias("_y"))
    ext = pts.agg(F.min("_x").alias("x0"), F.max("_x").alias("x1"),
                  F.min("_y").alias("ymin"), F.max("_y").alias("ymax")).first()
    if ext is None or ext["x0"] is None or ext["x1"] == ext["x0"] or ext["ymax"] == ext["ymin"]:
        return pairs.sparkSession.createDataFrame([], "cx double, cy double, count bigint")
    pad = (ext["x1"] - ext["x0"]) * 1e-9
    xmin, xmax = ext["x0"] - pad, ext["x1"] + pad
    ymin, ymax = ext["ymin"], ext["ymax"]
    sx, sy = (xmax - xmin) / gridsize, (ymax - ymin) / rows
    j = pts.select(((F.col("_x") - F.lit(xmin)) / F.lit(sx)).alias("u"),
                   ((F.col("_y") - F.lit(ymin)) / F.lit(sy)).alias("w"))
    au, aw = F.bround("u", 0), F.bround("w", 0)
    bu, bw = F.floor("u") + 0.5, F.floor("w") + 0.5
    da = (F.col("u") - au) ** 2 + 3 * (F.col("w") - aw) ** 2
    db = (F.col("u") - bu) ** 2 + 3 * (F.col("w") - bw) ** 2
    cu = F.when(da < db, au).otherwise(bu)
    cw = F.when(da < db, aw).otherwise(bw)
    cells = j.select((F.lit(xmin) + cu * F.lit(sx)).alias("cx"),
                     (F.lit(ymin) + cw * F.lit(sy)).alias("cy"))
    return cells.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("count"))


def pearson(a: Column | str, b: Column | str) -> Column:
    """Pairwise-complete Pearson r; null with < 2 pairs or zero variance (never raises)."""
    a, b = _c(a), _c(b)
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))


def correlation_matrix(wide: DataFrame, cols: Sequence[str], with_pairs: bool = False) -> DataFrame:
    """Long ``(a, b[, pairs], corr)`` for every pair a < b (byte order) of ``cols``.

    One pass over the wide table sums up every pair; rows where either side
    is null are left out of that pair only.
    """
    cols = sorted(cols)
    if len(cols) < 2:
        return wide.sparkSession.createDataFrame([], "a string, b string, " + ("pairs bigint, " if with_pairs else "") + "corr double")
    pairs = [(i, j, a, cols[j]) for i, a in enumerate(cols) for j in range(i + 1, len(cols))]
    every = wide.sparkSession.createDataFrame(pairs, "i int, j int, a string, b string")
    sums = comoments(wide.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)]))
    corr = F.try_divide(F.col("xy"), F.sqrt(F.col("xx") * F.col("yy")))
    found = every.join(sums, ["i", "j"], "left")
    if not with_pairs:
        return found.select("a", "b", corr.alias("corr"))
    return found.select("a", "b", F.coalesce("n", F.lit(0)).cast("long").alias("pairs"), F.when(F.col("n") >= 2, corr).alias("corr"))


def aligned_correlation(df: DataFrame, keys: Sequence[str] = ("id", "time")) -> DataFrame:
    """``(a, b, pairs, corr)`` of every two variables of ``df``, aligned on ``keys``.

    A variable counts with the mean of its non-null values at a key.  Only
    variables that meet at a key are multiplied, so work follows the readings
    and the plan stays the same for any number of variables.  Variables that
    never meet get a row with 0 pairs and a null ``corr``.  Most keys have a
    single reading; these are dropped before anything is gathered.
    """
    known = df.where(F.col("value").isNotNull()).select(*keys, "variable", "value").repartition(*keys)
    here = Window.partitionBy(*reversed(keys))
    means = (known.withColumn("_n", F.count("value").over(here)).where("_n > 1")
             .groupBy(*keys, "variable").agg(F.avg("value").alias("v")))
    met = means.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("variable", "v"))).alias("_all")).where(F.size("_all") > 1)
    met = met.select("_all", F.posexplode("_all").alias("_at", "_a"))
    met = met.select("_a", F.explode(F.slice("_all", F.col("_at") + 2, F.size("_all"))).alias("_b"))
    sums = met.groupBy(F.col("_a.variable").alias("a"), F.col("_b.variable").alias("b")).agg(
        F.count(F.lit(1)).alias("pairs"), pearson("_a.v", "_b.v").alias("corr"))
    names = df.agg(F.array_sort(F.collect_set("variable")).alias("_names"))
    every = names.select("_names", F.posexplode("_names").alias("_at", "a"))
    every = every.select("a", F.explode(F.slice("_names", F.col("_at") + 2, F.size("_names"))).alias("b"))
    return every.join(sums, ["a", "b"], "left").select(
        "a", "b", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), F.when(F.col("pairs") >= 2, F.col("corr")).alias("corr"))


def pivot_variables(df: DataFrame, variables: Sequence[str], names: Sequence[str] | None = None,
                    keys: Sequence[str] = ("id", "time")) -> DataFrame:
    """Long to wide: one row per key, the mean of each variable's non-null values.

    Repeated readings of a key average.  A single hash aggregation on the key.
    """
    names = list(names or variables)
    sub = df.where(F.col("variable").isin(list(variables)))
    aggs = [F.avg(F.when(F.col("variable") == v, F.col("value"))).alias(n)
            for v, n in zip(variables, names)]
    return sub.groupBy(*keys).agg(*aggs)


def daily_means(df: DataFrame, variable: str, name: str) -> DataFrame:
    """Mean of a variable's non-null values per date, pooled over subjects."""
    return (df.where((F.col("variable") == variable) & F.col("value").isNotNull())
            .groupBy(F.to_date("time").alias("date")).agg(F.avg("value").alias(name)))


def daily_pair(df: DataFrame, x: str, y: str = "mood") -> DataFrame:
    """Daily pooled means of ``x`` and ``y`` on the dates where both exist."""
    return daily_means(df, x, "x_mean").join(daily_means(df, y, "mood_mean"), "date", "inner")


def app_daily_sums(df: DataFrame, token: str = APP_TOKEN) -> DataFrame:
    """``(date, category, usage)``: per-day sums of each app category, 0 when all null."""
    return (df.where(F.col("variable").contains(token))
            .groupBy(F.to_date("time").alias("date"), category_name("variable").alias("category"))
            .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("usage")))


def values_of(df: DataFrame, col: str) -> list:
    """Distinct values of a column that names the columns of a wide table."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def daily_usage_wide(df: DataFrame, token: str = APP_TOKEN, target: str = "mood") -> tuple[DataFrame, list[str]]:
    """One row per date with a ``target`` row: each category's total and the target mean.

    Gaps are 0.  The category list is bounded by the declared variables.
    """
    app = app_daily_sums(df, token)
    cats = values_of(df.where(F.col("variable").contains(token))
                          .select(category_name("variable").alias("category")), "category")
    wide_app = app.groupBy("date").agg(*[
        F.sum(F.when(F.col("category") == c, F.col("usage"))).alias(c) for c in cats]) \
        if cats else app.select("date").distinct()
    days = (df.where(F.col("variable") == target).groupBy(F.to_date("time").alias("date"))
            .agg(F.coalesce(F.avg("value"), F.lit(0.0)).alias(target)))
    wide = days.join(wide_app, "date", "left").fillna(0.0, subset=cats)
    return wide, cats


def daily_usage_matrix(df: DataFrame, token: str = APP_TOKEN, target: str = "mood") -> DataFrame:
    """Long form of :func:`daily_usage_wide`: ``(date, category, usage, mood_mean)``."""
    wide, cats = daily_usage_wide(df, token, target)
    if not cats:
        return wide.sparkSession.createDataFrame(
            [], "date date, category string, usage double, mood_mean double")
    cells = F.array(*[F.struct(F.lit(c).alias("category"), F.col(f"`{c}`").alias("usage"))
                      for c in cats])
    return wide.select("date", F.col(target).alias("mood_mean"), F.explode(cells).alias("c")) \
        .select("date", "c.category", "c.usage", "mood_mean")


def linear_fit(pairs: DataFrame, x: str = "x_mean", y: str = "mood_mean",
               keys: Sequence[str] = ()) -> DataFrame:
    """Least-squares ``y = intercept + slope * x``; null for < 2 points or constant x."""
    sxx, sxy = F.regr_sxx(y, x), F.regr_sxy(y, x)
    slope = F.try_divide(sxy, sxx)
    n = F.regr_count(y, x)
    g = pairs.groupBy(*keys) if keys else pairs.groupBy()
    out = g.agg(n.alias("days"), slope.alias("_s"), F.regr_avgx(y, x).alias("_mx"),
                F.regr_avgy(y, x).alias("_my"), sxx.alias("_sxx"))
    ok = (F.col("days") >= 2) & (F.col("_sxx") > 0)
    return out.select(*keys, F.col("days").cast("long").alias("days"),
                      F.when(ok, F.col("_s")).alias("slope"),
                      F.when(ok, F.col("_my") - F.col("_s") * F.col("_mx")).alias("intercept"))


def _poisson_one(u: Column, kmax: int = 12) -> Column:
    """Inverse CDF of Poisson(1) at uniform ``u``."""
    cdf, term, expr = 0.0, math.exp(-1.0), None
    for k in range(kmax):
        cdf += term
        term /= (k + 1)
        cond = u < cdf
        expr = F.when(cond, k) if expr is None else expr.when(cond, k)
    return expr.otherwise(kmax)


def linear_fit_band(pairs: DataFrame, keys: Sequence[str], x: str = "x_mean", y: str = "mood_mean",
                    replicates: int = 1000, grid: int = 100, ci: float = 95.0,
                    seed: int = 42) -> DataFrame:
    """Bootstrap confidence band of the fitted line at ``grid`` x positions.

    A seeded Poisson bootstrap: each point gets weight Poisson(1) in each
    replicate, drawn from a hash of (seed, replicate, point), so results do
    not depend on partitioning.  Each replicate fits a weighted line; the band
    is the (100 - ci) / 2 and (100 + ci) / 2 percentiles of the fitted values.
    The input has one row per day, so replicates x days stays small.
    """
    reps = pairs.select(*keys, x, y, F.explode(F.sequence(F.lit(0), F.lit(replicates - 1)))
                        .alias("rep"))
    h = F.xxhash64(F.lit(seed), F.col("rep"), *[F.col(k) for k in keys], F.col(x), F.col(y))
    u = (F.abs(h % F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    reps = reps.withColumn("w", _poisson_one(u).cast("double")).where(F.col("w") > 0)
    sw = F.sum("w")
    fit = reps.groupBy(*keys, "rep").agg(
        sw.alias("sw"), F.sum(F.col("w") * F.col(x)).alias("swx"),
        F.sum(F.col("w") * F.col(y)).alias("swy"),
        F.sum(F.col("w") * F.col(x) * F.col(x)).alias("swxx"),
        F.sum(F.col("w") * F.col(x) * F.col(y)).alias("swxy"))
    mx, my = F.col("swx") / F.col("sw"), F.col("swy") / F.col("sw")
    vxx = F.col("swxx") / F.col("sw") - mx * mx
    vxy = F.col("swxy") / F.col("sw") - mx * my
    fit = fit.select(*keys, "rep", F.try_divide(vxy, F.when(vxx > 1e-12, vxx)).alias("b"),
                     mx.alias("mx"), my.alias("my"))
    rng = pairs.groupBy(*keys).agg(F.min(x).alias("x0"), F.max(x).alias("x1"))
    gpts = rng.select(*keys, "x0", "x1",
                      F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"))
    gpts = gpts.select(*keys, "point",
                       (F.col("x0") + (F.col("x1") - F.col("x0")) * F.col("point") / (grid - 1))
                       .alias("x"))
    yhat = fit.join(gpts, list(keys)).select(
        *keys, "point", "x", (F.col("my") + F.col("b") * (F.col("x") - F.col("mx"))).alias("yhat"))
    lo, hi = (100 - ci) / 200.0, (100 + ci) / 200.0
    band = yhat.where(F.col("yhat").isNotNull()).groupBy(*keys, "point").agg(
        F.first("x").alias("x"), F.percentile("yhat", lo).alias("lower"),
        F.percentile("yhat", hi).alias("upper"))
    line = linear_fit(pairs, x, y, keys)
    return (band.join(line, list(keys)).select(
        *keys, F.col("point").cast("int").alias("point"), "x",
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("fit"), "lower", "upper"))
