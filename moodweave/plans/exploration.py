"""Exploration queries: mood over the calendar, app use, distributions, pairs
and correlations -- the tables behind the study's charts.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.functions.classes import APP_TOKEN, column_safe_name
from moodweave.functions.calendar import DAY_NAMES, day_of_week
from moodweave.operators import profile as prof
from moodweave.operators import stats
from moodweave.plans.sql import MOOD_CTE, STUDY_MEASURED, VALID_CTE, sql_list, sql_name
from moodweave.sources.readings import load_valid, load_variable, read_catalog

# Daily means of these variables are set beside daily mean mood.
DAILY_PAIR_VARIABLES = ["activity", "screen"]

_DAYS_SQL = ", ".join(f"({i + 1}, '{d}')" for i, d in enumerate(DAY_NAMES))


def _mood(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_variable(spark, data_dir, "mood")


def measured_variables(catalog: DataFrame) -> list[str]:
    """Catalog variables without answer levels (measures, not ratings or events),
    in catalog order.  The catalog is a small dimension table."""
    rows = catalog.where(F.col("levels").isNull() & F.col("variable").isNotNull()).select("variable").collect()
    return [r[0] for r in rows]


def measured_correlation(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Correlations of all catalog variables without answer levels that have observations."""
    measured = catalog.where(F.col("levels").isNull()).select("variable")
    return stats.aligned_correlation(observations.join(measured, "variable", "left_semi"))


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean mood per calendar date, pooled over subjects."""
    return prof.daily_mean(_mood(spark, data_dir))


DAILY_MEAN_SQL = f"""
WITH {MOOD_CTE}
SELECT CAST(time AS DATE) AS date, count(value) AS readings, avg(value) AS mood_mean
FROM mood WHERE value IS NOT NULL GROUP BY 1
"""


def weekday_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean mood per weekday, Monday to Sunday."""
    return prof.weekday_mean(_mood(spark, data_dir))


WEEKDAY_MEAN_SQL = f"""
WITH {MOOD_CTE},
days AS (SELECT * FROM (VALUES {_DAYS_SQL}) t(position, day_name)),
m AS (SELECT isodow(time) AS position, avg(value) AS mood_mean FROM mood
      WHERE value IS NOT NULL GROUP BY 1)
SELECT d.position, d.day_name, m.mood_mean FROM days d LEFT JOIN m USING (position)
"""


def weekly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean mood per ISO week number, years merged."""
    return prof.weekly_mean(_mood(spark, data_dir))


WEEKLY_MEAN_SQL = f"""
WITH {MOOD_CTE}
SELECT CAST(weekofyear(time) AS INTEGER) AS iso_week, avg(value) AS mood_mean
FROM mood WHERE value IS NOT NULL GROUP BY 1
"""


def hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean mood per hour of day."""
    return prof.hourly_mean(_mood(spark, data_dir))


HOURLY_MEAN_SQL = f"""
WITH {MOOD_CTE}
SELECT CAST(hour(time) AS INTEGER) AS hour, avg(value) AS mood_mean
FROM mood WHERE value IS NOT NULL GROUP BY 1
"""


def family_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total app use per category, largest first."""
    return prof.family_totals(load_valid(spark, data_dir))


FAMILY_TOTALS_SQL = f"""
WITH {VALID_CTE},
t AS (SELECT replace(variable, 'appCat.', '') AS category, coalesce(sum(value), 0.0) AS total_usage
      FROM valid WHERE contains(variable, 'appCat') GROUP BY variable)
SELECT category, total_usage,
       CAST(row_number() OVER (ORDER BY total_usage DESC, category) AS INTEGER) AS rank
FROM t
"""


def daily_family_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """App use per calendar date and category."""
    return prof.daily_family_sums(load_valid(spark, data_dir))


DAILY_FAMILY_SUMS_SQL = f"""
WITH {VALID_CTE}
SELECT CAST(time AS DATE) AS date, replace(variable, 'appCat.', '') AS category,
       coalesce(sum(value), 0.0) AS usage
FROM valid WHERE contains(variable, 'appCat') GROUP BY 1, 2
"""


def top_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five subjects with most mood rows."""
    return prof.top_subjects(_mood(spark, data_dir), 5)


TOP_SUBJECTS_SQL = f"""
WITH {MOOD_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, id) AS INTEGER) AS rank, id,
       count(*) AS readings
FROM mood GROUP BY id ORDER BY rank LIMIT 5
"""


def top_subject_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mood rows of the five subjects with most mood rows."""
    return prof.top_subject_series(_mood(spark, data_dir), 5)


TOP_SUBJECT_SERIES_SQL = f"""
WITH {MOOD_CTE},
top AS (SELECT id FROM mood GROUP BY id ORDER BY count(*) DESC, id LIMIT 5)
SELECT seq, id, time, value FROM mood WHERE id IN (SELECT id FROM top)
"""


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width bins: 20 per continuous variable, 10 for mood."""
    return stats.histogram(load_valid(spark, data_dir), target="mood")


_PLAN_SQL = """
st AS (SELECT variable, count(value) AS n, count(DISTINCT value) AS nd, min(value) AS mn,
              max(value) AS mx, stddev_samp(value) AS sd
       FROM valid WHERE value IS NOT NULL GROUP BY variable),
plan AS (SELECT *, CASE WHEN variable = 'mood' THEN 10 WHEN nd > 10 THEN 20 END AS bins,
                CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
                CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
         FROM st)"""

HISTOGRAM_SQL = f"""
WITH {VALID_CTE},{_PLAN_SQL},
grid AS (SELECT p.variable, CAST(b.bin AS INTEGER) AS bin, p.lo + (b.bin - 1) * (p.hi - p.lo) / p.bins AS low,
                p.lo + b.bin * (p.hi - p.lo) / p.bins AS high
         FROM plan p, range(1, 21) b(bin) WHERE p.bins IS NOT NULL AND b.bin <= p.bins),
cnt AS (SELECT v.variable, CAST(least(floor((v.value - p.lo) * p.bins / (p.hi - p.lo)) + 1, p.bins) AS INTEGER) AS bin,
               count(*) AS c
        FROM valid v JOIN plan p USING (variable) WHERE v.value IS NOT NULL AND p.bins IS NOT NULL
        GROUP BY 1, 2)
SELECT g.variable, g.bin, g.low, g.high, coalesce(c.c, 0) AS count
FROM grid g LEFT JOIN cnt c USING (variable, bin)
"""


def kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curves over each distribution's range."""
    return stats.kde_curve(load_valid(spark, data_dir), target="mood")


KDE_CURVE_SQL = f"""
WITH {VALID_CTE},{_PLAN_SQL},
kp AS (SELECT variable, n, mn, mx, bins, sd * pow(n, -0.2) AS h FROM plan
       WHERE bins IS NOT NULL AND n >= 2 AND sd > 0),
pts AS (SELECT kp.*, CAST(j.point AS INTEGER) AS point, mn + j.point * (mx - mn) / 199 AS x
        FROM kp, range(0, 200) j(point)),
d AS (SELECT p.variable, p.point, p.x,
             sum(exp(-((p.x - v.value) / p.h) * ((p.x - v.value) / p.h) / 2)) / (p.n * p.h * sqrt(2 * pi())) AS density,
             any_value(p.n) AS n, any_value(p.mx - p.mn) AS span, any_value(p.bins) AS bins
      FROM pts p JOIN valid v ON v.variable = p.variable AND v.value IS NOT NULL
      GROUP BY p.variable, p.point, p.x, p.n, p.h)
SELECT variable, point, x, density, density * n * span / bins AS scaled FROM d
"""


def skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected sample skewness per variable."""
    return stats.skewness(load_valid(spark, data_dir))


SKEWNESS_SQL = f"""
WITH {VALID_CTE},
m AS (SELECT variable, count(value) AS n, avg(value) AS mu FROM valid WHERE value IS NOT NULL GROUP BY 1),
c AS (SELECT v.variable, any_value(m.n) AS n, avg(pow(v.value - m.mu, 2)) AS m2,
             avg(pow(v.value - m.mu, 3)) AS m3
      FROM valid v JOIN m USING (variable) WHERE v.value IS NOT NULL GROUP BY 1)
SELECT variable, n,
       CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0
            ELSE sqrt(n * (n - 1)) / (n - 2) * m3 / pow(m2, 1.5) END AS skewness
FROM c
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of variables with at most ten distinct values."""
    return stats.value_counts(load_valid(spark, data_dir))


VALUE_COUNTS_SQL = f"""
WITH {VALID_CTE},
few AS (SELECT variable FROM valid WHERE value IS NOT NULL GROUP BY 1 HAVING count(DISTINCT value) <= 10)
SELECT variable, value, count(*) AS count FROM valid
WHERE value IS NOT NULL AND variable IN (SELECT variable FROM few) GROUP BY 1, 2
"""


def distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram with skewness for many-valued variables, else value counts."""
    return stats.distribution_profile(load_valid(spark, data_dir))


def _box_sql(group_expr: str, name: str) -> str:
    return f"""
WITH {MOOD_CTE},
g AS (SELECT {group_expr} AS {name}, value FROM mood WHERE value IS NOT NULL),
q AS (SELECT {name}, count(*) AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM g GROUP BY 1),
w AS (SELECT q.{name}, any_value(q.n) AS n, any_value(q.q1) AS q1, any_value(q.median) AS median,
             any_value(q.q3) AS q3,
             min(g.value) FILTER (WHERE g.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
             max(g.value) FILTER (WHERE g.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
      FROM q JOIN g USING ({name}) GROUP BY q.{name})
SELECT w.*, (SELECT count(*) FROM g WHERE g.{name} = w.{name}
             AND (g.value < w.whisker_low OR g.value > w.whisker_high)) AS outliers
FROM w
"""


def mood_box_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of mood per weekday."""
    mood = _mood(spark, data_dir).withColumn("position", day_of_week("time"))
    box = stats.box_stats(mood, ["position"])
    return box.select(F.col("position").cast("int").alias("position"),
                      F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]),
                                   F.col("position")).alias("day_name"),
                      "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


MOOD_BOX_BY_WEEKDAY_SQL = f"""
WITH b AS ({_box_sql("isodow(time)", "position")})
SELECT CAST(position AS INTEGER) AS position,
       (['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'])[position] AS day_name,
       n, q1, median, q3, whisker_low, whisker_high, outliers FROM b
"""


def mood_box_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of mood per subject."""
    return stats.box_stats(_mood(spark, data_dir), ["id"])


MOOD_BOX_BY_SUBJECT_SQL = _box_sql("id", "id")


def pairs_of_affect(valid: DataFrame) -> DataFrame:
    """Valence and arousal answers among valid readings, by subject and time."""
    pairs = stats.pair_variables(valid, "circumplex.valence", "circumplex.arousal", "valence", "arousal")
    return pairs.select("id", "time", "valence_seq", "valence", "arousal_seq", "arousal")


def affect_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valence and arousal answers of the same subject and time."""
    return pairs_of_affect(load_valid(spark, data_dir))


AFFECT_PAIRS_SQL = f"""
WITH {VALID_CTE}
SELECT a.id, a.time, a.seq AS valence_seq, a.value AS valence, b.seq AS arousal_seq, b.value AS arousal
FROM valid a JOIN valid b ON a.id = b.id AND a.time = b.time
WHERE a.variable = 'circumplex.valence' AND b.variable = 'circumplex.arousal'
"""


def affect_hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hexagonal cell counts of valence (x) against arousal (y)."""
    return stats.hexbin(affect_pairs(spark, data_dir), "valence", "arousal")


AFFECT_HEXBIN_SQL = f"""
WITH {VALID_CTE},
p AS (SELECT a.value AS x, b.value AS y FROM valid a JOIN valid b ON a.id = b.id AND a.time = b.time
      WHERE a.variable = 'circumplex.valence' AND b.variable = 'circumplex.arousal'
        AND a.value IS NOT NULL AND b.value IS NOT NULL),
e AS (SELECT min(x) - 1e-9 * (max(x) - min(x)) AS xmin, max(x) + 1e-9 * (max(x) - min(x)) AS xmax,
             min(y) AS ymin, max(y) AS ymax FROM p),
s AS (SELECT *, (xmax - xmin) / 15 AS sx, (ymax - ymin) / 8 AS sy FROM e),
uw AS (SELECT (x - xmin) / sx AS u, (y - ymin) / sy AS w, xmin, ymin, sx, sy FROM p, s),
c AS (SELECT *, round_even(u, 0) AS au, round_even(w, 0) AS aw, floor(u) + 0.5 AS bu, floor(w) + 0.5 AS bw FROM uw),
k AS (SELECT CASE WHEN (u - au) ** 2 + 3 * (w - aw) ** 2 < (u - bu) ** 2 + 3 * (w - bw) ** 2 THEN xmin + au * sx ELSE xmin + bu * sx END AS cx,
             CASE WHEN (u - au) ** 2 + 3 * (w - aw) ** 2 < (u - bu) ** 2 + 3 * (w - bw) ** 2 THEN ymin + aw * sy ELSE ymin + bw * sy END AS cy
      FROM c)
SELECT cx, cy, count(*) AS count FROM k GROUP BY 1, 2
"""


def pairs_of_days(valid: DataFrame) -> DataFrame:
    """Daily pooled means of valid readings: activity and screen, each beside mood."""
    parts = [stats.daily_pair(valid, x).select(F.lit(x).alias("x_variable"), "date", "x_mean",
                                               "mood_mean")
             for x in DAILY_PAIR_VARIABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pooled activity and screen means, each beside the daily mood mean."""
    return pairs_of_days(load_valid(spark, data_dir))


DAILY_PAIRS_SQL = f"""
WITH {VALID_CTE},
d AS (SELECT variable, CAST(time AS DATE) AS date, avg(value) AS m FROM valid
      WHERE value IS NOT NULL AND variable IN ('activity', 'screen', 'mood') GROUP BY 1, 2)
SELECT x.variable AS x_variable, x.date, x.m AS x_mean, y.m AS mood_mean
FROM d x JOIN d y ON x.date = y.date AND y.variable = 'mood'
WHERE x.variable IN ('activity', 'screen')
"""


def daily_mood_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares lines of daily mood on daily activity and on daily screen time."""
    return stats.linear_fit(daily_pairs(spark, data_dir), keys=["x_variable"])


DAILY_MOOD_FITS_SQL = f"""
WITH p AS ({DAILY_PAIRS_SQL})
SELECT x_variable, count(*) AS days,
       CASE WHEN count(*) >= 2 AND var_pop(x_mean) > 0 THEN regr_slope(mood_mean, x_mean) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x_mean) > 0 THEN regr_intercept(mood_mean, x_mean) END AS intercept
FROM p GROUP BY 1
"""


def daily_mood_fit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded bootstrap 95% band around both daily mood lines."""
    return stats.linear_fit_band(daily_pairs(spark, data_dir), keys=["x_variable"])


def daily_usage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mood day and app category: total use beside the day's mean mood."""
    return stats.daily_usage_matrix(load_valid(spark, data_dir), APP_TOKEN, "mood")


DAILY_USAGE_MATRIX_SQL = f"""
WITH {VALID_CTE},
days AS (SELECT CAST(time AS DATE) AS date, coalesce(avg(value), 0.0) AS mood_mean FROM valid
         WHERE variable = 'mood' GROUP BY 1),
cats AS (SELECT DISTINCT replace(variable, 'appCat.', '') AS category FROM valid WHERE contains(variable, 'appCat')),
use AS (SELECT CAST(time AS DATE) AS date, replace(variable, 'appCat.', '') AS category, sum(value) AS usage
        FROM valid WHERE contains(variable, 'appCat') GROUP BY 1, 2)
SELECT d.date, c.category, coalesce(u.usage, 0.0) AS usage, d.mood_mean
FROM days d CROSS JOIN cats c LEFT JOIN use u ON u.date = d.date AND u.category = c.category
"""


def correlation_of_usage(valid: DataFrame) -> DataFrame:
    """Correlations among the daily app-category totals and mean mood of valid readings."""
    wide, cats = stats.daily_usage_wide(valid, APP_TOKEN, "mood")
    return stats.correlation_matrix(wide, cats + ["mood"])


def usage_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among daily app-category totals and daily mean mood."""
    return correlation_of_usage(load_valid(spark, data_dir))


def pivot_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured variables from long to wide, one row per subject and time."""
    variables = measured_variables(read_catalog(spark, data_dir))
    names = [column_safe_name(v) for v in variables]
    return stats.pivot_variables(load_valid(spark, data_dir), variables, names) \
        .select("id", "time", *names)


PIVOT_VARIABLES_SQL = f"""
WITH {VALID_CTE}
SELECT id, time, """ + ", ".join(
    f"avg(value) FILTER (WHERE variable = '{v}') AS {sql_name(v)}" for v in STUDY_MEASURED) + f"""
FROM valid WHERE variable IN ({sql_list(STUDY_MEASURED)}) GROUP BY id, time
"""


def variable_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each pair of measured variables aligned on subject and exact time."""
    return measured_correlation(load_valid(spark, data_dir), read_catalog(spark, data_dir))


VARIABLE_CORRELATION_SQL = f"""
WITH {VALID_CTE},
k AS (SELECT id, time, variable, avg(value) AS v FROM valid
      WHERE value IS NOT NULL AND variable IN ({sql_list(STUDY_MEASURED)}) GROUP BY 1, 2, 3),
present AS (SELECT DISTINCT variable FROM valid WHERE variable IN ({sql_list(STUDY_MEASURED)})),
pairs AS (SELECT x.variable AS a, y.variable AS b FROM present x, present y WHERE x.variable < y.variable),
j AS (SELECT x.variable AS a, y.variable AS b, x.v AS xv, y.v AS yv
      FROM k x JOIN k y ON x.id = y.id AND x.time = y.time AND x.variable < y.variable)
SELECT p.a, p.b, count(j.xv) AS pairs,
       CASE WHEN count(j.xv) >= 2 AND var_pop(j.xv) > 0 AND var_pop(j.yv) > 0 THEN corr(j.xv, j.yv) END AS corr
FROM pairs p LEFT JOIN j ON p.a = j.a AND p.b = j.b GROUP BY 1, 2
"""

USAGE_CORRELATION_SQL = f"""
WITH {VALID_CTE},
days AS (SELECT CAST(time AS DATE) AS date, coalesce(avg(value), 0.0) AS mood FROM valid
         WHERE variable = 'mood' GROUP BY 1),
cats AS (SELECT DISTINCT replace(variable, 'appCat.', '') AS c FROM valid WHERE contains(variable, 'appCat')),
use AS (SELECT CAST(time AS DATE) AS date, replace(variable, 'appCat.', '') AS c, sum(value) AS u
        FROM valid WHERE contains(variable, 'appCat') GROUP BY 1, 2),
long AS (SELECT d.date, c.c AS col, coalesce(u.u, 0.0) AS v
         FROM days d CROSS JOIN cats c LEFT JOIN use u ON u.date = d.date AND u.c = c.c
         UNION ALL SELECT date, 'mood', mood FROM days)
SELECT x.col AS a, y.col AS b,
       CASE WHEN count(*) >= 2 AND var_pop(x.v) > 0 AND var_pop(y.v) > 0 THEN corr(x.v, y.v) END AS corr
FROM long x JOIN long y ON x.date = y.date AND x.col < y.col GROUP BY 1, 2
"""

DISTRIBUTION_PROFILE_SQL = f"""
WITH {VALID_CTE},
st AS (SELECT variable, count(value) AS n, count(DISTINCT value) AS nd, min(value) AS mn, max(value) AS mx,
              avg(value) AS mu FROM valid WHERE value IS NOT NULL GROUP BY variable),
mom AS (SELECT v.variable, avg(pow(v.value - s.mu, 2)) AS m2, avg(pow(v.value - s.mu, 3)) AS m3
        FROM valid v JOIN st s USING (variable) WHERE v.value IS NOT NULL GROUP BY 1),
plan AS (SELECT s.*, CASE WHEN n < 3 THEN NULL WHEN m.m2 = 0 THEN 0.0
                     ELSE sqrt(n * (n - 1)) / (n - 2) * m.m3 / pow(m.m2, 1.5) END AS skewness,
                CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
         FROM st s JOIN mom m USING (variable) WHERE s.nd > 10),
grid AS (SELECT p.variable, CAST(b.bin AS INTEGER) AS bin, p.lo + (b.bin - 1) * (p.hi - p.lo) / 20 AS low,
                p.lo + b.bin * (p.hi - p.lo) / 20 AS high, p.skewness
         FROM plan p, range(1, 21) b(bin)),
cnt AS (SELECT v.variable, CAST(least(floor((v.value - p.lo) * 20 / (p.hi - p.lo)) + 1, 20) AS INTEGER) AS bin,
               count(*) AS c
        FROM valid v JOIN plan p USING (variable) WHERE v.value IS NOT NULL GROUP BY 1, 2)
SELECT g.variable, 'bin' AS kind, g.bin, g.low, g.high, CAST(NULL AS DOUBLE) AS value,
       coalesce(c.c, 0) AS count, g.skewness
FROM grid g LEFT JOIN cnt c USING (variable, bin)
UNION ALL
SELECT variable, 'value', CAST(NULL AS INTEGER), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), value, count(*),
       CAST(NULL AS DOUBLE)
FROM valid WHERE value IS NOT NULL AND variable IN (SELECT variable FROM st WHERE nd <= 10) GROUP BY variable, value
"""


__all__ = [
    "daily_mean", "weekday_mean", "weekly_mean", "hourly_mean", "family_totals",
    "daily_family_sums", "top_subjects", "top_subject_series", "histogram", "kde_curve",
    "skewness", "value_counts", "distribution_profile", "mood_box_by_weekday",
    "mood_box_by_subject", "affect_pairs", "affect_hexbin", "daily_pairs", "daily_mood_fits",
    "daily_mood_fit_band", "daily_usage_matrix", "usage_correlation", "pivot_variables",
    "variable_correlation",
]
