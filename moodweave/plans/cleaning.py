"""Cleaning queries: subject encoding, calendar columns, imputation and outlier
repair over the valid readings.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.operators import cleaning as clean
from moodweave.operators import stats
from moodweave.operators.rolling_quantiles import rolling_quantiles as rolling_quantile_op
from moodweave.plans.sql import STUDY_VARIABLES, VALID_CTE, sql_name
from moodweave.session import scratch_path
from moodweave.sources.readings import declared_names, load_valid, of_declared, read_catalog
from moodweave.sources.stages import read_stage, write_stage


def _valid(spark: SparkSession, data_dir: str, which: str | None = None) -> DataFrame:
    """Valid readings, of those variables only whose catalog row meets ``which``."""
    valid = load_valid(spark, data_dir).select(*clean.OBSERVATION_COLUMNS)
    return valid if which is None else of_declared(valid, read_catalog(spark, data_dir).where(which))


def _stored_valid(spark: SparkSession, data_dir: str, which: str | None = None) -> DataFrame:
    """Valid readings, written once for operators that read them several times."""
    return read_stage(spark, write_stage(_valid(spark, data_dir, which), scratch_path(spark, "valid")))


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects numbered 1..N in order of first appearance."""
    return clean.encode_ids(load_valid(spark, data_dir))


ENCODE_IDS_SQL = f"""
WITH {VALID_CTE}
SELECT id, CAST(row_number() OVER (ORDER BY min(seq)) AS INTEGER) AS id_num FROM valid GROUP BY id
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts, weekday encodings, ISO week, time-of-day and weekend per reading."""
    return clean.calendar_features(load_valid(spark, data_dir))


CALENDAR_FEATURES_SQL = f"""
WITH {VALID_CTE}
SELECT seq, time, CAST(time AS DATE) AS date, strftime(time, '%Y-%m-%d') AS date_key,
       CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
       CAST(day(time) AS INTEGER) AS day, CAST(hour(time) AS INTEGER) AS hour,
       CAST(minute(time) AS INTEGER) AS minute, CAST(second(time) AS INTEGER) AS second,
       dayname(time) AS day_name, CAST(isodow(time) - 1 AS INTEGER) AS weekday0,
       CAST(isodow(time) AS INTEGER) AS day_of_week, CAST(weekofyear(time) AS INTEGER) AS iso_week,
       CAST(CASE WHEN hour(time) BETWEEN 6 AND 11 THEN 1 WHEN hour(time) BETWEEN 12 AND 17 THEN 2
                 WHEN hour(time) BETWEEN 18 AND 23 THEN 3 ELSE 4 END AS INTEGER) AS time_of_day,
       CAST(CASE WHEN isodow(time) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM valid
"""


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table before imputation: integer subjects and calendar columns."""
    return clean.clean_observations(load_valid(spark, data_dir))


CLEAN_OBSERVATIONS_SQL = f"""
WITH {VALID_CTE},
ids AS (SELECT id, CAST(row_number() OVER (ORDER BY min(seq)) AS INTEGER) AS id_num FROM valid GROUP BY id)
SELECT variable, value, id_num AS id, CAST(month(time) AS INTEGER) AS month,
       CAST(day(time) AS INTEGER) AS day, CAST(hour(time) AS INTEGER) AS hour,
       CAST(minute(time) AS INTEGER) AS minute, CAST(second(time) AS INTEGER) AS second,
       time AS datetime, CAST(isodow(time) AS INTEGER) AS day_of_week,
       CAST(CASE WHEN hour(time) BETWEEN 6 AND 11 THEN 1 WHEN hour(time) BETWEEN 12 AND 17 THEN 2
                 WHEN hour(time) BETWEEN 18 AND 23 THEN 3 ELSE 4 END AS INTEGER) AS time_of_day,
       CAST(CASE WHEN isodow(time) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend, seq
FROM valid JOIN ids USING (id)
"""


def one_hot_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boolean indicator column per declared variable."""
    names = declared_names(read_catalog(spark, data_dir))
    valid = load_valid(spark, data_dir).select("seq", "id", "time", "value", "variable")
    return clean.one_hot(valid, names)


ONE_HOT_VARIABLES_SQL = f"""
WITH {VALID_CTE}
SELECT seq, id, time, value, """ + ", ".join(
    f"variable = '{v}' AS variable_{sql_name(v)}" for v in sorted(STUDY_VARIABLES)) + """
FROM valid
"""


def knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null values filled with the mean of their ten nearest readings."""
    return clean.knn_impute(_stored_valid(spark, data_dir), clean.KNN_K)


_NEIGHBOUR_SQL = """
parts AS (SELECT *, month(time) AS mo, day(time) AS d, hour(time) AS h, minute(time) AS mi,
                 CAST(floor(second(time)) AS INTEGER) AS s FROM {src}),
pairs AS (SELECT t.seq AS target_seq, o.seq AS donor_seq, o.value AS donor_value,
                 (t.mo - o.mo) ** 2 + (t.d - o.d) ** 2 + (t.h - o.h) ** 2 + (t.mi - o.mi) ** 2 + (t.s - o.s) ** 2 AS dist
          FROM parts t JOIN parts o ON t.id = o.id AND t.variable = o.variable
          WHERE {target} AND {donor}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY target_seq ORDER BY dist, donor_seq) AS rank FROM pairs)"""

KNN_IMPUTE_SQL = f"""
WITH {VALID_CTE},
{_NEIGHBOUR_SQL.format(src="valid", target="t.value IS NULL", donor="o.value IS NOT NULL")},
fill AS (SELECT target_seq, avg(donor_value) AS f FROM ranked WHERE rank <= 10 GROUP BY 1)
SELECT v.seq, v.id, v.variable, v.time, coalesce(v.value, f.f) AS value
FROM valid v LEFT JOIN fill f ON f.target_seq = v.seq
"""


def impute_k_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputation error for k = 1..20 on hidden known values."""
    return clean.impute_k_errors(_stored_valid(spark, data_dir), tuple(range(1, 21)), 20)


IMPUTE_K_SELECTION_SQL = f"""
WITH {VALID_CTE},
{_NEIGHBOUR_SQL.format(src="valid", target="t.value IS NOT NULL AND t.seq % 20 = 0",
                        donor="o.value IS NOT NULL AND o.seq % 20 <> 0")},
run AS (SELECT target_seq, rank, avg(donor_value) OVER (PARTITION BY target_seq ORDER BY rank
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS est,
        max(rank) OVER (PARTITION BY target_seq) AS avail FROM ranked WHERE rank <= 20),
ks AS (SELECT CAST(k AS INTEGER) AS k FROM range(1, 21) t(k)),
est AS (SELECT r.target_seq, ks.k, r.est FROM (SELECT DISTINCT target_seq, avail FROM run) a
        CROSS JOIN ks JOIN run r ON r.target_seq = a.target_seq AND r.rank = least(ks.k, a.avail))
SELECT a.variable, ks.k, count(e.est) AS hidden, avg(abs(e.est - v.value)) AS mae
FROM (SELECT DISTINCT variable FROM valid) a CROSS JOIN ks
LEFT JOIN (est e JOIN valid v ON v.seq = e.target_seq) ON v.variable = a.variable AND e.k = ks.k GROUP BY 1, 2
"""


def repair_discrete_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile-fence repair of rated and event variables."""
    return clean.repair_discrete_outliers(_stored_valid(spark, data_dir, "levels is not null"))


REPAIR_DISCRETE_OUTLIERS_SQL = f"""
WITH {VALID_CTE},
x AS (SELECT * FROM valid WHERE variable IN (SELECT variable FROM variable_catalog WHERE levels IS NOT NULL)),
q AS (SELECT id, variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS med,
             quantile_cont(value, 0.75) AS q3
      FROM x WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(value) >= 2),
f AS (SELECT *, CASE WHEN q3 = q1 THEN q1 - 1 ELSE q1 - 2.5 * (q3 - q1) END AS lo,
             CASE WHEN q3 = q1 THEN q3 + 1 ELSE q3 + 2.5 * (q3 - q1) END AS hi FROM q)
SELECT x.seq, x.id, x.variable, x.time,
       CASE WHEN x.value < f.lo OR x.value > f.hi THEN f.med ELSE x.value END AS value
FROM x LEFT JOIN f USING (id, variable)
"""


def rolling_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing median, quartiles and IQR of measured variables."""
    out = rolling_quantile_op(_stored_valid(spark, data_dir, "levels is null"))
    return out.select("seq", "id", "variable", "time", "window", "frame_rows", "rolling_median",
                      "rolling_q1", "rolling_q3", "rolling_iqr")


_ROLLING_SQL = f"""
x AS (SELECT *, count(*) OVER (PARTITION BY id, variable) AS n,
             row_number() OVER (PARTITION BY id, variable ORDER BY time, seq) - 1 AS pos
      FROM valid WHERE value IS NOT NULL
        AND variable IN (SELECT variable FROM variable_catalog WHERE levels IS NULL)),
y AS (SELECT *, CAST(greatest(5, n // 10) AS INTEGER) AS wsize FROM x),
r AS (SELECT seq, id, variable, time, value, wsize AS "window", CAST(least(pos + 1, wsize) AS INTEGER) AS frame_rows,
        quantile_cont(value, 0.5) OVER w AS rolling_median,
        quantile_cont(value, 0.25) OVER w AS rolling_q1,
        quantile_cont(value, 0.75) OVER w AS rolling_q3
      FROM y WINDOW w AS (PARTITION BY id, variable ORDER BY time, seq
                          ROWS BETWEEN wsize - 1 PRECEDING AND CURRENT ROW))"""

ROLLING_QUANTILES_SQL = f"""
WITH {VALID_CTE},{_ROLLING_SQL}
SELECT seq, id, variable, time, "window", frame_rows, rolling_median, rolling_q1, rolling_q3,
       rolling_q3 - rolling_q1 AS rolling_iqr FROM r
"""


def repair_rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-median repair of measured variables."""
    return clean.repair_rolling_outliers(_stored_valid(spark, data_dir, "levels is null"))


REPAIR_ROLLING_OUTLIERS_SQL = f"""
WITH {VALID_CTE},{_ROLLING_SQL}
SELECT seq, id, variable, time,
       CASE WHEN value < rolling_median - 1.5 * (rolling_q3 - rolling_q1)
              OR value > rolling_median + 1.5 * (rolling_q3 - rolling_q1) THEN rolling_median
            ELSE value END AS value FROM r
UNION ALL
SELECT seq, id, variable, time, value FROM valid WHERE value IS NULL
  AND variable IN (SELECT variable FROM variable_catalog WHERE levels IS NULL)
"""


def imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings with gaps filled by the ten nearest readings, written once and read again."""
    filled = clean.knn_impute(_stored_valid(spark, data_dir), clean.KNN_K)
    return read_stage(spark, write_stage(filled, scratch_path(spark, "imputed")))


def handle_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrete or rolling repair per variable, by discreteness of the imputed values."""
    return clean.handle_outliers(imputed(spark, data_dir))


def cleaned_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r among the numeric columns of the imputed cleaned table."""
    table = clean.clean_observations(imputed(spark, data_dir))
    cols = ["value", "id", "month", "day", "hour", "minute", "second", "day_of_week",
            "time_of_day", "is_weekend"]
    return stats.correlation_matrix(table, cols)


__all__ = [
    "encode_ids", "calendar_features", "clean_observations", "one_hot_variables", "knn_impute",
    "impute_k_selection", "repair_discrete_outliers", "rolling_quantiles",
    "repair_rolling_outliers", "handle_outliers", "cleaned_correlation", "imputed",
]
