"""Profiling queries: what the dataset and each variable look like.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the study
tables as Parquet, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.functions import formatting as fmt
from moodweave.operators import profile as prof
from moodweave.operators.quantiles import QUARTILES, approx_quantiles
from moodweave.plans.sql import VALID_CTE
from moodweave.sources.readings import load_valid, read_catalog, read_readings

OVERVIEW_METRICS = [
    "Total Records", "Unique Patients", "Time Range Start", "Time Range End",
    "Total Variables", "Total Missing Values", "Missing Percentage", "Recording Days",
    "Avg Records per Day",
]

STATISTICS_HEADER = [
    "Variable", "Type", "Records", "Missing (%)", "Min", "Max", "Mean", "Median", "Std Dev",
    "Unique Values", "Most Frequent",
]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null and null counts of each column of the raw export."""
    return prof.column_profile(read_readings(spark, data_dir))


COLUMN_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS n, count(seq) AS a, count(id) AS b, count(time) AS c,
                  count(variable) AS d, count(CASE WHEN NOT isnan(value) THEN value END) AS e
           FROM readings)
SELECT * FROM (
  SELECT 'seq' AS column_name, 1 AS position, 'bigint' AS data_type, n AS rows, a AS non_null, n - a AS nulls FROM t
  UNION ALL SELECT 'id', 2, 'string', n, b, n - b FROM t
  UNION ALL SELECT 'time', 3, 'timestamp_ntz', n, c, n - c FROM t
  UNION ALL SELECT 'variable', 4, 'string', n, d, n - d FROM t
  UNION ALL SELECT 'value', 5, 'double', n, e, n - e FROM t)
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, subjects, time range, variables, missing values, days and rows per day."""
    return prof.dataset_summary(load_valid(spark, data_dir))


DATASET_SUMMARY_SQL = f"""
WITH {VALID_CTE}
SELECT count(*) AS total_records, count(DISTINCT id) AS unique_subjects,
       min(time) AS time_start, max(time) AS time_end,
       count(DISTINCT variable) AS total_variables,
       count(*) FILTER (WHERE value IS NULL) AS missing_values,
       100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS missing_pct,
       count(DISTINCT CAST(time AS DATE)) AS recording_days,
       count(*) / count(DISTINCT CAST(time AS DATE)) AS avg_records_per_day
FROM valid
"""


def overview_lines(summary: DataFrame) -> DataFrame:
    """The one-row summary as nine ``(position, metric, value)`` text rows."""
    s = summary
    values = [
        fmt.integer_text(s["total_records"]), fmt.integer_text(s["unique_subjects"]),
        fmt.timestamp_text(s["time_start"]), fmt.timestamp_text(s["time_end"]),
        fmt.integer_text(s["total_variables"]), fmt.integer_text(s["missing_values"]),
        fmt.percent(s["missing_pct"], 1), fmt.integer_text(s["recording_days"]),
        fmt.fixed(s["avg_records_per_day"], 1),
    ]
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(m).alias("metric"), v.alias("value"))
            for i, (m, v) in enumerate(zip(OVERVIEW_METRICS, values))]
    return s.select(F.explode(F.array(*rows)).alias("r")).select(
        F.col("r.position").cast("int").alias("position"), "r.metric", "r.value")


def dataset_overview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset summary rendered as the nine saved ``metric,value`` lines."""
    return overview_lines(dataset_summary(spark, data_dir))


DATASET_OVERVIEW_LINES_SQL = f"""
WITH s AS ({DATASET_SUMMARY_SQL}),
t AS (SELECT *,
        CASE WHEN epoch_us(time_start) % 1000000 = 0 THEN strftime(time_start, '%Y-%m-%d %H:%M:%S')
             ELSE strftime(time_start, '%Y-%m-%d %H:%M:%S.%f') END AS t0,
        CASE WHEN epoch_us(time_end) % 1000000 = 0 THEN strftime(time_end, '%Y-%m-%d %H:%M:%S')
             ELSE strftime(time_end, '%Y-%m-%d %H:%M:%S.%f') END AS t1 FROM s)
SELECT * FROM (
  SELECT 1 AS position, 'Total Records' AS metric, CAST(total_records AS VARCHAR) AS value FROM t
  UNION ALL SELECT 2, 'Unique Patients', CAST(unique_subjects AS VARCHAR) FROM t
  UNION ALL SELECT 3, 'Time Range Start', t0 FROM t
  UNION ALL SELECT 4, 'Time Range End', t1 FROM t
  UNION ALL SELECT 5, 'Total Variables', CAST(total_variables AS VARCHAR) FROM t
  UNION ALL SELECT 6, 'Total Missing Values', CAST(missing_values AS VARCHAR) FROM t
  UNION ALL SELECT 7, 'Missing Percentage', printf('%.1f%%', missing_pct) FROM t
  UNION ALL SELECT 8, 'Recording Days', CAST(recording_days AS VARCHAR) FROM t
  UNION ALL SELECT 9, 'Avg Records per Day', printf('%.1f', avg_records_per_day) FROM t)
"""


def variable_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous or categorical per variable, with typed statistics."""
    return prof.variable_stats(load_valid(spark, data_dir))


VARIABLE_STATS_SQL = f"""
WITH {VALID_CTE},
base AS (
  SELECT variable, count(*) AS rows, count(value) AS records, min(value) AS mn, max(value) AS mx,
         avg(value) AS mean, stddev_samp(value) AS sd,
         quantile_cont(value, 0.5) AS med, count(DISTINCT value) AS uniq
  FROM valid GROUP BY variable),
modes AS (
  SELECT variable, value AS mode FROM (
    SELECT variable, value, row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, value) AS r
    FROM valid WHERE value IS NOT NULL GROUP BY variable, value) WHERE r = 1)
SELECT b.variable,
       CASE WHEN uniq > 10 THEN 'Continuous' ELSE 'Categorical' END AS type,
       records, 100.0 * (rows - records) / rows AS missing_pct,
       CASE WHEN uniq > 10 THEN mn END AS min, CASE WHEN uniq > 10 THEN mx END AS max,
       CASE WHEN uniq > 10 THEN mean END AS mean, CASE WHEN uniq > 10 THEN med END AS median,
       CASE WHEN uniq > 10 THEN sd END AS std, uniq AS unique_values,
       CASE WHEN uniq <= 10 THEN m.mode END AS most_frequent
FROM base b LEFT JOIN modes m USING (variable)
"""


def format_statistics(stats: DataFrame) -> DataFrame:
    """Typed variable statistics as the saved text table ('-' where none applies)."""
    return stats.select(
        "variable", "type", "records",
        fmt.fixed("missing_pct", 1).alias("missing_pct"),
        fmt.or_dash(fmt.plain_decimal("min")).alias("min"),
        fmt.or_dash(fmt.plain_decimal("max")).alias("max"),
        fmt.or_dash(fmt.fixed("mean", 2)).alias("mean"),
        fmt.or_dash(fmt.fixed("median", 2)).alias("median"),
        fmt.or_dash(fmt.fixed("std", 2)).alias("std_dev"),
        "unique_values",
        fmt.or_dash(fmt.plain_decimal("most_frequent")).alias("most_frequent"),
    )


def variable_statistics_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-variable statistics table in the saved text format."""
    return format_statistics(variable_stats(spark, data_dir))


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per column of the valid readings."""
    return prof.cardinality(load_valid(spark, data_dir))


CARDINALITY_SQL = f"""
WITH {VALID_CTE}
SELECT 'seq' AS column_name, count(DISTINCT seq) AS distinct FROM valid
UNION ALL SELECT 'id', count(DISTINCT id) FROM valid
UNION ALL SELECT 'time', count(DISTINCT time) FROM valid
UNION ALL SELECT 'variable', count(DISTINCT variable) FROM valid
UNION ALL SELECT 'value', count(DISTINCT value) FROM valid
"""


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts per column, within 1% standard error."""
    return prof.cardinality(load_valid(spark, data_dir), approximate=True, rsd=0.01)


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reading time and whole days between them."""
    return prof.time_span(load_valid(spark, data_dir))


TIME_SPAN_SQL = f"""
WITH {VALID_CTE}
SELECT min(time) AS first_time, max(time) AS last_time,
       CAST(floor(epoch_us(max(time) - min(time)) / 86400000000.0) AS BIGINT) AS elapsed_days
FROM valid
"""


def variable_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per variable, nulls included."""
    return prof.variable_counts(load_valid(spark, data_dir))


VARIABLE_COUNTS_SQL = f"""
WITH {VALID_CTE}
SELECT variable, count(*) AS rows FROM valid GROUP BY variable
"""


def variable_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and mean per variable."""
    return prof.variable_ranges(load_valid(spark, data_dir))


VARIABLE_RANGES_SQL = f"""
WITH {VALID_CTE}
SELECT variable, min(value) AS min, max(value) AS max, avg(value) AS mean
FROM valid GROUP BY variable
"""


VARIABLE_NULL_COUNTS_SQL = f"""
WITH {VALID_CTE}
SELECT variable, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM valid GROUP BY variable
"""

VALID_READINGS_SQL = f"""
WITH {VALID_CTE}
SELECT seq, id, time, variable, value FROM valid
"""


def missing_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null values per subject."""
    return prof.missing_by_subject(load_valid(spark, data_dir))


MISSING_BY_SUBJECT_SQL = f"""
WITH {VALID_CTE}
SELECT id, count(*) AS missing_values FROM valid WHERE value IS NULL GROUP BY id
"""


def robust_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, quartiles, IQR, range and discreteness per variable."""
    return prof.robust_stats(load_valid(spark, data_dir))


ROBUST_STATS_SQL = f"""
WITH {VALID_CTE}
SELECT variable, count(value) AS n, count(DISTINCT value) AS distinct,
       min(value) AS min, max(value) AS max,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3,
       quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
       (count(DISTINCT value) / count(value) < 0.05 OR count(DISTINCT value) < 10) AS is_discrete
FROM valid WHERE value IS NOT NULL GROUP BY variable
"""


def absent_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared variables without any valid reading."""
    return prof.absent_variables(load_valid(spark, data_dir), read_catalog(spark, data_dir))


ABSENT_VARIABLES_SQL = f"""
WITH {VALID_CTE}
SELECT variable, family FROM variable_catalog
WHERE variable NOT IN (SELECT DISTINCT variable FROM valid)
"""


def variable_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables in order of first appearance in the export."""
    return prof.first_seen(load_valid(spark, data_dir), "variable")


VARIABLE_FIRST_SEEN_SQL = f"""
WITH {VALID_CTE}
SELECT variable, min(seq) AS first_seq, CAST(row_number() OVER (ORDER BY min(seq)) AS INTEGER) AS position
FROM valid GROUP BY variable
"""


def approx_variable_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and median per variable from a sketch, within 1% rank error."""
    return approx_quantiles(load_valid(spark, data_dir), ["variable"], "value", QUARTILES,
                            rank_error=0.005)


__all__ = [
    "column_profile", "dataset_summary", "dataset_overview_lines", "variable_stats",
    "variable_statistics_formatted", "cardinality", "approx_cardinality", "time_span",
    "variable_counts", "variable_ranges", "missing_by_subject", "robust_stats",
    "absent_variables", "variable_first_seen", "approx_variable_quantiles",
]
