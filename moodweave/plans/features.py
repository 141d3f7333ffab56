"""Feature queries over mood readings: rolling statistics, lags and labelled
feature rows.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodweave.operators import features as feat
from moodweave.plans.sql import MOOD_CTE
from moodweave.sources.readings import load_variable


def _mood(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_variable(spark, data_dir, "mood")


def rolling_mood_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-subject five-day trailing mean and sample std at every mood reading."""
    return feat.rolling_stats(_mood(spark, data_dir))


_WINDOW_JOIN_SQL = """
known AS (SELECT * FROM mood WHERE value IS NOT NULL),
win AS (SELECT a.seq, count(*) AS window_count, avg(b.value) AS m, stddev_samp(b.value) AS s
        FROM known a JOIN known b ON a.id = b.id AND b.time > a.time - INTERVAL 5 DAY
             AND (b.time < a.time OR (b.time = a.time AND b.seq <= a.seq))
        GROUP BY a.seq)"""

ROLLING_MOOD_STATS_SQL = f"""
WITH {MOOD_CTE},{_WINDOW_JOIN_SQL}
SELECT k.seq, k.id, k.time, k.value, w.window_count, w.m AS mood_5day_mean, w.s AS mood_5day_std
FROM known k JOIN win w USING (seq)
"""


def mood_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous three and next mood reading of each subject at every mood reading."""
    return feat.lag_features(_mood(spark, data_dir)).select(
        "seq", "id", "time", "value", "mood_lag_1", "mood_lag_2", "mood_lag_3", "next_mood")


_LAGS_SQL = """
lagged AS (SELECT *, lag(value, 1) OVER w AS mood_lag_1, lag(value, 2) OVER w AS mood_lag_2,
                  lag(value, 3) OVER w AS mood_lag_3, lead(value, 1) OVER w AS next_mood
           FROM known WINDOW w AS (PARTITION BY id ORDER BY time, seq))"""

MOOD_LAGS_SQL = f"""
WITH {MOOD_CTE},
known AS (SELECT * FROM mood WHERE value IS NOT NULL),{_LAGS_SQL}
SELECT seq, id, time, value, mood_lag_1, mood_lag_2, mood_lag_3, next_mood FROM lagged
"""


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete feature row per mood reading, with the next mood as target."""
    return feat.temporal_features(_mood(spark, data_dir))


TEMPORAL_FEATURES_SQL = f"""
WITH {MOOD_CTE},{_WINDOW_JOIN_SQL},{_LAGS_SQL}
SELECT l.seq, l.id, l.time AS datetime, w.m AS mood_5day_mean, w.s AS mood_5day_std,
       l.mood_lag_1, l.mood_lag_2, l.mood_lag_3, CAST(isodow(l.time) AS INTEGER) AS day_of_week,
       CAST(CASE WHEN hour(l.time) BETWEEN 6 AND 11 THEN 1 WHEN hour(l.time) BETWEEN 12 AND 17 THEN 2
                 WHEN hour(l.time) BETWEEN 18 AND 23 THEN 3 ELSE 4 END AS INTEGER) AS time_of_day,
       CAST(CASE WHEN isodow(l.time) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       l.next_mood AS target_mood
FROM lagged l JOIN win w USING (seq)
WHERE w.s IS NOT NULL AND l.mood_lag_3 IS NOT NULL AND l.next_mood IS NOT NULL
"""


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temporal feature rows with the three-level class of the target."""
    return feat.labelled_features(temporal_features(spark, data_dir))


LABELLED_FEATURES_SQL = f"""
WITH t AS ({TEMPORAL_FEATURES_SQL})
SELECT *, CAST(CASE WHEN target_mood < 4 THEN 0 WHEN target_mood <= 6 THEN 1 ELSE 2 END AS INTEGER) AS mood_class
FROM t
"""
