"""Queries over the saved labelled feature table: previews, splits, scaling,
the two classifiers and their held-out reports.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  Model
queries fit their model when called (an eager MLlib job) and return lazy
prediction or report tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodweave.functions.classes import discretize
from moodweave.operators import models
from moodweave.operators import profile as prof
from moodweave.operators import splits, stats
from moodweave.plans.sql import ORDERED_FEATURES_CTE
from moodweave.sources.readings import read_feature_export
from moodweave.sources.schemas import FEATURE_COLUMNS, MODEL_FEATURES

# The saved table's order: subject, then time, then the other columns.
SUBJECT_ORDER = FEATURE_COLUMNS
TIME_ORDER = ["datetime", "id"] + [c for c in FEATURE_COLUMNS if c not in ("datetime", "id")]

NUMERIC_FEATURE_COLUMNS = [c for c in FEATURE_COLUMNS if c != "datetime"]


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feature_export(spark, data_dir)


def feature_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in subject-then-time order, numbered from 1."""
    top = _features(spark, data_dir).orderBy(*SUBJECT_ORDER).limit(n)
    pos = F.row_number().over(Window.orderBy(*SUBJECT_ORDER)).cast("int")
    return top.select(pos.alias("position"), *FEATURE_COLUMNS)


FEATURE_PREVIEW_SQL = f"""
WITH {ORDERED_FEATURES_CTE}
SELECT CAST(pos + 1 AS INTEGER) AS position, id, datetime, mood_5day_mean, mood_5day_std, mood_lag_1,
       mood_lag_2, mood_lag_3, day_of_week, time_of_day, is_weekend, target_mood, mood_class
FROM ordered WHERE pos < 5
"""


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numeric feature column."""
    return prof.describe_numeric(_features(spark, data_dir), NUMERIC_FEATURE_COLUMNS)


DESCRIBE_FEATURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM feature_export"
    for c in NUMERIC_FEATURE_COLUMNS)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every two numeric columns, to see which features carry the target.

    Rows in which either value is null or NaN are left out of that pair only.
    """
    table = _features(spark, data_dir)
    cols = prof.numeric_columns(table)
    values = table.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in cols])
    return stats.correlation_matrix(values, cols)


FEATURE_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 "
    f"THEN corr({a}, {b}) END AS corr FROM feature_export WHERE NOT isnan({a}::DOUBLE) AND NOT isnan({b}::DOUBLE)"
    for a in NUMERIC_FEATURE_COLUMNS for b in NUMERIC_FEATURE_COLUMNS if a < b)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mood class of every feature row as a name and as the network's target vector."""
    rows = _features(spark, data_dir).select("id", "datetime", "mood_class")
    return models.encode_labels(rows)


ENCODE_LABELS_SQL = """
SELECT id, datetime, mood_class,
       CASE mood_class WHEN 0 THEN 'Low' WHEN 1 THEN 'Medium' WHEN 2 THEN 'High' END AS class_name,
       CASE mood_class WHEN 0 THEN [1.0, 0.0, 0.0]::DOUBLE[] WHEN 1 THEN [0.0, 1.0, 0.0]::DOUBLE[]
                       WHEN 2 THEN [0.0, 0.0, 1.0]::DOUBLE[] END AS label
FROM feature_export
"""


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 80% of rows in subject-then-time order train, the rest test."""
    return splits.ordered_split(_features(spark, data_dir), SUBJECT_ORDER).select(
        *FEATURE_COLUMNS, "split")


ORDERED_SPLIT_SQL = f"""
WITH {ORDERED_FEATURES_CTE}
SELECT id, datetime, mood_5day_mean, mood_5day_std, mood_lag_1, mood_lag_2, mood_lag_3, day_of_week,
       time_of_day, is_weekend, target_mood, mood_class,
       CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM ordered
"""


def time_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 80% of rows by time across subjects train, the latest 20% test."""
    return splits.ordered_split(_features(spark, data_dir), TIME_ORDER).select(
        *FEATURE_COLUMNS, "split")


TIME_ORDERED_SPLIT_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (ORDER BY datetime, id, mood_5day_mean, mood_5day_std, mood_lag_1,
         mood_lag_2, mood_lag_3, day_of_week, time_of_day, is_weekend, target_mood, mood_class) - 1 AS pos,
         count(*) OVER () AS n
  FROM feature_export)
SELECT id, datetime, mood_5day_mean, mood_5day_std, mood_lag_1, mood_lag_2, mood_lag_3, day_of_week,
       time_of_day, is_weekend, target_mood, mood_class,
       CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM ordered
"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded unstratified split with exactly ceil(20%) test rows."""
    return splits.random_split(_features(spark, data_dir), 0.2, 42).select(*FEATURE_COLUMNS, "split")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the eight model features with the population std of all rows."""
    z = models.standardize(_features(spark, data_dir))
    return z.select("id", "datetime", "mood_class", *[f"z_{c}" for c in MODEL_FEATURES])


STANDARDIZE_FEATURES_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in MODEL_FEATURES) + \
    " FROM feature_export)\nSELECT id, datetime, mood_class, " + ", ".join(
    f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z_{c}" for c in MODEL_FEATURES) + \
    " FROM feature_export, s"


def _ordered_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split = splits.ordered_split(_features(spark, data_dir), SUBJECT_ORDER)
    return (split.where(F.col("split") == "train").drop("split"),
            split.where(F.col("split") == "test").drop("split"))


def forest_predictions(spark: SparkSession, data_dir: str):
    """(fitted forest, held-out rows with ``prediction``) on the positional split."""
    train, test = _ordered_train_test(spark, data_dir)
    model = models.random_forest(train)
    return model, models.predict_forest(model, test)


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions for the last 20% of rows in subject-then-time order."""
    _, pred = forest_predictions(spark, data_dir)
    return pred.select("id", "datetime", "mood_class", "prediction")


def forest_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the forest on held-out rows."""
    _, pred = forest_predictions(spark, data_dir)
    return models.confusion_matrix(pred)


def forest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the forest on held-out rows."""
    _, pred = forest_predictions(spark, data_dir)
    return models.classification_report(pred)


def network_predictions(spark: SparkSession, data_dir: str):
    """(fitted network, held-out rows with ``probability`` and ``prediction``)."""
    fe = _features(spark, data_dir)
    z = models.standardize(fe, MODEL_FEATURES, prefix="z_")
    zcols = [f"z_{c}" for c in MODEL_FEATURES]
    split = splits.random_split(z, 0.2, 42)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test")
    model, temperature = models.calibrated_network(train, zcols)
    return model, models.predict_network(model, test, zcols, temperature)


def neural_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network class probabilities and predictions for the held-out rows."""
    _, pred = network_predictions(spark, data_dir)
    return pred.select("id", "datetime", "mood_class", "probability", "prediction")


def network_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out cross-entropy and accuracy of the network."""
    _, pred = network_predictions(spark, data_dir)
    return models.validation_metrics(pred)


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of predicting the class of the previous mood, on the positional test rows."""
    _, test = _ordered_train_test(spark, data_dir)
    pred = test.withColumn("prediction", discretize("mood_lag_1"))
    return models.classification_report(pred)


BASELINE_REPORT_SQL = f"""
WITH {ORDERED_FEATURES_CTE},
t AS (SELECT mood_class AS y, CASE WHEN mood_lag_1 < 4 THEN 0 WHEN mood_lag_1 <= 6 THEN 1 ELSE 2 END AS p
      FROM ordered WHERE pos >= floor(0.8 * n)),
cls AS (SELECT y AS c FROM t UNION SELECT p FROM t),
per AS (SELECT c, (SELECT count(*) FROM t WHERE y = c AND p = c) AS tp,
               (SELECT count(*) FROM t WHERE p = c) AS np, (SELECT count(*) FROM t WHERE y = c) AS support
        FROM cls),
sc AS (SELECT c, support, tp, CASE WHEN np = 0 THEN 0.0 ELSE tp / np END AS precision,
              CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM sc)
SELECT CAST(c AS VARCHAR) AS label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support) FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
"""
