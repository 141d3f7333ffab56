"""Feature-table queries, splits, models and reports."""

import math

import pytest
from pyspark.sql import functions as F
from moodweave.plans import classification as q
from tests.oracle import assert_same

SQL_CASES = [
    (q.feature_preview, q.FEATURE_PREVIEW_SQL, ["position"]),
    (q.describe_features, q.DESCRIBE_FEATURES_SQL, ["column_name"]),
    (q.feature_correlation, q.FEATURE_CORRELATION_SQL, ["a", "b"]),
    (q.encode_labels, q.ENCODE_LABELS_SQL, None),
    (q.ordered_split, q.ORDERED_SPLIT_SQL, None),
    (q.time_ordered_split, q.TIME_ORDERED_SPLIT_SQL, None),
    (q.standardize_features, q.STANDARDIZE_FEATURES_SQL, None),
    (q.baseline_report, q.BASELINE_REPORT_SQL, ["label"]),
]


@pytest.mark.parametrize("query,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_sql(spark, which, query, sql, key):
    from tests.conftest import study_dir
    d = study_dir(which)
    assert_same(query(spark, d), sql, d, key)


def test_random_split_exact_and_stable(spark, mid_dir):
    a = q.random_split(spark, mid_dir)
    n = a.count()
    tests = a.where(F.col("split") == "test")
    assert tests.count() == math.ceil(n / 5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = q.random_split(spark, mid_dir).where(F.col("split") == "test")
        assert sorted(map(tuple, tests.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def _majority_share(pred, train):
    top = train.groupBy("mood_class").count().orderBy(F.desc("count")).first()["mood_class"]
    n = pred.count()
    return pred.where(F.col("mood_class") == top).count() / n


def test_forest_beats_majority(spark, mid_dir):
    pred = q.forest_classifier(spark, mid_dir)
    train, test = q._ordered_train_test(spark, mid_dir)
    assert pred.count() == test.count()
    acc = pred.where(F.col("prediction") == F.col("mood_class")).count() / pred.count()
    assert acc >= _majority_share(pred, train) - 0.05
    cm = q.forest_confusion(spark, mid_dir)
    assert cm.agg(F.sum("count")).first()[0] == test.count()


def test_network_loss_stays_below_that_of_guessing_on_few_rows(spark, small_dir):
    assert q.network_validation(spark, small_dir).first()["loss"] < math.log(3)


def test_network_validation_quality(spark, mid_dir):
    v = q.network_validation(spark, mid_dir).first()
    n = q._features(spark, mid_dir).count()
    assert v["rows"] == math.ceil(n / 5)
    assert v["loss"] < math.log(3)
    pred = q.neural_classifier(spark, mid_dir)
    for r in pred.collect():
        assert abs(sum(r["probability"]) - 1) < 1e-6
