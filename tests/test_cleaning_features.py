"""Cleaning and feature queries against their plain-SQL statements."""

import pytest

from moodweave.plans import cleaning as c
from moodweave.plans import features as f
from tests.oracle import assert_same

CASES = [
    (c.encode_ids, c.ENCODE_IDS_SQL, ["id"]),
    (c.calendar_features, c.CALENDAR_FEATURES_SQL, ["seq"]),
    (c.clean_observations, c.CLEAN_OBSERVATIONS_SQL, ["seq"]),
    (c.knn_impute, c.KNN_IMPUTE_SQL, ["seq"]),
    (c.impute_k_selection, c.IMPUTE_K_SELECTION_SQL, ["variable", "k"]),
    (c.repair_discrete_outliers, c.REPAIR_DISCRETE_OUTLIERS_SQL, ["seq"]),
    (c.rolling_quantiles, c.ROLLING_QUANTILES_SQL, ["seq"]),
    (c.repair_rolling_outliers, c.REPAIR_ROLLING_OUTLIERS_SQL, ["seq"]),
    (f.rolling_mood_stats, f.ROLLING_MOOD_STATS_SQL, ["seq"]),
    (f.mood_lags, f.MOOD_LAGS_SQL, ["seq"]),
    (f.temporal_features, f.TEMPORAL_FEATURES_SQL, ["seq"]),
    (f.labelled_features, f.LABELLED_FEATURES_SQL, ["seq"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql, key):
    assert_same(query(spark, odd_dir), sql, odd_dir, key, rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("query,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql_small(spark, small_dir, query, sql, key):
    assert_same(query(spark, small_dir), sql, small_dir, key, rel=1e-9, abs_=1e-9)


def test_one_hot_variables(spark, odd_dir):
    assert_same(c.one_hot_variables(spark, odd_dir), c.ONE_HOT_VARIABLES_SQL, odd_dir, ["seq"])
