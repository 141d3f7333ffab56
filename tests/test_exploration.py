"""Exploration queries against their plain-SQL statements."""

import math

import numpy as np
import pytest

from moodweave.operators import stats
from moodweave.plans import exploration as q
from tests.oracle import assert_same

CASES = [
    (q.daily_mean, q.DAILY_MEAN_SQL, ["date"]),
    (q.weekday_mean, q.WEEKDAY_MEAN_SQL, ["position"]),
    (q.weekly_mean, q.WEEKLY_MEAN_SQL, ["iso_week"]),
    (q.hourly_mean, q.HOURLY_MEAN_SQL, ["hour"]),
    (q.family_totals, q.FAMILY_TOTALS_SQL, ["category"]),
    (q.daily_family_sums, q.DAILY_FAMILY_SUMS_SQL, ["date", "category"]),
    (q.top_subjects, q.TOP_SUBJECTS_SQL, ["rank"]),
    (q.top_subject_series, q.TOP_SUBJECT_SERIES_SQL, ["seq"]),
    (q.histogram, q.HISTOGRAM_SQL, ["variable", "bin"]),
    (q.kde_curve, q.KDE_CURVE_SQL, ["variable", "point"]),
    (q.skewness, q.SKEWNESS_SQL, ["variable"]),
    (q.value_counts, q.VALUE_COUNTS_SQL, ["variable", "value"]),
    (q.mood_box_by_weekday, q.MOOD_BOX_BY_WEEKDAY_SQL, ["position"]),
    (q.mood_box_by_subject, q.MOOD_BOX_BY_SUBJECT_SQL, ["id"]),
    (q.affect_pairs, q.AFFECT_PAIRS_SQL, ["valence_seq", "arousal_seq"]),
    (q.affect_hexbin, q.AFFECT_HEXBIN_SQL, ["cx", "cy"]),
    (q.daily_pairs, q.DAILY_PAIRS_SQL, ["x_variable", "date"]),
    (q.daily_mood_fits, q.DAILY_MOOD_FITS_SQL, ["x_variable"]),
    (q.daily_usage_matrix, q.DAILY_USAGE_MATRIX_SQL, ["date", "category"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql, key):
    assert_same(query(spark, odd_dir), sql, odd_dir, key, rel=1e-7)


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_dir, query, sql, key):
    assert_same(query(spark, small_dir), sql, small_dir, key, rel=1e-7)


MORE = [
    (q.pivot_variables, q.PIVOT_VARIABLES_SQL, ["id", "time"]),
    (q.variable_correlation, q.VARIABLE_CORRELATION_SQL, ["a", "b"]),
    (q.usage_correlation, q.USAGE_CORRELATION_SQL, ["a", "b"]),
    (q.distribution_profile, q.DISTRIBUTION_PROFILE_SQL, ["variable", "kind", "bin", "value"]),
]


@pytest.mark.parametrize("query,sql,key", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_wide_and_pair_tables(spark, which, query, sql, key):
    from tests.conftest import study_dir
    d = study_dir(which)
    # The odd copy stores its catalog rows shuffled, which reorders pivoted columns.
    assert_same(query(spark, d), sql, d, key, rel=1e-7, abs_=1e-9, by_name=True)


def test_density_of_far_values_is_zero_between_them(spark):
    rows = [("far", float(v)) for v in [0.0] * 5000 + [0.001] * 5000 + [1e6]]
    curve = {r.point: r for r in stats.kde_curve(spark.createDataFrame(rows, "variable string, value double"), "far").collect()}
    h = np.std([v for _, v in rows], ddof=1) * len(rows) ** -0.2
    assert sorted(curve) == list(range(200))
    for r in curve.values():
        z = (r.x - np.array([v for _, v in rows])) / h
        assert math.isclose(r.density, np.exp(-z * z / 2).sum() / (len(rows) * h * math.sqrt(2 * math.pi)), rel_tol=1e-9, abs_tol=1e-300)
    assert curve[100].density == 0 < curve[199].density
