"""Profiling queries against their plain-SQL statements."""

import pytest

from moodweave.plans import profiling as q
from tests.oracle import assert_same

CASES = [
    (q.column_profile, q.COLUMN_PROFILE_SQL, ["column_name"]),
    (q.dataset_summary, q.DATASET_SUMMARY_SQL, None),
    (q.variable_stats, q.VARIABLE_STATS_SQL, ["variable"]),
    (q.cardinality, q.CARDINALITY_SQL, ["column_name"]),
    (q.time_span, q.TIME_SPAN_SQL, None),
    (q.variable_counts, q.VARIABLE_COUNTS_SQL, ["variable"]),
    (q.variable_ranges, q.VARIABLE_RANGES_SQL, ["variable"]),
    (q.missing_by_subject, q.MISSING_BY_SUBJECT_SQL, ["id"]),
    (q.robust_stats, q.ROBUST_STATS_SQL, ["variable"]),
    (q.absent_variables, q.ABSENT_VARIABLES_SQL, ["variable"]),
    (q.variable_first_seen, q.VARIABLE_FIRST_SEEN_SQL, ["variable"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql, key):
    assert_same(query(spark, odd_dir), sql, odd_dir, key)


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_dir, query, sql, key):
    assert_same(query(spark, small_dir), sql, small_dir, key)


def test_overview_lines_and_null_counts(spark, odd_dir):
    assert_same(q.dataset_overview_lines(spark, odd_dir), q.DATASET_OVERVIEW_LINES_SQL, odd_dir, ["position"])
    from moodweave.operators.profile import variable_null_counts
    from moodweave.sources.readings import load_valid
    assert_same(variable_null_counts(load_valid(spark, odd_dir)), q.VARIABLE_NULL_COUNTS_SQL, odd_dir, ["variable"])
    assert_same(load_valid(spark, odd_dir), q.VALID_READINGS_SQL, odd_dir, ["seq"])


def test_formatted_statistics(spark, odd_dir):
    rows = {r["variable"]: r for r in q.variable_statistics_formatted(spark, odd_dir).collect()}
    mood = rows["mood"]
    assert mood["type"] == "Categorical" and mood["min"] == "-" and mood["most_frequent"].endswith(".0")
    screen = rows["screen"]
    assert screen["type"] == "Continuous" and screen["most_frequent"] == "-"
    assert len(screen["mean"].split(".")[1]) == 2
    float(screen["min"]), float(screen["max"])


def test_missing_statistics_print_as_dash(spark):
    from moodweave.plans.profiling import format_statistics
    rows = [("mood", "Categorical", 3, 0.0, None, None, None, None, None, 2, 7.0),
            ("screen", "Continuous", 4, 25.0, 1.5, 9.0, 4.25, 3.0, 1.125, 4, None)]
    stats = spark.createDataFrame(rows, "variable string, type string, records long, missing_pct double, "
                                        "min double, max double, mean double, median double, std double, "
                                        "unique_values long, most_frequent double")
    got = {r["variable"]: r.asDict() for r in format_statistics(stats).collect()}
    assert [got["mood"][c] for c in ("min", "max", "mean", "median", "std_dev", "most_frequent")] == \
        ["-", "-", "-", "-", "-", "7.0"]
    assert [got["screen"][c] for c in ("missing_pct", "mean", "median", "std_dev", "most_frequent")] == \
        ["25.0", "4.25", "3.00", "1.13", "-"]
