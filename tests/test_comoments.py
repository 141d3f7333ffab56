"""Correlations of many columns against numpy."""

import numpy as np
import pytest

from moodweave.operators.stats import correlation_matrix


def test_correlations_of_sixty_columns_equal_numpy(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(1e6, 3, (400, 60)) + rng.normal(0, 2, (400, 1))
    names = [f"c{i:02}" for i in range(60)]
    df = spark.createDataFrame(data.tolist(), names).repartition(5)
    found = {(r.a, r.b): r["corr"] for r in correlation_matrix(df, names).collect()}
    want = np.corrcoef(data.T)
    assert len(found) == 60 * 59 // 2
    for i in range(60):
        for j in range(i + 1, 60):
            assert found[names[i], names[j]] == pytest.approx(want[i, j], abs=1e-9)


def test_nulls_count_for_their_pairs_only_and_constants_have_no_correlation(spark):
    rows = [(float(i), 2.0 * i if i % 3 else None, 0.1, None) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(4)
    found = {(r.a, r.b): (r.pairs, r["corr"]) for r in correlation_matrix(df, ["d", "c", "b", "a"], with_pairs=True).collect()}
    assert found.pop(("a", "b")) == (33, pytest.approx(1.0))
    assert found == {("a", "c"): (50, None), ("a", "d"): (0, None), ("b", "c"): (33, None), ("b", "d"): (0, None), ("c", "d"): (0, None)}
    empty = correlation_matrix(df.where("false"), ["a", "b"]).collect()
    assert [tuple(r) for r in empty] == [("a", "b", None)]
