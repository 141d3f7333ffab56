"""Running totals and splits against rows summed one after the other."""

import random

import pytest
from pyspark.sql import functions as F

from moodweave.operators.ordering import running_totals


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_running_totals_equal_a_loop(spark, keys):
    rng = random.Random(1)
    rows = [(rng.choice(["hot", "hot", "hot", None, "x"]), i, rng.choice([None, 1.5, -2.0, float("nan")]), rng.randrange(5)) for i in range(3000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, i int, v double, c long").repartition(5)
    found = running_totals(df, ["i"], keys, "c", before="v", total="all")
    assert found.columns == ["k", "i", "c", "v", "all"]
    sums, want = {}, {}
    for k, i, _, c in sorted(rows, key=lambda r: r[1]):
        own = k if keys else 0
        want[i] = (own, sums.get(own, 0))
        sums[own] = sums.get(own, 0) + c
    assert {r.i: (r.v, r["all"]) for r in found.collect()} == {i: (b, sums[own]) for i, (own, b) in want.items()}


def test_a_large_group_spreads_over_tasks(spark):
    df = spark.range(50_000).select(F.lit("hot").alias("k"), F.lit(1).alias("same"))
    found = running_totals(df, ["same"], ["k"])
    assert sorted(r[0] for r in found.select("before").collect()) == list(range(50_000))


def test_positions_leave_rows_in_ranges_of_equal_size(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        found = running_totals(spark.range(4_000 * parts), ["id"]).groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("n"), F.min(F.col("before") == F.col("id")).alias("right")).collect()
        assert all(r["right"] for r in found)
        assert max(r["n"] for r in found) < 6_000
    finally:
        spark.conf.set(setting, before)
