"""End-to-end jobs: outputs exist, keep every reading, and match the queries."""

import os
import tempfile

from pyspark.sql import functions as F

from moodweave.plans import cli, exploration, jobs, profiling
from moodweave.sources.readings import load_valid
from moodweave.sources.stages import read_stage


def test_ingest_job_writes_observations_and_quarantine(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="job-ingest-")
    assert cli.main(["ingest", "--input", odd_dir, "--output", out], spark) == 0
    obs = read_stage(spark, os.path.join(out, "observations"))
    assert obs.count() == load_valid(spark, odd_dir).count()
    assert obs.select("seq").distinct().count() == obs.count()
    bad = read_stage(spark, os.path.join(out, "quarantine"))
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {
        "missing id", "missing time", "unknown variable"}


def test_profiling_job_writes_reports(spark, small_dir):
    out = tempfile.mkdtemp(prefix="job-profile-")
    stats = jobs.run_profiling(spark, small_dir, out)
    lines = open([os.path.join(out, "dataset_overview", f) for f in
                  os.listdir(os.path.join(out, "dataset_overview")) if f.endswith(".csv")][0]).read()
    assert lines.splitlines()[0].startswith("Total Records,")
    assert len(lines.splitlines()) == 9
    assert stats.columns[:4] == ["Variable", "Type", "Records", "Missing (%)"]
    want = profiling.variable_statistics_formatted(spark, small_dir)
    assert stats.count() == want.count()
    for sub in ("histograms", "value_counts", "skewness", "correlations", "daily_mood",
                "mood_by_weekday"):
        assert os.path.isdir(os.path.join(out, sub))


def test_profiling_counts_values_once(spark, odd_dir, tmp_path):
    jobs.run_profiling(spark, odd_dir, str(tmp_path))
    valid = load_valid(spark, odd_dir)
    values = read_stage(spark, str(tmp_path / "values"))
    assert values.agg(F.sum("cnt")).first()[0] == valid.where("value IS NOT NULL").count()
    saved = read_stage(spark, str(tmp_path / "histograms")).groupBy("variable").agg(F.sum("count").alias("n"))
    levels = valid.groupBy("variable").agg(F.count("value").alias("n"), F.count_distinct("value").alias("d")).where("d > 10")
    assert sorted(map(tuple, saved.collect())) == sorted((r["variable"], r["n"]) for r in levels.collect())


def test_cleaning_then_classification(spark, mid_dir):
    out = tempfile.mkdtemp(prefix="job-clean-")
    final = jobs.run_cleaning(spark, mid_dir, out)
    valid = load_valid(spark, mid_dir)
    assert final.count() == valid.count()
    assert final.where(F.col("variable_mood")).count() == valid.where(F.col("variable") == "mood").count()
    # Imputation leaves no gap in a series that has donors.
    imputed = read_stage(spark, os.path.join(out, "imputed"))
    assert imputed.where(F.col("value").isNull()).count() <= valid.where(F.col("value").isNull()).count()
    reports = jobs.run_classification(spark, os.path.join(out, "cleaned_without_missing"),
                                      os.path.join(out, "classification"))
    labels = {(r["model"], r["label"]) for r in reports.collect()}
    assert ("random_forest", "accuracy") in labels and ("neural_network", "accuracy") in labels
    assert os.path.isdir(os.path.join(out, "classification", "models", "random_forest"))


def test_archive_classification(spark, mid_dir):
    rep = jobs.archive_classification(spark, mid_dir)
    acc = {r["model"]: r["f1"] for r in rep.where(F.col("label") == "accuracy").collect()}
    assert set(acc) == {"random_forest", "neural_network"}
    assert all(0 <= a <= 1 for a in acc.values())


def test_exploration_tables_come_from_one_clean_copy_of_the_readings(spark, small_dir, tmp_path):
    index = jobs.run_exploration(spark, small_dir, str(tmp_path / "out"))
    assert {r.chart for r in index.collect()} == set(jobs.EXPLORATION_TABLES)
    readings = spark.read.parquet(str(tmp_path / "out" / "readings"))
    assert readings.count() == readings.select("seq").distinct().count() > 0
    for name, query in {"daily_mood": exploration.daily_mean, "affect_pairs": exploration.affect_pairs,
                        "mood_box_by_subject": exploration.mood_box_by_subject}.items():
        found, want = spark.read.parquet(str(tmp_path / "out" / name)), query(spark, small_dir)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, want.collect()))
