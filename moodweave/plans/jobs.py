"""End-to-end study jobs: ingest, profiling, cleaning, classification,
exploration and the whole flow.

Each ``run_*`` function reads an input folder and writes its tables into an
output folder; stages are written and read back, which also keeps Spark
lineage short between them.  The ``(spark, data_dir)`` functions at the end run
a job into a fresh folder below the shared checkpoint directory and return
its main table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.functions.calendar import day_of_week
from moodweave.operators import cleaning as clean
from moodweave.operators import models
from moodweave.operators import profile as prof
from moodweave.operators import splits
from moodweave.operators import stats
from moodweave.operators.quantiles import value_counts_of
from moodweave.plans import exploration, saved_tables
from moodweave.plans.classification import SUBJECT_ORDER
from moodweave.session import join_path, scratch_path
from moodweave.sources import schemas
from moodweave.sources.readings import (
    declared_names, distinct_readings, of_declared, read_catalog, read_csv_readings, read_feature_export, read_readings,
    with_quarantine_reason,
)
from moodweave.sources.stages import read_stage, write_stage

# ---------------------------------------------------------------- ingest

def run_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Validate the raw export, quarantine bad rows, write the observation table.

    Outputs ``observations`` (one row per distinct ``seq`` of valid rows) and
    ``quarantine`` (invalid rows with the first rule they break).
    """
    raw = read_readings(spark, input_dir)
    catalog = read_catalog(spark, input_dir)
    checked = with_quarantine_reason(raw, catalog)
    valid = checked.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["seq"])
    bad = checked.where(F.col("reason").isNotNull())
    write_stage(valid, join_path(output_dir, "observations"))
    write_stage(bad, join_path(output_dir, "quarantine"))
    return read_stage(spark, join_path(output_dir, "observations"), schemas.READINGS)


def run_csv_ingest(spark: SparkSession, export: str, input_dir: str, output_dir: str) -> DataFrame:
    """The same for an export in CSV text, a file or a folder, with the catalog of ``input_dir``.

    Lines that do not fit the declared types go to ``quarantine`` as text.
    The text is parsed once, into the table ``lines``.
    """
    checked = with_quarantine_reason(read_csv_readings(spark, export), read_catalog(spark, input_dir))
    lines = write_stage(checked, join_path(output_dir, "lines"))
    checked = read_stage(spark, lines, checked.schema)
    write_stage(checked.where("reason IS NULL").drop("reason", "unreadable").dropDuplicates(["seq"]), join_path(output_dir, "observations"))
    write_stage(checked.where("reason IS NOT NULL"), join_path(output_dir, "quarantine"))
    return read_stage(spark, join_path(output_dir, "observations"), schemas.READINGS)


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated observation table written by the ingest job."""
    return run_ingest(spark, data_dir, scratch_path(spark, "ingest"))


# ---------------------------------------------------------------- profiling

def run_profiling(spark: SparkSession, input_dir: str, output_dir: str,
                  observations: DataFrame | None = None) -> DataFrame:
    """Write the dataset overview, the variable statistics table and the tables
    behind the distribution, correlation and mood charts.

    Readings are counted by value once, into the table ``values``.
    """
    if observations is None:
        observations = run_ingest(spark, input_dir, join_path(output_dir, "ingest"))
    saved_tables.save_overview(observations, output_dir)
    values = _stored(spark, value_counts_of(observations, ["variable"], "value"), join_path(output_dir, "values"))
    statistics = saved_tables.save_statistics(observations, output_dir, values)
    write_stage(stats.histogram(observations, target=None, values=values), join_path(output_dir, "histograms"))
    write_stage(stats.value_counts(observations, values=values), join_path(output_dir, "value_counts"))
    write_stage(stats.skewness(observations), join_path(output_dir, "skewness"))
    write_stage(exploration.measured_correlation(observations, read_catalog(spark, input_dir)),
                join_path(output_dir, "correlations"))
    mood = observations.where(F.col("variable") == "mood")
    write_stage(prof.daily_mean(mood), join_path(output_dir, "daily_mood"))
    box = stats.box_stats(mood.withColumn("position", day_of_week("time")), ["position"])
    write_stage(box, join_path(output_dir, "mood_by_weekday"))
    return statistics


def profiling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-variable statistics in the saved text format, after writing every
    profiling table to a fresh folder."""
    return saved_tables.untitled_statistics(run_profiling(spark, data_dir, scratch_path(spark, "profiling")))


# ---------------------------------------------------------------- cleaning

def _as_series(cleaned: DataFrame) -> DataFrame:
    """What the series operators need of cleaned rows; the calendar columns follow from ``time``."""
    return cleaned.withColumnRenamed("datetime", "time").select(*clean.OBSERVATION_COLUMNS)


def run_cleaning(spark: SparkSession, input_dir: str, output_dir: str,
                 observations: DataFrame | None = None) -> DataFrame:
    """Raw export to the cleaned, imputed, repaired and one-hot encoded table.

    Writes ``cleaned_with_missing`` (before imputation), ``missing_by_column``
    and ``missing_by_subject`` reports, ``imputed``, ``correlation_before_repair``
    and ``cleaned_without_missing`` (the final table).
    """
    if observations is None:
        observations = run_ingest(spark, input_dir, join_path(output_dir, "ingest"))
    catalog = read_catalog(spark, input_dir)
    cleaned = saved_tables.save_cleaned(observations, output_dir)

    series = _as_series(cleaned)
    imputed = clean.knn_impute(series, clean.KNN_K)
    imputed_path = join_path(output_dir, "imputed")
    write_stage(clean.with_calendar(imputed), imputed_path)
    imputed = read_stage(spark, imputed_path)
    numeric = ["value", "id", "month", "day", "hour", "minute", "second", "day_of_week",
               "time_of_day", "is_weekend"]
    write_stage(stats.correlation_matrix(imputed, numeric),
                join_path(output_dir, "correlation_before_repair"))

    repaired = clean.with_calendar(clean.handle_outliers(_as_series(imputed)))
    names = declared_names(catalog)
    final = clean.one_hot(repaired, names)
    final_path = join_path(output_dir, "cleaned_without_missing")
    write_stage(final, final_path)
    return read_stage(spark, final_path)


def cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final cleaned, one-hot encoded observation table."""
    return run_cleaning(spark, data_dir, scratch_path(spark, "cleaning"))


# ---------------------------------------------------------------- classification

def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    return read_stage(spark, write_stage(df, path))


def _report_both(spark: SparkSession, labelled: DataFrame, output_dir: str,
                 order: list[str]) -> DataFrame:
    """Train and evaluate both classifiers; save models, predictions and reports."""
    split = splits.ordered_split(labelled, order)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    forest = models.random_forest(train)
    forest.write().overwrite().save(join_path(output_dir, "models", "random_forest"))
    fpred = _stored(spark, models.predict_forest(forest, test), join_path(output_dir, "predictions", "random_forest"))

    z = models.standardize(labelled)
    zcols = [f"z_{c}" for c in schemas.MODEL_FEATURES]
    zsplit = splits.random_split(z, 0.2, 42)
    network = models.neural_network(zsplit.where(F.col("split") == "train"), cols=zcols)
    network.write().overwrite().save(join_path(output_dir, "models", "neural_network"))
    npred = _stored(spark, models.predict_network(network, zsplit.where(F.col("split") == "test"), zcols),
                    join_path(output_dir, "predictions", "neural_network"))

    rf = models.classification_report(fpred).select(F.lit("random_forest").alias("model"), "*")
    nn = models.classification_report(npred).select(F.lit("neural_network").alias("model"), "*")
    reports = rf.unionByName(nn)
    write_stage(reports, join_path(output_dir, "reports"))
    write_stage(models.confusion_matrix(fpred), join_path(output_dir, "forest_confusion"))
    write_stage(models.validation_metrics(npred), join_path(output_dir, "network_validation"))
    return read_stage(spark, join_path(output_dir, "reports"))


def run_classification(spark: SparkSession, cleaned_path: str, output_dir: str) -> DataFrame:
    """Reload the saved cleaned table, build and save features and labels,
    then train and report both classifiers."""
    cleaned = read_stage(spark, cleaned_path)
    mood = cleaned.where(F.col("variable_mood")).select(
        "seq", "id", F.col("datetime").alias("time"), "value")
    labelled = saved_tables.save_labelled(saved_tables.save_features(mood, output_dir), output_dir)
    order = ["id", "datetime", "seq"]
    return _report_both(spark, labelled, output_dir, order)


def classification_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of both classifiers trained on features of the cleaned table."""
    root = scratch_path(spark, "classification")
    run_cleaning(spark, data_dir, join_path(root, "cleaning"))
    return run_classification(spark, join_path(root, "cleaning", "cleaned_without_missing"),
                              join_path(root, "classification"))


def run_archive_classification(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Both classifiers on the saved labelled feature table, as stored."""
    labelled = read_feature_export(spark, input_dir)
    preview = labelled.orderBy(*SUBJECT_ORDER).limit(5)
    write_stage(preview, join_path(output_dir, "preview"))
    preview.show(truncate=False)
    return _report_both(spark, labelled, output_dir, SUBJECT_ORDER)


def archive_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out reports of both classifiers on the saved labelled feature table;
    the fitted models are saved beside them."""
    return run_archive_classification(spark, data_dir, scratch_path(spark, "archive-classification"))


# ---------------------------------------------------------------- exploration

# The table behind each chart, from valid readings, those of mood, and the daily pairs once they are written.
EXPLORATION_TABLES = {
    "mood_values": lambda valid, mood, days: stats.value_counts(valid).where(F.col("variable") == "mood"),
    "daily_mood": lambda valid, mood, days: prof.daily_mean(mood),
    "weekday_mood": lambda valid, mood, days: prof.weekday_mean(mood),
    "weekly_mood": lambda valid, mood, days: prof.weekly_mean(mood),
    "hourly_mood": lambda valid, mood, days: prof.hourly_mean(mood),
    "app_totals": lambda valid, mood, days: prof.family_totals(valid),
    "top_subject_series": lambda valid, mood, days: prof.top_subject_series(mood, 5),
    "affect_pairs": lambda valid, mood, days: exploration.pairs_of_affect(valid),
    "affect_hexbin": lambda valid, mood, days: stats.hexbin(exploration.pairs_of_affect(valid), "valence", "arousal"),
    "daily_pairs": lambda valid, mood, days: exploration.pairs_of_days(valid),
    "daily_mood_fits": lambda valid, mood, days: stats.linear_fit(days(), keys=["x_variable"]),
    "daily_mood_fit_band": lambda valid, mood, days: stats.linear_fit_band(days(), keys=["x_variable"]),
    "mood_box_by_subject": lambda valid, mood, days: stats.box_stats(mood, ["id"]),
    "daily_usage": lambda valid, mood, days: stats.daily_usage_matrix(valid),
    "usage_correlation": lambda valid, mood, days: exploration.correlation_of_usage(valid),
}


def run_exploration(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the table behind each exploration chart; returns ``(chart, rows)``.

    The export is read and freed of copies once, into the table ``readings``.
    """
    readings = _stored(spark, distinct_readings(read_readings(spark, input_dir)), join_path(output_dir, "readings"))
    valid = of_declared(readings, read_catalog(spark, input_dir))
    mood = readings.where(F.col("variable") == "mood")
    counts = []
    for name, table in EXPLORATION_TABLES.items():
        path = join_path(output_dir, name)
        write_stage(table(valid, mood, lambda: read_stage(spark, join_path(output_dir, "daily_pairs"))), path)
        counts.append((name, read_stage(spark, path).count()))
    return spark.createDataFrame(counts, "chart string, rows bigint")


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the exploration tables written to a fresh folder."""
    return run_exploration(spark, data_dir, scratch_path(spark, "exploration"))


# ---------------------------------------------------------------- whole study

def run_study(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Ingest, profile, clean, build features and labels, train and evaluate."""
    observations = run_ingest(spark, input_dir, join_path(output_dir, "ingest"))
    run_profiling(spark, input_dir, join_path(output_dir, "profiling"), observations)
    run_cleaning(spark, input_dir, join_path(output_dir, "cleaning"), observations)
    return run_classification(spark, join_path(output_dir, "cleaning", "cleaned_without_missing"),
                              join_path(output_dir, "classification"))


def study_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out reports of both classifiers after the whole study flow."""
    return run_study(spark, data_dir, scratch_path(spark, "study"))
