"""Streaming jobs run over a study folder until they have caught up.

Each function streams the folder's ``readings*.parquet``, files or folders of
files, with an ``availableNow`` trigger, keeps its checkpoint and outputs in a new folder
below the session's shared checkpoint directory, and returns the resulting
table.  The same jobs run continuously with ``available_now=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodweave.session import join_path, scratch_path
from moodweave.sources.readings import read_catalog
from moodweave.streaming import aggregates, ingest, rolling

# Tables of readings in a study folder, and which of their files to stream.
READINGS_TABLES = "readings*.parquet"
EVERY_FILE = "*"


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated observations built by the streaming ingest."""
    root = scratch_path(spark, "stream-ingest")
    out = join_path(root, "out")
    ingest.ingest(spark, join_path(data_dir, READINGS_TABLES), read_catalog(spark, data_dir), out, join_path(root, "checkpoint"),
                  EVERY_FILE)
    return ingest.read_validated(spark, out)


def stream_daily_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pooled mood mean kept by a streaming aggregation."""
    root = scratch_path(spark, "stream-daily-mood")
    out = join_path(root, "out")
    aggregates.daily_mood(spark, join_path(data_dir, READINGS_TABLES), out, join_path(root, "checkpoint"), EVERY_FILE)
    return aggregates.read_daily_mood(spark, out)


def stream_variable_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-variable row and null counts kept by a streaming aggregation."""
    root = scratch_path(spark, "stream-variable-counts")
    out = join_path(root, "out")
    aggregates.variable_counts(spark, join_path(data_dir, READINGS_TABLES), read_catalog(spark, data_dir), out,
                               join_path(root, "checkpoint"), EVERY_FILE)
    return aggregates.read_variable_counts(spark, out)


def stream_rolling_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-day rolling mood statistics maintained from a readings stream."""
    root = scratch_path(spark, "stream-rolling-mood")
    out = join_path(root, "out")
    rolling.rolling_mood(spark, join_path(data_dir, READINGS_TABLES), out, join_path(root, "checkpoint"), EVERY_FILE)
    return rolling.read_rolling_mood(spark, out)
