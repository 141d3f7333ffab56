"""Running aggregates over a readings stream: daily mood and per-variable counts.

Readings are de-duplicated on ``seq`` by the stream's state, then folded into
a stateful aggregation with no watermark, so late rows update their own group
whenever they arrive.  The aggregate state is one row per group (a calendar
date or a declared variable); the state that recognises copies holds every
``seq`` seen and grows with the stream, so it belongs on disk.  Each
micro-batch receives the complete aggregate and overwrites the result table,
which makes replays after a stop harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.sources.readings import normalise, of_declared, strip
from moodweave.streaming.common import read_readings_stream, run_until_caught_up


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _run(agg: DataFrame, out_path: str, checkpoint_dir: str, available_now: bool = True):
    writer = (agg.writeStream.outputMode("complete").foreachBatch(_overwrite(out_path))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        run_until_caught_up(query)
    return query


def mood_stream(stream: DataFrame, variable: str = "mood") -> DataFrame:
    """Valid, de-duplicated readings of one variable from a raw stream."""
    rows = stream.where(F.col("id").isNotNull() & F.col("time").isNotNull()
                        & (strip("variable") == F.lit(variable)))
    return normalise(rows).dropDuplicates(["seq"])


def daily_mood(spark: SparkSession, source_dir: str, out_path: str, checkpoint_dir: str,
               pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
               available_now: bool = True):
    """Keep ``(date, readings, mood_sum)`` per calendar date up to date."""
    mood = mood_stream(read_readings_stream(spark, source_dir, pattern, max_files_per_trigger))
    agg = (mood.where(F.col("value").isNotNull()).groupBy(F.to_date("time").alias("date"))
           .agg(F.count("value").alias("readings"), F.sum("value").alias("mood_sum")))
    return _run(agg, out_path, checkpoint_dir, available_now)


def read_daily_mood(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema("date date, readings bigint, mood_sum double").parquet(out_path) \
        .select("date", "readings", (F.col("mood_sum") / F.col("readings")).alias("mood_mean"))


def variable_counts(spark: SparkSession, source_dir: str, catalog: DataFrame, out_path: str,
                    checkpoint_dir: str, pattern: str = "*.parquet",
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep ``(variable, rows, null_values)`` per declared variable up to date."""
    raw = read_readings_stream(spark, source_dir, pattern, max_files_per_trigger)
    rows = normalise(raw.where(F.col("id").isNotNull() & F.col("time").isNotNull()))
    agg = (of_declared(rows, catalog).dropDuplicates(["seq"]).groupBy("variable")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("value").isNull()).alias("null_values")))
    return _run(agg, out_path, checkpoint_dir, available_now)


def read_variable_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema("variable string, rows bigint, null_values bigint").parquet(out_path)
