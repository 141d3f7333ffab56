"""Streaming five-day rolling mood statistics that correct for late readings.

State lives in two Parquet tables partitioned by ``(bucket, week)``, where
``bucket`` is a hash of the subject and ``week`` counts seven-day blocks
since 1970-01-01:

* ``history``: every accepted mood reading, appended per micro-batch;
* ``result``: one row per reading with its rolling count, mean and std.

A reading at time ``t`` can only change rows of its subject in
``[t, t + span)``.  Each batch therefore recomputes just the ``(bucket, week)``
partitions holding the days ``date(t)`` to ``date(t) + span`` of its
readings, from the history rows of those partitions and the ``span`` days
before them, and overwrites exactly those result partitions.  The work per
batch follows the batch, not the table.  Replays are harmless: history is
read de-duplicated on ``seq`` and result partitions are overwritten, never
appended.

The bucket count is fixed when the output folder is first used: it is
chosen from the source's row count (a metadata-only count), so that
partitions stay a sensible size from a small study to a very large one, and
stored in the folder's ``layout`` table so a restart keeps it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.operators.features import rolling_stats
from moodweave.session import join_path
from moodweave.sources import schemas
from moodweave.streaming.aggregates import mood_stream
from moodweave.streaming.common import read_readings_stream, run_until_caught_up

SPAN_DAYS = 5

# Raw source readings per subject bucket; the bucket count is the next power
# of two of rows / ROWS_PER_BUCKET, at most MAX_BUCKETS.
ROWS_PER_BUCKET = 1 << 30
MAX_BUCKETS = 1 << 14

HISTORY = "history"
RESULT = "result"
LAYOUT = "layout"

_HISTORY_DDL = "seq bigint, id string, time timestamp_ntz, value double, bucket int, week int"
_RESULT_DDL = ("seq bigint, id string, time timestamp_ntz, value double, window_count bigint, "
               "mood_5day_mean double, mood_5day_std double, bucket int, week int")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def _week(date: Column) -> Column:
    """Seven-day blocks since 1970-01-01."""
    return F.floor(F.datediff(date, F.lit("1970-01-01").cast("date")) / 7).cast("int")


def buckets_for_rows(rows: int) -> int:
    """Subject buckets for a source of ``rows`` readings (a power of two)."""
    want = max(1, -(-rows // ROWS_PER_BUCKET))
    return min(MAX_BUCKETS, 1 << (want - 1).bit_length())


def layout_buckets(spark: SparkSession, source_dir: str, out_dir: str, pattern: str) -> int:
    """The output folder's bucket count, chosen and stored on first use."""
    path = join_path(out_dir, LAYOUT)
    try:
        return int(spark.read.schema("buckets int").parquet(path).first()["buckets"])
    except AnalysisException:
        pass
    rows = (spark.read.schema(schemas.READINGS).option("pathGlobFilter", pattern)
            .parquet(source_dir).count())
    buckets = buckets_for_rows(rows)
    spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(path)
    return buckets


def _process(spark: SparkSession, out_dir: str, span_days: int, buckets: int):
    history = join_path(out_dir, HISTORY)
    result = join_path(out_dir, RESULT)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            batch.select("seq", "id", "time", "value", "bucket", "week").write.mode("append") \
                .partitionBy("bucket", "week").parquet(history)
            touched = batch.select("bucket", "date").distinct()
            days = touched.select("bucket", F.explode(F.sequence(
                F.col("date"), F.date_add("date", span_days))).alias("day"))
            affected = days.select("bucket", _week(F.col("day")).alias("week")).distinct()
            # Rows of week w look back span days, into weeks from
            # floor((7 w - span) / 7) up to w.
            context = affected.select("bucket", F.explode(F.sequence(
                F.floor((F.col("week") * 7 - span_days) / 7).cast("int"), F.col("week")))
                .alias("week")).distinct()
            hist = (spark.read.schema(_HISTORY_DDL).parquet(history)
                    .join(context, ["bucket", "week"], "left_semi").dropDuplicates(["seq"]))
            stats = rolling_stats(hist.select("seq", "id", "time", "value"))
            stats = stats.withColumn("bucket", _bucket(buckets)) \
                .withColumn("week", _week(F.to_date("time"))) \
                .join(affected, ["bucket", "week"], "left_semi")
            (stats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket", "week").parquet(result))
        finally:
            batch.unpersist()
    return run


def rolling_mood(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                 pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                 span_days: int = SPAN_DAYS, available_now: bool = True,
                 buckets: int | None = None):
    """Maintain per-subject rolling mood statistics from a readings stream.

    ``buckets`` fixes the subject bucket count; by default the output folder's
    stored layout is used, or chosen from the source on first use.
    """
    if buckets is None:
        buckets = layout_buckets(spark, source_dir, out_dir, pattern)
    mood = mood_stream(read_readings_stream(spark, source_dir, pattern, max_files_per_trigger))
    date = F.to_date("time")
    mood = (mood.where(F.col("value").isNotNull())
            .select("seq", "id", "time", "value", _bucket(buckets).alias("bucket"),
                    date.alias("date"), _week(date).alias("week")))
    writer = (mood.writeStream.foreachBatch(_process(spark, out_dir, span_days, buckets))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        run_until_caught_up(query)
    return query


def read_rolling_mood(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(_RESULT_DDL).parquet(join_path(out_dir, RESULT)).select(
        "seq", "id", "time", "value", "window_count", "mood_5day_mean", "mood_5day_std")
