"""Streaming ingest: raw readings into the validated observation table.

Each micro-batch is normalised and checked; invalid rows go to a quarantine
table with their reason.  A ``seq`` seen in any earlier batch is dropped by
Spark's streaming de-duplication (its state is checkpointed, so a restart
does not forget it).  Late rows are kept: there is no watermark.

Both outputs are written per batch into ``batch=<id>`` folders with
overwrite, so a batch replayed after a failure replaces its own files
instead of adding a second copy.  Checkpoint and outputs live in folders the
caller names, normally below the cluster's shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.session import join_path
from moodweave.sources.readings import with_quarantine_reason
from moodweave.streaming.common import read_readings_stream, run_until_caught_up

VALIDATED = "validated"
QUARANTINE = "quarantine"


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid = batch.where(F.col("reason").isNull()).select("seq", "id", "time", "variable", "value")
            bad = batch.where(F.col("reason").isNotNull())
            valid.write.mode("overwrite").parquet(join_path(out_dir, VALIDATED, f"batch={batch_id}"))
            bad.write.mode("overwrite").parquet(join_path(out_dir, QUARANTINE, f"batch={batch_id}"))
        finally:
            batch.unpersist()
    return write


def start_ingest(spark: SparkSession, source_dir: str, catalog: DataFrame, out_dir: str,
                 checkpoint_dir: str, pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest stream; returns the ``StreamingQuery``."""
    rows = with_quarantine_reason(read_readings_stream(spark, source_dir, pattern,
                                                       max_files_per_trigger), catalog)
    rows = rows.dropDuplicates(["seq"])
    writer = (rows.writeStream.foreachBatch(_write_batch(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest(spark: SparkSession, source_dir: str, catalog: DataFrame, out_dir: str,
           checkpoint_dir: str, pattern: str = "*.parquet",
           max_files_per_trigger: int | None = None) -> None:
    """Process every file available now, then return."""
    run_until_caught_up(start_ingest(spark, source_dir, catalog, out_dir, checkpoint_dir, pattern,
                                     max_files_per_trigger))


_BATCH = "batch int"
_OBSERVATION_DDL = "seq bigint, id string, time timestamp_ntz, variable string, value double"


def read_validated(spark: SparkSession, out_dir: str) -> DataFrame:
    """The validated observation table written so far."""
    return spark.read.schema(f"{_OBSERVATION_DDL}, {_BATCH}").parquet(
        join_path(out_dir, VALIDATED)).select("seq", "id", "time", "variable", "value")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected rows with the first rule they broke."""
    return spark.read.schema(f"{_OBSERVATION_DDL}, reason string, {_BATCH}").parquet(
        join_path(out_dir, QUARANTINE)).drop("batch")
