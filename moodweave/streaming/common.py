"""Shared pieces of the streaming jobs: the readings source and a run helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodweave.sources import schemas

# The ids that recognise copies grow with the stream, so a new stream keeps its state on disk, in bounded memory.
STATE_STORE = "spark.sql.streaming.stateStore"
DISK_STATE = {f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true"}


def read_readings_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of raw readings in ``source_dir`` as a stream.

    The declared schema is always given.  ``source_dir`` may be a glob of files
    and folders; ``pattern`` selects files by their own name, whatever the
    folder that holds them is called.  State goes to disk unless the session
    names another store.
    """
    if spark.conf.get(f"{STATE_STORE}.providerClass", None) is None:
        for name, value in DISK_STATE.items():
            spark.conf.set(name, value)
    reader = spark.readStream.schema(schemas.READINGS).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
