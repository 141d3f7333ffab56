"""Writing and re-reading stage tables and text reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_stage(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> str:
    """Save a table (overwrite), creating the folder; CSV gets a header row."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.format(fmt).save(path)
    return path


def read_stage(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Reload a saved stage with its declared types."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    if fmt == "csv":
        return r.option("header", True).option("mode", "FAILFAST").csv(path)
    return r.format(fmt).load(path)


def write_report(df: DataFrame, path: str, header: Sequence[str] | None = None,
                 with_header: bool = True) -> str:
    """Save a report table as CSV with the given column titles."""
    cols = df.columns
    if header is not None:
        df = df.select(*[F.col(f"`{c}`").cast("string").alias(h) for c, h in zip(cols, header)])
    df.write.mode("overwrite").option("header", with_header).csv(path)
    return path


def write_overview(lines: DataFrame, path: str) -> str:
    """The nine lines of the dataset overview, ``metric,value`` without a header, in one file in position order."""
    return write_report(lines.orderBy("position").select("metric", "value").coalesce(1), path,
                        with_header=False)
