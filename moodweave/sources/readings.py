"""Reading the study tables and turning the raw export into valid observations.

The raw export repeats some rows (same ``seq``), carries stray white space and
upper-cased names, NaN as well as null for missing values, and rows with no
subject, time or variable.  ``valid_readings`` is the one place where these
rules live; every analysis starts from its output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodweave.session import join_path
from moodweave.sources import schemas

# Characters removed from both ends of subject ids and variable names.
WHITESPACE = " \t\n\r\f\u000b"

# Quarantine reasons, in the order they are checked.
REASON_MISSING_ID = "missing id"
REASON_MISSING_TIME = "missing time"
REASON_UNKNOWN_VARIABLE = "unknown variable"
REASON_UNREADABLE = "unreadable line"


def strip(c: Column | str) -> Column:
    """Trim surrounding white space from a string column."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c, F.lit(WHITESPACE))


def nan_to_null(c: Column | str) -> Column:
    """NaN and null both mean missing; keep only null so aggregates skip it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet with a declared schema; columns not in the file read as null."""
    return spark.read.schema(schema).parquet(path)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, join_path(data_dir, "readings.parquet"), schemas.READINGS)


def read_csv_readings(spark: SparkSession, path: str, missing: str = "NA") -> DataFrame:
    """The readings export as CSV text with a header line, plus ``unreadable``.

    ``path`` is a file or a folder of files.  Cells may be quoted and then hold
    commas, doubled quotes and line breaks.  Empty cells and values that read
    ``missing`` are null, blank ids and variables too.  ``unreadable`` holds
    the text of a line that does not fit the declared types, else null.  A file
    is read by one task, since a line break may lie inside a cell, so large
    exports should come as many files.
    """
    text = T.StructField("unreadable", T.StringType())
    rows = (spark.read.schema(T.StructType([*schemas.READINGS.fields, text])).option("columnNameOfCorruptRecord", "unreadable")
            .option("header", True).option("enforceSchema", False).option("multiLine", True).option("escape", '"')
            .option("nanValue", missing).csv(path))
    return rows.withColumns({c: F.when(strip(c) != "", F.col(c)) for c in ("id", "variable")} | {"value": nan_to_null("value")})


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, join_path(data_dir, "variable_catalog.parquet"),
                      schemas.VARIABLE_CATALOG)


def read_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, join_path(data_dir, "prompts.parquet"), schemas.PROMPTS)


def read_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, join_path(data_dir, "feature_export.parquet"),
                      schemas.FEATURE_EXPORT)


def declared_names(catalog: DataFrame) -> list[str]:
    """The catalog's variable names, for tables with a column for each of them."""
    rows = catalog.where(F.col("variable").isNotNull()).select("variable").distinct().collect()
    return sorted(r["variable"] for r in rows)


def of_declared(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rows whose variable is in ``catalog``, which may be a part of the whole catalog."""
    return df.join(catalog.select("variable"), "variable", "left_semi").select(*df.columns)


def normalise(readings: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """Trim id and variable and turn NaN into null, row by row; ``others`` are kept as they are."""
    return readings.select(
        "seq",
        strip("id").alias("id"),
        "time",
        strip("variable").alias("variable"),
        nan_to_null("value").alias("value"),
        *others,
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Readings with subject and time, one row per ``seq``, of variables declared or not."""
    return normalise(readings.where(F.col("id").isNotNull() & F.col("time").isNotNull())).dropDuplicates(["seq"])


def valid_readings(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid observations: one row per ``seq`` of well-formed, declared readings.

    A row is valid when ``id`` and ``time`` are present and the trimmed
    ``variable`` is a catalog name (case-sensitive).  Rows that share a ``seq``
    are copies, so the filters run first and the de-duplication (one shuffle
    on ``seq``, balanced whatever the subject or variable skew) only sees the
    rows that survive them.  Readings re-sent under a new ``seq`` stay.
    """
    rows = normalise(readings.where(F.col("id").isNotNull() & F.col("time").isNotNull()))
    return of_declared(rows, catalog).dropDuplicates(["seq"])


def variable_readings(readings: DataFrame, variable: str = "mood") -> DataFrame:
    """Valid readings of one variable, without consulting the catalog.

    The name filter runs before the ``seq`` de-duplication, so only that
    variable's rows are shuffled.
    """
    rows = readings.where(F.col("id").isNotNull() & F.col("time").isNotNull()
                          & (strip("variable") == F.lit(variable)))
    return normalise(rows).dropDuplicates(["seq"])


def with_quarantine_reason(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Normalised rows plus ``reason``: null for valid rows, else the first failed rule.

    A column ``unreadable``, which only text exports have, is kept.
    """
    flags = catalog.select("variable").distinct().withColumn("_known", F.lit(True))
    text = [c for c in ("unreadable",) if c in readings.columns]
    rows = normalise(readings, text).join(flags, "variable", "left").select("seq", "id", "time", "variable", "value", *text, "_known")
    damaged = F.col("unreadable").isNotNull() if text else F.lit(False)
    reason = (F.when(damaged, F.lit(REASON_UNREADABLE))
              .when(F.col("id").isNull(), F.lit(REASON_MISSING_ID))
              .when(F.col("time").isNull(), F.lit(REASON_MISSING_TIME))
              .when(~F.coalesce(F.col("_known"), F.lit(False)), F.lit(REASON_UNKNOWN_VARIABLE)))
    return rows.withColumn("reason", reason).drop("_known")


def load_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid observations of the study stored in ``data_dir``."""
    return valid_readings(read_readings(spark, data_dir), read_catalog(spark, data_dir))


def load_variable(spark: SparkSession, data_dir: str, variable: str = "mood") -> DataFrame:
    return variable_readings(read_readings(spark, data_dir), variable)
