"""Declared schemas of the study tables.

Readers always pass these instead of inferring: inference turns a column with
missing-value markers into strings and guesses timestamps with a zone.
"""

from pyspark.sql import types as T

# The raw export: one reading per row.
READINGS = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("id", T.StringType(), True),
    T.StructField("time", T.TimestampNTZType(), True),
    T.StructField("variable", T.StringType(), True),
    T.StructField("value", T.DoubleType(), True),
])

# The variables the study declares, recorded or not.
VARIABLE_CATALOG = T.StructType([
    T.StructField("variable", T.StringType(), True),
    T.StructField("family", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("unit", T.StringType(), True),
    T.StructField("low", T.DoubleType(), True),
    T.StructField("high", T.DoubleType(), True),
    T.StructField("levels", T.IntegerType(), True),
])

# The log of self-report prompts sent to the subjects.
PROMPTS = T.StructType([
    T.StructField("prompt_id", T.LongType(), True),
    T.StructField("id", T.StringType(), True),
    T.StructField("sent", T.TimestampNTZType(), True),
    T.StructField("closes", T.TimestampNTZType(), True),
])

# Saved labelled feature rows of an earlier wave.
FEATURE_EXPORT = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("datetime", T.TimestampNTZType(), True),
    T.StructField("mood_5day_mean", T.DoubleType(), True),
    T.StructField("mood_5day_std", T.DoubleType(), True),
    T.StructField("mood_lag_1", T.DoubleType(), True),
    T.StructField("mood_lag_2", T.DoubleType(), True),
    T.StructField("mood_lag_3", T.DoubleType(), True),
    T.StructField("day_of_week", T.IntegerType(), True),
    T.StructField("time_of_day", T.IntegerType(), True),
    T.StructField("is_weekend", T.IntegerType(), True),
    T.StructField("target_mood", T.DoubleType(), True),
    T.StructField("mood_class", T.IntegerType(), True),
])

# Validated observations: what every analysis reads.
OBSERVATIONS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("id", T.StringType(), False),
    T.StructField("time", T.TimestampNTZType(), False),
    T.StructField("variable", T.StringType(), False),
    T.StructField("value", T.DoubleType(), True),
])

# The eight model inputs, in the order models consume them.
MODEL_FEATURES = [
    "mood_lag_1", "mood_lag_2", "mood_lag_3", "mood_5day_mean", "mood_5day_std",
    "day_of_week", "time_of_day", "is_weekend",
]

# Every column of the saved feature table, in table order.
FEATURE_COLUMNS = [f.name for f in FEATURE_EXPORT.fields]
