"""Clock changes, window edges, block edges, plain decimals and large catalogs.

The session's time zone is America/Los_Angeles, whose clocks skip 02:00 to
03:00 on 2029-03-11; stored times ignore that.  All rows are made up.
"""

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from moodweave.sources.readings import valid_readings, with_quarantine_reason

MOODS = "seq long, id string, time timestamp_ntz, value double"
READINGS = "seq long, id string, time timestamp_ntz, variable string, value double"


def test_catalogs_of_any_size(spark):
    catalog = spark.range(10_001).select(F.concat(F.lit("v"), "id").alias("variable"))
    t = datetime(2024, 1, 1)
    rows = spark.createDataFrame([(1, "a", t, " v10000 ", 1.0), (2, "a", t, "w", 1.0), (3, None, t, "v1", 1.0)], READINGS)
    assert [r["seq"] for r in valid_readings(rows, catalog).collect()] == [1]
    reasons = {r["seq"]: r["reason"] for r in with_quarantine_reason(rows, catalog).collect()}
    assert reasons == {1: None, 2: "unknown variable", 3: "missing id"}
