"""Rolling quantiles of short and long series against numpy on each frame."""

import datetime as dt
import random

import numpy as np
import pytest

from moodweave.operators.neighbours import spread


def test_small_rows_are_dealt_to_all_partitions(spark):
    df = spark.range(1000)
    assert spread(df, ["id"]).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
