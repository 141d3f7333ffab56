"""Streaming jobs: batching, restarts and late rows give the batch answer."""

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from moodweave.plans import exploration, features, profiling, streams
from moodweave.sources import schemas
from moodweave.sources.readings import load_valid, read_catalog
from moodweave.streaming import aggregates, ingest, rolling
from tests.oracle import spark_frame


def _split_files(src_dir: str, parts: int) -> tuple[str, list[str]]:
    """Write the readings as ``parts`` files, the late tail first, into a new folder."""
    table = pq.read_table(os.path.join(src_dir, "readings.parquet"))
    n = table.num_rows
    step = -(-n // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    chunks = chunks[::-1]
    folder = tempfile.mkdtemp(prefix="stream-src-")
    staged = tempfile.mkdtemp(prefix="stream-stage-")
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(staged, f"readings-{i:03d}.parquet")
        pq.write_table(c, p)
        paths.append(p)
    return folder, paths


def _release(folder: str, paths: list[str]) -> None:
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def _same(a, b, key):
    x = spark_frame(a).sort_values(key).reset_index(drop=True)
    y = spark_frame(b).sort_values(key).reset_index(drop=True)
    assert list(x.columns) == list(y.columns)
    assert len(x) == len(y)
    for c in x.columns:
        for u, v in zip(x[c], y[c]):
            if isinstance(u, float) and isinstance(v, float):
                assert (u != u and v != v) or abs(u - v) <= 1e-9 * max(1.0, abs(v)), (c, u, v)
            else:
                assert u == v or (u != u and v != v), (c, u, v)


@pytest.fixture()
def staged(odd_dir):
    return _split_files(odd_dir, 6)


def test_ingest_with_restart_matches_batch(spark, odd_dir, staged):
    folder, paths = staged
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    cat = read_catalog(spark, odd_dir)
    _release(folder, paths[:3])
    ingest.ingest(spark, folder, cat, f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    _release(folder, paths[3:])
    ingest.ingest(spark, folder, cat, f"{work}/out", f"{work}/ck", max_files_per_trigger=2)
    got = ingest.read_validated(spark, f"{work}/out")
    _same(got, load_valid(spark, odd_dir), ["seq"])
    bad = ingest.read_quarantine(spark, f"{work}/out")
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"missing id", "missing time", "unknown variable"}
    assert bad.count() > 0


def test_daily_mood_and_counts_with_restart(spark, odd_dir, staged):
    folder, paths = staged
    work = tempfile.mkdtemp(prefix="stream-agg-")
    cat = read_catalog(spark, odd_dir)
    _release(folder, paths[:2])
    aggregates.daily_mood(spark, folder, f"{work}/dm", f"{work}/ck1", max_files_per_trigger=1)
    aggregates.variable_counts(spark, folder, cat, f"{work}/vc", f"{work}/ck2", max_files_per_trigger=1)
    _release(folder, paths[2:])
    aggregates.daily_mood(spark, folder, f"{work}/dm", f"{work}/ck1", max_files_per_trigger=3)
    aggregates.variable_counts(spark, folder, cat, f"{work}/vc", f"{work}/ck2", max_files_per_trigger=3)
    _same(aggregates.read_daily_mood(spark, f"{work}/dm"), exploration.daily_mean(spark, odd_dir), ["date"])
    want = profiling.variable_counts(spark, odd_dir)
    got = aggregates.read_variable_counts(spark, f"{work}/vc").select("variable", "rows")
    _same(got, want, ["variable"])


def test_rolling_mood_corrects_late_rows(spark, odd_dir, staged):
    folder, paths = staged
    work = tempfile.mkdtemp(prefix="stream-roll-")
    _release(folder, paths[:3])
    rolling.rolling_mood(spark, folder, f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    _release(folder, paths[3:])
    rolling.rolling_mood(spark, folder, f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    got = rolling.read_rolling_mood(spark, f"{work}/out")
    _same(got, features.rolling_mood_stats(spark, odd_dir), ["seq"])


def test_bucket_count_follows_source_rows():
    from moodweave.streaming.rolling import MAX_BUCKETS, ROWS_PER_BUCKET, buckets_for_rows
    assert buckets_for_rows(0) == 1
    assert buckets_for_rows(ROWS_PER_BUCKET) == 1
    assert buckets_for_rows(ROWS_PER_BUCKET + 1) == 2
    assert buckets_for_rows(5 * ROWS_PER_BUCKET) == 8
    assert buckets_for_rows(10 ** 18) == MAX_BUCKETS


@pytest.mark.parametrize(("query", "batch", "key"), [
    (streams.stream_daily_mood, exploration.daily_mean, "date"),
    (streams.stream_ingest_readings, load_valid, "seq"),
    (streams.stream_rolling_mood, features.rolling_mood_stats, "seq"),
    (streams.stream_variable_counts, profiling.variable_counts, "variable"),
])
def test_study_whose_readings_are_a_folder_of_files(spark, tmp_path, query, batch, key):
    study = str(tmp_path)
    rows = [(i, f"s{i % 3}", datetime(2014, 3, 1 + i % 9, 8), "mood", float(i % 7)) for i in range(60)]
    readings = spark.createDataFrame(rows + rows[:5], schemas.READINGS)
    readings.repartition(3).write.parquet(f"{study}/readings.parquet")
    spark.createDataFrame([("mood", "self", "mood", "score", 1.0, 10.0, 10)], schemas.VARIABLE_CATALOG).write.parquet(
        f"{study}/variable_catalog.parquet")
    want = batch(spark, study)
    _same(query(spark, study).select(*want.columns), want, [key])
