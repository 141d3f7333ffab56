"""Daily tables, prompts and CSV text against SQL and against rows worked out by hand."""

import datetime as dt

import pytest

from moodweave.operators.daily import next_day_table, prompt_compliance, settle_deliveries
from moodweave.operators.intervals import join_within
from moodweave.plans import cli
from moodweave.plans import daily as d
from moodweave.session import scratch_path
from moodweave.sources.readings import read_csv_readings
from tests.oracle import assert_same

CASES = [
    (d.next_day_dataset, d.NEXT_DAY_DATASET_SQL, ["id", "date"]),
    (d.subject_compliance, d.SUBJECT_COMPLIANCE_SQL, ["id", "date"]),
    (d.settle_resent_ratings, d.SETTLE_RESENT_RATINGS_SQL, ["id", "variable", "time"]),
]
OBSERVATION = "seq long, id string, time timestamp_ntz, variable string, value double"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, mid_dir, odd_dir, folder, query, sql, key):
    data = odd_dir if folder == "odd" else mid_dir
    assert assert_same(query(spark, data), sql, data, key, rel=1e-9, abs_=1e-9) > 0


def at(day: int, hour: int = 12, minute: int = 0) -> dt.datetime:
    return dt.datetime(2029, 2, 26, hour, minute) + dt.timedelta(days=day)


def test_next_day_table_by_hand(spark):
    rows = [("a", at(0), "mood", 6.0), ("a", at(1, 23, 59), "mood", 8.0), ("a", at(1, 0), "mood", 5.0), ("a", at(6), "mood", 1.0), ("a", at(7), "mood", None),
            ("a", at(5), "mood", 2.0), ("a", at(-4), "screen", 10.0), ("a", at(-5), "screen", 1000.0), ("a", at(1), "screen", 7.0), ("b", at(1), "mood", 9.0)]
    table = next_day_table(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], OBSERVATION), {"screen": "screen"}, {"mood": "mood"})
    assert {tuple(r) for r in table.collect()} == {
        ("a", at(0).date(), 10.0, 6.0, 6.5), ("a", at(5).date(), 7.0, 5.0, 1.0)}


def test_compliance_by_hand(spark):
    prompts = spark.createDataFrame([(1, "a", at(0, 9), at(0, 11, 45)), (2, "a", at(0, 23), at(1, 1, 45)), (3, "b", at(0), at(0, 14, 45))],
                                    "prompt_id long, id string, sent timestamp_ntz, closes timestamp_ntz")
    rows = [("a", at(0, 9), "mood", 6.0), ("a", at(0, 9), "mood", 7.0), ("a", at(0, 11, 45), "x", 1.0), ("a", at(1, 1, 44), "mood", 5.0), ("a", at(1, 1), "x", None)]
    readings = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], OBSERVATION)
    assert {tuple(r) for r in prompt_compliance(prompts, readings, {"mood": "m", "x": "x"}).collect()} == {
        ("a", at(0).date(), 2, 1.0, 0.0, 0.5), ("b", at(0).date(), 1, 0.0, 0.0, 0.0)}


@pytest.mark.parametrize("stretch", [60_000_000, 3_600_000_000, 10**13])
def test_join_within_equals_all_pairs(spark, stretch):
    spans = [(i, i % 2, at(0, i % 20), at(i % 3, (7 * i) % 24)) for i in range(30)]
    moments = [(j, j % 2, at(j % 3, (5 * j) % 24)) for j in range(60)]
    a = spark.createDataFrame(spans, "i int, k int, s timestamp_ntz, e timestamp_ntz")
    b = spark.createDataFrame(moments, "j int, k int, t timestamp_ntz")
    found = join_within(a, b, ["k"], "s", "e", "t", stretch)
    assert {(r.i, r.j) for r in found.where("j IS NOT NULL").collect()} == {
        (i, j) for i, k, s, e in spans for j, m, t in moments if k == m and s <= t < e}
    assert found.select("i").distinct().count() == 30


def test_deliveries_by_hand(spark):
    rows = [(1, "a", at(0), "mood", 6.0), (5, "a", at(0), "mood", None), (3, "a", at(0), "mood", 7.0), (4, "a", at(1), "mood", 0.0),
            (6, "a", at(1), "mood", -0.0), (7, "a", at(2), "mood", None)]
    found = {r.time: (r.value, r.deliveries, r.conflicting) for r in settle_deliveries(spark.createDataFrame(rows, OBSERVATION)).collect()}
    assert found == {at(0): (7.0, 3, True), at(1): (0.0, 2, False), at(2): (None, 1, False)}


def test_csv_export_with_odd_cells(spark, small_dir):
    # Made-up lines: quoted commas, quotes and line breaks, missing markers, and damaged ones.
    text = ('seq,id,time,variable,value\n1,"A,""1""\nx",2029-03-25 02:30:00.123456,mood,7\n2, B ,2029-03-01 00:00:00, mood ,NA\n2, B ,2029-03-01 00:00:00, mood ,NA\n'
            '3,C,2029-03-01T00:00:00,screen,\n4,C,2029-03-01 00:00:00,mood,error\n5,C,yesterday,mood,1\n6,"  ",2029-03-01 00:00:00,mood,1\n'
            '7,C,2029-03-01 00:00:00,MOOD,1\n8,C,,mood,1\n9,C,2029-03-01 00:00:00,mood,-1.5e3\n10,C\n')
    path, out = scratch_path(spark, "csv"), scratch_path(spark, "ingested")
    spark.createDataFrame([(text.rstrip("\n"),)], "t string").coalesce(1).write.text(path)
    assert read_csv_readings(spark, path).count() == 11
    assert cli.main(["ingest", "--input", small_dir, "--csv", path, "--output", out], spark) == 0
    good = {r.seq: (r.id, r.time, r.variable, r.value) for r in spark.read.parquet(f"{out}/observations").collect()}
    day = dt.datetime(2029, 3, 1)
    assert good == {1: ('A,"1"\nx', dt.datetime(2029, 3, 25, 2, 30, 0, 123456), "mood", 7.0), 2: ("B", day, "mood", None),
                    3: ("C", day, "screen", None), 9: ("C", day, "mood", -1500.0)}
    bad = {r.reason: (r.unreadable or "").split(",")[0] for r in spark.read.parquet(f"{out}/quarantine").where("seq <> 5 AND seq <> 10").collect()}
    assert bad == {"unreadable line": "4", "missing id": "", "unknown variable": "", "missing time": ""}
    assert spark.read.parquet(f"{out}/quarantine").count() == 6
