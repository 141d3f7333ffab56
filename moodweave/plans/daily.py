"""Queries with a row for each subject and day, or for each answer of a subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.operators import daily
from moodweave.plans.sql import STUDY_VARIABLES, VALID_CTE, WS, sql_name
from moodweave.session import scratch_path
from moodweave.sources.readings import load_valid, normalise, of_declared, read_catalog, read_prompts, read_readings
from moodweave.sources.stages import read_stage, write_stage

#: Units whose readings add up over time; others are averaged.
ADDING_UNITS = ("seconds", "event")

#: What each prompt asks for, and the columns of the shares answered.
PROMPT_ITEMS = {"mood": "mood_share", "circumplex.arousal": "arousal_share", "circumplex.valence": "valence_share"}


def next_day_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five days of self-reports and phone use of each subject, with the next day's mood, written and read back."""
    catalog = read_catalog(spark, data_dir).where("variable IS NOT NULL").select("variable", "unit").distinct().collect()
    names = {r["variable"]: sql_name(r["variable"]) for r in sorted(catalog)}
    adding = {r["variable"] for r in catalog if r["unit"] in ADDING_UNITS}
    table = daily.next_day_table(load_valid(spark, data_dir), {v: n for v, n in names.items() if v in adding},
                                 {v: n for v, n in names.items() if v not in adding})
    table = table.select("id", "date", *sorted(names.values()), "target_mood")
    return read_stage(spark, write_stage(table, scratch_path(spark, "next-day")), table.schema)


_ADDED = {v for v in STUDY_VARIABLES if v in ("screen", "call", "sms") or v.startswith("appCat.")}
NEXT_DAY_DATASET_SQL = f"""
WITH {VALID_CTE},
known AS (SELECT id, CAST(time AS DATE) AS date, variable, value FROM valid WHERE value IS NOT NULL),
moods AS (SELECT id, date, avg(value) AS mean FROM known WHERE variable = 'mood' GROUP BY ALL),
base AS (SELECT a.id, a.date, b.mean AS target_mood FROM moods a JOIN moods b ON a.id = b.id AND b.date = a.date + 1)
SELECT base.id, base.date, """ + ", ".join(
    f"{'sum' if v in _ADDED else 'avg'}(value) FILTER (variable = '{v}') AS {sql_name(v)}" for v in sorted(STUDY_VARIABLES, key=sql_name)) + """,
       any_value(target_mood) AS target_mood
FROM base JOIN known ON known.id = base.id AND known.date BETWEEN base.date - 4 AND base.date
GROUP BY base.id, base.date
"""


def subject_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of prompts that each subject answered, day by day and in all."""
    return daily.prompt_compliance(read_prompts(spark, data_dir), normalise(read_readings(spark, data_dir)), PROMPT_ITEMS)


SUBJECT_COMPLIANCE_SQL = f"""
WITH answers AS (SELECT DISTINCT trim(id, {WS}) AS id, trim(variable, {WS}) AS variable, time FROM readings
                 WHERE value IS NOT NULL AND NOT isnan(value)),
prompt AS (SELECT p.prompt_id, p.id, CAST(p.sent AS DATE) AS date,
                  coalesce(bool_or(variable = 'mood'), false)::INT AS m, coalesce(bool_or(variable = 'circumplex.arousal'), false)::INT AS a,
                  coalesce(bool_or(variable = 'circumplex.valence'), false)::INT AS v
           FROM prompts p LEFT JOIN answers r ON r.id = p.id AND r.time >= p.sent AND r.time < p.closes GROUP BY ALL),
subject AS (SELECT id, sum(m + a + v) / (3 * count(*)) AS subject_share FROM prompt GROUP BY id)
SELECT id, date, count(*) AS prompts, avg(m) AS mood_share, avg(a) AS arousal_share, avg(v) AS valence_share,
       any_value(subject_share) AS subject_share
FROM prompt JOIN subject USING (id) GROUP BY id, date
"""


def settle_resent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-reports with one value for each subject, item and time."""
    return daily.settle_deliveries(of_declared(load_valid(spark, data_dir), read_catalog(spark, data_dir).where(F.col("family") == "esm")))


SETTLE_RESENT_RATINGS_SQL = f"""
WITH {VALID_CTE}
SELECT id, variable, time, arg_max(value, seq) FILTER (value IS NOT NULL) AS value, count(*) AS deliveries,
       coalesce(min(value) <> max(value), false) AS conflicting
FROM valid WHERE variable IN (SELECT variable FROM variable_catalog WHERE family = 'esm')
GROUP BY id, variable, time
"""
