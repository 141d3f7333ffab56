"""Tables with a row for each subject and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodweave.operators.intervals import join_within

#: Days that a row of the next-day table looks back on, its own included.
DAYS = 5


def next_day_table(observations: DataFrame, summed: dict[str, str], averaged: dict[str, str], days: int = DAYS,
                   target: str = "mood") -> DataFrame:
    """What is known of a subject at the end of a day, and the mean ``target`` of the day after.

    A row for each ``id`` and ``date`` that has non-null ``target`` readings on
    that day and on the next.  ``summed`` and ``averaged`` map variables to
    the names of their columns, which cover the last ``days`` days up to
    ``date`` and are null without readings.  Readings become one row for each
    subject and day before any window, so subjects with very many readings
    weigh no more than others.
    """
    names = summed | averaged
    known = observations.where(F.col("value").isNotNull()).withColumn("date", F.to_date("time"))
    parts = []
    for i, variable in enumerate(dict.fromkeys([*names, target])):
        own = F.when(F.col("variable") == variable, F.col("value"))
        parts += [F.sum(own).alias(f"_s{i}"), F.count(own).alias(f"_n{i}")]
        if variable == target:
            at = i
    daily = known.groupBy("id", "date").agg(*parts)
    order = Window.partitionBy("id").orderBy(F.unix_date("date"))
    past, after = order.rangeBetween(1 - days, 0), order.rangeBetween(1, 1)
    columns = []
    for i, (variable, name) in enumerate(names.items()):
        total, n = F.sum(f"_s{i}").over(past), F.sum(f"_n{i}").over(past)
        columns.append((total if variable in summed else F.when(n > 0, total / n)).alias(name))
    both = (F.col(f"_n{at}") > 0) & (F.sum(f"_n{at}").over(after) > 0)
    target_mean = F.sum(f"_s{at}").over(after) / F.sum(f"_n{at}").over(after)
    found = daily.select("id", "date", *columns, F.when(both, target_mean).alias(f"target_{target}"))
    return found.where(F.col(f"target_{target}").isNotNull())


def prompt_compliance(prompts: DataFrame, readings: DataFrame, items: dict[str, str]) -> DataFrame:
    """(id, date, prompts, a share for each of ``items``, subject_share) of each subject and day with prompts.

    An item of a prompt is answered by a non-null reading of that variable
    while the prompt is open.  ``items`` maps variables to the names of their
    shares; ``subject_share`` is the share of all items of all the subject's
    prompts.
    """
    answers = (readings.where(F.col("variable").isin(list(items)) & F.col("value").isNotNull() & F.col("time").isNotNull())
               .select("id", "variable", "time").distinct())
    met = join_within(prompts, answers, ["id"], "sent", "closes", "time")
    got = [F.max(F.coalesce(F.col("variable") == v, F.lit(False)).cast("int")).alias(name) for v, name in items.items()]
    each = met.groupBy("prompt_id", "id", F.to_date("sent").alias("date")).agg(*got)
    days = each.groupBy("id", "date").agg(F.count("*").alias("prompts"), *[F.sum(name).alias(name) for name in items.values()])
    subject = Window.partitionBy("id")
    answered = sum((F.col(name) for name in items.values()), F.lit(0))
    share = F.sum(answered).over(subject) / (len(items) * F.sum("prompts").over(subject))
    return days.select("id", "date", "prompts", *[(F.col(n) / F.col("prompts")).alias(n) for n in items.values()], share.alias("subject_share"))


def settle_deliveries(observations: DataFrame) -> DataFrame:
    """One row for each id, variable and time of ``observations``, which has one row for each seq.

    ``value`` is that of the last delivery that has one, ``deliveries`` counts
    them, and ``conflicting`` tells whether their values differ.
    """
    given = F.when(F.col("value").isNotNull(), F.struct("seq", "value"))
    return observations.groupBy("id", "variable", "time").agg(
        F.max(given)["value"].alias("value"), F.count("*").alias("deliveries"),
        F.coalesce(F.min("value") != F.max("value"), F.lit(False)).alias("conflicting"))
