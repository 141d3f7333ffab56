"""Shared SQL fragments for the plain-SQL statements of the study's queries.

Each query module keeps, beside its DataFrame code, a SQL statement that
computes the same table over views named ``readings``, ``variable_catalog``
and ``feature_export``.  The statements are written for DuckDB and serve as
independent checks of the DataFrame plans.
"""

# White space stripped from ids and variable names: space, tab, LF, CR, FF, VT.
WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

# Valid readings: present id and time, declared variable, one row per seq.
VALID_CTE = f"""
valid AS (
  SELECT DISTINCT ON (seq)
         seq, trim(id, {WS}) AS id, time, trim(variable, {WS}) AS variable,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM readings
  WHERE id IS NOT NULL AND time IS NOT NULL
    AND trim(variable, {WS}) IN (SELECT variable FROM variable_catalog WHERE variable IS NOT NULL)
)"""

# Mood readings: valid rows of the mood variable, catalog not consulted.
MOOD_CTE = f"""
mood AS (
  SELECT DISTINCT ON (seq)
         seq, trim(id, {WS}) AS id, time,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM readings
  WHERE id IS NOT NULL AND time IS NOT NULL AND trim(variable, {WS}) = 'mood'
)"""

# The saved feature table in its stated order, with a 0-based row position.
ORDERED_FEATURES_CTE = """
ordered AS (
  SELECT *, row_number() OVER (ORDER BY id, datetime, mood_5day_mean, mood_5day_std,
         mood_lag_1, mood_lag_2, mood_lag_3, day_of_week, time_of_day, is_weekend,
         target_mood, mood_class) - 1 AS pos,
         count(*) OVER () AS n
  FROM feature_export
)"""

# The study's declared variables, as listed in variable_catalog, in catalog
# order; used to spell out pivoted and one-hot columns in plain SQL.
STUDY_VARIABLES = [
    "mood", "circumplex.arousal", "circumplex.valence", "activity", "screen", "call", "sms",
    "light", "appCat.builtin", "appCat.communication", "appCat.entertainment", "appCat.finance",
    "appCat.game", "appCat.health", "appCat.office", "appCat.other", "appCat.social",
    "appCat.travel", "appCat.unknown", "appCat.utilities", "appCat.weather",
]

# Declared variables without answer levels (measures), in catalog order.
STUDY_MEASURED = [v for v in STUDY_VARIABLES
                  if v not in ("mood", "circumplex.arousal", "circumplex.valence", "call", "sms")]


def sql_name(variable: str) -> str:
    """A variable name as a plain column name: lower case, '.' as '_'."""
    return variable.lower().replace(".", "_")


def sql_list(names: list[str]) -> str:
    return ", ".join(f"'{n}'" for n in names)
