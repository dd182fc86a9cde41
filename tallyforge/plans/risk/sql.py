"""DuckDB SQL equivalents of the patient feature jobs."""

from tallyforge.plans.feeds.sql import LOADED_PATIENTS
from tallyforge.plans.risk.features import (
    CATEGORICAL_COLUMNS,
    FEATURE_COLUMNS,
    INPUT_COLUMNS,
    NUMERIC_COLUMNS,
)

_HIGH_RISK_EXPR = "CASE WHEN age >= 40 AND avg_glucose_level <= 125 THEN 1 ELSE 0 END"
_INDEX_COLUMNS = ", ".join(CATEGORICAL_COLUMNS.values())


def _build_all_not_null_sql(columns) -> str:
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in columns) + ")"


CATEGORY_INDEXES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS category, count(*) AS patients,
        (row_number() OVER (ORDER BY count(*) DESC, {name}) - 1)::DOUBLE AS category_index
    FROM patients WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in CATEGORICAL_COLUMNS
)


def _build_encoding_sql(relation: str) -> str:
    index_exprs = ", ".join(
        f"""(SELECT category_index FROM indexes
             WHERE column_name = '{name}' AND category = record.{name}) AS {index_column}"""
        for name, index_column in CATEGORICAL_COLUMNS.items()
    )
    return f"""(
        WITH indexes AS ({CATEGORY_INDEXES})
        SELECT *, {_build_all_not_null_sql(INPUT_COLUMNS)} AS complete,
            CASE WHEN {_build_all_not_null_sql(FEATURE_COLUMNS)} THEN [{", ".join(FEATURE_COLUMNS)}] END AS features
        FROM (SELECT *, {_HIGH_RISK_EXPR} AS high_risk, {index_exprs} FROM {relation} AS record))"""


ENCODED_PATIENTS = _build_encoding_sql("patients")

FEATURE_TABLE = f"""
    SELECT patient_id, high_risk, {_INDEX_COLUMNS}, features, stroke
    FROM {ENCODED_PATIENTS} WHERE complete"""

ENCODED_NEW_PATIENTS = f"""
    SELECT file_id, line_no,
        CASE WHEN NOT complete THEN 'incomplete' WHEN features IS NULL THEN 'unseen' ELSE 'ok' END
            AS status,
        features, stroke
    FROM {_build_encoding_sql(f"(SELECT * FROM ({LOADED_PATIENTS}) WHERE status = 'ok')")}"""

INPUT_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_values,
        count({name}) AS filled_values, count(DISTINCT {name}) AS distinct_values,
        min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
    FROM (SELECT *, {"NULL" if name in CATEGORICAL_COLUMNS else name}::DOUBLE AS number FROM patients)"""
    for name in (*INPUT_COLUMNS, "stroke")
)

FLAG_COHORTS = f"""
    SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 40 THEN 'from_40' ELSE 'under_40' END
            AS age_band,
        CASE WHEN avg_glucose_level IS NULL THEN 'unknown'
             WHEN avg_glucose_level <= 125 THEN 'up_to_125' ELSE 'over_125' END AS glucose_band,
        {_HIGH_RISK_EXPR} AS high_risk, count(*) AS patients,
        count(*) FILTER (stroke IN (0, 1)) AS labelled, count(*) FILTER (stroke = 1) AS strokes,
        strokes / nullif(labelled, 0) AS stroke_rate
    FROM patients GROUP BY 1, 2, 3"""

RISK_FLAGS = f"SELECT patient_id, age, avg_glucose_level, {_HIGH_RISK_EXPR} AS high_risk FROM patients"
PATIENT_INDEXES = f"SELECT patient_id, {_INDEX_COLUMNS} FROM {ENCODED_PATIENTS}"
FEATURE_VECTORS = f"SELECT patient_id, features FROM {ENCODED_PATIENTS} WHERE complete"
MEASUREMENTS = f"""
    SELECT patient_id, stroke, [{", ".join(NUMERIC_COLUMNS)}] AS features
    FROM patients WHERE {_build_all_not_null_sql(NUMERIC_COLUMNS)}"""
