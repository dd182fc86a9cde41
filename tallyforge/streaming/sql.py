"""DuckDB SQL batch equivalents of the streaming jobs' final tables."""

from tallyforge.plans.digits.sql import IS_VALID_IMAGE, build_head_scores_sql
from tallyforge.plans.evaluation.sql import EVALUABLE_PREDICTIONS
from tallyforge.plans.feeds.sql import LOADED_DIGITS
from tallyforge.plans.risk.sql import ENCODED_PATIENTS
from tallyforge.plans.sales import sql as sales
from tallyforge.plans.tweets.sql import (
    FEATURE_TABLE,
    HEAD_SCORES,
    build_encoding_sql,
    build_tensor_sql,
)

SALES_MEASURES = f"""
    SELECT DISTINCT entry_id, city, sale_date, week, month, year, {sales.build_rounded_columns_sql(*sales.MEASURES)}
    FROM {sales.SALES}"""

DAILY_TOTALS = sales.build_daily_totals_sql(sales.CURRENT_SALES, "invoices")

CITY_TOTALS = f"""
    SELECT coalesce(sale_month, 'undated') AS period, city, count(*) AS lines, {sales.AMOUNT_SUMS}
    FROM {sales.DELIVERED_SALES} GROUP BY 1, 2"""

RISK_SCORES = f"""
    SELECT patient_id, high_risk, 1 / (1 + exp(-z)) AS probability, (z > 1e-9)::INT AS prediction
    FROM (
        SELECT *, list_sum(list_transform(features, lambda x, i: x * kernel[i])) + bias[1] AS z
        FROM (
            SELECT *, {build_tensor_sql("risk/kernel")} AS kernel, {build_tensor_sql("risk/bias")} AS bias
            FROM {ENCODED_PATIENTS}))"""

TWEET_FEATURES = f"""
    SELECT * EXCLUDE (piece_ids, token_type_ids)
    FROM {build_encoding_sql(f"({FEATURE_TABLE})", "clean_text")}"""

DIGIT_SCORES = f"""
    SELECT file_id, line_no, label, prediction, probability[prediction + 1] AS confidence
    FROM {build_head_scores_sql(f"(SELECT * FROM ({LOADED_DIGITS}) WHERE {IS_VALID_IMAGE})")}"""

KEYWORD_ALERTS = f"""
    SELECT replace(coalesce(keyword, ''), '%20', ' ') AS keyword, count(*) AS tweets,
        count(*) FILTER (prediction = 1) AS alerts, avg(probability[2]) AS mean_probability
    FROM tweets JOIN ({HEAD_SCORES}) USING (tweet_id)
    WHERE prediction IS NOT NULL GROUP BY 1"""

MODEL_METRICS = f"""
    SELECT model_name, scored_at::DATE AS scored_on, count(*) AS examples,
        avg((prediction = label)::INT) AS accuracy, avg(loss) AS cross_entropy
    FROM {EVALUABLE_PREDICTIONS} GROUP BY 1, 2"""
