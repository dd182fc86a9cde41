"""DuckDB SQL reference queries for the evaluation jobs."""


def build_clipped_loss_sql(probability: str) -> str:
    """Build the SQL for ``-ln`` of a clipped probability; null if the input is null or NaN."""
    clipped = f"least(greatest({probability}, 1e-7), 1 - 1e-7)"
    return f"CASE WHEN NOT isnan({probability}) THEN -ln({clipped}) END"


PREDICTIONS = f"""(
    SELECT *, {build_clipped_loss_sql("given")} AS loss
    FROM (
        SELECT DISTINCT ON (prediction_id) *,
            CASE WHEN label >= 0 THEN probability[label::BIGINT + 1] END AS given
        FROM prediction_log))"""

EVALUABLE_PREDICTIONS = (
    f"(SELECT * FROM {PREDICTIONS} WHERE label IS NOT NULL AND prediction IS NOT NULL)"
)

CONFUSION_MATRIX = f"""
    SELECT *, examples / sum(examples) OVER (PARTITION BY model_name, label) AS share_of_label,
        examples / sum(examples) OVER (PARTITION BY model_name, prediction) AS share_of_prediction
    FROM (SELECT model_name, label, prediction, count(*) AS examples FROM {EVALUABLE_PREDICTIONS} GROUP BY ALL)"""

WEIGHTED_METRICS = f"""
    WITH truths AS (
        SELECT model_name, label AS class, count(*) AS n,
            count(*) FILTER (label = prediction) AS correct
        FROM {EVALUABLE_PREDICTIONS} GROUP BY ALL),
    answers AS (SELECT model_name, prediction AS class, count(*) AS m FROM {EVALUABLE_PREDICTIONS} GROUP BY ALL),
    classes AS (
        SELECT *, coalesce(correct / m, 0) AS p, correct / n AS r
        FROM truths LEFT JOIN answers USING (model_name, class))
    SELECT model_name, sum(n)::BIGINT AS examples, sum(correct) / sum(n) AS accuracy,
        sum(n * p) / sum(n) AS weighted_precision,
        sum(n * if(p + r = 0, 0, 2 * p * r / (p + r))) / sum(n) AS weighted_f1
    FROM classes GROUP BY model_name"""

ACCURACY = f"SELECT model_name, accuracy FROM ({WEIGHTED_METRICS})"
WEIGHTED_PRECISION = f"SELECT model_name, weighted_precision FROM ({WEIGHTED_METRICS})"
WEIGHTED_F1 = f"SELECT model_name, weighted_f1 FROM ({WEIGHTED_METRICS})"

CROSS_ENTROPY = f"""
    SELECT model_name, count(loss) AS examples, count(*) - count(loss) AS skipped,
        avg(loss) AS cross_entropy
    FROM {PREDICTIONS} GROUP BY model_name"""

ROC_INPUTS = f"""
    SELECT prediction_id, model_name, probability[1] AS score, label = 0 AS positive
    FROM {PREDICTIONS}
    WHERE label IN (0, 1) AND len(probability) = 2 AND isfinite(probability[1])"""

ROC_CURVE = f"""
    SELECT *, sum(positives) OVER above / nullif(sum(positives) OVER whole, 0) AS tpr,
        sum(negatives) OVER above / nullif(sum(negatives) OVER whole, 0) AS fpr
    FROM (
        SELECT model_name, score, count(*) FILTER (positive) AS positives,
            count(*) FILTER (NOT positive) AS negatives
        FROM ({ROC_INPUTS}) GROUP BY ALL)
    WINDOW whole AS (PARTITION BY model_name),
        above AS (PARTITION BY model_name ORDER BY score DESC)"""

# Uses the rank-sum formula for AUC, which is independent of the ROC curve computation.
ROC_AUC = f"""
    SELECT model_name, count(*) FILTER (positive) AS positives,
        count(*) FILTER (NOT positive) AS negatives,
        (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
        FROM ({ROC_INPUTS}))
    GROUP BY model_name"""

BEST_METRICS = """
    SELECT run_id, count(DISTINCT epoch) AS epochs,
        max(accuracy) FILTER (NOT isnan(accuracy)) AS accuracy,
        max(val_accuracy) FILTER (NOT isnan(val_accuracy)) AS val_accuracy,
        min(loss) FILTER (NOT isnan(loss)) AS loss,
        min(val_loss) FILTER (NOT isnan(val_loss)) AS val_loss
    FROM epoch_log GROUP BY run_id"""

LATEST_EPOCHS = """
    SELECT run_id, epoch, sweep_id, task, loss, accuracy, val_loss, val_accuracy, logged_at
    FROM epoch_log
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1"""

BEST_RUNS = f"""
    SELECT sweep_id, count(DISTINCT run_id) OVER (PARTITION BY sweep_id) AS candidates,
        run_id, epoch, val_accuracy, val_loss
    FROM ({LATEST_EPOCHS}) WHERE NOT isnan(val_accuracy)
    QUALIFY row_number() OVER (
        PARTITION BY sweep_id ORDER BY val_accuracy DESC, run_id, epoch) = 1"""
