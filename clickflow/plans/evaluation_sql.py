"""DuckDB reference queries for `clickflow.plans.evaluation`."""

# File min/max statistics ignore NaN, and DuckDB uses them where possible to evaluate range
# predicates and even `isnan`. Casting to a string forces it to read the actual value.
IS_VALID = """
    label IN (0, 1) AND prediction IN (0, 1)
    AND probability BETWEEN 0 AND 1 AND probability::VARCHAR NOT LIKE '%nan'"""
VALID_SCORES = f"(SELECT * FROM run_scores WHERE {IS_VALID})"
LOG_LOSS = """
    avg(-ln(least(greatest(if(label = 1, probability, 1 - probability), 1e-15), 1 - 1e-15)))"""


def rank_auc_sql(scores: str, group: str, score: str = "probability") -> str:
    """Build a query for each group's AUC using the rank-sum formula, with mean ranks for ties."""
    return f"""
        SELECT {group}, count(*) FILTER (label = 1) AS n_clicks,
               count(*) FILTER (label = 0) AS n_others,
               (sum(mean_rank) FILTER (label = 1) - n_clicks * (n_clicks + 1) / 2)
                   / nullif(n_clicks * n_others, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group} ORDER BY {score})
                      + (count(*) OVER (PARTITION BY {group}, {score}) - 1) / 2 AS mean_rank
            FROM {scores})
        GROUP BY {group}"""


CONFUSION_COUNTS = f"""
    SELECT run_id,
           count(*) FILTER (is_valid AND label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (is_valid AND label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (is_valid AND label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (is_valid AND label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (is_valid IS NOT TRUE) AS n_invalid
    FROM (SELECT *, {IS_VALID} AS is_valid FROM run_scores) GROUP BY run_id"""

WEIGHTED_CLASS_METRICS = f"""
    WITH per_class AS (
        SELECT run_id, count(*) FILTER (label = class) AS n,
               count(*) FILTER (prediction = class) AS m,
               count(*) FILTER (label = class AND prediction = class) AS t
        FROM (SELECT *, unnest([0, 1]) AS class FROM {VALID_SCORES}) GROUP BY run_id, class)
    SELECT run_id, sum(n)::BIGINT AS n_rows, sum(t) / sum(n) AS accuracy,
           sum(n * 2 * t / (n + m)) / sum(n) AS weighted_f1,
           sum(if(m > 0, n * t / m, 0)) / sum(n) AS weighted_precision,
           sum(n * t / n) / sum(n) AS weighted_recall
    FROM per_class WHERE n > 0 GROUP BY run_id"""

ROC_AUC = rank_auc_sql(VALID_SCORES, "run_id")

ROC_CURVE = f"""
    SELECT DISTINCT run_id, probability AS threshold,
           (sum(label) OVER at_or_above)::BIGINT AS tp,
           (sum(1 - label) OVER at_or_above)::BIGINT AS fp,
           tp / nullif(sum(label) OVER whole_run, 0) AS tpr,
           fp / nullif(sum(1 - label) OVER whole_run, 0) AS fpr
    FROM {VALID_SCORES}
    WINDOW whole_run AS (PARTITION BY run_id),
           at_or_above AS (PARTITION BY run_id ORDER BY probability DESC)"""

RUN_LOSSES = f"""
    SELECT run_id, count(*) AS n_rows, {LOG_LOSS} AS log_loss
    FROM {VALID_SCORES} GROUP BY run_id"""

LOG_LOSS_RANKING = f"""
    SELECT run_id, experiment, n_rows, log_loss,
           (row_number() OVER (
               PARTITION BY experiment ORDER BY round(log_loss, 9), run_id))::INTEGER AS loss_rank
    FROM training_runs JOIN ({RUN_LOSSES}) USING (run_id)"""

EVALUATION_REPORT = f"""
    SELECT run_id, run_name, params, tags, coalesce(n_rows, 0) AS n_rows,
           accuracy AS test_accuracy, weighted_f1 AS test_f1, auc AS test_auc,
           weighted_precision AS test_precision, weighted_recall AS test_recall
    FROM training_runs
    LEFT JOIN ({WEIGHTED_CLASS_METRICS}) USING (run_id)
    LEFT JOIN ({ROC_AUC}) USING (run_id)"""
