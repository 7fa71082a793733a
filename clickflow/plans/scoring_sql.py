"""Equivalent DuckDB queries for the plans in `clickflow.plans.scoring`."""

from clickflow.plans.evaluation_sql import LOG_LOSS, RUN_LOSSES, rank_auc_sql
from clickflow.plans.inputs_sql import (
    CATEGORICAL_INPUTS,
    IS_COMPLETE,
    SELECTED_COLUMNS_SQL,
    NUMERIC_INPUTS,
    PREPARED_CTES,
    TYPED_DELIVERY,
    render_per_column,
)

MODEL_STAGES = """
    WITH requests AS (
        SELECT *, dense_rank() OVER (ORDER BY requested_at, request_id) AS step
        FROM stage_requests JOIN model_versions USING (version_id)),
    changes AS (
        SELECT version_id, stage, step FROM requests
        UNION ALL
        SELECT held.version_id, 'Archived', later.step
        FROM requests held JOIN requests later USING (model_name)
        WHERE held.stage = 'Production' AND later.stage = 'Production'
          AND later.version_id <> held.version_id AND later.step > held.step
          AND NOT EXISTS (
              SELECT 1 FROM requests own WHERE own.version_id = held.version_id
                AND own.step > held.step AND own.step < later.step))
    SELECT model_name, version, version_id, coalesce(arg_max(stage, step), 'None') AS stage
    FROM model_versions LEFT JOIN changes USING (version_id)
    GROUP BY model_name, version, version_id"""

_CLICK_MODEL = (
    f"SELECT version_id, version FROM ({MODEL_STAGES}) WHERE model_name = 'click_model'"
)
PRODUCTION_VERSION = f"{_CLICK_MODEL} AND stage = 'Production'"
_LATEST_VERSION = f"{_CLICK_MODEL} ORDER BY version DESC LIMIT 1"

TEST_ROWS = f"WITH {PREPARED_CTES} SELECT * FROM looked_up WHERE split = 'test'"
_COMPLETE_TEST_ROWS = f"{TEST_ROWS} AND {IS_COMPLETE}"
_USABLE_TEST_ROWS = f"WITH {PREPARED_CTES} SELECT * FROM usable WHERE split = 'test'"
_DELIVERED_ROWS = f"""
    WITH {PREPARED_CTES}
    SELECT row_id, {SELECTED_COLUMNS_SQL}, _c89 FROM ({TYPED_DELIVERY}) LEFT JOIN features USING (_c17)"""


def forest_scores_sql(rows_sql: str, versions_sql: str) -> str:
    """Build a query that scores each row with each model version by recursive tree traversal."""
    return f"""
        WITH RECURSIVE inputs AS MATERIALIZED ({rows_sql}), chosen AS MATERIALIZED ({versions_sql}),
        walk(row_id, version_id, tree_no, node_no) AS (
            SELECT row_id, version_id, tree_no, 1::BIGINT
            FROM inputs, (SELECT DISTINCT version_id, tree_no
                          FROM model_nodes JOIN chosen USING (version_id))
            UNION ALL
            SELECT row_id, version_id, tree_no, 2 * walk.node_no + if(CASE feature
                {render_per_column(NUMERIC_INPUTS, "WHEN '#' THEN # <= threshold", " ")}
                {render_per_column(CATEGORICAL_INPUTS, "WHEN '#' THEN contains(left_values, #::VARCHAR)", " ")}
                END, 0, 1)
            FROM walk JOIN model_nodes USING (version_id, tree_no, node_no)
            JOIN inputs USING (row_id)
            WHERE feature IS NOT NULL),
        leaves AS (
            SELECT row_id, version_id, count(*)::INTEGER AS n_trees,
                   sum(click_share ORDER BY tree_no) AS shares
            FROM walk JOIN model_nodes USING (version_id, tree_no, node_no)
            WHERE feature IS NULL GROUP BY row_id, version_id)
        SELECT inputs.*, version_id, version, n_trees,
               if({render_per_column(NUMERIC_INPUTS, "# IS NOT NULL", " AND ")}, shares, NULL) AS votes,
               votes / n_trees AS probability, (probability > 0.5)::INTEGER AS class
        FROM inputs JOIN leaves USING (row_id) JOIN chosen USING (version_id)"""


NEWEST_FOREST_VOTES = f"""
    SELECT row_id, n_trees, votes, probability, class::DOUBLE AS prediction
    FROM ({forest_scores_sql(_USABLE_TEST_ROWS, _LATEST_VERSION)})"""

PRODUCTION_SCORES = f"""
    SELECT row_id, _c19, _c89, version, probability, class::VARCHAR AS prediction
    FROM ({forest_scores_sql(_COMPLETE_TEST_ROWS, PRODUCTION_VERSION)})"""

DELIVERY_SCORES = f"""
    SELECT row_id, _c89, probability, class::VARCHAR AS prediction
    FROM ({forest_scores_sql(_DELIVERED_ROWS, _CLICK_MODEL + " AND version = 3")})"""

RESCORED_PREDICTIONS = f"""
    SELECT row_id, later.version, later.class::VARCHAR AS prediction,
           earlier.version AS previous_version, earlier.prediction AS previous_prediction
    FROM ({forest_scores_sql(_COMPLETE_TEST_ROWS, _LATEST_VERSION)}) later
    LEFT JOIN ({PRODUCTION_SCORES}) earlier USING (row_id)"""

BEST_VERSION_PROMOTIONS = f"""
    WITH ranked AS (
        SELECT *, log_loss IS NOT NULL AND row_number() OVER (
            PARTITION BY model_name ORDER BY round(log_loss, 9) NULLS LAST, version DESC
        ) = 1 AS wins
        FROM ({MODEL_STAGES})
        JOIN (SELECT version_id, run_id FROM model_versions) USING (version_id)
        LEFT JOIN ({RUN_LOSSES}) USING (run_id))
    SELECT model_name, version, log_loss, stage AS stage_before,
           CASE WHEN wins THEN 'Production'
                WHEN stage = 'Production' AND bool_or(wins) OVER (PARTITION BY model_name)
                THEN 'Archived'
                ELSE stage END AS stage_after
    FROM ranked"""

_EVERY_VERSION_SCORES = forest_scores_sql(
    f"{_USABLE_TEST_ROWS} AND _c0 IN (0, 1)",
    "SELECT version_id, version FROM model_versions",
)

VERSION_METRICS = f"""
    WITH scores AS (
        SELECT version_id, _c0 AS label, probability, class FROM ({_EVERY_VERSION_SCORES})),
    means AS (
        SELECT version_id, count(*) AS n_rows, avg((class = label)::INTEGER) AS accuracy,
               {LOG_LOSS} AS log_loss
        FROM scores GROUP BY version_id)
    SELECT model_name, version, coalesce(n_rows, 0) AS n_rows, accuracy, auc, log_loss
    FROM model_versions
    LEFT JOIN means USING (version_id)
    LEFT JOIN ({rank_auc_sql("scores", "version_id", "round(probability, 9)")})
        USING (version_id)"""
