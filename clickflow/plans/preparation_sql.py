"""Equivalent DuckDB queries for the plans in `clickflow.plans.preparation`."""

from clickflow.plans.inputs_sql import (
    CATEGORICAL_INPUTS,
    IS_COMPLETE,
    SELECTED_COLUMNS_SQL,
    LOG_COLUMNS,
    NUMERIC_INPUTS,
    PREPARED_CTES,
    render_per_column,
)
from clickflow.plans.profiling_sql import COLUMN_DROP_PLAN

PRUNED_BY_PROFILE = f"""
    WITH {PREPARED_CTES},
    kept AS (SELECT column_name[3:]::INTEGER AS place FROM ({COLUMN_DROP_PLAN}) WHERE kept),
    pruned AS (
        SELECT split, row_id,
               (SELECT string_agg('_c' || place, ',' ORDER BY place) FROM kept) AS kept_columns,
               list_select([{render_per_column(LOG_COLUMNS, "#::VARCHAR")}],
                           (SELECT list(place + 1 ORDER BY place) FROM kept)) AS kept_values
        FROM logs)
    SELECT * FROM pruned WHERE list_count(kept_values) = len(kept_values)"""

SCORING_INPUT = (
    f"SELECT row_id, {SELECTED_COLUMNS_SQL} FROM ads_test WHERE {IS_COMPLETE}"
)

TRAINING_SETS = f"WITH {PREPARED_CTES} SELECT * FROM usable"

LABELLED_TRAINING_ROWS = f"""
    WITH {PREPARED_CTES} SELECT * EXCLUDE (split) FROM usable WHERE split = 'train' AND _c0 IN (0, 1)"""

BALANCED_SAMPLE = f"""
    WITH labelled AS ({LABELLED_TRAINING_ROWS})
    SELECT * FROM labelled
    QUALIFY row_number() OVER (PARTITION BY _c0 ORDER BY md5('42:' || row_id), row_id) <= (
        SELECT least(count(*) FILTER (_c0 = 0), count(*) FILTER (_c0 = 1), 14000000)
        FROM labelled)"""

HOLDOUT = f"""
    WITH {PREPARED_CTES}
    SELECT * EXCLUDE (split) FROM usable WHERE split = 'test' ORDER BY row_id LIMIT 140000"""

INPUT_EXAMPLE = f"""
    WITH {PREPARED_CTES}
    SELECT {", ".join(NUMERIC_INPUTS + CATEGORICAL_INPUTS)}
    FROM usable WHERE split = 'train' ORDER BY row_id LIMIT 10"""
