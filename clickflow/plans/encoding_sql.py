"""DuckDB reference queries for `clickflow.plans.encoding`."""

from clickflow.plans.inputs_sql import (
    CATEGORICAL_INPUTS,
    NUMERIC_INPUTS,
    PREPARED_CTES,
    render_per_column,
)

_COLUMN_VOCABULARY_TEMPLATE = """
    SELECT '#' AS column_name, #::VARCHAR AS value, count(*) AS n_rows,
           (row_number() OVER (ORDER BY count(*) DESC, #::VARCHAR) - 1)::INTEGER AS category_index
    FROM usable WHERE split = 'train' GROUP BY #"""

# Defines the `vocabulary` CTE in addition to the prepared CTEs.
WITH_VOCABULARY = f"""
    WITH {PREPARED_CTES},
    vocabulary AS ({render_per_column(CATEGORICAL_INPUTS, _COLUMN_VOCABULARY_TEMPLATE, " UNION ALL ")})"""

_CATEGORY_INDEX_TEMPLATE = """
    coalesce(
        (SELECT category_index FROM vocabulary WHERE column_name = '#' AND value = #::VARCHAR),
        (SELECT count(*) FROM vocabulary WHERE column_name = '#'))::DOUBLE"""

IS_UNSEEN = """
    # IS NOT NULL AND #::VARCHAR NOT IN (SELECT value FROM vocabulary WHERE column_name = '#')"""

_COLUMN_COVERAGE_TEMPLATE = f"""
    SELECT '#' AS column_name,
           (SELECT count(*) FROM vocabulary WHERE column_name = '#') AS vocabulary_size,
           count(*) - count(#) AS n_null_rows, count(*) FILTER (unseen) AS n_unseen_rows,
           count(DISTINCT #) FILTER (unseen) AS n_unseen_values
    FROM (SELECT #, {IS_UNSEEN} AS unseen FROM ads_test)"""

CATEGORY_VOCABULARY = f"{WITH_VOCABULARY} SELECT * FROM vocabulary"

CATEGORY_INDICES = f"""
    {WITH_VOCABULARY}
    SELECT row_id, {render_per_column(CATEGORICAL_INPUTS, _CATEGORY_INDEX_TEMPLATE + " AS #_index")} FROM ads_test"""

FEATURE_VECTORS = f"""
    {WITH_VOCABULARY}
    SELECT split, row_id, _c0,
           [{render_per_column(NUMERIC_INPUTS, "#::DOUBLE")}, {render_per_column(CATEGORICAL_INPUTS, _CATEGORY_INDEX_TEMPLATE)}] AS features
    FROM usable"""

UNSEEN_CATEGORY_REPORT = f"""
    {WITH_VOCABULARY} {render_per_column(CATEGORICAL_INPUTS, _COLUMN_COVERAGE_TEMPLATE, " UNION ALL ")}"""
