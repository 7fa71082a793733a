"""Equivalent DuckDB queries for the plans in `clickflow.plans.profiling`."""

from clickflow.plans.inputs_sql import (
    IS_COMPLETE,
    SELECTED_COLUMNS,
    LOG_COLUMNS,
    PREPARED_CTES,
    render_per_column,
)


def null_counts_sql(table_name: str) -> str:
    """Build a query for each column's ``column_name``, ``n_rows``, ``n_null`` and ``null_ratio``."""
    template = f"""
        SELECT '#' AS column_name, count(*) AS n_rows, count(*) - count(#) AS n_null,
               n_null / nullif(n_rows, 0) AS null_ratio
        FROM {table_name}"""
    return render_per_column(LOG_COLUMNS, template, " UNION ALL ")


CLASS_COUNTS = f"""
    WITH {PREPARED_CTES}
    SELECT split, _c0 AS label, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
    FROM logs GROUP BY split, _c0"""

NULL_PROFILE = f"""
    SELECT 'train' AS split, * FROM ({null_counts_sql("ads_train")})
    UNION ALL SELECT 'test', * FROM ({null_counts_sql("ads_test")})"""

CARDINALITY_PROFILE = render_per_column(
    LOG_COLUMNS[12:],
    """
    SELECT '#' AS column_name, count(#) AS n_values, count(DISTINCT #) AS n_distinct
    FROM ads_train""",
    " UNION ALL ",
)

COLUMN_DROP_PLAN = f"""
    SELECT column_name,
           CASE WHEN column_name = '_c0' THEN 'label'
                WHEN column_name[3:]::INTEGER <= 11 THEN 'numeric'
                ELSE 'categorical' END AS role,
           10 * n_null > 3 * n_rows AS too_sparse,
           coalesce(n_distinct > 10000, false) AS too_many_values,
           column_name IN ('_c0', '_c17')
               OR (column_name <> '_c19' AND NOT too_sparse AND NOT too_many_values) AS kept
    FROM ({null_counts_sql("ads_train")}) LEFT JOIN ({CARDINALITY_PROFILE}) USING (column_name)"""

NULL_ATTRITION = f"""
    WITH {PREPARED_CTES}
    SELECT *, (n_rows - n_usable) / nullif(n_rows, 0) AS lost_share
    FROM (
        SELECT name AS split,
               (SELECT count(*) FROM logs WHERE split = name) AS n_rows,
               (SELECT count(*) FROM logs WHERE split = name AND {IS_COMPLETE}) AS n_complete,
               (SELECT count(*) FROM usable WHERE split = name) AS n_usable
        FROM (VALUES ('train'), ('test')) splits(name))"""

_COLUMNS_WITH_FEATURES = [*SELECTED_COLUMNS, "_c19", "_c89"]
_COLUMN_NULL_LOSS_TEMPLATE = """
    SELECT '#' AS column_name, count(*) AS n_null, count(*) FILTER (n_gaps = 1) AS n_only
    FROM gaps WHERE # IS NULL"""

NULL_LOSS_BY_COLUMN = f"""
    WITH {PREPARED_CTES},
    gaps AS (
        SELECT *, {render_per_column(_COLUMNS_WITH_FEATURES, "(# IS NULL)::INTEGER", " + ")} AS n_gaps
        FROM looked_up WHERE split = 'train')
    {render_per_column(_COLUMNS_WITH_FEATURES, _COLUMN_NULL_LOSS_TEMPLATE, " UNION ALL ")}"""

USABLE_ROWS_BY_CLASS = f"""
    WITH {PREPARED_CTES}
    SELECT split, _c0 AS label, count(*) AS n_rows, count(DISTINCT _c17) AS n_keys,
           sum(_c89)::BIGINT AS sum_c89
    FROM usable GROUP BY split, _c0"""

LOOKUP_COVERAGE = f"""
    WITH {PREPARED_CTES}
    SELECT split,
           CASE WHEN _c17 IS NULL THEN 'null_key'
                WHEN _c17 NOT IN (SELECT _c17 FROM features) THEN 'unknown_key'
                WHEN _c19 IS NULL OR _c89 IS NULL THEN 'null_feature'
                ELSE 'found' END AS outcome,
           count(*) AS n_rows, count(DISTINCT _c17) AS n_keys
    FROM looked_up GROUP BY split, outcome"""
