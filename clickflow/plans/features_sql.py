"""DuckDB reference queries for `clickflow.plans.features`."""

from clickflow.plans.inputs_sql import (
    PREPARED_CTES,
    TYPED_DELIVERY,
    first_occurrences_sql,
)

FEATURE_STORE = f"SELECT _c17, _c19, _c89 FROM ({first_occurrences_sql('ads_train')})"

FEATURE_TABLE_CATALOG = f"""
    WITH features AS ({FEATURE_STORE})
    SELECT 'ads_features_categorical' AS table_name, ['_c17'] AS primary_keys, '_c19' AS feature,
           'The _c19 of each key''s earliest row' AS description, 'classification' AS usecase,
           count(*) AS n_rows, count(*) FILTER (_c19 IS NULL) AS n_null
    FROM features
    UNION ALL
    SELECT 'ads_features_numerical', ['_c17'], '_c89', '_c8 plus _c9 of each key''s earliest row',
           'classification', count(*), count(*) FILTER (_c89 IS NULL)
    FROM features"""

KEY_VIOLATIONS = """
    SELECT if(_c17 IS NULL, 'null_key', 'repeated_key') AS problem, _c17, count(*) AS n_rows
    FROM ads_train GROUP BY _c17 HAVING _c17 IS NULL OR count(*) > 1"""

MERGED_FEATURES = f"""
    WITH stored AS ({first_occurrences_sql("ads_train")}),
         delivered AS ({first_occurrences_sql(f"({TYPED_DELIVERY})")})
    SELECT _c17, _c19, _c89,
           if(_c17 IN (SELECT _c17 FROM stored), 'updated', 'inserted') AS action
    FROM delivered
    UNION ALL
    SELECT _c17, _c19, _c89, 'kept' FROM stored WHERE _c17 NOT IN (SELECT _c17 FROM delivered)"""

ROWS_WITH_FEATURES = f"WITH {PREPARED_CTES} SELECT * FROM looked_up"

VISITOR_FEATURES = f"""
    SELECT row_id, _c14, first_row_id IS NOT NULL AS found, _c19, _c89
    FROM (SELECT row_id, _c14 FROM ads_test)
    LEFT JOIN ({first_occurrences_sql("ads_train", "_c14")}) USING (_c14)"""
