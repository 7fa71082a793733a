"""SQL fragments shared by the DuckDB reference queries.

The column lists are hard-coded rather than imported, so they check the library independently.
"""

LOG_COLUMNS = [f"_c{position}" for position in range(40)]
COUNT_INPUTS = "_c1 _c2 _c3 _c6 _c7 _c8 _c9 _c10".split()
NUMERIC_INPUTS = [*COUNT_INPUTS, "_c89"]
CATEGORICAL_INPUTS = (
    "_c13 _c17 _c20 _c21 _c22 _c26 _c28 _c31 _c32 _c37 _c38 _c39".split()
)
SELECTED_COLUMNS = ["_c0", *COUNT_INPUTS, *CATEGORICAL_INPUTS]


def render_per_column(columns: list[str], template: str, separator: str = ", ") -> str:
    """Render ``template`` for each column, replacing ``#`` with its name, and join the results."""
    return separator.join(template.replace("#", name) for name in columns)


def cast_int_sql(expr: str) -> str:
    """Build a strict string-to-integer cast. DuckDB's also accepts ``1.5``, ``1e3`` and ``0x10``."""
    pattern = r"^[\x00-\x20\x7f]*([+-]?[0-9]+)[\x00-\x20\x7f]*$"
    return f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS INTEGER)"


def first_occurrences_sql(source: str, key: str = "_c17") -> str:
    """Build a query for the row id and both features of each key's first row in a typed log."""
    return f"""
        SELECT {key}, row_id AS first_row_id, _c19, _c8::BIGINT + _c9 AS _c89
        FROM {source} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_id) = 1"""


SELECTED_COLUMNS_SQL = ", ".join(SELECTED_COLUMNS)
IS_COMPLETE = render_per_column(SELECTED_COLUMNS, "# IS NOT NULL", " AND ")
TYPED_COLUMNS = f"{render_per_column(LOG_COLUMNS[:14], cast_int_sql('#') + ' AS #')}, {render_per_column(LOG_COLUMNS[14:], '#')}"
TYPED_DELIVERY = f"SELECT row_id, {TYPED_COLUMNS} FROM ads_raw"

# Defines the `logs`, `features`, `looked_up` and `usable` CTEs.
PREPARED_CTES = f"""
    logs AS (
        SELECT 'train' AS split, * FROM ads_train UNION ALL SELECT 'test', * FROM ads_test),
    features AS ({first_occurrences_sql("ads_train")}),
    looked_up AS (
        SELECT pruned.*, _c19, _c89
        FROM (SELECT split, row_id, {SELECTED_COLUMNS_SQL} FROM logs) pruned LEFT JOIN features USING (_c17)),
    usable AS (
        SELECT * FROM looked_up WHERE {IS_COMPLETE} AND _c19 IS NOT NULL AND _c89 IS NOT NULL)"""
