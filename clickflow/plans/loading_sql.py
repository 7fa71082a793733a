"""Equivalent DuckDB queries for the plans in `clickflow.plans.loading`."""

from clickflow.plans.inputs_sql import (
    LOG_COLUMNS,
    TYPED_DELIVERY,
    cast_int_sql,
    render_per_column,
)

IS_BLANK = r"regexp_full_match(line, '[ \t\n\x0b\f\r]*')"

CLICK_FILE_AUDIT = f"""
    SELECT split, file_id, max(landed_at) AS landed_at, count(*) AS n_lines,
           count(*) FILTER (blank) AS n_blank,
           count(*) FILTER (NOT blank AND len(fields) < 40) AS n_short,
           count(*) FILTER (NOT blank AND len(fields) = 40) AS n_whole,
           count(*) FILTER (NOT blank AND len(fields) > 40) AS n_long,
           count(*) FILTER (NOT blank AND len(list_filter(
               fields[1:14], lambda field: field <> '' AND {cast_int_sql("field")} IS NULL)) > 0
           ) AS n_bad_numbers
    FROM (SELECT *, {IS_BLANK} AS blank, string_split(line, chr(9)) AS fields FROM click_lines)
    GROUP BY split, file_id"""

TYPED_CLICK_TABLE = TYPED_DELIVERY

CAST_LOSS_REPORT = render_per_column(
    LOG_COLUMNS[:14],
    f"""
    SELECT '#' AS column_name, count(*) FILTER (# IS NULL) AS n_missing,
           count(number) AS n_converted,
           count(*) FILTER (# IS NOT NULL AND number IS NULL) AS n_lost,
           min(number) AS min_value, max(number) AS max_value
    FROM (SELECT #, {cast_int_sql("#")} AS number FROM ads_raw)""",
    " UNION ALL ",
)
