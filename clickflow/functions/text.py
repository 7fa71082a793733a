"""Column expressions for parsing delimited text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only ASCII whitespace."""
    return F.ltrim(line, F.lit(ASCII_WHITE_SPACE)) == ""


def split_tab_fields(line: Column, n_fields: int) -> Column:
    """Split a line into its first ``n_fields`` tab-separated fields plus any unsplit remainder."""
    return F.split(line, "\t", n_fields + 1)
