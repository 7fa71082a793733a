"""Readers for delimited text files. Every field is read as a string."""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickflow.functions.sql_text import quoted
from clickflow.functions.text import is_blank, split_tab_fields

LINE_COL = "value"

# Unicode noncharacters disable the CSV reader's own splitting and quoting.
NONCHARACTER_CSV_OPTIONS = {"sep": "\ufdd0", "quote": "\ufdd1", "escape": "\ufdd1"}


def source_folder() -> Column:
    """Return the parent folder name of each row's source file."""
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)


def source_file_id() -> Column:
    """Return the numeric ID in each row's source file name, or null if the name is not numeric."""
    return F.substring_index("_metadata.file_name", ".", 1).try_cast("bigint")


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only ASCII whitespace."""
    return lines_df.filter(~is_blank(F.col(LINE_COL)))


def split_tsv(
    lines_df: DataFrame, schema: StructType, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Split lines on tabs into the columns of ``schema``, followed by those in ``keep``.

    Quotes are treated as literal text. Empty and missing fields are null, extra fields are dropped,
    and all other text is preserved. Supports streaming DataFrames.
    """
    split_df = lines_df.withColumn(
        "_fields", split_tab_fields(F.col(LINE_COL), len(schema))
    )
    columns = [
        F.expr(f"nullif(get(_fields, {index}), '') AS {quoted(name)}")
        for index, name in enumerate(schema.names)
    ]
    return split_df.select(*columns, *keep)


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Read headerless tab-separated files, producing one row per non-blank line.

    Without ``schema`` the columns are ``_c0``, ``_c1``, ... up to the maximum field count, which
    requires an extra scan. ``keep`` adds source metadata columns.

    The files are read as text because the CSV reader cannot distinguish a tab-only line from a row
    whose only values are beyond the last column.
    """
    lines_df = drop_blank_lines(spark.read.text(path, recursiveFileLookup=True))
    if schema is None:
        n_columns = lines_df.agg(F.max(F.size(F.split(LINE_COL, "\t")))).first()[0] or 1
        schema = StructType.fromDDL(
            ", ".join(f"_c{index} string" for index in range(n_columns))
        )
    return split_tsv(lines_df, schema, keep)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read plain or gzipped CSV files, each starting with a header line.

    Double-quoted fields may contain commas. Blank lines are skipped, empty and missing fields are
    null, and extra fields are dropped. The read fails if a file's header differs from the others
    or from ``schema``, which prevents misaligned columns. Each file is read once, by a single task.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True)
    first_row = text_df.first()
    if schema is None and first_row is None:
        raise ValueError(
            f"There is no file under {path} to take the column names from."
        )
    header = first_row[LINE_COL].removeprefix("\ufeff") if first_row else ""
    column_names = next(csv.reader([header]))
    if schema is None:
        schema = StructType([StructField(name, StringType()) for name in column_names])
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if first_row and column_names != schema.names:
        raise ValueError(f"The header under {path} is {header!r}, not {schema.names}.")

    # In single-line mode, the CSV reader treats lines of control characters as blank; in multiline
    # mode, an unclosed quote consumes the following lines. To avoid both, read whole files as one
    # column of raw lines, named after the header so that the reader validates and drops it. Then
    # parse each line separately.
    lines_df = spark.read.csv(
        path,
        schema=StructType([StructField(header, StringType())]),
        header=True,
        enforceSchema=False,
        recursiveFileLookup=True,
        multiLine=True,
        **NONCHARACTER_CSV_OPTIONS,
    ).toDF(LINE_COL)
    # Treat only doubled quotes as escapes. The defaults would drop backslashes and NULs.
    fields = F.from_csv(
        LINE_COL, schema.toDDL(), {"escape": '"', "charToEscapeQuoteEscaping": '"'}
    )
    return drop_blank_lines(lines_df).select(F.inline(F.array(fields)))
