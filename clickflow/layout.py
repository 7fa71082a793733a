"""Click log schema: 40 positional columns and their roles in the model."""

from pyspark.sql.types import StringType, StructField, StructType

COLUMNS = tuple(f"_c{position}" for position in range(40))
RAW_SCHEMA = StructType([StructField(name, StringType()) for name in COLUMNS])

# The label, eleven counts and two category codes are stored as integers.
INTEGER_COLUMNS = COLUMNS[:14]

LABEL = "_c0"
CLICK, NO_CLICK = 1, 0
CLASSES = (CLICK, NO_CLICK)
COUNT_COLUMNS = COLUMNS[1:12]
CATEGORY_COLUMNS = COLUMNS[12:]

ROW_ID = "row_id"
SPLITS = ("train", "test")

# Features are keyed by FEATURE_KEY or VISITOR_KEY and come from each key's earliest row:
# FIRST_SEEN_CATEGORY is copied as is, and FIRST_SEEN_SUM is the sum of SUMMED_COUNTS.
FEATURE_KEY = "_c17"
VISITOR_KEY = "_c14"
FIRST_SEEN_CATEGORY = "_c19"
FIRST_SEEN_SUM = "_c89"
SUMMED_COUNTS = ("_c8", "_c9")
LOOKUP_FEATURES = (FIRST_SEEN_CATEGORY, FIRST_SEEN_SUM)

# Thresholds for excluding a column from the model, and the columns they exclude on the full log.
MAX_NULL_RATIO = 0.3
MAX_CATEGORIES = 10_000
SPARSE_COLUMNS = ("_c4", "_c5", "_c11", "_c27", "_c29", "_c30", "_c36")
HIGH_CARDINALITY_COLUMNS = (
    "_c12",
    "_c14",
    "_c15",
    "_c16",
    "_c18",
    "_c23",
    "_c24",
    "_c25",
    "_c33",
    "_c34",
    "_c35",
    "_c36",
)
DROPPED_COLUMNS = frozenset(
    (*SPARSE_COLUMNS, *HIGH_CARDINALITY_COLUMNS, FIRST_SEEN_CATEGORY)
)

KEPT_COLUMNS = tuple(name for name in COLUMNS if name not in DROPPED_COLUMNS)
NUMERIC_INPUTS = (
    *(name for name in KEPT_COLUMNS if name in COUNT_COLUMNS),
    FIRST_SEEN_SUM,
)
CATEGORICAL_INPUTS = tuple(name for name in KEPT_COLUMNS if name in CATEGORY_COLUMNS)


def get_column_role(column: str) -> str:
    """Return ``label``, ``numeric`` or ``categorical``. The role is independent of data type."""
    if column == LABEL:
        return "label"
    return "numeric" if column in COUNT_COLUMNS else "categorical"
