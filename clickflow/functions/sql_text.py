"""Helpers for formatting Spark SQL identifiers and literals.

Every ``Column`` call makes several JVM round trips. Expressions with hundreds of terms, such as
per-column aggregates or decision tree splits, are therefore built as SQL strings and parsed once.
"""

import math
import re


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(value: str) -> str:
    """Format a SQL string literal, hex-encoding values with special characters to avoid escaping."""
    is_safe = re.fullmatch(r"[A-Za-z0-9_]*", value)
    return f"'{value}'" if is_safe else f"STRING(X'{value.encode().hex()}')"


def double_literal(value: float | None) -> str:
    """Format a SQL double literal without losing precision."""
    if value is None:
        return "DOUBLE(NULL)"
    return f"{value!r}D" if math.isfinite(value) else f"DOUBLE('{value}')"
