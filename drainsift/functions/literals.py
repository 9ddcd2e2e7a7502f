"""Format Python values as SQL literals.

Per-feature expressions are built as SQL strings so that Spark can parse each in a single call. The Column API would
make hundreds of JVM calls, which takes longer than the job itself on a small cohort.
"""

import math
from collections.abc import Iterable


def text(value: str | None) -> str:
    """Return an escaped SQL string literal, or a typed null for ``None``."""
    if value is None:
        return "CAST(NULL AS STRING)"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def number(value: float) -> str:
    """Return a full-precision SQL double literal. Infinite values are supported."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def typed_array_sql(expressions: Iterable[str], element_type: str) -> str:
    """Return SQL for an array of the expressions, cast so that it is typed even when empty."""
    return f"CAST(array({', '.join(expressions)}) AS ARRAY<{element_type}>)"


def non_null_array_sql(expressions: Iterable[str]) -> str:
    """Return SQL for an array of the distinct non-null values of the string expressions, preserving order."""
    return (
        f"array_except({typed_array_sql(expressions, 'STRING')}, array({text(None)}))"
    )
