"""Helpers for building safely escaped Spark SQL fragments.

Expressions with a term per feature and segment are built as SQL strings: Spark parses these in
one call, whereas the Column API makes several JVM calls per operator.
"""

import math
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Return a full-precision SQL double literal, supporting infinities and NaN."""
    if value is None:
        return "double(NULL)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def squared_distance(point: Iterable[str], other: Iterable[str]) -> str:
    """Build SQL for the squared Euclidean distance between two vectors of expressions."""
    return "(" + " + ".join(f"pow({a} - {b}, 2D)" for a, b in zip(point, other)) + ")"


def dot_product(point: Iterable[str], weights: Iterable[float]) -> str:
    """Build SQL for the dot product of a vector of expressions and constant weights."""
    return (
        "("
        + " + ".join(f"{x} * {double(weight)}" for x, weight in zip(point, weights))
        + ")"
    )
