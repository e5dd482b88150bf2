"""Numeric expressions with the null handling and rounding rules that the reports rely on."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.sql import quoted, text


def _is_finite_sql(column: str) -> str:
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"abs(double({quoted(column)})) < double('inf')"


def all_finite(columns: Iterable[str]) -> Column:
    """Return true if none of the columns is null, NaN or infinite, otherwise false."""
    return F.expr(
        f"coalesce({' AND '.join(map(_is_finite_sql, columns)) or 'true'}, false)"
    )


def finite_or_null(column: str) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    return F.expr(
        f"CASE WHEN {_is_finite_sql(column)} THEN double({quoted(column)}) END"
    )


def nan_to_null(column: str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.expr(f"CASE WHEN NOT isnan({quoted(column)}) THEN {quoted(column)} END")


def non_finite_column_names(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the columns that are null, NaN or infinite."""
    names = ", ".join(
        f"if({_is_finite_sql(column)}, NULL, {text(column)})" for column in columns
    )
    return F.expr(f"concat_ws(',', {names})")


def row_sum(columns: Iterable[str]) -> Column:
    """Sum across columns, treating nulls as 0. Return null only if the final sum overflows."""
    terms = [f"coalesce({quoted(column)}, 0)" for column in columns]
    native_sum = reduce(lambda acc, term: f"try_add({acc}, {term})", terms)
    decimal_sum = " + ".join(f"try_cast({term} AS decimal(20, 0))" for term in terms)
    return F.expr(f"coalesce({native_sum}, try_cast({decimal_sum} AS bigint))")


def ordinal_encode(column: str, levels: Mapping[str, int]) -> Column:
    """Map categories to ordinal levels by exact match. Unknown categories become null."""
    cases = " ".join(
        f"WHEN {text(name)} THEN {int(level)}L" for name, level in levels.items()
    )
    return F.expr(f"CASE {quoted(column)} {cases} END")


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Scale by a power of ten, round half to even and scale back, normalizing -0.0 to 0.0.

    This matches NumPy and pandas. Spark's `round` and `bround` use the decimal representation
    and can differ: they round 1.015 to 1.02, whereas this returns 1.01.
    """
    factor = 10.0**decimals
    return F.rint(value * factor) / factor + 0.0


def safe_ratio(part: Column, total: Column) -> Column:
    """Return `part` as a fraction of `total`, or 0 if `total` is 0 or either is null."""
    return F.coalesce(F.try_divide(part, total) + 0.0, F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or 0 if `total` is 0 or either is null."""
    return safe_ratio(part * 100.0, total)


def uniform_random(key: str | None, seed: int) -> Column:
    """Generate an independent uniform random value in [0, 1) for each row.

    With a unique `key`, the value is a hash of the key and does not depend on partitioning or
    row order. Pass None if there are duplicate keys, which would otherwise get the same value.
    """
    if key is None:
        return F.rand(seed)
    return F.expr(f"xxhash64({int(seed)}L, {quoted(key)}) / pow(2, 64) + 0.5D")
