"""Approximate quantiles and distinct counts from a single scan.

Each input partition produces a sketch of up to a few hundred kilobytes. For very large tables,
merging them in a single task would take longer than the scan, so they are merged in two stages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.sql import double, quoted, text

# A KLL sketch of this size has a rank error of about 0.02% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384
# 2^14 registers give a standard error of 0.8%; small counts are nearly exact.
_COUNT_SKETCH_PRECISION = 14
_MERGE_GROUPS = 512


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return one row per column with its `feature` name, `value_count` and quantile `estimates`.

    Columns must be doubles without NaNs. Each estimate is an observed value. `estimates` is null
    for a column with no non-null values.
    """
    sketches_sql = ", ".join(
        f"struct(count({name}) AS count,"
        f" kll_sketch_agg_double({name}, {_QUANTILE_SKETCH_SIZE}) AS sketch)"
        for name in map(quoted, columns)
    )
    probabilities_sql = f"array({', '.join(map(double, probabilities))})"

    def build_quantile_struct(index: int) -> str:
        count = f"coalesce(sum(parts[{index}].count), 0)"
        merged = f"kll_merge_agg_double(parts[{index}].sketch, {_QUANTILE_SKETCH_SIZE})"
        return (
            f"struct({text(columns[index])} AS feature, {count} AS value_count,"
            f" if({count} > 0, kll_sketch_get_quantile_double({merged}, {probabilities_sql}), NULL)"
            " AS estimates)"
        )

    return (
        df.groupBy(_merge_group())
        .agg(F.expr(f"array({sketches_sql}) AS parts"))
        .selectExpr(
            f"array({', '.join(map(build_quantile_struct, range(len(columns))))}) AS columns"
        )
        .select(F.inline("columns"))
    )


def approximate_distinct(
    df: DataFrame, column: str, group_by: Sequence[str], output_column: str
) -> DataFrame:
    """Estimate the distinct count of `column` per group, returned as `output_column`."""
    sketch = F.hll_sketch_agg(column, _COUNT_SKETCH_PRECISION).alias("sketch")
    partial_sketches = df.groupBy(*group_by, _merge_group()).agg(sketch)
    return partial_sketches.groupBy(*group_by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(output_column)
    )


def _merge_group() -> Column:
    return F.expr(f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS _merge_group")
