"""Distributed rank and lag over a global ordering, without sending a whole group to one task.

A window function processes each window partition in a single task. Here the rows are instead
range-partitioned, the window runs within each range partition, and one summary row per partition
carries the result across the boundaries. The ordering must be total: no two rows may tie.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.sources.folder import Store, materialize

# Low accuracy keeps the per-partition sketches small, since a single task merges them all.
_CUTOFF_ACCURACY = 100


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
    slices: int | None = None,
) -> DataFrame:
    """Add `output_col` with each row's 1-based rank within its `by` group, sorted by `order_by`."""
    partitioned = _range_partition(df, [*by, *order_by], slices)
    group_key = F.struct(F.lit(0).alias("_all"), *by)

    # Only the last group in a partition can continue into the next partition.
    tails = (
        partitioned.groupBy("_slice", group_key.alias("_group"))
        .count()
        .groupBy("_slice")
        .agg(F.max(F.struct("_group", "count")).alias("tail"))
        .select("_slice", "tail.*")
    )
    cumulative_window = Window.partitionBy("_group").orderBy("_slice")
    tails = tails.select(
        "_slice", "_group", F.sum("count").over(cumulative_window).alias("_carried")
    )

    local_rank = F.row_number().over(
        Window.partitionBy("_slice", *by).orderBy(*order_by)
    )
    offset = F.when(F.col("_group") == group_key, F.col("_carried")).otherwise(0)
    return _with_partition_carry(partitioned, tails).select(
        *df.columns, (offset + local_rank).alias(output_col)
    )


def top_fraction(
    df: DataFrame, column: str, key: str, fraction: Fraction, output_col: str
) -> DataFrame:
    """Return the top `fraction` of rows by `column`, rounded up, ranked from 1 in `output_col`.

    `column` must not contain nulls. Ties are broken by ascending `key`. An approximate percentile
    with bounded error gives a lower bound on the cutoff, so only rows at or above it are sorted.
    """
    quantile = max(1 - float(fraction) - 2 / _CUTOFF_ACCURACY, 0.0)
    row_count, lower_bound = df.agg(
        F.count("*"), F.approx_percentile(column, quantile, _CUTOFF_ACCURACY)
    ).first()
    ranked = rank_rows(
        df.filter(F.col(column) >= lower_bound), [F.desc(column), key], output_col
    )
    return ranked.filter(F.col(output_col) <= math.ceil(fraction * row_count))


def with_previous_value(
    df: DataFrame,
    column: str,
    output_col: str,
    by: Sequence[str],
    order_by: Sequence[str],
    slices: int | None = None,
    store: Store = materialize,
) -> DataFrame:
    """Add `output_col` with the lag of `column` within each `by` group, sorted by `order_by`."""
    partitioned = _range_partition(df, [*by, *order_by], slices, store)
    group_key = F.struct(*by)

    tail = F.struct(group_key.alias("_group"), F.col(column).alias("_carried"))
    tails = partitioned.groupBy("_slice").agg(
        F.max_by(tail, F.struct(*by, *order_by)).alias("tail")
    )

    window = Window.partitionBy("_slice", *by).orderBy(*order_by)
    previous = F.when(F.row_number().over(window) > 1, F.lag(column).over(window)).when(
        F.col("_group") == group_key, F.col("_carried")
    )
    joined = _with_partition_carry(partitioned, tails.select("_slice", "tail.*"))
    return joined.select(*df.columns, previous.alias(output_col))


def _range_partition(
    df: DataFrame,
    order_by: Sequence[Column | str],
    slices: int | None,
    store: Store = materialize,
) -> DataFrame:
    """Range-partition by `order_by` and add the partition id as `_slice`.

    Spark samples to choose the range boundaries, so the result is materialised to keep them stable.
    """
    partitioned = (
        df.repartitionByRange(slices, *order_by)
        if slices
        else df.repartitionByRange(*order_by)
    )
    return store(partitioned.withColumn("_slice", F.spark_partition_id()))


def _with_partition_carry(partitioned: DataFrame, tails: DataFrame) -> DataFrame:
    """Join each row to the previous partition's summary. `tails` has one row per partition."""
    window = Window.orderBy("_slice")
    previous_tails = tails.select(
        "_slice",
        *(F.lag(column).over(window).alias(column) for column in ("_group", "_carried"))
    )
    return partitioned.join(F.broadcast(previous_tails), "_slice")
