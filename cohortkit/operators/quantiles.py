"""Exact quantiles at any scale, without sorting or shuffling the input rows.

Spark's `percentile` and `median` collect every distinct value in a single task. This module uses
iterative histogram refinement instead: one scan counts the values per interval to locate the
target rank, and the next subdivides only the interval containing it. The search stops when the
rank falls on an interval's minimum or maximum. Count and day columns need one or two scans and
monetary columns two or three, regardless of the row count.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from cohortkit.frames import collect_summary, create_local_df
from cohortkit.functions.sql import quoted
from cohortkit.operators.joins import broadcast_join

QUARTILES = (0.25, 0.5, 0.75)

# The value range is unknown on the first scan, so it uses 128 log-scale buckets per power of two.
# The base-2 logarithm of a finite double lies within 1,100 of zero.
_LOG_BUCKET_EXPR = (
    "floor(signum(_value) * (least(log2(abs(_value)), 1100) + 1100) * 128)"
)
_MAX_SUBDIVISIONS = 4096
_INTERVALS_PER_SCAN = 100_000

# The grouping column values, followed by the column's index in the requested columns.
_SeriesKey = tuple


class _Interval(NamedTuple):
    """A range of `count` values in [`low`, `high`], starting at `first_rank` in sorted order.

    `band` is the log-scale bucket from the first scan that contains the range.
    """

    first_rank: int
    count: int
    low: float
    high: float
    band: int | None

    def holds(self, rank: int) -> bool:
        return self.first_rank <= rank < self.first_rank + self.count

    def value_at(self, rank: int) -> float | None:
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.count - 1 else None


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> dict[tuple, list[float]]:
    """Compute linearly interpolated quantiles, keyed by the `by` values and then the column name.

    Nulls and NaN are ignored; a column with no values in a group has no entry. All columns and
    groups share the same scans, so `by` should have low cardinality (e.g. segments).
    """
    casts = ", ".join(f"double({quoted(column)})" for column in columns)
    values_df = df.selectExpr(
        *map(quoted, by), f"posexplode(array({casts})) AS (_column, _value)"
    )
    values_df = values_df.filter("_value IS NOT NULL AND NOT isnan(_value)")
    keys = [*by, "_column"]

    intervals = _count_intervals(values_df, keys, first_rank="0L", step="0L")
    positions = {
        series: [
            p * (sum(iv.count for iv in series_intervals) - 1) for p in probabilities
        ]
        for series, series_intervals in intervals.items()
    }
    target_ranks = {
        (series, rank)
        for series in positions
        for position in positions[series]
        for rank in (math.floor(position), math.ceil(position))
    }

    resolved: dict[tuple[_SeriesKey, int], float] = {}
    while True:
        unresolved = set()
        for series, rank in target_ranks - resolved.keys():
            interval = next(iv for iv in intervals[series] if iv.holds(rank))
            if (value := interval.value_at(rank)) is None:
                unresolved.add((series, interval))
            else:
                resolved[series, rank] = value
        if not unresolved:
            break
        intervals = _subdivide_intervals(values_df, keys, unresolved)

    return {
        (*series[:-1], columns[series[-1]]): [
            _interpolate(
                resolved[series, math.floor(pos)],
                resolved[series, math.ceil(pos)],
                pos % 1,
            )
            for pos in positions[series]
        ]
        for series in positions
    }


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the middle value or the mean of the middle two, or None if all values are missing."""
    return exact_quantiles(df, [column], [0.5]).get((column,), [None])[0]


def _subdivide_intervals(
    df: DataFrame, keys: list[str], unresolved: set[tuple[_SeriesKey, _Interval]]
) -> dict[_SeriesKey, list[_Interval]]:
    schema = StructType([df.schema[key] for key in keys]).toNullable()
    schema.add("_first_rank", LongType()).add("_low", DoubleType()).add(
        "_high", DoubleType()
    )
    rows = [(*series, iv.first_rank, iv.low, iv.high) for series, iv in unresolved]
    bounds_df = create_local_df(df.sparkSession, rows, schema)
    # Pre-filter by bucket: a set lookup discards nearly all values more cheaply than the join.
    pruned_df = df.filter(
        F.expr(_LOG_BUCKET_EXPR).isin(sorted({iv.band for _, iv in unresolved}))
    )
    in_range_df = broadcast_join(pruned_df, bounds_df, keys).filter(
        "_value BETWEEN _low AND _high"
    )
    subdivisions = max(
        2, min(_MAX_SUBDIVISIONS, _INTERVALS_PER_SCAN // len(unresolved))
    )
    step = f"floor((_value - _low) / (_high - _low) * {subdivisions})"
    return _count_intervals(in_range_df, keys, "_first_rank", step)


def _count_intervals(
    df: DataFrame, keys: list[str], first_rank: str, step: str
) -> dict[_SeriesKey, list[_Interval]]:
    """Count values per log-scale bucket and `step`, which must be non-decreasing in the value."""
    group_exprs = (
        f"{first_rank} AS _start",
        f"{_LOG_BUCKET_EXPR} AS _band",
        f"{step} AS _step",
    )
    agg_exprs = ("min(_value) AS _min", "max(_value) AS _max", "count(*) AS _count")
    counts_df = df.groupBy(*keys, *map(F.expr, group_exprs)).agg(
        *map(F.expr, agg_exprs)
    )
    rows = collect_summary(
        counts_df.select("_min", "_max", "_count", "_start", "_band", *keys)
    )
    intervals = defaultdict(list)
    rank_offsets = defaultdict(int)
    for low, high, count, start, bucket, *series in sorted(
        rows, key=lambda row: row[0]
    ):
        rank = start + rank_offsets[*series, start]
        intervals[tuple(series)].append(_Interval(rank, count, low, high, bucket))
        rank_offsets[*series, start] += count
    return intervals


def _interpolate(lower: float, upper: float, fraction: float) -> float:
    if math.isfinite(upper - lower):
        return lower + (upper - lower) * fraction
    return lower if lower == upper else lower * (1 - fraction) + upper * fraction
