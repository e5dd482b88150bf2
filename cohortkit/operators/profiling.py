"""Descriptive statistics for profiling DataFrame columns."""

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cohortkit.frames import collect_summary, run_concurrently, create_local_df
from cohortkit.functions.numeric import all_finite, finite_or_null, nan_to_null
from cohortkit.functions.sql import double, quoted, text
from cohortkit.operators.ordering import rank_rows
from cohortkit.operators.quantiles import QUARTILES, exact_quantiles
from cohortkit.operators.sketches import approximate_quantiles

# Spark disables whole-stage code generation above 100 aggregation buffers.
_COLUMNS_PER_AGGREGATION = 8
# A variance with its count, min and max needs only six buffers.
_VARIANCES_PER_AGGREGATION = 16
_WHISKER_IQR_MULTIPLIER = 1.5


def column_statistics(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    label: str = "feature",
    per_scan: int = _COLUMNS_PER_AGGREGATION,
    **statistics: str,
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame to one row per group and column.

    Each column is scanned once, with up to `per_scan` columns per scan. `statistics` maps output
    column names to SQL aggregate templates, where `{c}` is the placeholder for the input column.
    """

    def build_struct_sql(column: str) -> str:
        fields = (
            f"{sql.format(c=quoted(column))} AS {name}"
            for name, sql in statistics.items()
        )
        return f"struct({text(column)} AS {label}, {', '.join(fields)})"

    chunk_dfs = (
        df.groupBy(*by).agg(
            F.expr(f"array({', '.join(map(build_struct_sql, chunk))}) AS _rows")
        )
        for chunk in itertools.batched(columns, per_scan)
    )
    return reduce(lambda a, b: a.union(b), chunk_dfs).select(*by, F.inline("_rows"))


def select_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns as doubles, replacing NaN and infinities with null."""
    return df.select(*map(finite_or_null, columns)).toDF(*columns)


def preview(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows ordered by `key`."""
    return df.orderBy(key).limit(num_rows)


def non_missing_counts(df: DataFrame) -> Column:
    """Build an aggregate returning the row count followed by each column's non-missing count."""
    values = (
        f"nanvl({quoted(name)}, NULL)" if dtype in ("double", "float") else quoted(name)
        for name, dtype in df.dtypes
    )
    return F.expr(
        f"array(count(*), {', '.join(f'count({value})' for value in values)})"
    )


def column_info(df: DataFrame, counts: Sequence[int] | None = None) -> DataFrame:
    """Return each column's position, data type and missing value count.

    NaN counts as missing; blank strings do not. Pass the precomputed `non_missing_counts` of `df`
    as `counts` to skip the scan.
    """
    if counts is None:
        counts_df = df.agg(non_missing_counts(df).alias("_counts"))
    else:
        counts_df = create_local_df(
            df.sparkSession, [(counts,)], "_counts array<bigint>"
        )
    struct_exprs = (
        f"struct({text(name)} AS column_name, {position} AS column_no, {text(dtype)} AS data_type,"
        f" _counts[0] AS total_rows, _counts[{position}] AS present)"
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    return counts_df.selectExpr(f"inline(array({', '.join(struct_exprs)}))").selectExpr(
        "*",
        "total_rows - present AS missing",
        "try_divide(100D * (total_rows - present), total_rows) AS missing_pct",
    )


def summarize_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, NaN and infinite values per affected column, and the total incomplete rows."""
    flagged_df = select_finite_values(df, columns).withColumn(
        "_complete", all_finite(columns)
    )
    counts_df = column_statistics(
        flagged_df,
        columns,
        missing="count(*) - count({c})",
        incomplete_rows="count_if(NOT _complete)",
    )
    return counts_df.filter("missing > 0")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value in each column."""
    long_df = df.unpivot([], list(columns), "column_name", "category").filter(
        "category IS NOT NULL"
    )
    return long_df.groupBy("column_name", "category").agg(
        F.count("*").alias("row_count")
    )


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank `value_counts` by frequency within each column. Supports high-cardinality columns."""
    order_by = [F.desc("row_count"), "category"]
    ranked_df = rank_rows(
        value_counts(df, columns), order_by, "frequency_rank", by=["column_name"]
    )
    return ranked_df.withColumn("frequency_rank", F.col("frequency_rank").cast("int"))


def finite_range(column: str) -> Column:
    """Build an aggregate returning the [min, max] of a column's finite values."""
    return F.array(F.min(finite_or_null(column)), F.max(finite_or_null(column)))


def histogram(
    df: DataFrame,
    column: str,
    bins: int,
    value_range: Sequence[float | None] | None = None,
) -> DataFrame:
    """Count finite values in equal-width bins, including empty bins.

    The last bin includes the maximum. A constant column falls entirely in the first bin. Pass the
    column's precomputed `finite_range` as `value_range` to save a scan.
    """
    values_df = df.select(finite_or_null(column).alias("value")).filter(
        "value IS NOT NULL"
    )
    min_value, max_value = value_range or df.agg(finite_range(column)).first()[0]
    low = double(min_value)
    span = f"({double(max_value)} - {double(min_value)})"
    bin_index = f"coalesce(floor(try_divide({bins} * (value - {low}), {span})), 0)"
    binned_df = values_df.selectExpr(
        f"int(least({bin_index} + 1, {bins})) AS bin", "1L AS members"
    )
    all_bins_df = df.sparkSession.range(
        1, 1 if min_value is None else bins + 1, numPartitions=1
    )
    counts_df = binned_df.unionByName(
        all_bins_df.selectExpr("int(id) AS bin", "0L AS members")
    )
    return (
        counts_df.groupBy("bin")
        .agg(F.sum("members").alias("row_count"))
        .selectExpr(
            "bin",
            f"{low} + (bin - 1) * {span} / {bins} AS lower_edge",
            f"{low} + bin * {span} / {bins} AS upper_edge",
            "row_count",
        )
    )


def box_statistics(df: DataFrame, column: str) -> DataFrame:
    """Return one row of box plot statistics: quartiles, 1.5 * IQR whiskers and outlier counts."""
    quartiles = exact_quantiles(df, [column], QUARTILES).get((column,))
    q1, median, q3 = map(double, quartiles or [None] * 3)
    fence_offset = f"{double(_WHISKER_IQR_MULTIPLIER)} * nanvl({q3} - {q1}, 0)"
    lower = f"{q1} - {fence_offset}"
    upper = f"{q3} + {fence_offset}"
    return df.select(nan_to_null(column).cast("double").alias("value")).selectExpr(
        "count(value) AS row_count",
        f"{q1} AS q1",
        f"{median} AS median",
        f"{q3} AS q3",
        f"min(if(value BETWEEN {lower} AND {upper}, value, NULL)) AS lower_whisker",
        f"max(if(value BETWEEN {lower} AND {upper}, value, NULL)) AS upper_whisker",
        f"count_if(value < {lower}) AS low_outliers",
        f"count_if(value > {upper}) AS high_outliers",
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group and column.

    Nulls and NaN are ignored independently in each column. `by` must have low cardinality.
    """
    values_df = df.select(*by, *map(nan_to_null, columns)).toDF(*by, *columns)
    moments_df = column_statistics(
        values_df,
        columns,
        by,
        value_count="count({c})",
        mean="avg({c})",
        std="stddev_samp({c})",
        min_value="double(min({c}))",
        max_value="double(max({c}))",
    )
    rows, quartiles = run_concurrently(
        df.sparkSession,
        lambda: collect_summary(moments_df),
        lambda: exact_quantiles(values_df, columns, QUARTILES, by),
    )
    names = ("q1", "median", "q3")
    schema = StructType(
        [*moments_df.schema, *(StructField(name, DoubleType()) for name in names)]
    )
    summary_rows = [
        (*row, *quartiles.get(row[: len(by) + 1], [None] * 3)) for row in rows
    ]
    return create_local_df(df.sparkSession, summary_rows, schema).select(
        *by,
        "feature",
        "value_count",
        "mean",
        "std",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    )


def approximate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate quartiles of the finite values in one scan. Each estimate is an observed value."""
    estimates_df = approximate_quantiles(
        select_finite_values(df, columns), columns, QUARTILES
    )
    percentiles = F.posexplode(F.lit([round(100 * p) for p in QUARTILES]))
    return estimates_df.select(
        "*", percentiles.alias("place", "quantile_pct")
    ).selectExpr(
        "feature", "quantile_pct", "value_count", "estimates[place] AS estimate"
    )


def variances(
    df: DataFrame, columns: Sequence[str], label: str = "feature"
) -> DataFrame:
    """Compute the sample variance of each column's finite values; exactly 0 if constant."""
    return column_statistics(
        select_finite_values(df, columns),
        columns,
        label=label,
        per_scan=_VARIANCES_PER_AGGREGATION,
        value_count="count({c})",
        variance="if(count({c}) > 1 AND min({c}) = max({c}), 0D, var_samp({c}))",
        is_constant="coalesce(min({c}) = max({c}), false)",
    )


def ranked_variances(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `variances` ranked in ascending order."""
    # An unpartitioned window is safe here because there is only one row per column.
    window = Window.orderBy(F.asc_nulls_last("variance"), "column_name")
    ranks = F.row_number().over(window)
    return variances(df, columns, "column_name").withColumn("variance_rank", ranks)


def means_where(flag_col: str, columns: Sequence[str]) -> Column:
    """Build an aggregate of column means over rows where `flag_col` is true; null if none match."""
    means = (
        F.avg(F.when(F.col(flag_col), F.col(quoted(name)))).alias(name)
        for name in columns
    )
    return F.when(F.bool_or(flag_col), F.struct(*means))


def correlations(
    df: DataFrame,
    columns: Sequence[str],
    other_columns: Sequence[str] | None = None,
    complete_means: Row | None = None,
) -> DataFrame:
    """Compute Pearson correlations between `columns` and `other_columns` (default: `columns`).

    Each pair uses the rows where both values are finite. The correlation is null if either column
    is constant over those rows, where Spark's built-in `corr` would fail with a division by zero.
    Pass the precomputed means of the complete rows as `complete_means` to save a scan.
    """
    requested_pairs = list(itertools.product(columns, other_columns or columns))
    unique_pairs = sorted({tuple(sorted(pair)) for pair in requested_pairs})
    pairs_df = create_local_df(
        df.sparkSession,
        [(unique_pairs.index(tuple(sorted(pair))), *pair) for pair in requested_pairs],
        "pair int, feature_a string, feature_b string",
    )
    if not unique_pairs:
        return pairs_df.selectExpr(
            "feature_a", "feature_b", "0L AS pair_rows", "0D AS correlation"
        )

    sums_df = (
        _aggregate_pairwise_sums(df, unique_pairs, complete_means)
        .groupBy("pair")
        .agg(
            F.expr("sum(n) AS pair_rows"),
            F.expr(
                "min(x.low) < max(x.high) AND min(y.low) < max(y.high) AS both_vary"
            ),
            F.expr("sum(xy) - sum(x.total) * sum(y.total) / sum(n) AS sxy"),
            F.expr("sum(x.squares) - pow(sum(x.total), 2) / sum(n) AS sxx"),
            F.expr("sum(y.squares) - pow(sum(y.total), 2) / sum(n) AS syy"),
        )
    )
    corr_df = sums_df.selectExpr(
        "*", "try_divide(sxy, sqrt(sxx) * sqrt(syy)) AS r"
    ).selectExpr(
        "pair",
        "pair_rows",
        "if(both_vary AND abs(r) < 2, greatest(least(r, 1), -1), NULL) AS correlation",
    )
    return pairs_df.join(F.broadcast(corr_df), "pair", "left").selectExpr(
        "feature_a",
        "feature_b",
        "coalesce(pair_rows, 0) AS pair_rows",
        "if(feature_a = feature_b, rint(correlation), correlation) AS correlation",
    )


def _aggregate_pairwise_sums(
    df: DataFrame, pairs: Sequence[tuple[str, str]], complete_means: Row | None
) -> DataFrame:
    """Aggregate sums per column pair and null pattern in which both columns are non-null.

    Rows with the same null pattern contribute to the same pairs, so one aggregation covers all
    pairs. Plain sums are much cheaper than `covar_pop`. For numerical stability, values are
    centred on the mean of the complete rows, which contribute to every pair.
    """
    columns = sorted({column for pair in pairs for column in pair})
    names = list(map(quoted, columns))
    values_df = select_finite_values(df, columns)
    if complete_means:
        means = [complete_means[column] for column in columns]
    else:
        is_complete = " AND ".join(f"{name} IS NOT NULL" for name in names)
        means = (
            values_df.withColumn("_complete", F.expr(is_complete))
            .selectExpr(
                *(
                    f"coalesce(avg(if(_complete, {c}, NULL)), avg({c}), 0)"
                    for c in names
                )
            )
            .first()
        )
    centred_df = values_df.selectExpr(
        *(f"{c} - {double(m)} AS {c}" for c, m in zip(names, means))
    )

    column_aggs = (
        f"struct(sum({c}) AS total, sum({c} * {c}) AS squares, min({c}) AS low, max({c}) AS high)"
        f" AS {c}"
        for c in names
    )
    products_sql = ", ".join(f"sum({quoted(a)} * {quoted(b)})" for a, b in pairs)
    structs_sql = ", ".join(
        f"struct({index} AS pair, {quoted(a)} AS x, {quoted(b)} AS y, _products[{index}] AS xy)"
        for index, (a, b) in enumerate(pairs)
    )
    return (
        centred_df.groupBy(*(F.expr(f"{name} IS NULL") for name in names))
        .agg(
            *map(
                F.expr,
                ["count(*) AS _n", f"array({products_sql}) AS _products", *column_aggs],
            )
        )
        .selectExpr("_n AS n", f"inline(array({structs_sql}))")
        .filter("xy IS NOT NULL")
    )
