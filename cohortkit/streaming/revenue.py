"""Incrementally update segment sizes and revenue from the members changed in each micro-batch."""

from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.frames import cached, collect_summary, create_local_df
from cohortkit.operators.versions import REQUEST_VERSION_COLUMNS, get_latest_per_key
from cohortkit.sources.folder import Folder
from cohortkit.sources.keyed_table import KeyedTable

_SUMMARY_SCHEMA = (
    "segment_id bigint, customers bigint, revenue double, revenue_pct double"
)
# An exponent e such that total_spend / 2**e is an exact integer that fits in 64 bits.
_ULP_EXPONENT_EXPR = "greatest(floor(log2(abs(total_spend))) - 54, -1074)"


def apply_batch(
    scores_df: DataFrame,
    batch_id: int,
    member_table: KeyedTable,
    summary_folder: Folder,
) -> None:
    """Publish the updated summary for `batch_id`, then upsert `scores_df` into `member_table`.

    The previous summary is updated by subtracting the old rows of the batch's customers and adding
    their new rows. Only the first batch scans all members. Publishing before the upsert makes
    retries safe: a retried batch either finds its summary published or still sees the old rows.
    """
    previous_summary = summary_folder.latest_version()
    with cached(
        get_latest_per_key(scores_df, "customer_id", REQUEST_VERSION_COLUMNS)
    ) as updates_df:
        if previous_summary is None or previous_summary["batch"] < batch_id:
            old_df = member_table.lookup(updates_df)
            new_df = get_latest_per_key(
                old_df.unionByName(updates_df), "customer_id", REQUEST_VERSION_COLUMNS
            )
            deltas_df = _with_sign(new_df, 1).union(_with_sign(old_df, -1))
            if previous_summary is None:
                deltas_df = deltas_df.union(_with_sign(member_table.read(), 1))
            _publish_summary(
                summary_folder,
                batch_id,
                previous_summary["totals"] if previous_summary else [],
                deltas_df,
            )
        member_table.upsert(updates_df)


def _with_sign(members_df: DataFrame, sign: int) -> DataFrame:
    return members_df.select("segment_id", "total_spend", F.lit(sign).alias("sign"))


def _publish_summary(
    summary_folder: Folder, batch_id: int, totals: list, deltas_df: DataFrame
) -> None:
    """Apply `deltas_df` to the running totals and publish the summary.

    Revenue is an exact fraction, so adding and later retracting a large spend loses no precision.
    """
    customer_counts = Counter()
    revenue = defaultdict(Fraction)
    for segment_id, count, amount in totals:
        customer_counts[segment_id], revenue[segment_id] = count, Fraction(amount)
    scaled_sum_expr = f"sum(CAST(sign * bigint(total_spend / pow(2, {_ULP_EXPONENT_EXPR})) AS decimal(28, 0)))"
    sums_df = deltas_df.groupBy("segment_id", F.expr(_ULP_EXPONENT_EXPR)).agg(
        F.sum("sign"), F.expr(scaled_sum_expr)
    )
    for segment_id, exponent, count, amount in collect_summary(sums_df):
        customer_counts[segment_id] += count
        revenue[segment_id] += int(amount) * Fraction(2) ** exponent

    total_revenue = sum(revenue.values())
    totals = [
        (segment_id, count, revenue[segment_id])
        for segment_id, count in customer_counts.items()
        if count
    ]
    rows = [
        (*row, float(subtotal), float(total_revenue and 100 * subtotal / total_revenue))
        for *row, subtotal in totals
    ]
    summary_folder.publish_table(
        create_local_df(deltas_df.sparkSession, rows, _SUMMARY_SCHEMA).coalesce(1),
        batch=batch_id,
        totals=[(*row, str(subtotal)) for *row, subtotal in totals],
    )
