"""JSON request validation and scoring. All per-request operators also support streaming input."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.frames import with_pushdown_barrier
from cohortkit.functions.parsing import (
    finite_number,
    json_object,
    extract_flat_json_numbers,
    whole_number,
)
from cohortkit.functions.sql import double, quoted, text
from cohortkit.model import SegmentModel
from cohortkit.operators.arrays import first_per_batch
from cohortkit.operators.assignment import assign
from cohortkit.operators.catalog import unknown_segment_reason, with_segment_details
from cohortkit.schema import FEATURES, MONEY_FEATURES, INTEGER_FEATURES


def validate(requests_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Validate request bodies and return `keep_cols`, the eight typed features and `errors`.

    Each feature must be a finite number or numeric string, and an integer unless it is monetary;
    invalid values become null. `errors` lists the invalid features alphabetically, is 'body' if
    the body is not a single strict JSON object, and is null for a valid request.
    """
    checks_sql = ", ".join(
        f"if({name} IS NULL, {text(name)}, NULL)" for name in sorted(FEATURES)
    )
    errors = (
        f"if(_is_object, nullif(concat_ws(',', {checks_sql}), ''), 'body') AS errors"
    )
    return with_pushdown_barrier(
        _parse(requests_df, keep_cols).selectExpr(*keep_cols, *FEATURES, errors)
    )


def extract_valid_profiles(
    requests_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` and the eight features of each valid request, including duplicates."""
    profiles_df = _parse(requests_df, keep_cols).select(*keep_cols, *FEATURES)
    return with_pushdown_barrier(profiles_df).dropna(subset=list(FEATURES))


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Drop duplicate requests. Call this after parsing to avoid shuffling request bodies.

    Duplicates can arrive arbitrarily late, so streams keep every ID in state with no watermark.
    Unlike `distinct`, streaming deduplication shuffles every duplicate, so a map-side
    deduplication runs first.
    """
    if not df.isStreaming:
        return df.distinct()
    locally_deduped_df = df.mapInArrow(
        partial(first_per_batch, "request_id"), df.schema
    )
    return locally_deduped_df.dropDuplicates(["request_id"])


def request_errors(requests_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per validation error, with `keep_cols`, `field` and `reason`."""
    invalid_df = with_pushdown_barrier(_parse(requests_df, keep_cols)).filter(
        " OR ".join(f"{name} IS NULL" for name in FEATURES)
    )
    field_checks = ", ".join(
        f"struct({text(name)} AS field, _sent.{name} AS sent, {name} IS NULL AS failed)"
        for name in FEATURES
    )
    body_error = "struct('body' AS field, string(NULL) AS sent, true AS failed)"
    errors_df = invalid_df.selectExpr(
        *keep_cols,
        f"inline(if(_is_object, array({field_checks}), array({body_error})))",
    ).filter("failed")
    reason = (
        F.when(F.col("field") == "body", "malformed")
        .when(F.col("sent").isNull(), "missing")
        .when(finite_number(F.col("sent")).isNull(), "not_number")
        .otherwise("not_whole")
    )
    return errors_df.select(*keep_cols, "field", reason.alias("reason"))


def out_of_bounds_features(bounds: Mapping[str, tuple[float, float]]) -> Column:
    """Return an array of the names of features that fall outside their inclusive bounds."""
    checks_sql = ", ".join(
        f"if({quoted(name)} NOT BETWEEN {double(low)} AND {double(high)}, {text(name)}, NULL)"
        for name, (low, high) in bounds.items()
    )
    return F.expr(f"array_compact(array({checks_sql}))")


def build_responses(
    requests_df: DataFrame, model: SegmentModel, catalog: DataFrame
) -> DataFrame:
    """Build one response per request, with its status, segment and catalogue details.

    Values are scored as received, using the scaler fitted on the training data. A failed request
    does not fail the job: it retains its `body` and gets a `reason`; both are null otherwise.
    """
    scored_df = assign(
        validate(requests_df, ["request_id", "customer_id", "body"]), model
    )
    scored_df = scored_df.select(
        "request_id", "customer_id", "segment_id", "errors", "body"
    )
    is_failed = F.col("status") != "ok"
    # Look up the catalogue twice to avoid shuffling segment details and successful request bodies.
    pruned_df = with_segment_details(scored_df, catalog).withColumn(
        "body", F.when(is_failed, F.col("body"))
    )
    responses_df = with_segment_details(
        deduplicate_requests(pruned_df.select(*scored_df.columns)), catalog
    )
    note = (
        f"Nearest K-Means centre over {len(model.features)} features;"
        f" the model was fitted on {model.training_rows} customers."
    )
    reason = F.coalesce(F.concat(F.lit("invalid "), "errors"), unknown_segment_reason())
    return responses_df.withColumns(
        {
            "confidence_note": F.when(~is_failed, note),
            "reason": F.when(is_failed, reason),
        }
    ).drop("errors")


def filter_failed_requests(responses_df: DataFrame) -> DataFrame:
    """Return failed requests with the columns needed to correct and resubmit them."""
    failed_df = responses_df.filter("status != 'ok'")
    return failed_df.select("request_id", "customer_id", "status", "reason", "body")


def _parse(requests_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Parse request bodies and return `keep_cols`, the typed features and an `_is_object` flag.

    Flat bodies with plain numeric literals for all features take a fast path that only needs casts.
    Other bodies are parsed and validated field by field, with each feature's raw string stored in
    the `_sent` struct.
    """
    body = F.col("body")
    is_plain = F.col("_is_plain")
    extracted_df = (
        requests_df.withColumn(
            "_digits", extract_flat_json_numbers(body, INTEGER_FEATURES, MONEY_FEATURES)
        )
        .withColumn("_is_plain", body.isNotNull() & ~F.array_contains("_digits", ""))
        .withColumn("_sent", F.when(~is_plain, json_object(body, FEATURES)))
    )

    def parse_values(
        names: Sequence[str], dtype: str, parser: Callable[[Column], Column]
    ) -> Column:
        casts = F.array(
            *(F.col("_digits")[FEATURES.index(name)].cast(dtype) for name in names)
        )
        raw_values = F.expr(f"array({', '.join(f'_sent.{name}' for name in names)})")
        return F.when(is_plain, casts).otherwise(F.transform(raw_values, parser))

    typed_df = extracted_df.withColumns(
        {
            "_whole": parse_values(INTEGER_FEATURES, "bigint", whole_number),
            "_money": parse_values(MONEY_FEATURES, "double", finite_number),
        }
    )
    return typed_df.selectExpr(
        *keep_cols,
        "_sent",
        "_is_plain OR _sent IS NOT NULL AS _is_object",
        *(f"_whole[{index}] AS {name}" for index, name in enumerate(INTEGER_FEATURES)),
        *(f"_money[{index}] AS {name}" for index, name in enumerate(MONEY_FEATURES)),
    )
