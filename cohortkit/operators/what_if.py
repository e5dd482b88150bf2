"""What-if analysis of behaviour changes for individual customers or part of a segment."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.frames import with_pushdown_barrier, create_local_df
from cohortkit.functions.numeric import percent
from cohortkit.functions.sql import double, quoted, text
from cohortkit.model import SegmentModel
from cohortkit.operators.assignment import assign
from cohortkit.operators.joins import broadcast_join
from cohortkit.operators.scaling import scaled_feature_exprs

# Maps each output change column to the feature whose total it tracks.
_CHANGE_SOURCE_COLUMNS = {
    "revenue_change": "total_spend",
    "purchases_change": "total_purchases",
    "deals_change": "num_deals_purchases",
}
# Candidate slider positions, as offsets from the position nearest a decision boundary.
_STEP_OFFSETS = [-1, 0, 1]
_TRIALS_PER_TASK = 2_000_000


class Scenario(NamedTuple):
    """A fraction (`share`) of a segment adopts the means of segment `like`, scaled by `factors`.

    The factors apply to spend, purchases and deal purchases. Use zeros to model churn.
    """

    name: str
    segment_id: int
    share: float
    like: int
    factors: tuple[float, float, float] = (1, 1, 1)


def scenario_impacts(labelled: DataFrame, scenarios: Sequence[Scenario]) -> DataFrame:
    """Compute revenue and purchase changes per scenario, skipping those with an empty segment."""

    def build_mean_expr(feature: str, segment_id: int) -> str:
        return f"avg(if(segment_id = {segment_id}, {feature}, NULL))"

    def build_impact_struct(scenario: Scenario) -> str:
        name, segment_id, share, target_segment_id, factors = scenario
        affected_count = f"{double(share)} * count_if(segment_id = {segment_id})"
        change_exprs = (
            f"{affected_count} * ({double(factor)} * {build_mean_expr(feature, target_segment_id)} - {build_mean_expr(feature, segment_id)})"
            f" AS {output_column}"
            for (output_column, feature), factor in zip(
                _CHANGE_SOURCE_COLUMNS.items(), factors
            )
        )
        return f"""struct({text(name)} AS scenario, {segment_id}L AS segment_id,
            {affected_count} AS customers_affected, {", ".join(change_exprs)})"""

    totals = with_pushdown_barrier(
        labelled.select("segment_id", *_CHANGE_SOURCE_COLUMNS.values())
    ).selectExpr(
        "sum(total_spend) AS revenue",
        f"array({', '.join(map(build_impact_struct, scenarios))}) AS outcomes",
    )
    return (
        totals.select("revenue", F.inline("outcomes"))
        .filter("revenue_change IS NOT NULL")
        .select(
            "scenario",
            "segment_id",
            "customers_affected",
            "revenue_change",
            percent(F.col("revenue_change"), F.col("revenue")).alias(
                "revenue_change_pct"
            ),
            "purchases_change",
            "deals_change",
        )
    )


def find_switch_points(
    profiles: DataFrame,
    key: str,
    model: SegmentModel,
    bounds: Mapping[str, tuple[float, float]],
    step_sizes: Mapping[str, float],
) -> DataFrame:
    """Find the nearest slider position that changes the segment, per complete profile and feature.

    Each slider spans the feature's `bounds` in increments from `step_sizes` (default 1). Ties
    resolve to the lower position. Features with no such position are omitted.

    Along a single feature, a segment is an interval that can end only where another centre is
    equidistant, so only the positions around these decision boundaries need to be scored.

    This still yields dozens of candidates per profile, which each task sorts to find the nearest.
    Profiles are therefore repartitioned by key first, with the partition count scaled to the
    number of candidates.
    """
    columns = list(map(quoted, model.features))
    num_candidates = (
        profiles.count() * len(columns) * (len(model.centres) - 1) * len(_STEP_OFFSETS)
    )
    default_parallelism = profiles.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_candidates / _TRIALS_PER_TASK), default_parallelism
    )
    labelled = assign(
        profiles.select(key, *columns).repartition(num_partitions, key), model
    )
    with_boundaries = broadcast_join(
        labelled,
        _compute_decision_boundaries(profiles, model, bounds, step_sizes),
        ["segment_id"],
    )
    dot_product = " + ".join(
        f"_tilt[{i}] * {z}" for i, z in enumerate(scaled_feature_exprs(model.scaler))
    )
    step_index = f"least(greatest(rint((_crossing + {dot_product} - _low) / _step) + _aside, 0), _notches)"
    current_value = F.expr(f"double(array({', '.join(columns)})[_axis])")
    candidates = (
        with_boundaries.withColumn("_aside", F.explode(F.lit(_STEP_OFFSETS)))
        .withColumns(
            {
                "own_value": current_value,
                "switch_value": F.expr(f"_low + _step * {step_index}"),
            }
        )
        .withColumns(
            {
                feature: F.expr(f"if(_axis = {axis}, switch_value, {name})")
                for axis, (feature, name) in enumerate(zip(model.features, columns))
            }
        )
    )
    group_columns = (key, "feature", "segment_id", "own_value")
    result_columns = ("switch_value", "new_segment_id")
    nearest = F.min(
        F.struct(F.abs(F.col("switch_value") - F.col("own_value")), *result_columns)
    )
    # Like `with_pushdown_barrier`, but excludes the key to avoid shuffling the candidates.
    pushdown_barrier = F.inline(F.array(F.struct(*group_columns[1:], *result_columns)))
    return (
        assign(candidates, model, "new_segment_id")
        .select(key, pushdown_barrier)
        .filter("new_segment_id != segment_id")
        .groupBy(*group_columns)
        .agg(nearest.alias("nearest"))
        .select(*group_columns, *(f"nearest.{column}" for column in result_columns))
    )


def _compute_decision_boundaries(
    profiles: DataFrame,
    model: SegmentModel,
    bounds: Mapping[str, tuple[float, float]],
    step_sizes: Mapping[str, float],
) -> DataFrame:
    """Compute the equidistant feature value for each segment, bounded feature and other centre.

    The value is the intercept `_crossing` plus the dot product of the coefficients `_tilt` with
    the scaled profile.
    """
    rows = []
    for axis, feature in enumerate(model.features):
        if feature not in bounds:
            continue
        (low, high), step = bounds[feature], step_sizes.get(feature, 1)
        slider_spec = (feature, axis, low, step, (high - low) // step)
        for segment_id, centre in model.centres.items():
            for other_centre in model.centres.values():
                normal = [b - a for a, b in zip(centre, other_centre)]
                if normal[axis]:
                    scale = model.scaler.scales[axis] / normal[axis]
                    plane_offset = (
                        sum(b * b - a * a for a, b in zip(centre, other_centre)) / 2
                    )
                    coefficients = [
                        -scale * component * (i != axis)
                        for i, component in enumerate(normal)
                    ]
                    rows.append(
                        (
                            segment_id,
                            *slider_spec,
                            model.scaler.means[axis] + scale * plane_offset,
                            coefficients,
                        )
                    )
    schema = (
        "segment_id bigint, feature string, _axis int, _low double, _step double, _notches double,"
        " _crossing double, _tilt array<double>"
    )
    return create_local_df(profiles.sparkSession, rows, schema)
