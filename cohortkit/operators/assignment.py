"""Nearest-centre segment assignment for one or more models."""

from collections.abc import Iterable, Sequence
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.frames import create_local_df, ensure_parallelism
from cohortkit.functions.numeric import all_finite
from cohortkit.functions.sql import double, quoted, squared_distance
from cohortkit.model import Scaler, SegmentModel
from cohortkit.operators.arrays import nearest_centre_indices
from cohortkit.operators.scaling import with_scaled_features
from cohortkit.schema import require_columns


def assign(
    df: DataFrame,
    model: SegmentModel,
    label: str = "segment_id",
    distance: str | None = None,
) -> DataFrame:
    """Add the nearest segment as `label` and, optionally, its squared `distance` in scaled units.

    Ties go to the lowest segment id. Rows with a null, NaN or infinite feature get nulls.
    Requires no shuffle and supports streaming DataFrames.
    """
    require_columns(df, model.features, f"The input of model '{model.name}'")
    scaled, scaled_cols = with_scaled_features(df, model.scaler)
    distances_sql = ", ".join(
        squared_distance(scaled_cols, map(double, model.centres[segment]))
        for segment in model.segment_ids
    )
    null_if_incomplete = F.when(all_finite(model.features), 0.0)
    # Each distance is used twice, unconditionally, so subexpression elimination gives it its own
    # generated method. With eight or more centres, a single method is too large to JIT-compile.
    min_distance = F.expr(f"least({distances_sql}, double('inf'))") + null_if_incomplete
    position = F.array_position(F.expr(f"array({distances_sql})"), min_distance).cast(
        "int"
    )
    segment_ids = F.expr(
        f"array({', '.join(f'{segment}L' for segment in model.segment_ids)})"
    )
    output_cols = {label: F.get(segment_ids, position - 1)} | (
        {distance: min_distance} if distance else {}
    )
    return scaled.withColumns(output_cols).drop(*scaled_cols)


def stack_views(
    df: DataFrame,
    models: Sequence[SegmentModel],
    spaces: Sequence[str],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode each complete row by model and feature space so comparisons can share a scan.

    Returns `keep_cols`, then `model` and `space` as indices into the two lists, the row's
    `segment_id` under that model, and its features in that space: 'raw' for the original units
    or 'scaled' for the model's. All models must have the same features.
    """
    features = models[0].features
    if any(model.features != features for model in models):
        raise ValueError("Only models with the same features can be compared")
    identity = Scaler(features, (0.0,) * len(features), (1.0,) * len(features))
    scalers = [
        {"raw": identity, "scaled": m.scaler}[space] for m in models for space in spaces
    ]

    def lookup_sql(values: Iterable[float]) -> str:
        return f"array({', '.join(map(double, values))})[model * {len(spaces)} + space]"

    def feature_sql(axis: int, name: str) -> str:
        mean = lookup_sql(s.means[axis] for s in scalers)
        scale = lookup_sql(s.scales[axis] for s in scalers)
        value = f"({name} - {mean}) / {scale}" if "scaled" in spaces else name
        return f"coalesce({value}, double('nan')) AS {name}"

    feature_cols = list(map(quoted, features))
    return (
        ensure_parallelism(df.select(*keep_cols, *feature_cols))
        .select(
            "*", F.posexplode(_segment_per_model(models)).alias("model", "segment_id")
        )
        .withColumn("space", F.explode(F.lit(list(range(len(spaces))))))
        .selectExpr(
            *keep_cols,
            "model",
            "space",
            "segment_id",
            *starmap(feature_sql, enumerate(feature_cols)),
        )
    )


def _segment_per_model(models: Sequence[SegmentModel]) -> Column:
    """Return an array column with one segment id per model. Rows must have no missing features.

    A SQL expression over the centres of many models takes seconds to plan and compile, so this
    uses a matrix product per Arrow batch instead.
    """
    model_params = [
        (
            np.array(model.scaler.means),
            np.array(model.scaler.scales),
            np.array(model.segment_ids),
            np.array([model.centres[segment] for segment in model.segment_ids]),
        )
        for model in models
    ]

    @F.arrow_udf("array<bigint>")
    def predict_segments(*columns: pa.Array) -> pa.Array:
        points = np.array(list(map(np.asarray, columns)), dtype=np.float64).T
        labels = np.column_stack(
            [
                segment_ids[nearest_centre_indices((points - means) / scales, centres)]
                for means, scales, segment_ids, centres in model_params
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(labels) + 1) * len(model_params), labels.ravel()
        )

    return predict_segments(*map(quoted, models[0].features))


def inertia(df: DataFrame, models: Sequence[SegmentModel]) -> DataFrame:
    """Compute the size and within-cluster sum of squares per model and segment in one scan."""
    features = list(map(quoted, models[0].features))
    centre_cols = [f"_centre_{axis}" for axis in range(len(features))]
    segments = create_local_df(
        df.sparkSession,
        [
            (model_idx, model.name, segment, *model.centres[segment])
            for model_idx, model in enumerate(models)
            for segment in model.segment_ids
        ],
        "model int, model_name string, segment_id bigint, "
        + ", ".join(f"{name} double" for name in centre_cols),
    )
    # Inertia = member count * (variance + squared distance from the members' mean to the centre).
    segment_stats = (
        stack_views(df, models, ["scaled"])
        .groupBy("model", "segment_id")
        .agg(
            F.expr("count(*) AS members"),
            F.expr(
                " + ".join(f"var_pop({feature})" for feature in features)
                + " AS variance"
            ),
            *(F.expr(f"avg({feature}) AS {feature}") for feature in features),
        )
    )
    return (
        segments.join(F.broadcast(segment_stats), ["model", "segment_id"], "left")
        .selectExpr(
            "model_name",
            "segment_id",
            "coalesce(members, 0) AS customers",
            f"coalesce(members * (variance + {squared_distance(features, centre_cols)}), 0) AS inertia",
        )
        .withColumn(
            "total_inertia", F.sum("inertia").over(Window.partitionBy("model_name"))
        )
    )
