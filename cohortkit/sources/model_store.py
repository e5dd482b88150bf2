"""Save and load segmentation models."""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, Row

from cohortkit.frames import collect_summary
from cohortkit.model import Scaler, SegmentModel
from cohortkit.schema import FEATURES
from cohortkit.sources.folder import Folder


class ModelNotFoundError(LookupError):
    """Raised when the requested model does not exist."""


def save_model(model: SegmentModel, folder: Folder) -> None:
    """Save `model` atomically. Readers see the previous version until the write completes."""
    folder.publish_version(
        {
            "name": model.name,
            "features": model.features,
            "means": model.scaler.means,
            "scales": model.scaler.scales,
            "centres": {
                segment_id: model.centres[segment_id]
                for segment_id in model.segment_ids
            },
            "training_rows": model.training_rows,
            "as_of": model.as_of.isoformat() if model.as_of else None,
        }
    )


def load_model(*folders: Folder) -> tuple[SegmentModel, Folder]:
    """Load the latest model from the first folder that has one, and return it with that folder."""
    for folder in folders:
        document = folder.latest_version()
        if document is None:
            continue
        model = SegmentModel(
            name=document["name"],
            scaler=Scaler(
                tuple(document["features"]),
                tuple(document["means"]),
                tuple(document["scales"]),
            ),
            centres={
                int(segment_id): tuple(centre)
                for segment_id, centre in document["centres"].items()
            },
            training_rows=document["training_rows"],
            as_of=date.fromisoformat(document["as_of"]) if document["as_of"] else None,
        )
        return model, folder
    locations = " or ".join(folder.location for folder in folders)
    raise ModelNotFoundError(f"No saved model in {locations}")


def models_from_table(models_df: DataFrame) -> dict[str, SegmentModel]:
    """Build models, keyed by name, from a table with one row per model, segment and feature."""
    rows_by_model = defaultdict(list)
    for row in collect_summary(models_df):
        if None in row:
            raise ValueError(f"The model table has an incomplete row: {row}")
        rows_by_model[row.model_name].append(row)
    return {
        name: _model_from_rows(name, rows_by_model[name])
        for name in sorted(rows_by_model)
    }


def _model_from_rows(name: str, rows: list[Row]) -> SegmentModel:
    row_by_feature = {row.feature: row for row in rows}
    features = [feature for feature in FEATURES if feature in row_by_feature]
    features += sorted(set(row_by_feature) - set(FEATURES))
    coordinates = {(row.segment_id, row.feature): row.centre for row in rows}
    segment_ids = sorted({row.segment_id for row in rows})
    if len(coordinates) != len(segment_ids) * len(features):
        raise ValueError(f"Model '{name}' lacks a coordinate of one of its centres")
    scaler = Scaler(
        tuple(features),
        tuple(row_by_feature[feature].feature_mean for feature in features),
        tuple(row_by_feature[feature].feature_scale for feature in features),
    )
    centres = {
        segment_id: tuple(coordinates[segment_id, feature] for feature in features)
        for segment_id in segment_ids
    }
    return SegmentModel(name, scaler, centres, rows[0].training_rows)
