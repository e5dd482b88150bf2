"""Segmentation model consisting of a scaler and one centre per segment in scaled feature space."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Scaler:
    """Per-feature scaling parameters, applied as (value - mean) / scale."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def unscale(self, point: Sequence[float]) -> dict[str, float]:
        """Convert a scaled point back to its original units, keyed by feature name."""
        return {
            feature: float(mean + scale * value)
            for feature, mean, scale, value in zip(
                self.features, self.means, self.scales, point
            )
        }


@dataclass(frozen=True)
class SegmentModel:
    """Fitted parameters for assigning each customer to the segment with the nearest centre."""

    name: str
    scaler: Scaler
    centres: Mapping[int, tuple[float, ...]]
    training_rows: int
    as_of: date | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    @property
    def segment_ids(self) -> list[int]:
        return sorted(self.centres)
