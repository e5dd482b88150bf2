"""Behavioural customer segmentation on Apache Spark."""

from cohortkit.model import Scaler, SegmentModel
from cohortkit.settings import Settings

__all__ = ["Scaler", "SegmentModel", "Settings"]
