"""Business rules and model parameters for a run."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# Maps joke answers and synonyms in the marital status field to their canonical value.
MARITAL_RECODES = {"Alone": "Single", "Absurd": "Single", "YOLO": "Single"}

# Ordinal encoding of education; the two postgraduate degrees share the top level.
EDUCATION_LEVELS = {"Basic": 1, "2n Cycle": 2, "Graduation": 3, "Master": 4, "PhD": 4}

# Inclusive (min, max) range of each feature on the profile input form.
FORM_BOUNDS = {
    "age": (18, 90),
    "customer_tenure": (0, 4_000),
    "income": (0, 200_000),
    "num_deals_purchases": (0, 15),
    "num_web_visits_month": (0, 20),
    "recency": (0, 365),
    "total_purchases": (0, 50),
    "total_spend": (0, 3_000),
}
# Step sizes of the form's sliders. Unlisted features use a step of 1.
FORM_STEPS = {"customer_tenure": 10, "income": 1_000, "total_spend": 10}


@dataclass(frozen=True)
class Settings:
    """Configuration that, together with the input tables, determines a job's result.

    Attributes:
        as_of: Reference date for age and tenure. It is never read from the system clock, so
            runs are reproducible.
        income_cap: Exclusive upper bound on income; customers at or above it are dropped.
        max_age: Inclusive upper bound on age; older customers are dropped.
        strict_dates: Fail on an unparseable join date instead of reporting it.
        feature_count: Number of highest-variance columns to train the model on.
        segment_count: Number of segments in the model.
        sweep: Cluster counts to compare when choosing `segment_count`.
        silhouette_tolerance: Allowed approximation error in a reported silhouette score.
        table_format: Storage format for stage tables: 'parquet' or 'csv'.
        model_name: Name of the active model in the `segment_models` table.
        model_locations: Saved model folders, in priority order. If set, the active model is
            loaded from these instead of the table.
    """

    as_of: date = date(2025, 1, 1)
    income_cap: float = 200_000.0
    max_age: int = 90
    strict_dates: bool = False
    marital_recodes: Mapping[str, str] = field(default_factory=MARITAL_RECODES.copy)
    education_levels: Mapping[str, int] = field(default_factory=EDUCATION_LEVELS.copy)
    form_bounds: Mapping[str, tuple[float, float]] = field(
        default_factory=FORM_BOUNDS.copy
    )
    form_steps: Mapping[str, float] = field(default_factory=FORM_STEPS.copy)
    histogram_bins: int = 50
    feature_count: int = 8
    segment_count: int = 3
    sweep: tuple[int, ...] = tuple(range(2, 13))
    silhouette_tolerance: float = 0.02
    table_format: str = "parquet"
    seed: int = 42
    max_iterations: int = 300
    model_name: str = "current"
    model_locations: tuple[str, ...] = ()


DEFAULTS = Settings()
