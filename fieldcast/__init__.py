"""fieldcast: Spark-native feature engineering and adoption scoring for training-attendance records.

The package turns dated attendance events into point-in-time farmer history, smoothed
category rates, text and calendar features, dataset profiles, calibrated multi-horizon
scores and exact ranking metrics.  Every operator is a function over Spark DataFrames;
fitted state lives in DataFrames or MLlib models, never in driver-side collections of
row-scale size.
"""

HORIZONS = ("07", "90", "120")
"""Adoption horizons in days, in the order predictions are reported."""


def label_column(horizon: str) -> str:
    """Name of the adoption label column for a horizon such as ``"07"``."""
    return f"adopted_within_{horizon}_days"


LABELS = tuple(label_column(h) for h in HORIZONS)
