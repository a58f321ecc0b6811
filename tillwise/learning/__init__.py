"""Shopper behaviour models: checkout propensity and product recommendations."""

from datetime import UTC, datetime

# Default training cutoff: models are trained on events before this timestamp.
DEFAULT_TRAINING_END = datetime(2025, 6, 1, tzinfo=UTC)
