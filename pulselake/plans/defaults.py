"""Default reference dates for plans, fixed so that reports are reproducible."""

from datetime import date, datetime, timezone

TODAY = date(2024, 1, 30)
NOW = datetime(2024, 2, 1, tzinfo=timezone.utc)

TRAINING_CUTOFF = date(2024, 1, 18)
FORECAST_START = date(2024, 1, 24)
TOPIC_CUTOFF = datetime(2024, 1, 30, 16, tzinfo=timezone.utc)
