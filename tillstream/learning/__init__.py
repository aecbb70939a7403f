"""ML models trained on warehouse data: cancellation risk, segments, recommendations and demand."""
