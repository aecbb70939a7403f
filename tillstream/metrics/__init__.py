"""Business metrics, defined once and computed on demand from the Gold tables."""
