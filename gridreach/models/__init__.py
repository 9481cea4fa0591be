"""Statistical models, each evaluated on held-out data or validated against its input."""
