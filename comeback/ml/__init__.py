"""Training, storing, applying and comparing propensity models."""
