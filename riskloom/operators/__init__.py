"""DataFrame-to-DataFrame operators: features, profiles, metrics, drift, scoring, models."""
