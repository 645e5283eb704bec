"""DataFrame-to-DataFrame operators: panel features, cleaning, reports, preparation, models."""
