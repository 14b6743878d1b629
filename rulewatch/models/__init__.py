"""Models trained on historical data. Each is fitted on data before a cutoff and applied to later data."""
