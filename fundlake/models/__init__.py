"""Machine learning models for instrument co-movement and report run forecasting."""
