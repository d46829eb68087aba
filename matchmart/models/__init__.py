"""Team ratings, forecasts, playing styles and match anomaly detection."""
