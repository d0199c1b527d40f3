"""Load forecasting with a supplied sequence model, and models trained on historical data."""
