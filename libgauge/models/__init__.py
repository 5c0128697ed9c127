"""Forecasting, classification and clustering models trained on the collected metrics."""
