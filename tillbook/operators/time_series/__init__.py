"""Resampling, trend and seasonality operators for weekly time series."""
