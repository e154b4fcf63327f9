"""Forecasting models, training and evaluation."""
