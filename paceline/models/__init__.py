"""Forecasting and missing-value imputation models trained on the activities table."""
