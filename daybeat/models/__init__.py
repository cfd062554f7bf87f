"""Forecasting, scoring and segmentation models trained on the event logs."""
