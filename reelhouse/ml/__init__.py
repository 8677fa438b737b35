"""Forecasting, recommendation and segmentation models trained on the film catalogue."""
